"""Where jobs keep the tables they write.

Jobs write side outputs (feature tables, binning tables, scorecards) and cut long
lineages by writing intermediate tables. On a cluster both must live on shared
storage that survives the loss of an executor, so the location is taken from the
session: the folder named by ``spark.checkpoint.dir``. A job may be given an
explicit ``output_dir`` instead.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d and sc.master.startswith("local"):
        # A local-mode session runs on this machine only, so a fresh scratch folder
        # is as shared as any; clusters must name their shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskcards-", dir="/tmp"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder; "
            "set it on the session or pass output_dir"
        )
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str, *keys: str, output_dir: str | None = None, resume: bool = False) -> str:
    """Folder for one job's outputs.

    ``keys`` (for example the input folder) are hashed into the name so that runs
    over different inputs stay apart. Each run gets a new folder in it, named by its time,
    and leaves earlier ones as they are; with ``resume`` all runs share one.
    """
    base = output_dir.rstrip("/") if output_dir else f"{shared_dir(spark)}/riskcards"
    if keys:
        tag = hashlib.sha1("|".join(keys).encode()).hexdigest()[:12]
        job = f"{job}-{tag}"
    return f"{base}/{job}" if resume else f"{base}/{job}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the reliable checkpoint folder.

    Used inside iterative fits so that the plan of round ``k`` does not contain
    every earlier round. The session must have a checkpoint folder; the data is
    written to shared storage, so a lost executor does not lose it.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
