"""Scoring of incoming applications with the fixed-bin scorecard, as a stream.

The WoE bins are fitted on Train rows of the batch table by the first run and saved beside
the scores; later runs load them, so one scorecard holds for all rows. The stream
scores every application file that lands in the folder with those fixed values,
appending ``SK_ID_CURR, logit, score, prob`` to a table. Rerunning the job
resumes from its checkpoint and only scores files it has not seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import APPLICATIONS, table_path
from ..sources.workspace import job_dir
from ..streaming import scoring as S
from ..operators.woe import FixedBinWoe
from .common import ID, LABEL
from .woe import fitted_fixed_woe, fixed_bins, fixed_logit, score_columns


def _saved_scorecard(spark: SparkSession, data_dir: str, path: str) -> FixedBinWoe:
    """The scorecard's bins saved at ``path``, fitted and saved there if there are none."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        fitted, _ = fitted_fixed_woe(spark, data_dir)
        spark.createDataFrame(fitted.table).write.parquet(path)
        table = spark.read.parquet(path)
    scorecard = FixedBinWoe(fixed_bins(), LABEL)
    scorecard.table = table.toPandas()
    return scorecard


def score_applications_stream(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None = None,
    file_glob: str = "applications*.parquet",
    output_dir: str | None = None,
) -> DataFrame:
    """Score applications arriving in ``source_dir`` (default: the applications table itself,
    a file or a folder of files) and return the table of scores written so far.

    The scorecard is fitted on the batch table in ``data_dir`` by the first run; it is not
    refitted as rows arrive or when the job restarts."""
    base = job_dir(spark, "application_scores", data_dir, source_dir or data_dir, output_dir=output_dir, resume=True)
    columns = [ID, *score_columns(fixed_logit(_saved_scorecard(spark, data_dir, f"{base}/scorecard").woe_columns()))]
    own_table = table_path(data_dir, "applications")
    # A stream source must be a folder or a pattern; this pattern fits the table's own path alone, be it file or folder.
    source = source_dir or f"{own_table[:-1]}[{own_table[-1]}]"
    stream = S.read_stream(spark, source, APPLICATIONS, file_glob if source_dir else "*.parquet")
    S.append_scores(stream, columns, f"{base}/scores", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/scores")
