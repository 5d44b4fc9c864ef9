"""Score records arriving as files with a fixed, pre-fitted scorecard.

The source is a folder that receives new Parquet files; Structured Streaming
reads each new file once, with an explicit schema. Scoring is a stateless
projection (the fitted WoE mapping is compiled into CASE expressions), so no
state store is involved. The sink is Spark's file sink: each micro-batch's files
are committed to the sink's own log together with the source offsets in the
checkpoint, so a stopped query restarted from the same checkpoint neither loses
nor repeats a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.tables import nan_to_null


def read_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str = "*.parquet", files_per_trigger: int = 100
) -> DataFrame:
    """Streaming reader over ``source_dir``: Parquet files matching ``file_glob``, in
    arrival order, at most ``files_per_trigger`` per micro-batch."""
    df = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    return nan_to_null(df)


def append_scores(
    stream: DataFrame,
    columns: Sequence[Column],
    output_dir: str,
    checkpoint_dir: str,
    until_caught_up: bool = True,
) -> None:
    """Project ``columns`` from ``stream`` and append them to the Parquet table at
    ``output_dir``.

    With ``until_caught_up`` the query processes everything that has arrived and
    stops (``availableNow``); otherwise it keeps running and this call returns at
    once, leaving the caller to stop it."""
    writer = (
        stream.select(*columns)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if until_caught_up:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    else:
        writer.trigger(processingTime="10 seconds").start()
