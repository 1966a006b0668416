"""Helpers for streaming files from a landing folder and running a job on each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sources.schemas import SCHEMAS


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of the raw table ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, every ``trigger_interval`` (``"5 minutes"``) or else until drained.

    Progress is saved in ``checkpoint``. Spark replays the last batch after a restart, so ``process_batch`` must be
    idempotent. The stored tables are the only state, so no watermark is needed and late data is never dropped.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    ).option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
