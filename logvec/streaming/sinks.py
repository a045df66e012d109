"""Sinks shared by the streaming jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_writer(path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet"
                 ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each micro-batch under its own ``batch_id=<id>`` folders.

    Replaying a batch after a failure overwrites only that batch's folder
    (dynamic partition overwrite), so the table holds every batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").format(fmt).save(path))
    return write


def start(frame: DataFrame, checkpoint: str, *, path: str | None = None,
          output_mode: str = "append", fmt: str = "parquet",
          partition_by: tuple[str, ...] = (), foreach_batch=None,
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None, options: dict | None = None) -> StreamingQuery:
    """Start ``frame`` with a checkpoint; a file sink, another format, or ``foreach_batch``."""
    writer = frame.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.format(fmt)
    return writer.start(path) if path else writer.start()
