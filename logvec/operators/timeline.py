"""Neighbours in time within a key, for keys of any size.

Each key's time is cut into stretches of an hour that are ordered apart from each other, so a busy
key spreads over many tasks. Only one row for each stretch carries on what came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_S = 3600


def _stretch(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / STRETCH_S)


def with_previous(times: DataFrame, keys: list[str], time: str) -> DataFrame:
    """The distinct times of each key, each with the one before as ``previous`` (null for the first)."""
    seen = (times.select(*keys, time, _stretch(time).alias("_stretch"))
            .repartition(*keys, "_stretch").distinct())
    within = (seen.withColumn("previous", F.lag(time).over(Window.partitionBy(*keys, "_stretch").orderBy(time)))
              .where("previous IS NOT NULL"))
    first = (seen.groupBy(*keys, "_stretch").agg(F.min(time).alias(time), F.max(time).alias("_last"))
             .withColumn("previous", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_stretch"))))
    columns = [*keys, time, "previous"]
    return within.select(*columns).unionByName(first.select(*columns))


def with_latest(events: DataFrame, marks: DataFrame, key: str, time: str, mark: str) -> DataFrame:
    """Every event with the ``mark`` of its key's latest row in ``marks`` at or before its time.

    ``marks`` has one row for each ``key`` and ``time``, which are never null in it. Events without
    such a row, or without a key, have a null mark. Events are read twice.
    """
    marks = marks.select(key, time, mark)
    none = F.lit(None).cast(marks.schema[mark].dataType)
    so_far = F.last(mark, ignorenulls=True)
    # What each stretch with events has from the ones before it.
    begins = (events.where(F.col(key).isNotNull()).select(key, _stretch(time).alias("_stretch")).distinct()
              .select(key, F.timestamp_seconds(F.col("_stretch") * STRETCH_S).alias(time), none.alias(mark),
                      F.lit(True).alias("_begins")))
    carried = (begins.unionByName(marks, allowMissingColumns=True)
               .withColumn(mark, so_far.over(Window.partitionBy(key).orderBy(time)))
               .where("_begins").select(key, time, mark))
    rows = (events.withColumns({mark: none, "_event": F.lit(True)})
            .unionByName(marks.unionByName(carried), allowMissingColumns=True)
            .withColumn("_stretch", _stretch(time)))
    return (rows.withColumn(mark, so_far.over(Window.partitionBy(key, "_stretch").orderBy(time)))
            .where("_event").drop("_event", "_stretch"))
