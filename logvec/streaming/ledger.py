"""Running minute totals that do not depend on how arriving lines are cut into batches.

Whether an event is late follows from its minute of arrival alone: its own minute must
end after the greatest event time of all earlier arrival minutes, less the lateness.
All events of one host, minute and arrival minute therefore share one fate, so a batch
is summed by these three before anything is stored. Beside the sums, each batch leaves
the greatest event time of every arrival minute in it. From both, the totals come out
the same whether an arrival minute came in one file or in many, in order or not.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logvec.functions.fields import capped, exact_sum
from logvec.operators import rollup
from logvec.specs import TRAFFIC, LogSpec
from logvec.streaming import sinks

LATENESS_SECONDS = 600


class MinuteLedger:
    """The totals of one log type under ``folder``.

    ``minutes`` holds the sums of counted events by hour and batch, ``greatest`` the
    greatest event time of each arrival minute, ``changes`` every published total.
    """

    def __init__(self, folder: str, spec: LogSpec = TRAFFIC, lateness_s: int = LATENESS_SECONDS):
        self.folder, self.spec, self.lateness_s = folder, spec, lateness_s
        self.sums = [f for f in spec.features if f != "appearance"]
        columns = ["host STRING, window_start TIMESTAMP, arrived TIMESTAMP, appearance BIGINT",
                   *[f"{f} DECIMAL(38,0)" for f in self.sums], "hour BIGINT, batch_id BIGINT"]
        self.minutes_schema = ", ".join(columns)

    def limits(self, spark, batch_id: int) -> DataFrame:
        """``limit`` of each arrival minute after this batch, and ``old_limit`` before it."""
        newest = spark.read.schema("arrived TIMESTAMP, greatest TIMESTAMP, batch_id BIGINT").parquet(
            f"{self.folder}/greatest").where(F.col("batch_id") <= batch_id)
        new = rollup.lateness_limits(newest, self.lateness_s)
        old = rollup.lateness_limits(newest.where(F.col("batch_id") < batch_id), self.lateness_s)
        return new.join(old.select("arrived", F.col("limit").alias("old_limit"), F.lit(True).alias("known")),
                        "arrived", "left")

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Take in a batch of events (host, event time, ``arrival_ts``, sums) and publish what changed.

        A batch that is run again after a failure replaces what it wrote before.
        """
        spark, ts = events.sparkSession, F.col(self.spec.ts_col)
        start = F.date_trunc("minute", ts)
        summed = (events.where(ts.isNotNull())
                  .groupBy("host", start.alias("window_start"), F.date_trunc("minute", "arrival_ts").alias("arrived"))
                  .agg(F.count(F.lit(1)).alias("appearance"),
                       *[exact_sum(f).alias(f) for f in self.sums],
                       F.max(ts).alias("greatest")).persist())
        sinks.batch_writer(f"{self.folder}/greatest")(
            summed.groupBy("arrived").agg(F.max("greatest").alias("greatest")), batch_id)
        limits = self.limits(spark, batch_id).persist()
        counted = (summed.join(limits, "arrived", "left").where(rollup.in_time("window_start", "limit"))
                   .select(*[c for c in summed.columns if c != "greatest"],
                           F.floor(F.unix_seconds("window_start") / 3600).alias("hour")))
        sinks.batch_writer(f"{self.folder}/minutes", ("hour",))(counted.hint("rebalance", F.col("hour")), batch_id)
        changes = rollup.rollup_message(self._changed(spark, limits, batch_id))
        sinks.batch_writer(f"{self.folder}/changes")(changes, batch_id)
        summed.unpersist()
        limits.unpersist()

    def _changed(self, spark, limits: DataFrame, batch_id: int) -> DataFrame:
        """Totals that this batch made different.

        Those are among the hours it has events in. Only if lines of earlier arrival
        minutes came late as a file can they raise a limit that was used before; then the
        hours between the old and the new limit are read again, too.
        """
        minutes = (spark.read.schema(self.minutes_schema).parquet(f"{self.folder}/minutes")
                   .where(F.col("batch_id") <= batch_id))
        own = minutes.where(F.col("batch_id") == batch_id).agg(F.min("hour"), F.max("hour")).first()
        raised = limits.where("known AND NOT (limit <=> old_limit)")
        hour = lambda column: F.floor(F.unix_seconds(column) / 3600)
        again = raised.agg(F.min(F.coalesce(hour("old_limit"), F.lit(-2**40))) - 1, F.max(hour("limit"))).first()
        touched = reduce(or_, [F.col("hour").between(low, high) for low, high in (own, again) if low is not None],
                         F.lit(False))
        now = rollup.in_time("window_start", "limit")
        before = (F.col("batch_id") < batch_id) & rollup.in_time("window_start", "old_limit")
        totals = [F.sum(F.when(kept, F.col(f))).alias(f"{when}{f}")
                  for when, kept in (("", now), ("old_", before)) for f in self.spec.features]
        same = [F.col(f).eqNullSafe(F.col(f"old_{f}")) for f in self.spec.features]
        return (minutes.where(touched).join(limits, "arrived", "left").groupBy("host", "window_start").agg(*totals)
                .where(~reduce(and_, same))
                .select("host", "window_start", F.unix_seconds("window_start").alias("window_unix_ts"),
                        F.coalesce("appearance", F.lit(0)).alias("appearance"),
                        *[capped(f).alias(f) for f in self.sums]))

    def totals(self, spark) -> DataFrame:
        """The last published total of every host and minute."""
        sums = "".join(f", {f} BIGINT" for f in self.sums)
        schema = f"host STRING, window_start TIMESTAMP, window_unix_ts BIGINT, appearance BIGINT{sums}, batch_id BIGINT"
        return rollup.final_totals(spark.read.schema(schema).parquet(f"{self.folder}/changes"), self.spec)

    def start(self, events: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
        """Keep the totals up to date from a stream of events."""
        return sinks.start(events, checkpoint, foreach_batch=self.add, **kw)

