"""Directory-proxy sessions rebuilt as rotated files arrive, with live connections carried on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logvec.operators import sessions
from logvec.streaming import sinks

SESSION_SCHEMA = ("connection_id STRING, source_ip STRING, source_port STRING, started_time TIMESTAMP, "
                  "finished_time TIMESTAMP, cn STRING, ou STRING, finish_date DATE, batch_id BIGINT")


class SessionLog:
    """Sessions closed so far, and after each run the connections still live, under ``folder``.

    Files must come oldest first and whole. Each run reads only its own lines and the
    live connections of the run before it. They are handled as in a batch job: a busy
    connection id spreads over many tasks, and none of them gathers its events.
    """

    def __init__(self, folder: str, idle_seconds: int | None = None):
        self.folder, self.idle_seconds = folder, idle_seconds

    def live(self, spark: SparkSession, run: int) -> DataFrame:
        """Connections that were live after ``run``; none before the first, number 0."""
        if run < 0:
            return spark.createDataFrame([], sessions.LIVE_SCHEMA)
        return (spark.read.schema(f"{sessions.LIVE_SCHEMA}, batch_id BIGINT").parquet(f"{self.folder}/live")
                .where(F.col("batch_id") == run).drop("batch_id"))

    def add(self, lines: DataFrame, run: int) -> None:
        """Take in the lines of the next run. Repeating a run replaces what it wrote."""
        closed, live = sessions.advance_sessions(lines, self.live(lines.sparkSession, run - 1), self.idle_seconds)
        sinks.batch_writer(f"{self.folder}/sessions", ("finish_date",))(
            closed.withColumn("finish_date", F.to_date("finished_time")), run)
        sinks.batch_writer(f"{self.folder}/live")(live, run)

    def sessions(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema(SESSION_SCHEMA).parquet(f"{self.folder}/sessions")
                .select(*sessions.SESSION_COLUMNS))

    def start(self, lines: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
        """Add the files of a stream as they arrive, each micro-batch as one run."""
        return sinks.start(lines, checkpoint, foreach_batch=self.add, **kw)
