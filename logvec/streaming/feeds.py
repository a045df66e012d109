"""Live firewall jobs: event feeds, minute rollups and host counts.

``lines`` is a streaming DataFrame of raw syslog lines (``line_id``,
``arrival_ts``, ``value``), from a landing folder or a Kafka topic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logvec.operators import firewall, rollup
from logvec.sources import bus
from logvec.specs import DEFAULT_INTERNAL_NETWORK, THREAT, TRAFFIC, LogSpec
from logvec.streaming import sinks
from logvec.streaming.ledger import LATENESS_SECONDS, MinuteLedger

# Sinks of a fan-out that have finished a batch.
PROGRESS = "sink STRING, batch_id BIGINT"
# Line ids combine offset and partition; a topic may have this many partitions.
MAX_PARTITIONS = 1 << 14


def kafka_lines(spark: SparkSession, servers: str, topic: str,
                starting_offsets: str = "earliest") -> DataFrame:
    """Raw lines from a Kafka topic (needs the Kafka connector on the classpath).

    Lost offsets are tolerated, as the topic may have been trimmed by retention.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", "false").load())
    return raw.select(F.concat_ws("-", "partition", "offset").alias("line_key"),
                      (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("line_id"),
                      F.col("timestamp").alias("arrival_ts"),
                      F.col("value").cast("string").alias("value"))


def with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's ``place`` in its block; a task reads the lines of a block in order."""
    last, place = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.diff(block, prepend=~block[0]))
        lengths = np.diff(starts, append=len(block))
        places = np.arange(len(block)) - np.repeat(starts, lengths)
        if block[0] == last:
            places[:lengths[0]] += place
        last, place = block[-1], places[-1] + 1
        yield batch.append_column("place", pa.array(places, pa.int64()))


def text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """Raw lines from text files landing in ``folder`` (arrival = processing time).

    Large files are read in blocks by several tasks. ``line_id`` comes from the file's path,
    the block's start and the line's place in the block, so a batch that is run again
    gives the same ids.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    block = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return (reader.load(folder).select(block.alias("block"), F.regexp_replace("value", r"\r\z", "").alias("value"))
            .mapInArrow(with_places, "block bigint, value string, place bigint")
            .select(F.xxhash64("block", "place").alias("line_id"),
                    F.current_timestamp().alias("arrival_ts"), "value"))


def event_feed(lines: DataFrame, spec: LogSpec = TRAFFIC,
               internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Parsed events with their keyed JSON envelope (``key``, ``value``).

    No watermark: late events are still published.
    """
    events = firewall.parse_events(lines, spec, internal)
    return firewall.event_message(events)


def start_event_feed(lines: DataFrame, path: str, checkpoint: str, spec: LogSpec = TRAFFIC,
                     internal: str = DEFAULT_INTERNAL_NETWORK, **kw) -> StreamingQuery:
    """Publish every parsed event to an append-only event table (exactly once)."""
    return sinks.start(event_feed(lines, spec, internal), checkpoint, path=path,
                       name=kw.pop("name", f"{spec.event_topic}_feed"), **kw)


def rollup_events(lines: DataFrame, spec: LogSpec = TRAFFIC,
                  internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """What a minute rollup needs of each event that has an event time, and its arrival."""
    events = firewall.parse_events(lines, spec, internal, carry=("arrival_ts",))
    return events.where(F.col(spec.ts_col).isNotNull()).select(
        "host", spec.ts_col, "arrival_ts", *[f for f in spec.features if f != "appearance"])


def start_rollup_changelog(lines: DataFrame, folder: str, checkpoint: str, spec: LogSpec = TRAFFIC,
                           internal: str = DEFAULT_INTERNAL_NETWORK, lateness_s: int = LATENESS_SECONDS,
                           **kw) -> StreamingQuery:
    """Publish each changed per-minute total to an append-only changelog, ``<folder>/changes``.

    It keeps key ``{host, window, window_unix_ts}`` and a JSON value of all columns,
    plus the columns themselves. Late events are left out by minute of arrival
    (:mod:`logvec.streaming.ledger`), however the lines are cut into batches.
    """
    return MinuteLedger(folder, spec, lateness_s).start(
        rollup_events(lines, spec, internal), checkpoint, name=kw.pop("name", f"{spec.rollup_topic}_changelog"), **kw)


FIREWALL_LOGS = (TRAFFIC, THREAT)


def start_fanout(lines: DataFrame, folder: str, checkpoint: str, specs: tuple[LogSpec, ...] = FIREWALL_LOGS,
                 internal: str = DEFAULT_INTERNAL_NETWORK, debug: bool = False, **kw) -> StreamingQuery:
    """Feed the event tables and minute totals of several log types from one stream.

    The lines of a batch are parsed once, and the events go to both sinks of their type,
    ``<folder>/<event topic>`` and ``<folder>/<rollup topic>``. Each sink notes the
    batches it has finished under ``<folder>/progress``: after a failure between
    two sinks, the batch is run again only for those that lack it. ``debug`` shows
    each batch's own minute totals instead of storing totals.
    """
    lines.sparkSession.createDataFrame([], PROGRESS).write.mode("append").partitionBy("batch_id").parquet(
        f"{folder}/progress")

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = {r.sink for r in spark.read.schema(PROGRESS).parquet(f"{folder}/progress")
                .where(F.col("batch_id") == batch_id).collect()}
        for spec in specs:
            events = firewall.parse_events(batch, spec, internal, carry=("line_id", "arrival_ts")).persist()
            feed = sinks.batch_writer(f"{folder}/{spec.event_topic}")
            totals = MinuteLedger(f"{folder}/{spec.rollup_topic}", spec)
            writers = {spec.event_topic: lambda: feed(firewall.event_message(events.drop("arrival_ts")), batch_id),
                       spec.rollup_topic: lambda: totals.add(events, batch_id)}
            if debug:
                writers[spec.rollup_topic] = lambda: rollup.host_minute_totals(events, spec).show(truncate=False)
            for sink, write in writers.items():
                if sink not in done:
                    write()
                    spark.createDataFrame([(sink, batch_id)], PROGRESS).write.mode("append").partitionBy(
                        "batch_id").parquet(f"{folder}/progress")
            events.unpersist()

    return sinks.start(lines, checkpoint, foreach_batch=fan_out, **kw)


def start_message_landing(messages: DataFrame, folder: str, **kw) -> StreamingQuery:
    """Land decoded bus messages under ``<folder>/messages``, a part for each topic and event date.

    The checkpoint beside it remembers which files were taken, so a later run reads new
    ones only.
    """
    write = sinks.batch_writer(f"{folder}/messages", ("topic", "event_date"))

    def land(batch: DataFrame, batch_id: int) -> None:
        write(bus.dated_messages(batch).hint("rebalance", F.col("topic"), F.col("event_date")), batch_id)

    return sinks.start(messages, f"{folder}/checkpoint", foreach_batch=land, **kw)


def sliding_counts(events: DataFrame, ts_col: str = "start_time_timestamp",
                   length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Events per host in sliding event-time windows (no watermark: complete mode)."""
    return (events.where(F.col(ts_col).isNotNull())
            .groupBy(F.window(ts_col, length, slide), "host")
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select("host", F.col("window.start").alias("window_start"),
                    F.unix_seconds("window.start").alias("window_unix_ts"), "event_count"))


def arrival_counts(events: DataFrame, length: str = "10 seconds", slide: str = "1 second",
                   lateness: str | None = None) -> DataFrame:
    """Events per host over the last ``length`` of arrival time, every ``slide``.

    Only windows holding events exist, so no zero count is emitted. Every event
    counts, whenever its file is read; a live stream may give a ``lateness`` that
    bounds the state and leaves out events that arrived longer ago.
    """
    if lateness:
        events = events.withWatermark("arrival_ts", lateness)
    return (events
            .groupBy(F.window("arrival_ts", length, slide), "host")
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select("host", F.col("window.start").alias("window_start"), "event_count"))


def running_counts(events: DataFrame) -> DataFrame:
    """All-time events per host (state grows with the number of hosts only)."""
    return events.groupBy("host").agg(F.count(F.lit(1)).alias("event_count"))
