"""Streaming jobs run to completion over the tables as landed so far.

Each function starts the live query with an ``availableNow`` trigger (it
processes everything present, then stops), using a checkpoint and sink
under a fresh folder beneath ``spark.checkpoint.dir``, and returns what the
sink holds. Run again with the same folders, a query resumes from its
checkpoint and adds nothing twice.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.operators import firewall, rollup
from logvec.plans import landed
from logvec.session import run_folder, use_utc
from logvec.sources import bus, flows, read_table, stream_table
from logvec.specs import KEEP_NULLS, THREAT, TRAFFIC, LogSpec
from logvec.streaming import feeds, sinks
from logvec.streaming.ledger import MinuteLedger
from logvec.streaming.sessions import SessionLog

TRAFFIC_COLUMNS = ["line_id", "type", "threat_content_type", "source_address",
                   "destination_address", "application", "source_port", "destination_port",
                   "protocol", "action", "bytes_sent", "bytes_received", "start_time",
                   "packets_sent", "packets_received", "session_end_reason", "host",
                   "appearance", "start_time_unix_ts", "start_time_timestamp"]
THREAT_COLUMNS = ["line_id", "receive_time", "type", "threat_content_type", "source_address",
                  "destination_address", "threat_id", "severity", "host", "appearance",
                  "receive_time_unix_ts", "receive_time_timestamp"]


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _event_feed(spark, data_dir, spec, columns, folder):
    use_utc(spark)
    folder = folder or run_folder(spark, f"{spec.event_topic}_feed")
    lines = stream_table(spark, data_dir, "fw_syslog")
    _run(feeds.start_event_feed(lines, f"{folder}/events", f"{folder}/checkpoint", spec))
    return spark.read.parquet(f"{folder}/events").select(*columns)


def traffic_event_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream raw lines into the traffic event table (key ``{host}``, JSON value)."""
    return _event_feed(spark, data_dir, TRAFFIC, TRAFFIC_COLUMNS, folder)


def threat_event_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream raw lines into the threat event table (key ``{host}``, JSON value)."""
    return _event_feed(spark, data_dir, THREAT, THREAT_COLUMNS, folder)


def rollup_totals(lines: DataFrame, folder: str, spec: LogSpec = TRAFFIC) -> DataFrame:
    """Roll streamed lines up per host and minute; return the last total of each.

    Called again with the same folder, the stream goes on where it stopped. However the
    lines are cut into files and runs, the totals are those of one run.
    """
    _run(feeds.start_rollup_changelog(lines, f"{folder}/totals", f"{folder}/checkpoint", spec))
    return MinuteLedger(f"{folder}/totals", spec).totals(lines.sparkSession)


def _rollup_stream(spark, data_dir, spec, folder):
    use_utc(spark)
    folder = folder or run_folder(spark, f"{spec.rollup_topic}_changelog")
    return rollup_totals(stream_table(spark, data_dir, "fw_syslog"), folder, spec)


def traffic_minute_rollup_stream(spark: SparkSession, data_dir: str,
                                 folder: str | None = None) -> DataFrame:
    """Final per-host minute traffic totals of the watermarked rollup stream."""
    return _rollup_stream(spark, data_dir, TRAFFIC, folder)


def threat_minute_rollup_stream(spark: SparkSession, data_dir: str,
                                folder: str | None = None) -> DataFrame:
    """Final per-host minute threat counts of the watermarked rollup stream."""
    return _rollup_stream(spark, data_dir, THREAT, folder)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log type: events the rollup stream left out as late, and events it counted."""
    use_utc(spark)
    parts = []
    for spec in (TRAFFIC, THREAT):
        marked = rollup.mark_late(feeds.rollup_events(read_table(spark, data_dir, "fw_syslog"), spec),
                                  spec)
        parts.append(marked.agg(F.count_if(~F.col("counted")).alias("late_rows"),
                                F.count_if("counted").alias("counted_rows"))
                     .select(F.lit(spec.name).alias("log_type"), "late_rows", "counted_rows"))
    return parts[0].unionByName(parts[1])


def rollup_corrections(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Complete totals of the host minutes whose streamed rollup misses late events.

    Published as keyed messages to a table partitioned by rollup topic. Put in place of
    the streamed totals, they make every minute complete.
    """
    use_utc(spark)
    folder = folder or run_folder(spark, "rollup_corrections")
    parts = []
    for spec in (TRAFFIC, THREAT):
        events = feeds.rollup_events(read_table(spark, data_dir, "fw_syslog"), spec)
        late = rollup.late_corrections(rollup.mark_late(events, spec), spec)
        parts.append(rollup.rollup_message(late).withColumn("topic", F.lit(spec.rollup_topic)))
    messages = parts[0].unionByName(parts[1])
    (messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic").parquet(f"{folder}/corrections"))
    return spark.read.schema(messages.schema).parquet(f"{folder}/corrections").select(
        "topic", "host", "window_start", "streamed_appearance", "appearance", "bytes_received",
        "bytes_sent")


def _final_by_batch(changelog: DataFrame, keys: list[str], value: str) -> DataFrame:
    return (changelog.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value)))


def sliding_host_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Complete-mode counts per host in 10-minute windows sliding every 5 minutes."""
    use_utc(spark)
    folder = folder or run_folder(spark, "sliding_host_counts")
    events = firewall.parse_events(stream_table(spark, data_dir, "fw_syslog"), TRAFFIC)

    def replace(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{folder}/counts")

    _run(sinks.start(feeds.sliding_counts(events), f"{folder}/checkpoint",
                     output_mode="complete", foreach_batch=replace))
    return spark.read.parquet(f"{folder}/counts")


def recent_host_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Counts per host over the last 10 seconds of arrival time, every second."""
    use_utc(spark)
    folder = folder or run_folder(spark, "recent_host_counts")
    events = firewall.parse_events(stream_table(spark, data_dir, "fw_syslog"), TRAFFIC,
                                   carry=("line_id", "arrival_ts"))
    _run(sinks.start(feeds.arrival_counts(events), f"{folder}/checkpoint", output_mode="update",
                     foreach_batch=sinks.batch_writer(f"{folder}/changelog")))
    return _final_by_batch(spark.read.parquet(f"{folder}/changelog"),
                           ["host", "window_start"], "event_count")


def running_host_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All-time traffic events per host, kept as streaming state."""
    use_utc(spark)
    folder = folder or run_folder(spark, "running_host_counts")
    events = firewall.parse_events(stream_table(spark, data_dir, "fw_syslog"), TRAFFIC)
    _run(sinks.start(feeds.running_counts(events), f"{folder}/checkpoint", output_mode="update",
                     foreach_batch=sinks.batch_writer(f"{folder}/changelog")))
    return _final_by_batch(spark.read.parquet(f"{folder}/changelog"), ["host"], "event_count")


def raw_line_landing(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land the raw line stream, unchanged, in a table partitioned by arrival date."""
    use_utc(spark)
    folder = folder or run_folder(spark, "raw_lines")
    lines = stream_table(spark, data_dir, "fw_syslog").select(
        "line_id", "arrival_ts", "value", F.to_date("arrival_ts").alias("arrival_date"))
    _run(sinks.start(lines, f"{folder}/checkpoint", path=f"{folder}/lines",
                     partition_by=("arrival_date",)))
    return spark.read.parquet(f"{folder}/lines").select("line_id", "arrival_ts", "value")


def rollup_landing(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Decode landed messages into one table per topic, invalid JSON kept aside."""
    use_utc(spark)
    folder = folder or run_folder(spark, "rollup_landing")
    messages = bus.decode_messages(stream_table(spark, data_dir, "bus_messages"),
                                   keep_invalid=True)

    def land(batch, batch_id):
        batch = batch.withColumn("publish_date", F.to_date("publish_ts")).persist()
        good = batch.where("valid")
        for topic in (*bus.ROLLUP_TOPICS, bus.THREAT_EVENT_TOPIC):
            sinks.batch_writer(f"{folder}/{topic}", ("publish_date",))(
                good.where(F.col("topic") == topic).select(*bus.LANDED_COLUMNS, "publish_date"),
                batch_id)
        sinks.batch_writer(f"{folder}/invalid")(
            batch.where(~F.col("valid")).select("msg_id", "topic", "msg_value"), batch_id)
        batch.unpersist()

    _run(sinks.start(messages, f"{folder}/checkpoint", foreach_batch=land))
    tables = [spark.read.parquet(f"{folder}/{t}").select(*bus.LANDED_COLUMNS)
              for t in (*bus.ROLLUP_TOPICS, bus.THREAT_EVENT_TOPIC)]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def start_flow_transcode(lines: DataFrame, path: str, checkpoint: str, fmt: str = "parquet"):
    """Type streamed flow lines and write them in a schema-carrying format.

    ``fmt`` is ``parquet`` (default), ``json``, or ``avro`` when the Avro
    module is on the classpath; readers then need no header file.
    """
    return sinks.start(flows.flow_csv_scan(lines), checkpoint, path=path, fmt=fmt)


def flow_line_stream(spark: SparkSession, data_dir: str, folder: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Stream flow lines, type their fields and write them as self-describing records."""
    use_utc(spark)
    folder = folder or run_folder(spark, "flow_records")
    _run(start_flow_transcode(stream_table(spark, data_dir, "flow_logs"), f"{folder}/records",
                              f"{folder}/checkpoint", fmt))
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.schema(flows.flow_csv_scan(read_table(spark, data_dir, "flow_logs")).schema)
    return reader.load(f"{folder}/records").select(
        "file_name", "line_no", "receive_time", "source_ip", "dest_ip", "byte_receive",
        "byte_send", "start_time")


def ldap_sessions_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Sessions rebuilt file by file, appended to a table partitioned by finish date.

    Called again with the same folder, it reads only files that have come since.
    """
    use_utc(spark)
    folder = folder or run_folder(spark, "ldap_session_stream")
    log = SessionLog(folder)
    _run(log.start(stream_table(spark, data_dir, "ldap_logs"), f"{folder}/checkpoint"))
    return log.sessions(spark)


VECTOR_FEED_WRITES = (datetime(2026, 3, 10, 9, 0, tzinfo=timezone.utc),
                      datetime(2026, 3, 10, 12, 0, tzinfo=timezone.utc),
                      datetime(2026, 3, 10, 12, 0, tzinfo=timezone.utc))


def record_write(vectors: DataFrame, writes: str) -> None:
    """Append the rows of a written period to the log ``writes``, under the next write number.

    The vector table itself keeps only the last write of a period; the log keeps each.
    """
    spark = vectors.sparkSession
    schema = f"{vector_ddl(vectors)}, write_no INT"
    spark.createDataFrame([], schema).write.mode("append").partitionBy("write_no").parquet(writes)
    last = spark.read.schema(schema).parquet(writes).agg(F.max("write_no")).first()[0] or 0
    vectors.withColumn("write_no", F.lit(last + 1)).write.mode("append").partitionBy("write_no").parquet(writes)


def vector_ddl(vectors: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in vectors.dtypes)


def start_vector_feed(spark: SparkSession, writes: str, out: str, checkpoint: str):
    """Publish every write in the log ``writes`` as JSON messages, once.

    Writes stay apart, however many are made between two runs of the feed.
    """
    names = [c for c in spark.read.parquet(writes).columns if c != "write_no"]
    rows = spark.readStream.schema(spark.read.parquet(writes).schema).parquet(writes)
    msgs = rows.select(
        "write_no", "host", "end",
        F.to_json(F.struct("host", "start", "end"), KEEP_NULLS).alias("msg_key"),
        F.to_json(F.struct(*names), KEEP_NULLS).alias("msg_value"))
    return sinks.start(msgs, checkpoint, foreach_batch=sinks.batch_writer(out))


def vector_feed(spark: SparkSession, data_dir: str, folder: str | None = None,
                writes=VECTOR_FEED_WRITES) -> DataFrame:
    """Write traffic vectors for each period end in ``writes`` and feed each write out."""
    folder = folder or run_folder(spark, "vector_feed")
    for end in writes:
        record_write(landed.traffic_lookback_vectors(spark, data_dir, end, table=f"{folder}/vectors"),
                     f"{folder}/writes")
    _run(start_vector_feed(spark, f"{folder}/writes", f"{folder}/feed", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/feed").select("write_no", "host", "end", "msg_key", "msg_value")


def live_fanout(spark: SparkSession, data_dir: str, folder: str | None = None,
                debug: bool = False) -> DataFrame:
    """Feed both event tables and both minute totals from one stream of lines.

    Returns the rows each sink holds (with ``debug``, minute totals are only shown).
    """
    use_utc(spark)
    folder = folder or run_folder(spark, "live_fanout")
    _run(feeds.start_fanout(stream_table(spark, data_dir, "fw_syslog"), folder, f"{folder}/checkpoint", debug=debug))
    tables = {spec.event_topic: spec.event_topic for spec in feeds.FIREWALL_LOGS}
    if not debug:
        tables |= {spec.rollup_topic: f"{spec.rollup_topic}/changes" for spec in feeds.FIREWALL_LOGS}
    counts = [spark.read.schema("host STRING").parquet(f"{folder}/{table}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(sink).alias("query"), "rows") for sink, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB, raw tables as views) stating what the jobs return.

def _counted_sql(events_sql: str, ts: str, sums: tuple[str, ...]) -> str:
    """Events with ``counted``: not over 10 minutes late, by minute of arrival."""
    return f"""
WITH e AS (SELECT *, date_trunc('minute', arrival_ts AT TIME ZONE 'UTC') AS batch
           FROM ({events_sql}) x),
b AS (SELECT batch, max({ts}) AS mx FROM e WHERE {ts} IS NOT NULL GROUP BY 1),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 10 MINUTE AS wm FROM b)
SELECT e.*, {ts} IS NOT NULL AND (w.wm IS NULL
       OR date_trunc('minute', {ts}) + INTERVAL 1 MINUTE > w.wm) AS counted
FROM e LEFT JOIN w USING (batch)"""


def _rollup_sql(events_sql: str, ts: str, sums: tuple[str, ...]) -> str:
    sum_cols = "".join(f", CAST(sum({c}) AS BIGINT) AS {c}" for c in sums)
    return f"""
SELECT host, date_trunc('minute', {ts}) AS window_start,
       CAST(epoch(date_trunc('minute', {ts})) AS BIGINT) AS window_unix_ts,
       count(*) AS appearance{sum_cols}
FROM ({_counted_sql(events_sql, ts, sums)}) r WHERE counted GROUP BY ALL"""


def _events_with_arrival(kind: str) -> str:
    from logvec.plans import firewall as fw

    events = fw.TRAFFIC_EVENTS_SQL if kind == "traffic" else fw.THREAT_EVENTS_SQL
    return events.replace("SELECT * EXCLUDE (arrival_ts),", "SELECT *,")


TRAFFIC_MINUTE_ROLLUP_STREAM_SQL = _rollup_sql(
    _events_with_arrival("traffic"), "start_time_timestamp", ("bytes_received", "bytes_sent"))
THREAT_MINUTE_ROLLUP_STREAM_SQL = _rollup_sql(
    _events_with_arrival("threat"), "receive_time_timestamp", ())

LATE_ROWS_REPORT_SQL = f"""
SELECT 'TRAFFIC' AS log_type, count(*) FILTER (WHERE NOT counted) AS late_rows,
       count(*) FILTER (WHERE counted) AS counted_rows
FROM ({_counted_sql(_events_with_arrival('traffic'), 'start_time_timestamp', ())}) t
WHERE start_time_timestamp IS NOT NULL
UNION ALL
SELECT 'THREAT', count(*) FILTER (WHERE NOT counted), count(*) FILTER (WHERE counted)
FROM ({_counted_sql(_events_with_arrival('threat'), 'receive_time_timestamp', ())}) t
WHERE receive_time_timestamp IS NOT NULL"""


def _corrections_sql(topic: str, kind: str, ts: str, received: str, sent: str) -> str:
    return f"""
SELECT '{topic}' AS topic, host, date_trunc('minute', {ts}) AS window_start,
       count(*) FILTER (WHERE counted) AS streamed_appearance, count(*) AS appearance,
       CAST({received} AS DECIMAL(38,0)) AS bytes_received, CAST({sent} AS DECIMAL(38,0)) AS bytes_sent
FROM ({_counted_sql(_events_with_arrival(kind), ts, ())}) r WHERE {ts} IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE counted) < count(*)"""


ROLLUP_CORRECTIONS_SQL = (
    _corrections_sql("traffic_windowed_appearance", "traffic", "start_time_timestamp",
                     "sum(bytes_received)", "sum(bytes_sent)") + "\nUNION ALL"
    + _corrections_sql("threat_windowed_appearance", "threat", "receive_time_timestamp",
                       "NULL", "NULL"))

SLIDING_HOST_COUNTS_SQL = f"""
SELECT host, make_timestamp(s * 1000000) AS window_start, s AS window_unix_ts, count(*) AS event_count
FROM (SELECT host, unnest([start_time_unix_ts // 300 * 300, start_time_unix_ts // 300 * 300 - 300]) AS s
      FROM ({_events_with_arrival('traffic')}) e WHERE start_time_timestamp IS NOT NULL) w
GROUP BY ALL"""

RECENT_HOST_COUNTS_SQL = f"""
SELECT host, make_timestamp(s * 1000000) AS window_start, count(*) AS event_count
FROM (SELECT host, unnest(generate_series(CAST(floor(epoch(arrival_ts)) AS BIGINT) - 9,
                                          CAST(floor(epoch(arrival_ts)) AS BIGINT))) AS s
      FROM ({_events_with_arrival('traffic')}) e) w
GROUP BY ALL"""

RUNNING_HOST_COUNTS_SQL = f"""
SELECT host, count(*) AS event_count FROM ({_events_with_arrival('traffic')}) e GROUP BY host"""

RAW_LINE_LANDING_SQL = "SELECT line_id, arrival_ts, value FROM fw_syslog"


def _flow_stream_sql() -> str:
    from logvec.plans.flows import FLOW_CSV_SCAN_SQL

    return (f"SELECT file_name, line_no, receive_time, source_ip, dest_ip, byte_receive, byte_send, "
            f"start_time FROM ({FLOW_CSV_SCAN_SQL}) r")


FLOW_LINE_STREAM_SQL = _flow_stream_sql()


def _rollup_landing_sql() -> str:
    from logvec.plans.landed import VALID_MESSAGES_SQL

    return (f"SELECT * EXCLUDE (publish_ts) FROM ({VALID_MESSAGES_SQL}) m WHERE topic IN "
            "('traffic_windowed_appearance', 'threat_windowed_appearance', 'threat_log')")


ROLLUP_LANDING_SQL = _rollup_landing_sql()
