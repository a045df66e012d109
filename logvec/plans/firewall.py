"""Batch jobs over raw firewall syslog lines."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.operators import firewall, reports, rollup, vectors
from logvec.session import run_folder, use_utc
from logvec.sources import read_table
from logvec.specs import DEFAULT_INTERNAL_NETWORK, THREAT, TRAFFIC

SYSLOG_LOOKBACK_END = datetime(2026, 3, 3, 12, 0, tzinfo=timezone.utc)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "fw_syslog")


def traffic_events(spark: SparkSession, data_dir: str,
                   internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Typed traffic events of every line whose record type is TRAFFIC."""
    return firewall.parse_events(_lines(spark, data_dir), TRAFFIC, internal)


def threat_events(spark: SparkSession, data_dir: str,
                  internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Typed threat events of every line whose record type is THREAT."""
    return firewall.parse_events(_lines(spark, data_dir), THREAT, internal)


def route_log_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids of traffic and threat records with their log type."""
    return firewall.route_log_type(_lines(spark, data_dir))


def host_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and minute: traffic events and bytes, late events included."""
    return rollup.host_minute_totals(traffic_events(spark, data_dir), TRAFFIC)


def syslog_lookback_vectors(spark: SparkSession, data_dir: str,
                            end: datetime = SYSLOG_LOOKBACK_END) -> DataFrame:
    """Six-hour 360-slot scaled traffic vectors per host, straight from raw lines.

    A line of the period holds its date as text, so all other lines go before parsing.
    """
    dates = {f"{t:%Y/%m/%d}" for t in (end - timedelta(hours=6), end)}
    lines = _lines(spark, data_dir).where(
        reduce(or_, [F.col("value").contains(d) for d in sorted(dates)]))
    minutes = rollup.host_minute_totals(firewall.parse_events(lines, TRAFFIC), TRAFFIC)
    return vectors.lookback_vectors(minutes, end)


def host_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day: traffic events and bytes both ways, threat events."""
    return reports.host_daily_profile(firewall.parse_mixed_events(_lines(spark, data_dir)))


def daily_severity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day: threat events by severity (low, medium, high, critical)."""
    return reports.daily_severity_vectors(threat_events(spark, data_dir))


def top_talkers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the ten hosts that moved the most traffic bytes."""
    return reports.top_talkers_hourly(traffic_events(spark, data_dir))


def host_peer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day: distinct traffic peers and events."""
    return reports.host_peer_fanout(traffic_events(spark, data_dir))


def approx_host_peer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day: estimated distinct peers (HyperLogLog++) and exact events."""
    return reports.approx_host_peer_fanout(traffic_events(spark, data_dir))


def threat_signature_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the twenty most frequent threat signatures and their hosts."""
    return reports.threat_signature_daily_top(threat_events(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relay: lines and lines that repeat an earlier line's text."""
    return firewall.duplicate_deliveries(_lines(spark, data_dir))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record type: lines, lines without event time, lines with bad counters."""
    return firewall.line_quality(_lines(spark, data_dir))


def syslog_reject_lines(spark: SparkSession, data_dir: str,
                        quarantine: str | None = None) -> DataFrame:
    """Lines that give no usable event, with the reason.

    The rejected lines, with reason and original value, are written to a
    quarantine table (``quarantine`` or a fresh folder) partitioned by reason.
    """
    path = quarantine or run_folder(spark, "syslog_quarantine")
    rejected = firewall.reject_lines(_lines(spark, data_dir))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("reason").parquet(path))
    return spark.read.schema(rejected.schema).parquet(path).select("line_id", "reason")


# Reference SQL (DuckDB, raw tables as views) stating what the jobs return.

def _field_sql(i: int) -> str:
    raw = f"f[{i + 1}]"
    return (f"nullif(CASE WHEN {raw} LIKE '\"%\"' AND length({raw}) >= 2 "
            f"THEN substr({raw}, 2, length({raw}) - 2) ELSE {raw} END, '')")


def _bigint_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def _internal_sql(addr: str) -> str:
    octet = "(0|[1-9][0-9]{0,2})"
    return (f"coalesce(regexp_full_match({addr}, '{octet}(\\.{octet}){{3}}') "
            f"AND split_part({addr}, '.', 1) = '10' AND split_part({addr}, '.', 2) = '20' "
            f"AND TRY_CAST(split_part({addr}, '.', 3) AS INT) <= 255 "
            f"AND TRY_CAST(split_part({addr}, '.', 4) AS INT) <= 255, false)")


SPLIT_LINES_SQL = """
SELECT line_id, arrival_ts, relay, value,
       CASE WHEN value LIKE '%"%' THEN regexp_extract_all(',' || value, ',("[^"]*"|[^,]*)', 1)
            ELSE string_split(value, ',') END AS f
FROM fw_syslog"""

PARSED_TRAFFIC_SQL = f"""
SELECT line_id, arrival_ts, {', '.join(
    (_bigint_sql(_field_sql(p)) if n in TRAFFIC.counters else _field_sql(p)) + ' AS ' + n
    for p, n in TRAFFIC.fields)}
FROM ({SPLIT_LINES_SQL}) s
WHERE {_field_sql(3)} = 'TRAFFIC'"""

TRAFFIC_EVENTS_SQL = f"""
SELECT * EXCLUDE (arrival_ts),
       CASE WHEN {_internal_sql('source_address')} THEN source_address
            ELSE destination_address END AS host,
       1 AS appearance,
       CAST(epoch(try_strptime(start_time, '%Y/%m/%d %H:%M:%S')) AS BIGINT) AS start_time_unix_ts,
       try_strptime(start_time, '%Y/%m/%d %H:%M:%S') AS start_time_timestamp
FROM ({PARSED_TRAFFIC_SQL}) p"""

PARSED_THREAT_SQL = f"""
SELECT line_id, arrival_ts, {', '.join(_field_sql(p) + ' AS ' + n for p, n in THREAT.fields)}
FROM ({SPLIT_LINES_SQL}) s
WHERE {_field_sql(3)} = 'THREAT'"""

THREAT_EVENTS_SQL = f"""
SELECT * EXCLUDE (arrival_ts),
       CASE WHEN {_internal_sql('source_address')} THEN source_address
            ELSE destination_address END AS host,
       1 AS appearance,
       CAST(epoch(try_strptime(receive_time, '%Y/%m/%d %H:%M:%S')) AS BIGINT) AS receive_time_unix_ts,
       try_strptime(receive_time, '%Y/%m/%d %H:%M:%S') AS receive_time_timestamp
FROM ({PARSED_THREAT_SQL}) p"""

ROUTE_LOG_TYPE_SQL = f"""
SELECT line_id, {_field_sql(3)} AS log_type FROM ({SPLIT_LINES_SQL}) s
WHERE {_field_sql(3)} IN ('TRAFFIC', 'THREAT')"""

HOST_MINUTE_TOTALS_SQL = f"""
SELECT host, date_trunc('minute', start_time_timestamp) AS window_start,
       CAST(epoch(date_trunc('minute', start_time_timestamp)) AS BIGINT) AS window_unix_ts,
       count(*) AS appearance, CAST(sum(bytes_received) AS BIGINT) AS bytes_received,
       CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent
FROM ({TRAFFIC_EVENTS_SQL}) e WHERE start_time_timestamp IS NOT NULL
GROUP BY ALL"""

HOST_DAILY_PROFILE_SQL = f"""
WITH t AS (SELECT host, CAST(start_time_timestamp AS DATE) AS day, count(*) AS traffic_events,
                  CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent,
                  CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received
           FROM ({TRAFFIC_EVENTS_SQL}) e WHERE start_time_timestamp IS NOT NULL GROUP BY ALL),
     h AS (SELECT host, CAST(receive_time_timestamp AS DATE) AS day, count(*) AS threat_events
           FROM ({THREAT_EVENTS_SQL}) e WHERE receive_time_timestamp IS NOT NULL GROUP BY ALL)
SELECT coalesce(t.host, h.host) AS host, coalesce(t.day, h.day) AS day,
       coalesce(traffic_events, 0) AS traffic_events, coalesce(bytes_sent, 0) AS bytes_sent,
       coalesce(bytes_received, 0) AS bytes_received, coalesce(threat_events, 0) AS threat_events
FROM t FULL JOIN h ON t.host IS NOT DISTINCT FROM h.host AND t.day = h.day"""

DAILY_SEVERITY_VECTORS_SQL = f"""
SELECT host, CAST(CAST(receive_time_timestamp AS DATE) AS TIMESTAMP) AS start,
       CAST(CAST(receive_time_timestamp AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS "end",
       [count(*) FILTER (WHERE severity = 'low'), count(*) FILTER (WHERE severity = 'medium'),
        count(*) FILTER (WHERE severity = 'high'), count(*) FILTER (WHERE severity = 'critical')]
       AS feature
FROM ({THREAT_EVENTS_SQL}) e WHERE receive_time_timestamp IS NOT NULL GROUP BY ALL"""

TOP_TALKERS_HOURLY_SQL = f"""
SELECT hour_start, CAST(rank AS INT) AS rank, host, total_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY total_bytes DESC, host) AS rank
  FROM (SELECT date_trunc('hour', start_time_timestamp) AS hour_start, host,
               CAST(sum(coalesce(bytes_sent, 0) + coalesce(bytes_received, 0)) AS BIGINT) AS total_bytes
        FROM ({TRAFFIC_EVENTS_SQL}) e WHERE start_time_timestamp IS NOT NULL GROUP BY ALL) a)
WHERE rank <= 10"""

HOST_PEER_FANOUT_SQL = f"""
SELECT host, CAST(start_time_timestamp AS DATE) AS day,
       count(DISTINCT CASE WHEN source_address = destination_address THEN NULL
                           WHEN host = source_address THEN destination_address
                           ELSE source_address END) AS peer_count,
       count(*) AS event_count
FROM ({TRAFFIC_EVENTS_SQL}) e WHERE start_time_timestamp IS NOT NULL GROUP BY ALL"""

THREAT_SIGNATURE_DAILY_TOP_SQL = f"""
SELECT day, CAST(rank AS INT) AS rank, threat_id, event_count, hosts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY event_count DESC, threat_id) AS rank
  FROM (SELECT CAST(receive_time_timestamp AS DATE) AS day, threat_id, count(*) AS event_count,
               count(DISTINCT host) AS hosts
        FROM ({THREAT_EVENTS_SQL}) e
        WHERE receive_time_timestamp IS NOT NULL AND threat_id IS NOT NULL GROUP BY ALL) a)
WHERE rank <= 20"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT relay, count(*) AS line_count,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> '')
         - count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND value <> '') AS repeated_lines
FROM fw_syslog GROUP BY relay"""

LINE_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT {_field_sql(3)} AS log_type,
         try_strptime({_field_sql(35)}, '%Y/%m/%d %H:%M:%S') IS NULL AS traffic_no_time,
         try_strptime({_field_sql(1)}, '%Y/%m/%d %H:%M:%S') IS NULL AS threat_no_time,
         {' OR '.join(f"({_field_sql(p)} IS NOT NULL AND {_bigint_sql(_field_sql(p))} IS NULL)"
                      for p in (32, 33, 44, 45))} AS bad_counter
  FROM ({SPLIT_LINES_SQL}) s)
SELECT log_type, count(*) AS line_count,
       CASE log_type WHEN 'TRAFFIC' THEN count(*) FILTER (WHERE traffic_no_time)
                     WHEN 'THREAT' THEN count(*) FILTER (WHERE threat_no_time) END AS null_event_time,
       CASE log_type WHEN 'TRAFFIC' THEN count(*) FILTER (WHERE bad_counter)
                     WHEN 'THREAT' THEN 0 END AS bad_counter_lines
FROM c GROUP BY log_type"""

SYSLOG_REJECT_LINES_SQL = f"""
SELECT line_id, reason FROM (
  SELECT line_id,
         CASE WHEN value IS NULL OR length(value) = 0 THEN 'empty'
              WHEN {_field_sql(3)} IS NULL OR {_field_sql(3)} NOT IN ('TRAFFIC', 'THREAT') THEN 'other_type'
              WHEN {_field_sql(3)} = 'TRAFFIC'
                   AND try_strptime({_field_sql(35)}, '%Y/%m/%d %H:%M:%S') IS NULL THEN 'bad_time'
              WHEN {_field_sql(3)} = 'THREAT'
                   AND try_strptime({_field_sql(1)}, '%Y/%m/%d %H:%M:%S') IS NULL THEN 'bad_time'
         END AS reason
  FROM ({SPLIT_LINES_SQL}) s) r
WHERE reason IS NOT NULL"""

_SYSLOG_END = int(SYSLOG_LOOKBACK_END.timestamp())


def _syslog_lookback_sql() -> str:
    from logvec.plans.landed import grid_scaled_sql

    features = ("appearance", "bytes_received", "bytes_sent")
    start = _SYSLOG_END - 6 * 3600
    rows = f"""
  SELECT host, (window_unix_ts - {start}) // 60 AS slot, {', '.join(features)}
  FROM ({HOST_MINUTE_TOTALS_SQL}) m
  WHERE window_unix_ts >= {start} AND window_unix_ts < {_SYSLOG_END}"""
    return f"""
SELECT host, make_timestamp({start}::BIGINT * 1000000) AS start,
       make_timestamp({_SYSLOG_END}::BIGINT * 1000000) AS "end", {', '.join(features)}
FROM ({grid_scaled_sql(rows, 'host', features, 360)}) v"""


SYSLOG_LOOKBACK_VECTORS_SQL = _syslog_lookback_sql()


def relay_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relay and arrival hour: lines, median/95th/max delay, lines over 10 minutes late."""
    return firewall.relay_delays(_lines(spark, data_dir))


RELAY_DELAY_EXACT_SQL = f"""
SELECT relay, date_trunc('hour', arrival_ts AT TIME ZONE 'UTC') AS hour_start, count(*) AS lines,
       quantile_disc(d, 0.5) AS p50_delay_s, quantile_disc(d, 0.95) AS p95_delay_s,
       max(d) AS max_delay_s, count(*) FILTER (WHERE d > 600) AS late_lines
FROM (SELECT relay, arrival_ts,
             CAST(floor(epoch(arrival_ts)) AS BIGINT)
               - CAST(epoch(try_strptime({_field_sql(1)}, '%Y/%m/%d %H:%M:%S')) AS BIGINT) AS d
      FROM ({SPLIT_LINES_SQL}) s) x
WHERE d IS NOT NULL GROUP BY ALL"""
