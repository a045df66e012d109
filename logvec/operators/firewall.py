"""Firewall syslog lines: routing, parsing, host attribution and line checks.

A raw line is a syslog header glued to field 0 of a comma-separated firewall
record; field 3 names the log type. Fields in double quotes may hold commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvec.functions import (bigint_or_null, delimited_field, ipv4_in_network,
                              parse_time, split_record, unix_seconds)
from logvec.specs import (DEFAULT_INTERNAL_NETWORK, KEEP_NULLS, RECORD_TIME_FORMAT, THREAT,
                          TRAFFIC, LogSpec)

LOG_TYPES = (TRAFFIC.name, THREAT.name)


def _type_field(value: Column) -> Column:
    return delimited_field(split_record(value, 4), 3)


def route_log_type(lines: DataFrame) -> DataFrame:
    """Lines whose record field 3 is exactly TRAFFIC or THREAT, tagged with it.

    The word anywhere else in the line (a URL, a system message) does not
    count. The cheap substring test runs first and prunes most other lines
    before the record is split.
    """
    mentions = F.col("value").contains(TRAFFIC.name) | F.col("value").contains(THREAT.name)
    return (lines.where(mentions)
            .select("line_id", _type_field(F.col("value")).alias("log_type"))
            .where(F.col("log_type").isin(*LOG_TYPES)))


def attribute_host(source: Column, destination: Column,
                   internal: str = DEFAULT_INTERNAL_NETWORK) -> Column:
    """The source when it is an internal IPv4 address, otherwise the destination.

    The fallback holds even when the destination is external too, so an
    outside-to-outside event is credited to its destination.
    """
    return F.when(ipv4_in_network(source, internal), source).otherwise(destination)


def parse_events(lines: DataFrame, spec: LogSpec = TRAFFIC,
                 internal: str = DEFAULT_INTERNAL_NETWORK,
                 carry: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed events of one log type from raw lines.

    Keeps the spec's fields (counters as bigint, null unless a whole number
    that fits), then adds ``host``, ``appearance`` = 1, and the event time as
    ``<time>_unix_ts`` and ``<time>_timestamp`` (UTC; null if not a valid
    ``yyyy/MM/dd HH:mm:ss``). Every copy of a redelivered line is an event.
    """
    record = split_record(F.col("value"), max(p for p, _ in spec.fields) + 1)
    fields = []
    for position, name in spec.fields:
        text = delimited_field(F.col("_record"), position)
        fields.append((bigint_or_null(text) if name in spec.counters else text).alias(name))
    ts = parse_time(F.col(spec.time_field), RECORD_TIME_FORMAT)
    return (lines.where(F.col("value").contains(spec.name))
            .select(*carry, record.alias("_record"))
            .select(*carry, *fields)
            .where(F.col("type") == spec.name)
            .withColumn("host", attribute_host(F.col("source_address"),
                                               F.col("destination_address"), internal))
            .withColumn("appearance", F.lit(1))
            .withColumn(spec.unix_col, unix_seconds(ts))
            .withColumn(spec.ts_col, ts))


def parse_mixed_events(lines: DataFrame, internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Traffic and threat events from one pass over the lines.

    Columns: ``type``, ``host``, ``event_ts`` (start time for traffic, receive
    time for threats), and the traffic byte counters (null for threats).
    Reports that need both types use this instead of two scans and a join.
    """
    needed = max(p for p, _ in TRAFFIC.fields + THREAT.fields) + 1
    rec = F.col("_record")
    log_type = delimited_field(rec, 3)
    is_traffic = log_type == TRAFFIC.name
    event_time = F.when(is_traffic, delimited_field(rec, 35)).otherwise(delimited_field(rec, 1))
    bytes_sent = F.when(is_traffic, bigint_or_null(delimited_field(rec, 32)))
    bytes_received = F.when(is_traffic, bigint_or_null(delimited_field(rec, 33)))
    mentions = F.col("value").contains(TRAFFIC.name) | F.col("value").contains(THREAT.name)
    return (lines.where(mentions)
            .select(split_record(F.col("value"), needed).alias("_record"))
            .select(log_type.alias("type"),
                    attribute_host(delimited_field(rec, 7), delimited_field(rec, 8), internal)
                    .alias("host"),
                    parse_time(event_time, RECORD_TIME_FORMAT).alias("event_ts"),
                    bytes_sent.alias("bytes_sent"), bytes_received.alias("bytes_received"))
            .where(F.col("type").isin(*LOG_TYPES)))


def event_message(events: DataFrame) -> DataFrame:
    """Keyed JSON envelope of parsed events: key ``{host}``, value all columns."""
    return events.select(
        "*",
        F.to_json(F.struct("host"), KEEP_NULLS).alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in events.columns]), KEEP_NULLS).alias("value"))


def _line_checks(lines: DataFrame) -> DataFrame:
    """Per line: record type, event time validity and counter readability."""
    rec = F.col("_record")
    log_type = delimited_field(rec, 3)
    traffic_time = parse_time(delimited_field(rec, 35), RECORD_TIME_FORMAT)
    threat_time = parse_time(delimited_field(rec, 1), RECORD_TIME_FORMAT)
    counters = [delimited_field(rec, p) for p, n in TRAFFIC.fields if n in TRAFFIC.counters]
    bad_counter = F.lit(False)
    for text in counters:
        bad_counter = bad_counter | (text.isNotNull() & bigint_or_null(text).isNull())
    needed = max(p for p, _ in TRAFFIC.fields + THREAT.fields) + 1
    return (lines.select("*", split_record(F.col("value"), needed).alias("_record"))
            .select("*",
                    log_type.alias("log_type"),
                    F.when(log_type == TRAFFIC.name, traffic_time.isNull())
                     .when(log_type == THREAT.name, threat_time.isNull()).alias("_no_time"),
                    F.when(log_type == TRAFFIC.name, bad_counter)
                     .when(log_type == THREAT.name, F.lit(False)).alias("_bad_counter")))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that give no usable event, with the first reason that applies.

    ``empty``: null or no characters; ``other_type``: record field 3 missing or
    not TRAFFIC/THREAT; ``bad_time``: a traffic or threat record without a
    valid event time. Unreadable counters alone do not reject a line.
    """
    checked = _line_checks(lines)
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
              .when(~F.coalesce(F.col("log_type").isin(*LOG_TYPES), F.lit(False)),
                    F.lit("other_type"))
              .when(F.col("_no_time"), F.lit("bad_time")))
    return (checked.select("line_id", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def line_quality(lines: DataFrame) -> DataFrame:
    """Line counts per record type, with missing event times and bad counters."""
    checked = _line_checks(lines)
    known = F.col("log_type").isin(*LOG_TYPES)
    return (checked.groupBy("log_type")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("_no_time")).alias("null_event_time"),
                 F.count_if(F.col("_bad_counter")).alias("bad_counter_lines"))
            .select("log_type", "line_count",
                    F.when(known, F.col("null_event_time")).alias("null_event_time"),
                    F.when(known, F.col("bad_counter_lines")).alias("bad_counter_lines")))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Per relay: lines, and lines repeating an earlier line's exact text.

    Counted as non-empty lines minus their distinct values, so the work is a
    two-level aggregation that never gathers a relay's lines in one place. The
    shuffle carries a SHA-256 digest and length of each text instead of the
    text itself (lines can be several kB); a collision is not a practical risk.
    """
    digest = F.sha2(F.col("value"), 256)
    per_value = (lines.where(F.col("value").isNotNull() & (F.length("value") > 0))
                 .groupBy("relay", digest.alias("_digest"), F.length("value").alias("_len")).agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("relay").agg(F.sum(F.col("n") - 1).alias("repeated_lines")))
    totals = lines.groupBy("relay").agg(F.count(F.lit(1)).alias("line_count"))
    return (totals.join(per_value, totals["relay"].eqNullSafe(per_value["relay"]), "left")
            .select(totals["relay"], "line_count",
                    F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines")))


def relay_delays(lines: DataFrame, lateness_s: int = 600, accuracy: int = 10_000) -> DataFrame:
    """Per relay and UTC hour of arrival: how long lines took to arrive.

    Delay is arrival time minus the record's receive time (field 1, present in
    every record type). Reports the lines with a readable receive time, the
    approximate median and 95th percentile delay (fixed-size sketches, so a
    busy relay needs no more memory than a quiet one), the maximum, and the
    lines delayed by more than ``lateness_s`` that a watermarked rollup on
    receive time would likely leave out.
    """
    needed = 3
    received = parse_time(delimited_field(split_record(F.col("value"), needed), 1),
                          RECORD_TIME_FORMAT)
    delayed = (lines.select("relay", "arrival_ts", received.alias("_received"))
               .where(F.col("_received").isNotNull())
               .select("relay", F.date_trunc("hour", "arrival_ts").alias("hour_start"),
                       (F.unix_seconds("arrival_ts") - F.unix_seconds("_received"))
                       .alias("_delay")))
    return (delayed.groupBy("relay", "hour_start")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx("_delay", 0.5, accuracy).alias("p50_delay_s"),
                 F.percentile_approx("_delay", 0.95, accuracy).alias("p95_delay_s"),
                 F.max("_delay").alias("max_delay_s"),
                 F.count_if(F.col("_delay") > lateness_s).alias("late_lines")))
