"""Daily and hourly summaries of parsed firewall events and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvec.functions.fields import safe_sum
from logvec.operators.ranking import top_k
from logvec.operators.vectors import severity_vector


def host_daily_profile(events: DataFrame) -> DataFrame:
    """Per host and UTC day: traffic events and bytes both ways, threat events.

    ``events`` holds both log types (``type``, ``host``, ``event_ts`` and the
    byte counters), so one aggregation with conditional counts replaces two
    aggregations and an outer join.
    """
    traffic = F.col("type") == "TRAFFIC"
    zero = F.lit(0).cast("bigint")
    return (events.where(F.col("event_ts").isNotNull())
            .groupBy("host", F.to_date("event_ts").alias("day"))
            .agg(F.count_if(traffic).alias("traffic_events"),
                 F.coalesce(safe_sum("bytes_sent"), zero).alias("bytes_sent"),
                 F.coalesce(safe_sum("bytes_received"), zero).alias("bytes_received"),
                 F.count_if(~traffic).alias("threat_events")))


def daily_severity_vectors(threat: DataFrame) -> DataFrame:
    """Per host and UTC day: counts of low, medium, high and critical threat events."""
    day = F.to_date("receive_time_timestamp")
    start = F.to_timestamp(F.col("day"))
    return (threat.where(F.col("receive_time_timestamp").isNotNull())
            .groupBy("host", day.alias("day"))
            .agg(severity_vector(F.col("severity")).alias("feature"))
            .select("host", start.alias("start"),
                    (start + F.expr("INTERVAL 1 DAY")).alias("end"), "feature"))


def top_talkers_hourly(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC hour, the ``k`` hosts with the most bytes sent plus received."""
    sent, received = F.coalesce("bytes_sent", F.lit(0)), F.coalesce("bytes_received", F.lit(0))
    moved = F.coalesce(F.try_add(sent, received), F.lit(2**63 - 1))
    totals = (traffic.where(F.col("start_time_timestamp").isNotNull())
              .groupBy(F.date_trunc("hour", "start_time_timestamp").alias("hour_start"), "host")
              .agg(safe_sum(moved).alias("total_bytes")))
    ranked = top_k(totals, ["hour_start"], [F.col("total_bytes").desc(), F.col("host").asc()], k)
    return ranked.select("hour_start", F.col("rank").cast("int"), "host",
                         F.col("total_bytes").cast("bigint"))


def traffic_peer() -> Column:
    """The other end of an event than its host; null if both ends are the same."""
    return (F.when(F.col("source_address") == F.col("destination_address"), F.lit(None))
            .when(F.col("host") == F.col("source_address"), F.col("destination_address"))
            .otherwise(F.col("source_address")))


def _peers(traffic: DataFrame) -> DataFrame:
    return (traffic.where(F.col("start_time_timestamp").isNotNull())
            .select("host", F.to_date("start_time_timestamp").alias("day"), traffic_peer().alias("peer")))


def host_peer_fanout(traffic: DataFrame) -> DataFrame:
    """Per host and UTC day: distinct peers and events.

    Distinct peers are counted in two steps, (host, day, peer) and then
    (host, day), so a host talking to most of the network is spread over
    many tasks by peer before its day is summed.
    """
    p = _peers(traffic)
    per_peer = p.groupBy("host", "day", "peer").agg(F.count(F.lit(1)).alias("_n"))
    return (per_peer.groupBy("host", "day")
            .agg(F.count("peer").alias("peer_count"), F.sum("_n").alias("event_count"))
            .select("host", "day", F.col("peer_count").cast("bigint"),
                    F.col("event_count").cast("bigint")))


def approx_host_peer_fanout(traffic: DataFrame, log_registers: int = 13) -> DataFrame:
    """As :func:`host_peer_fanout`, with peers estimated by HyperLogLog sketches.

    One aggregation. A sketch holds up to ``2 ** log_registers`` registers (about 1%
    standard error at 13), but stays small, and nearly exact, for a host with few peers.
    """
    peers = F.hll_sketch_estimate(F.hll_sketch_agg("peer", log_registers))
    return (_peers(traffic).groupBy("host", "day")
            .agg(peers.alias("peer_count"), F.count(F.lit(1)).alias("event_count")))


def threat_signature_daily_top(threat: DataFrame, k: int = 20) -> DataFrame:
    """Per UTC day, the ``k`` most frequent threat signatures and their distinct hosts."""
    base = (threat.where(F.col("receive_time_timestamp").isNotNull() & F.col("threat_id").isNotNull())
            .select(F.to_date("receive_time_timestamp").alias("day"), "threat_id", "host"))
    per_host = base.groupBy("day", "threat_id", "host").agg(F.count(F.lit(1)).alias("_n"))
    totals = (per_host.groupBy("day", "threat_id")
              .agg(F.sum("_n").alias("event_count"), F.count("host").alias("hosts")))
    ranked = top_k(totals, ["day"], [F.col("event_count").desc(), F.col("threat_id").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "threat_id",
                         F.col("event_count").cast("bigint"), F.col("hosts").cast("bigint"))


def directory_user_daily_usage(sessions: DataFrame) -> DataFrame:
    """Per cn and UTC day of start: sessions, connected seconds, distinct clients."""
    seconds = F.unix_seconds("finished_time") - F.unix_seconds("started_time")
    return (sessions.where(F.col("cn").isNotNull())
            .groupBy("cn", F.to_date("started_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum(seconds).alias("connected_seconds"),
                 F.countDistinct("source_ip").alias("clients")))


def ou_daily_summary(sessions: DataFrame) -> DataFrame:
    """Per ou (null its own group) and UTC day of finish: sessions and distinct cn."""
    return (sessions.groupBy("ou", F.to_date("finished_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("cn").alias("identities")))


def concurrent_sessions_per_minute(sessions: DataFrame) -> DataFrame:
    """Sessions open in each minute m: started before m + 1 minute, finished at or after m.

    A session counts +1 in its first minute and -1 after its last, whatever its length.
    The running sum goes over the minutes with a change only, which the time span bounds.
    """
    first = F.unix_seconds(F.date_trunc("minute", "started_time"))
    last = F.unix_seconds(F.date_trunc("minute", "finished_time"))
    changes = (sessions.select(first.alias("_first"), last.alias("_last")).where("_last >= _first")
               .select(F.inline(F.array(
                   F.struct(F.col("_first").alias("_m"), F.lit(1).alias("_change")),
                   F.struct((F.col("_last") + 60).alias("_m"), F.lit(-1).alias("_change")))))
               .groupBy("_m").agg(F.sum("_change").alias("_change")))
    in_time = Window.orderBy("_m")
    steady = changes.select("_m", F.lead("_m").over(in_time).alias("_next"),
                            F.sum("_change").over(in_time).alias("active_sessions"))
    minutes = F.sequence("_m", F.col("_next") - 60, F.lit(60).cast("bigint"))
    return (steady.where("active_sessions > 0")
            .select(F.explode(minutes).alias("_m"), "active_sessions")
            .select(F.timestamp_seconds("_m").alias("minute_start"), "active_sessions"))
