"""Name the person behind an address, from directory sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvec.functions.fields import exact_sum
from logvec.operators.timeline import with_latest


def with_identity(events: DataFrame, sessions: DataFrame, time: str) -> DataFrame:
    """Events with ``identity``: cn, ou and start of the session that their ``host`` belongs to.

    An address belongs to the latest session started from it, closed or not, until the next
    one starts. Of several with one start, the greatest cn and then ou counts. Sessions
    without a cn are left out. The identity is null before the first session.
    """
    owner = F.max(F.struct("cn", "ou", F.col("started_time").alias("session_started")))
    owners = (sessions.where("cn IS NOT NULL AND source_ip IS NOT NULL AND started_time IS NOT NULL")
              .groupBy(F.col("source_ip").alias("host"), F.col("started_time").alias(time))
              .agg(owner.alias("identity")))
    return with_latest(events, owners, "host", time, "identity")


def traffic_usage(traffic: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per person and UTC day: traffic events, bytes both ways and the hosts used.

    Events of hosts that belong to nobody yet are under a null cn, so that a day's rows add up
    to all its events. Events are summed by host and second before they get a name.
    """
    sums = {name: F.coalesce(exact_sum(name), F.lit(0)).cast("decimal(38,0)").alias(name)
            for name in ("bytes_sent", "bytes_received")}
    seconds = (traffic.where("start_time_timestamp IS NOT NULL")
               .groupBy("host", F.col("start_time_timestamp").alias("at"))
               .agg(F.count(F.lit(1)).alias("events"), *sums.values()).checkpoint())
    return (with_identity(seconds, sessions, "at")
            .groupBy("identity.cn", F.to_date("at").alias("day"))
            .agg(F.sum("events").alias("events"), F.countDistinct("host").alias("hosts"), *sums.values()))
