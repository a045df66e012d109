"""Look for spreading threats, scans and what surrounds serious events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvec.functions import ipv4_in_network, network_size
from logvec.functions.fields import exact_sum
from logvec.operators.firewall import parse_events
from logvec.operators.identities import with_identity
from logvec.operators.reports import traffic_peer
from logvec.operators.timeline import with_latest, with_previous
from logvec.specs import DEFAULT_INTERNAL_NETWORK, LogSpec

SERIOUS = ("high", "critical")
SEVERITIES = ("informational", "low", "medium", "high", "critical")
# Running sums restart in every stretch of this length, so that a busy host is split.
STRETCH_S = 3600
BROADCAST_HOSTS = 1 << 20  # of some 50 bytes each


def scan_suspects(traffic: DataFrame, internal: str = DEFAULT_INTERNAL_NETWORK, days: int = 7,
                  least_days: int = 3, least_count: int = 20, factor: float = 5) -> DataFrame:
    """Internal hosts whose distinct ports or peers of a day jump above their usual ones.

    Usual is the median over those of the ``days`` days before on which the host was a
    source; with fewer than ``least_days`` of them a day is not judged. A jump is at least
    ``least_count`` and over ``factor`` times the usual count. A peer is another
    address than the host's own.
    """
    host = F.col("source_address")
    peer = F.when(F.col("destination_address") != host, F.col("destination_address"))
    daily = (traffic.where(F.col("start_time_timestamp").isNotNull() & ipv4_in_network(host, internal))
             .groupBy(host.alias("host"), F.to_date("start_time_timestamp").alias("day"))
             .agg(F.countDistinct("destination_port").alias("ports"), F.countDistinct(peer).alias("peers")))
    before = Window.partitionBy("host").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    judged = daily.select(
        "*", F.percentile("ports", 0.5).over(before).alias("usual_ports"),
        F.percentile("peers", 0.5).over(before).alias("usual_peers"),
        F.count(F.lit(1)).over(before).alias("_days")).where(F.col("_days") >= least_days)

    def jump(count: str) -> Column:
        return (F.col(count) >= least_count) & (F.col(count) > factor * F.col(f"usual_{count}"))

    return (judged.drop("_days").withColumn("port_jump", jump("ports")).withColumn("peer_jump", jump("peers"))
            .where("port_jump OR peer_jump"))


def contact_trace(threats: DataFrame, traffic: DataFrame,
                  internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Internal hosts that a critical threat may have reached, and when at the earliest.

    Starts at hosts with a critical threat event. An allowed connection between two internal
    hosts carries the threat on if its source was reached by then. Each round follows
    the connections of hosts whose time changed in the round before. There is at most one
    row for each address of ``internal``, so those of a network of bounded size are broadcast.
    """
    seeds = (threats.where((F.col("severity") == "critical") & F.col("receive_time_timestamp").isNotNull()
                           & ipv4_in_network(F.col("host"), internal))
             .groupBy("host").agg(F.min("receive_time_timestamp").alias("reached_at"))
             .withColumn("is_seed", F.lit(True)).checkpoint())
    source, target = F.col("source_address"), F.col("destination_address")
    contacts = (traffic.where((F.col("action") == "allow") & (source != target)
                              & F.col("start_time_timestamp").isNotNull()
                              & ipv4_in_network(source, internal) & ipv4_in_network(target, internal))
                .select(source.alias("host"), target.alias("target"), F.col("start_time_timestamp").alias("at"))
                .distinct().checkpoint())
    small = network_size(internal) <= BROADCAST_HOSTS
    reached = changed = seeds
    while not changed.isEmpty():
        sources = changed.select("host", "reached_at")
        carried = (contacts.join(F.broadcast(sources) if small else sources, "host")
                   .where(F.col("at") >= F.col("reached_at"))
                   .select(F.col("target").alias("host"), F.col("at").alias("reached_at"),
                           F.lit(False).alias("is_seed")))
        merged = (reached.withColumn("_before", F.col("reached_at"))
                  .unionByName(carried, allowMissingColumns=True).groupBy("host")
                  .agg(F.min("reached_at").alias("reached_at"), F.bool_or("is_seed").alias("is_seed"),
                       F.min("_before").alias("_before")).checkpoint())
        reached, changed = merged.drop("_before"), merged.where("_before IS NULL OR reached_at < _before")
    return reached


def threat_context(threats: DataFrame, traffic: DataFrame, width_s: int = 600) -> DataFrame:
    """How a host's traffic changed around each of its serious threat events.

    Compares the ``width_s`` seconds before a threat with those from it on: events, bytes
    sent, and peers seen after but not before. Threats are not paired with traffic. An
    event raises a running sum at all times it is near to instead, and a threat reads
    the sums at its own time. Threats without host or traffic have zeros.
    """
    serious = (threats.where(F.col("severity").isin(*SERIOUS) & F.col("receive_time_timestamp").isNotNull())
               .select("line_id", "host", F.col("receive_time_timestamp").alias("threat_time"),
                       "threat_id", "severity", F.unix_seconds("receive_time_timestamp").alias("_at")))
    at, last = F.col("_at"), F.col("_last")
    seen = (traffic.where(F.col("start_time_timestamp").isNotNull())
            .join(serious.select("host").distinct(), "host", "left_semi")
            .groupBy("host", traffic_peer().alias("_peer"), F.unix_seconds("start_time_timestamp").alias("_at"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.coalesce(F.sum(F.col("bytes_sent").cast("decimal(38,0)")), F.lit(0)).alias("_sent"))
            .withColumn("_last", F.lag("_at").over(Window.partitionBy("host", "_peer").orderBy("_at"))))
    kinds = {"events_before": "bigint", "events_after": "bigint", "bytes_sent_before": "decimal(38,0)",
             "bytes_sent_after": "decimal(38,0)", "new_peers": "bigint"}

    def span(first: Column, end: Column, **amounts: Column) -> Column:
        """Threat times from ``first`` up to ``end``, not including it, at which amounts count."""
        return F.struct(first.alias("first"), end.alias("end"), *[
            amounts.get(n, F.lit(0)).cast(t).alias(n) for n, t in kinds.items()])

    new_from = F.greatest(at - width_s + 1, last + width_s + 1)  # the peer's last event is out of reach
    spans = seen.select("host", F.inline(F.array(
        span(at + 1, at + width_s + 1, events_before=F.col("_n"), bytes_sent_before=F.col("_sent")),
        span(at - width_s + 1, at + 1, events_after=F.col("_n"), bytes_sent_after=F.col("_sent")),
        span(new_from, at + 1, new_peers=F.col("_peer").isNotNull())))).where("first < end")
    stretches = F.sequence(F.floor(F.col("first") / STRETCH_S), F.floor((F.col("end") - 1) / STRETCH_S))
    begins = F.greatest("first", F.col("_stretch") * STRETCH_S)
    changes = (spans.withColumn("_stretch", F.explode(stretches))
               .select("host", "_stretch", F.inline(F.array(
                   F.struct(begins.alias("_at"), *kinds),
                   F.struct(F.col("end").alias("_at"), *[(-F.col(n)).cast(t).alias(n) for n, t in kinds.items()]))))
               .groupBy("host", "_stretch", "_at").agg(*[F.sum(n).alias(n) for n in kinds]))
    events = serious.withColumn("_stretch", F.floor(at / STRETCH_S)).withColumn("_threat", F.lit(True))
    so_far = (Window.partitionBy("host", "_stretch").orderBy("_at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.unionByName(changes, allowMissingColumns=True)
            .select("line_id", "host", "threat_time", "threat_id", "severity", "_threat",
                    *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast(t).alias(n) for n, t in kinds.items()])
            .where("_threat").drop("_threat"))


def line_events(lines: DataFrame, spec: LogSpec, internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Typed events with ``line_digest``, equal for redelivered copies of a line."""
    return parse_events(lines.withColumn("line_digest", F.sha2("value", 256)), spec, internal, ("line_digest",))


def incidents(threats: DataFrame, sessions: DataFrame, pause_s: int = 1800) -> DataFrame:
    """Each host's threat events gathered into incidents, with the person last known there.

    An event belongs to the incident of the one before if it follows within ``pause_s``
    seconds. ``threats`` come from ``line_events``; copies of a line count once.
    """
    at = F.col("receive_time_timestamp")
    levels = F.array(*[F.lit(level) for level in SEVERITIES])
    events = (threats.where(F.col("host").isNotNull() & at.isNotNull())
              .select("line_digest", "host", at.alias("at"), "threat_id", "severity").dropDuplicates(["line_digest"])
              .groupBy("host", "at", "threat_id")
              .agg(F.count(F.lit(1)).alias("n"), F.max(F.array_position(levels, F.col("severity"))).alias("level"))
              .checkpoint())
    pause = F.unix_seconds("at") - F.unix_seconds("previous")
    starts = (with_previous(events, ["host"], "at").where(F.col("previous").isNull() | (pause > pause_s))
              .withColumn("started_at", F.col("at")))
    found = (with_latest(events, starts, "host", "at", "started_at").groupBy("host", "started_at")
             .agg(F.max("at").alias("ended_at"), F.sum("n").alias("threats"),
                  F.countDistinct("threat_id").alias("signatures"), F.max("level").alias("level")).checkpoint())
    return with_identity(found, sessions, "started_at").select(
        "host", "started_at", "ended_at", "threats", "signatures",
        F.get(levels, F.col("level").cast("int") - 1).alias("worst_severity"), "identity.*")


def threat_sources(threats: DataFrame, internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Outside addresses at the other end of a serious threat event, as ``suspect``."""
    suspect = traffic_peer()
    return (threats.where(F.col("severity").isin(*SERIOUS)).select(suspect.alias("suspect"))
            .where(F.col("suspect").isNotNull() & ~ipv4_in_network(F.col("suspect"), internal)).distinct())


def earlier_contacts(traffic: DataFrame, suspects: DataFrame,
                     internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Internal hosts that had traffic with a suspect: how often, when, and who opened it.

    ``traffic`` comes from ``line_events``; copies of a line count once. It is cut down to
    the suspects before anything is shuffled, if their table is small enough to broadcast.
    """
    moved = [F.coalesce(F.col(name), F.lit(0)).cast("decimal(38,0)") for name in ("bytes_sent", "bytes_received")]
    contacts = (traffic.where(F.col("start_time_timestamp").isNotNull() & ipv4_in_network(F.col("host"), internal))
                .select("line_digest", traffic_peer().alias("suspect"), "host",
                        (F.col("source_address") == F.col("host")).alias("opened"),
                        F.col("start_time_timestamp").alias("at"), (moved[0] + moved[1]).alias("bytes"))
                .join(suspects, "suspect", "left_semi").dropDuplicates(["line_digest"]))
    return contacts.groupBy("suspect", "host").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if("opened").alias("opened_by_host"),
        F.min("at").alias("first_contact"), F.max("at").alias("last_contact"), exact_sum("bytes").alias("bytes"))


def clockwork_contacts(traffic: DataFrame, internal: str = DEFAULT_INTERNAL_NETWORK, least_gaps: int = 10,
                       steady_percent: int = 80, slack_percent: int = 10) -> DataFrame:
    """Internal hosts that contact an address at the even pace of a program.

    Gaps lie between the distinct start times of a host's connections to a peer. A gap is
    steady if it is within ``slack_percent`` of the median. Gaps are counted by length first:
    the lengths add up to no more than the time searched, so a pair has few different ones.
    """
    host, peer = F.col("source_address"), F.col("destination_address")
    times = (traffic.where(F.col("start_time_timestamp").isNotNull() & ipv4_in_network(host, internal) & (peer != host))
             .select(host.alias("host"), peer.alias("peer"), F.col("start_time_timestamp").alias("at")))
    gap = F.unix_seconds("at") - F.unix_seconds("previous")
    lengths = (with_previous(times, ["host", "peer"], "at").where("previous IS NOT NULL")
               .groupBy("host", "peer", gap.alias("gap"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("previous").alias("first"), F.max("at").alias("last")))
    pairs = (lengths.groupBy("host", "peer")
             .agg(F.sum("n").alias("gaps"), F.percentile("gap", 0.5, F.col("n")).alias("typical_gap"),
                  F.collect_list(F.struct("gap", "n")).alias("_lengths"),
                  F.min("first").alias("first_contact"), F.max("last").alias("last_contact"))
             .where(F.col("gaps") >= least_gaps))
    typical = F.col("typical_gap")
    steady = F.filter("_lengths", lambda g: F.abs(g["gap"] - typical) * 100 <= typical * slack_percent)
    count = F.aggregate(steady, F.lit(0).cast("bigint"), lambda total, g: total + g["n"])
    return (pairs.select("host", "peer", "gaps", count.alias("steady_gaps"), "typical_gap", "first_contact",
                         "last_contact")
            .where(F.col("steady_gaps") * 100 >= F.col("gaps") * steady_percent))
