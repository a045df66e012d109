"""Fixed-length activity vectors: zero-filled time grids, min-max scaled.

The kernel stays sparse until the last projection: each key gathers only its
non-empty slots (at most the slot count, however busy the key is), and the
dense array is laid out in one linear pass, so zeros are never shuffled.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvec.functions.times import epoch_time
from logvec.specs import SEVERITY_LEVELS, THREAT, TRAFFIC


def _dense(points: str, value: str, filler: str, n_slots: int) -> str:
    """SQL laying sorted points ``(s, ...)`` on slots 0..n-1 in one linear pass.

    ``value`` maps a point ``p`` to its slot value; empty slots get ``filler``, and
    so does every slot when there are no points.
    """
    return (f"if(size({points}) > 0, concat("
            f"flatten(transform({points}, (p, j) -> concat("
            f"array_repeat({filler}, p.s - if(j = 0, 0, {points}[j - 1].s + 1)), array({value})))), "
            f"array_repeat({filler}, {n_slots} - 1 - try_element_at({points}, -1).s)), "
            f"array_repeat({filler}, {n_slots}))")


def gather_slots(points: DataFrame, keys: list[str], slot: str, n_slots: int,
                 features: tuple[str, ...]) -> DataFrame:
    """One row per key with its non-empty slots and each feature's bounds, still sparse.

    ``points`` holds at most one row per key and slot, with ``0 <= slot <
    n_slots``; null feature values count as 0. An empty slot widens the bounds to 0.
    Join such rows to others before :func:`lay_out_slots`, not after.
    """
    values = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features}
    entry = F.struct(F.col(slot).cast("int").alias("s"), *[v.alias(f) for f, v in values.items()])
    aggs = [F.sort_array(F.collect_list(entry)).alias("_points"),
            F.count(F.lit(1)).alias("_n")]
    for f, v in values.items():
        aggs += [F.min(v).alias(f"_lo_{f}"), F.max(v).alias(f"_hi_{f}")]
    gathered = points.groupBy(*keys).agg(*aggs)
    bounds = []
    for f in features:
        gap = F.col("_n") < n_slots
        lo = F.when(gap, F.least(F.col(f"_lo_{f}"), F.lit(0.0))).otherwise(F.col(f"_lo_{f}"))
        hi = F.when(gap, F.greatest(F.col(f"_hi_{f}"), F.lit(0.0))).otherwise(F.col(f"_hi_{f}"))
        bounds += [lo.alias(f"_lo_{f}"), hi.alias(f"_hi_{f}")]
    return gathered.select(*keys, "_points", *bounds)


def lay_out_slots(gathered: DataFrame, others: list[str], n_slots: int,
                  features: tuple[str, ...], scale: bool = True) -> DataFrame:
    """``others`` and a ``n_slots`` double array per feature from gathered slots.

    With ``scale`` each array is min-max scaled over all its slots, zeros included; a
    constant one becomes all zeros. Rows without points (an outer join) are all zeros.
    """
    arrays = []
    for f in features:
        if scale:
            lo, hi = f"_lo_{f}", f"_hi_{f}"
            value = f"coalesce(try_divide(p.`{f}` - {lo}, {hi} - {lo}), 0D)"
            filler = f"coalesce(try_divide(0D - {lo}, {hi} - {lo}), 0D)"
        else:
            value, filler = f"p.`{f}`", "0D"
        arrays.append(F.expr(_dense("_points", value, filler, n_slots)).alias(f))
    return gathered.select(*others, *arrays)


def slot_vectors(points: DataFrame, keys: list[str], slot: str, n_slots: int,
                 features: tuple[str, ...], scale: bool = True) -> DataFrame:
    """One row per key with a ``n_slots`` double array per feature."""
    return lay_out_slots(gather_slots(points, keys, slot, n_slots, features),
                         keys, n_slots, features, scale)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def lookback_vectors(minutes: DataFrame, end, hours: int = 6,
                     features: tuple[str, ...] = ("appearance", "bytes_received", "bytes_sent"),
                     time_col: str = "window_start") -> DataFrame:
    """Per host active in ``[end - hours, end)``: one scaled vector per feature.

    ``minutes`` has one row per host and minute. Slot i is minute start + i;
    hosts without a row in the range get no vector.
    """
    end_col = _ts(end)
    start_col = end_col - F.expr(f"INTERVAL {hours} HOURS")
    n_slots = hours * 60
    slot = F.floor((F.unix_seconds(time_col) - F.unix_seconds(start_col)) / 60)
    rows = (minutes.where((F.col(time_col) >= start_col) & (F.col(time_col) < end_col))
            .withColumn("_slot", slot))
    return (slot_vectors(rows, ["host"], "_slot", n_slots, features)
            .select("host", start_col.alias("start"), end_col.alias("end"), *features))


def with_hopping_ends(df: DataFrame, time_col: str, hop_hours: int = 3,
                      length_hours: int = 6) -> DataFrame:
    """Repeat each row once per hopping period ``[end - length, end)`` holding it.

    Period ends are multiples of ``hop_hours`` since the epoch (UTC).
    """
    hop, length = hop_hours * 3600, length_hours * 3600
    t = F.unix_seconds(time_col)
    first_end = (F.floor(t / hop) + 1) * hop
    ends = F.sequence(first_end, first_end + (length // hop - 1) * hop, F.lit(hop).cast("bigint"))
    return (df.where(F.col(time_col).isNotNull())
            .withColumn("_end_s", F.explode(ends))
            .withColumn("end", F.timestamp_seconds("_end_s"))
            .withColumn("start", F.timestamp_seconds(F.col("_end_s") - length))
            .drop("_end_s"))


def hopping_vectors(minutes: DataFrame, hop_hours: int = 3, length_hours: int = 6,
                    features: tuple[str, ...] = ("appearance", "bytes_received", "bytes_sent"),
                    time_col: str = "window_start") -> DataFrame:
    """Lookback vectors for every hopping period that holds data, each scaled on its own."""
    rows = with_hopping_ends(minutes, time_col, hop_hours, length_hours)
    rows = rows.withColumn(
        "_slot", F.floor((F.unix_seconds(time_col) - F.unix_seconds("start")) / 60))
    n_slots = length_hours * 60
    return (slot_vectors(rows, ["host", "start", "end"], "_slot", n_slots, features)
            .select("host", "start", "end", *features))


def severity_vector(severity: Column, levels: tuple[str, ...] = SEVERITY_LEVELS) -> Column:
    """Aggregate: counts of events per level, in level order, exact text.

    Other values (``informational``, other spellings, nulls) are not counted.
    """
    return F.array(*[F.count_if(severity == F.lit(level)) for level in levels])


def write_period_table(vectors: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write vectors partitioned by period ``end``, replacing only the periods written.

    Rows of a period are brought together first, in several parts if there are many,
    so that a period gets few files.
    """
    (vectors.hint("rebalance", F.col("end")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("end").format(fmt).save(path))


def _periods_of(messages: DataFrame, seconds: str, hop_hours: int, length_hours: int) -> DataFrame:
    """Messages with a host and a time, once for each period they fall into.

    ``taken`` is the run that first knows the message: the next multiple of the hop
    after its publication.
    """
    hop = hop_hours * 3600
    taken = F.timestamp_seconds((F.floor(F.unix_seconds("publish_ts") / hop) + 1) * hop)
    timed = messages.where(F.col("host").isNotNull()).withColumn("_at", epoch_time(seconds))
    return with_hopping_ends(timed, "_at", hop_hours, length_hours).withColumn("taken", taken)


def _minute_maxima(rollups: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and minute the greatest total of each model input, of both rollup topics."""
    threat = F.col("topic") == THREAT.rollup_topic
    totals = {f: F.when(~threat, F.col(f)) for f in TRAFFIC.features}
    totals["threat_appearance"] = F.when(threat, F.col("appearance"))
    return rollups.groupBy(*keys, "window_unix_ts").agg(*[F.max(total).alias(f) for f, total in totals.items()])


INPUT_FEATURES = (*TRAFFIC.features, "threat_appearance")


def _severity_counts(threats: DataFrame, keys: list[str]) -> DataFrame:
    """Severity vector per key from rows of ``severity`` and their number ``n``."""
    return threats.groupBy(*keys).agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("severity") == level, F.col("n"))), F.lit(0).cast("bigint"))
        for level in SEVERITY_LEVELS]).alias("severity"))


def _inputs(minutes: DataFrame, counts: DataFrame, keys: list[str], length_hours: int) -> DataFrame:
    """Lay out one model input per key, zeros for whatever it lacks."""
    slots = length_hours * 60
    at = F.floor((F.col("window_unix_ts") - F.unix_seconds("end")) / 60) + slots
    gathered = gather_slots(minutes.withColumn("_slot", at), keys, "_slot", slots, INPUT_FEATURES)
    none = F.array_repeat(F.lit(0).cast("bigint"), len(SEVERITY_LEVELS))
    both = gathered.join(counts, keys, "full").withColumn("severity", F.coalesce("severity", none))
    return lay_out_slots(both, [*keys, "severity"], slots, INPUT_FEATURES).select(*keys, *INPUT_FEATURES, "severity")


def scheduled_inputs(rollups: DataFrame, threats: DataFrame, hop_hours: int = 3,
                     length_hours: int = 6) -> DataFrame:
    """What a run at each period end would have built, from what was published by then.

    ``rollups`` are landed changelog messages of both topics and ``threats`` landed
    threat events, both with ``publish_ts``. One row per end and host with either:
    the scaled traffic and threat vectors and the severity counts, zeros where the host
    lacks one. A message counts at an end only if published before it. Messages
    without a host or an event time are left out.
    """
    keys, known = ["end", "host"], F.col("taken") <= F.col("end")
    minutes = _minute_maxima(_periods_of(rollups, "window_unix_ts", hop_hours, length_hours).where(known), keys)
    seen = _periods_of(threats, "receive_time_unix_ts", hop_hours, length_hours).where(known)
    return _inputs(minutes, _severity_counts(seen.withColumn("n", F.lit(1)), keys), keys, length_hours)


def restated_inputs(rollups: DataFrame, threats: DataFrame, hop_hours: int = 3,
                    length_hours: int = 6) -> DataFrame:
    """Model inputs of earlier periods that each later run must build again.

    Takes what :func:`scheduled_inputs` takes. One row per ``run``, ``end`` before it and
    host whose input the messages taken by that run changed or created: a minute's
    collapsed total (none counts as 0) or a severity count. Messages are first reduced
    to one row per run, period, host and minute; only changed inputs are then laid out.
    """
    period = ["end", "host"]
    # What was known in time belongs to the scheduled run at the period's end.
    run = F.greatest("taken", "end")
    by_run = _minute_maxima(_periods_of(rollups, "window_unix_ts", hop_hours, length_hours)
                            .withColumn("taken", run), [*period, "taken"]).checkpoint()
    counts = (_periods_of(threats, "receive_time_unix_ts", hop_hours, length_hours)
              .groupBy(*period, run.alias("taken"), "severity").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    before = (Window.partitionBy(*period, "window_unix_ts").orderBy("taken")
              .rowsBetween(Window.unboundedPreceding, -1))
    none = F.lit(0).cast("bigint")
    changed = [F.coalesce(F.greatest(F.max(f).over(before), F.col(f)), none) != F.coalesce(F.max(f).over(before), none)
               for f in INPUT_FEATURES]
    moved = by_run.withColumn("moved", reduce(or_, changed))
    touched = (moved.select(*period, "taken", "moved")
               .unionByName(counts.select(*period, "taken", F.coalesce(F.col("severity").isin(*SEVERITY_LEVELS),
                                                                       F.lit(False)).alias("moved")))
               .groupBy(*period, "taken").agg(F.max("moved").alias("moved")))
    first = F.row_number().over(Window.partitionBy(*period).orderBy("taken")) == 1
    restated = (touched.withColumn("created", first).where("taken > end AND (moved OR created)")
                .select(*period, F.col("taken").alias("run")).checkpoint())
    keys, known = ["run", *period], F.col("taken") <= F.col("run")
    minutes = (by_run.join(restated, period).where(known).groupBy(*keys, "window_unix_ts")
               .agg(*[F.max(f).alias(f) for f in INPUT_FEATURES]))
    return _inputs(minutes, _severity_counts(counts.join(restated, period).where(known), keys), keys, length_hours)


def latest_inputs(scheduled: DataFrame, restated: DataFrame) -> DataFrame:
    """Each period's and host's newest model input."""
    every = scheduled.withColumn("run", F.col("end")).unionByName(restated)
    row = F.struct(*INPUT_FEATURES, "severity")
    return every.groupBy("end", "host").agg(F.max_by(row, "run").alias("_r")).select("end", "host", "_r.*")
