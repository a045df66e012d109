"""Per-host daily activity datasets from flow records, and their audits.

A record is credited once to every distinct roster host that is its source
or destination; minutes of each host and day are summed, laid on a 1,440-slot
grid, min-max scaled, and labelled with a dense host index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvec.functions.fields import exact_sum
from logvec.operators.vectors import gather_slots, lay_out_slots
from logvec.specs import FLOW_FEATURES, INTERNAL_MARKER

DAY_SLOTS = 1440


def cohort_roster(roster: DataFrame) -> DataFrame:
    """Configured roster with its label index: abnormal hosts first, by member number."""
    n_abnormal = roster.where(F.col("cohort") == "abnormal").count()
    return roster.select(
        "host", "cohort",
        F.when(F.col("cohort") == "abnormal", F.col("member_no") - 1)
         .otherwise(F.lit(n_abnormal) + F.col("member_no") - 1).cast("int").alias("host_index"))


def credit_endpoints(records: DataFrame, roster: DataFrame, match_cohort: bool) -> DataFrame:
    """Each record once per distinct roster host equal to its source or destination.

    Rewrites the OR-match as an equi-join on one exploded endpoint column, so
    the roster joins by hash (or broadcast) instead of a nested loop. With
    ``match_cohort`` a record only credits hosts of its file's folder cohort.
    """
    ends = records.withColumn(
        "host", F.explode(F.array_distinct(F.array("source_ip", "dest_ip"))))
    keys = ["host", "cohort"] if match_cohort else ["host"]
    if match_cohort:
        ends = ends.withColumn("cohort", F.col("folder"))
    return ends.join(roster.select(*keys).distinct(), keys, "inner")


def on_file_day(records: DataFrame) -> DataFrame:
    """Records with a start time on the day named by their file."""
    return records.where(F.col("start_time").isNotNull()
                         & (F.to_date("start_time") == F.col("day")))


def minute_points(credited: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, day and minute: records and exact byte sums (nulls as 0)."""
    minute = F.date_trunc("minute", "start_time")
    return (credited.groupBy(*keys, "day", minute.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("appearance"),
                 F.coalesce(exact_sum("byte_receive"), F.lit(0)).alias("byte_receive"),
                 F.coalesce(exact_sum("byte_send"), F.lit(0)).alias("byte_send")))


def credit_marked(records: DataFrame, marker: str = INTERNAL_MARKER) -> DataFrame:
    """Each record once per distinct endpoint that carries ``marker``; no roster needed."""
    ends = records.withColumn("host", F.explode(F.array_distinct(F.array("source_ip", "dest_ip"))))
    return ends.where(F.col("host").contains(marker))


def day_grid(hosts: DataFrame, days: list) -> DataFrame:
    """Every host once per listed day (days are few: one per calendar day)."""
    day_array = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    return hosts.withColumn("day", F.explode(day_array))


def daily_vectors(points: DataFrame, grid: DataFrame, split_days: tuple,
                  features: tuple[str, ...] = FLOW_FEATURES) -> DataFrame:
    """One scaled 1,440-slot vector per feature, grid host and day; silent days are zeros.

    ``points`` has one row per host, day and minute; ``grid`` one per host and
    day with any label columns. ``split`` is test for ``split_days``, else train.
    """
    slot = (F.hour("window_start") * 60 + F.minute("window_start"))
    gathered = gather_slots(points.withColumn("_slot", slot), ["host", "day"], "_slot",
                            DAY_SLOTS, features)
    vectors = lay_out_slots(grid.join(gathered, ["host", "day"], "left"), grid.columns,
                            DAY_SLOTS, features)
    labels = [c for c in grid.columns if c not in ("host", "day")]
    split = F.when(F.col("day").isin(*[F.lit(d) for d in split_days]), "test").otherwise("train")
    return vectors.select(
        split.alias("split"), "day", "host", *labels,
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("vector"))
                           for f in features])))


def distinct_marked_hosts(records: DataFrame, marker: str = INTERNAL_MARKER,
                          internal: bool = True) -> DataFrame:
    """Distinct endpoint addresses that do (or do not) contain ``marker``.

    Null and empty addresses are never hosts.
    """
    ends = records.select(F.explode(F.array("source_ip", "dest_ip")).alias("host"))
    marked = F.col("host").contains(marker)
    return (ends.where(F.col("host").isNotNull() & (F.length("host") > 0)
                       & (marked if internal else ~marked))
            .distinct())


def host_appearance(records: DataFrame, marker: str = INTERNAL_MARKER) -> DataFrame:
    """Per host carrying ``marker``: records it takes part in, once even if on both ends."""
    ends = records.select(F.explode(F.array_distinct(F.array("source_ip", "dest_ip"))).alias("host"))
    return (ends.where(F.col("host").contains(marker))
            .groupBy("host").agg(F.count(F.lit(1)).alias("appearance")))


def one_hot(index: Column, size: Column | int) -> Column:
    """Integer array of ``size`` with 1 at ``index`` and 0 elsewhere."""
    size_col = size if isinstance(size, Column) else F.lit(size)
    return F.transform(F.sequence(F.lit(0), size_col - 1),
                       lambda i: F.when(i == index, 1).otherwise(0))


def coverage_audit(samples: DataFrame, roster: DataFrame, split_days: DataFrame,
                   features: tuple[str, ...] = FLOW_FEATURES) -> DataFrame:
    """Per split, feature and roster host: expected days, actual samples, ok.

    ``split_days`` has one row per (split, day). Expected is the number of
    days of the split; actual the samples stored for that split, feature and
    host.
    """
    expected = split_days.groupBy("split").agg(F.countDistinct("day").alias("expected"))
    splits = F.array(F.lit("train"), F.lit("test"))
    feats = F.array(*[F.lit(f) for f in features])
    frame = (roster.select("host")
             .withColumn("split", F.explode(splits))
             .withColumn("feature", F.explode(feats)))
    actual = samples.groupBy("split", "feature", "host").agg(F.count(F.lit(1)).alias("actual"))
    return (frame.join(expected, "split", "left").join(actual, ["split", "feature", "host"], "left")
            .select("split", "feature", "host",
                    F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
                    F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
            .withColumn("ok", F.col("actual") == F.col("expected")))


def quality_audit(samples: DataFrame, roster_size: Column | int,
                  slots: int = DAY_SLOTS) -> DataFrame:
    """Per split and feature: samples, and those with a bad length, NaN or null,
    a value outside [0, 1], or a one-hot label that is not exactly one 1."""
    size_col = roster_size if isinstance(roster_size, Column) else F.lit(roster_size)
    v, c = F.col("vector"), F.col("condition")
    bad_nan = F.exists(v, lambda x: x.isNull() | F.isnan(x))
    out_of_range = F.exists(v, lambda x: ~F.isnan(x) & ((x < 0) | (x > 1)))
    ones = F.aggregate(c, F.lit(0), lambda acc, x: acc + F.when(x == 1, 1).otherwise(0))
    others = F.exists(c, lambda x: x.isNull() | ((x != 0) & (x != 1)))
    bad_hot = (F.size(c) != size_col) | (ones != 1) | others
    return (samples.groupBy("split", "feature")
            .agg(F.count(F.lit(1)).alias("sample_count"),
                 F.count_if(F.coalesce(F.size(v), F.lit(-1)) != slots).alias("bad_length"),
                 F.count_if(F.coalesce(bad_nan, F.lit(True))).alias("with_nan"),
                 F.count_if(F.coalesce(out_of_range, F.lit(False))).alias("out_of_range"),
                 F.count_if(F.coalesce(bad_hot, F.lit(True))).alias("bad_one_hot")))


def shuffled_batches(samples: DataFrame, seed: int, batch_size: int = 4,
                     key: tuple[str, ...] = ("host", "day")) -> DataFrame:
    """Seeded shuffle into numbered batches: ``batch_no`` from 0, ``slot`` 0..size-1.

    The order is by a seeded hash of the key, so it is independent of
    partitioning and replays exactly; ties (equal keys) break on the key text.
    """
    from logvec.operators.ranking import dense_index

    keyed = samples.withColumn(
        "_shuffle", F.xxhash64(F.lit(seed), *[F.col(k).cast("string") for k in key]))
    order = [F.col("_shuffle")] + [F.col(k) for k in key]
    numbered = dense_index(keyed, order, "_pos")
    return numbered.select(
        *key,
        F.floor(F.col("_pos") / batch_size).cast("int").alias("batch_no"),
        F.pmod(F.col("_pos"), F.lit(batch_size)).cast("int").alias("slot"))
