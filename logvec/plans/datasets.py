"""Labelled daily activity datasets, their audits, loader and batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.operators import datasets, ranking
from logvec.plans import flows as flow_jobs
from logvec.session import run_folder, use_utc

COHORT_TEST_DAYS = (date(2018, 11, 28), date(2018, 11, 29))
DISCOVERY_TEST_DAYS = (date(2019, 10, 30), date(2019, 10, 31))
SAMPLE_COLUMNS = ["split", "feature", "day", "host", "host_index", "cohort", "vector"]


class CoverageError(AssertionError):
    """A stored dataset lacks or repeats samples for some host, split or feature."""


def build_cohort_dataset(spark: SparkSession, data_dir: str, out: str,
                         test_days: tuple = COHORT_TEST_DAYS) -> str:
    """Build, store and audit the configured-roster dataset under ``out``.

    Writes ``out/samples`` (partitioned by split and feature) and
    ``out/roster`` (host, cohort, host_index); raises :class:`CoverageError`
    if any host lacks exactly one sample per day of its split and feature.
    """
    use_utc(spark)
    roster = datasets.cohort_roster(flow_jobs.roster(spark, data_dir))
    roster.write.mode("overwrite").parquet(f"{out}/roster")
    roster = spark.read.parquet(f"{out}/roster")
    files = flow_jobs.cohort_files(spark, data_dir).persist()
    points = datasets.minute_points(flow_jobs.cohort_records(spark, data_dir, files), ["host"])
    days = flow_jobs.cohort_days(spark, data_dir, files=files)
    grid = datasets.day_grid(roster.select("host", "host_index", "cohort"), days)
    samples = datasets.daily_vectors(points, grid, test_days)
    samples.select(*SAMPLE_COLUMNS).write.mode("overwrite") \
        .partitionBy("split", "feature").parquet(f"{out}/samples")
    _check_coverage(spark, out, roster, days, test_days)
    files.unpersist()
    return out


def _split_days(spark: SparkSession, days: list, test_days: tuple) -> DataFrame:
    rows = [("test" if d in test_days else "train", d) for d in days]
    return spark.createDataFrame(rows, "split string, day date")


def _check_coverage(spark, out, roster, days, test_days) -> None:
    audit = datasets.coverage_audit(spark.read.parquet(f"{out}/samples"), roster,
                                    _split_days(spark, days, test_days))
    bad = audit.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise CoverageError(f"dataset coverage audit failed, e.g. {bad}")


def load_samples(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/samples").select(*SAMPLE_COLUMNS)


def cohort_daily_dataset(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled per-host per-day 1,440-slot vectors for the configured roster."""
    out = build_cohort_dataset(spark, data_dir, out or run_folder(spark, "cohort_dataset"))
    return load_samples(spark, out)


def dataset_coverage_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per split, feature and roster host: expected days, stored samples, ok."""
    out = out or build_cohort_dataset(spark, data_dir, run_folder(spark, "cohort_dataset"))
    days = flow_jobs.cohort_days(spark, data_dir)
    return datasets.coverage_audit(load_samples(spark, out), spark.read.parquet(f"{out}/roster"),
                                   _split_days(spark, days, COHORT_TEST_DAYS))


def _with_condition(spark: SparkSession, out: str) -> tuple[DataFrame, int]:
    roster = spark.read.parquet(f"{out}/roster")
    size = roster.count()
    return load_samples(spark, out).withColumn(
        "condition", datasets.one_hot(F.col("host_index"), size)), size


def vector_quality_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per split and feature: samples and those with bad length, NaN, range or label."""
    out = out or build_cohort_dataset(spark, data_dir, run_folder(spark, "cohort_dataset"))
    samples, size = _with_condition(spark, out)
    return datasets.quality_audit(samples, size)


def dataset_split_loader(spark: SparkSession, data_dir: str, feature: str = "appearance",
                         split: str = "test", out: str | None = None) -> DataFrame:
    """Samples of one feature and split, with the one-hot host label.

    Reads only the ``split``/``feature`` partition of the stored dataset.
    """
    out = out or build_cohort_dataset(spark, data_dir, run_folder(spark, "cohort_dataset"))
    roster = spark.read.parquet(f"{out}/roster")
    size = roster.count()
    samples = (spark.read.parquet(f"{out}/samples")
               .where((F.col("split") == split) & (F.col("feature") == feature)))
    return samples.select("host", "day", "vector",
                          datasets.one_hot(F.col("host_index"), size).alias("condition"))


def shuffled_batches(spark: SparkSession, data_dir: str, seed: int = 7, batch_size: int = 4,
                     split: str = "train", feature: str = "appearance",
                     out: str | None = None) -> DataFrame:
    """Seeded shuffle of one split and feature into batches of ``batch_size``."""
    out = out or build_cohort_dataset(spark, data_dir, run_folder(spark, "cohort_dataset"))
    samples = (spark.read.parquet(f"{out}/samples")
               .where((F.col("split") == split) & (F.col("feature") == feature)))
    return datasets.shuffled_batches(samples.select("host", "day"), seed, batch_size)


def build_discovered_dataset(spark: SparkSession, data_dir: str, out: str,
                             test_days: tuple = DISCOVERY_TEST_DAYS) -> str:
    """Build and store the discovered-roster dataset under ``out``.

    The roster is every internal host of the dated discovery files, numbered in
    ascending byte order of host. Built again with new files, the dataset keeps the
    number of every host it knew; new ones follow.
    """
    use_utc(spark)
    files = flow_jobs.cohort_files(spark, data_dir, flow_jobs.DISCOVERY_FOLDERS).persist()
    records = flow_jobs.discovery_records(spark, data_dir, files)
    hosts = datasets.distinct_marked_hosts(records)
    roster = ranking.register(hosts, f"{out}/roster", "host", ["host"], "host_index")
    # The roster is all hosts with the internal marker, so records need not be joined to it.
    points = datasets.minute_points(datasets.credit_marked(datasets.on_file_day(records)), ["host"])
    days = flow_jobs.cohort_days(spark, data_dir, files=files)
    grid = datasets.day_grid(roster, days)
    samples = datasets.daily_vectors(points, grid, test_days)
    samples.select("split", "feature", "day", "host", "host_index", "vector") \
        .write.mode("overwrite").partitionBy("split", "feature").parquet(f"{out}/samples")
    files.unpersist()
    return out


def discovered_daily_dataset(spark: SparkSession, data_dir: str,
                             out: str | None = None) -> DataFrame:
    """Per-host per-day 1,440-slot vectors for every discovered internal host."""
    out = build_discovered_dataset(spark, data_dir, out or run_folder(spark, "discovered_dataset"))
    return spark.read.parquet(f"{out}/samples").select(
        "split", "feature", "day", "host", "host_index", "vector")


def host_label_registry(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every discovered host with a lasting number, in order of the day it first appeared.

    Hosts of one day are numbered in byte order. Called again with the same folder after
    later files have come, it appends their new hosts and changes no number.
    """
    use_utc(spark)
    folder = folder or run_folder(spark, "host_labels")
    seen = (datasets.credit_marked(flow_jobs.discovery_records(spark, data_dir))
            .groupBy("host").agg(F.min("day").alias("first_day")))
    labels = ranking.register(seen, f"{folder}/hosts", "host", ["first_day", "host"], "host_index")
    return labels.select("host", "host_index", "first_day")


def _stored_features(spark: SparkSession, out: str, model: str) -> DataFrame:
    """Features of every sample, written once: fitting reads them many times."""
    from logvec.operators import classify

    path = f"{out}/{model}_features"
    classify.sample_features(load_samples(spark, out)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _active_test_samples(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    active = (flow_jobs.user_daily_activity_summary(spark, data_dir)
              .where(F.col("records") > 0).select("host", "day"))
    return features.where(F.col("split") == "test").join(active, ["host", "day"], "inner")


def host_identity_classifier(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Learn on train days which roster host produced a day; predict active test days.

    The fitted model is saved beside the roster index it was trained on.
    """
    from logvec.operators import classify

    out = out or build_cohort_dataset(spark, data_dir, run_folder(spark, "cohort_dataset"))
    features = _stored_features(spark, out, "identity")
    model = classify.fit_identity(features.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{out}/identity_model")
    roster = spark.read.parquet(f"{out}/roster")
    roster.write.mode("overwrite").parquet(f"{out}/identity_model_roster")
    return classify.predict_identity(model, _active_test_samples(spark, data_dir, features), roster)


def abnormal_host_classifier(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Learn on train days to tell abnormal from normal hosts; score active test days."""
    from logvec.operators import classify

    out = out or build_cohort_dataset(spark, data_dir, run_folder(spark, "cohort_dataset"))
    features = _stored_features(spark, out, "abnormal")
    model = classify.fit_abnormal(features.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{out}/abnormal_model")
    return classify.score_abnormal(model, _active_test_samples(spark, data_dir, features))


# Reference SQL (DuckDB, raw tables as views) stating what the jobs return.

def _daily_vectors_sql(points_sql: str, grid_sql: str, index_sql: str, test_days: tuple,
                       label_cols: str) -> str:
    days = ", ".join(f"DATE '{d.isoformat()}'" for d in test_days)
    return f"""
WITH pts AS ({points_sql}),
grid AS (SELECT g.*, s.range AS slot FROM ({grid_sql}) g, range(0, 1440) s),
filled AS (SELECT grid.*, coalesce(p.appearance, 0)::DOUBLE AS appearance,
                  coalesce(p.byte_receive, 0)::DOUBLE AS byte_receive,
                  coalesce(p.byte_send, 0)::DOUBLE AS byte_send
           FROM grid LEFT JOIN pts p USING (host, day, slot)),
long AS (UNPIVOT filled ON appearance, byte_receive, byte_send INTO NAME feature VALUE v),
b AS (SELECT host, day, feature, min(v) AS lo, max(v) AS hi FROM long GROUP BY ALL)
SELECT CASE WHEN day IN ({days}) THEN 'test' ELSE 'train' END AS split, feature, day, host,
       CAST(host_index AS INT) AS host_index{label_cols},
       list(CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END ORDER BY slot) AS vector
FROM long JOIN b USING (host, day, feature) JOIN ({index_sql}) i USING (host)
GROUP BY ALL"""


def _cohort_dataset_sql() -> str:
    from logvec.plans.flows import COHORT_GRID_SQL, CREDITED_COHORT_RECORDS_SQL

    points = f"""
  SELECT host, day, hour(start_time) * 60 + minute(start_time) AS slot, count(*) AS appearance,
         coalesce(sum(byte_receive), 0) AS byte_receive, coalesce(sum(byte_send), 0) AS byte_send
  FROM ({CREDITED_COHORT_RECORDS_SQL}) c GROUP BY ALL"""
    index = """
  SELECT host, CASE WHEN cohort = 'abnormal' THEN member_no - 1
                    ELSE (SELECT count(*) FROM host_roster WHERE cohort = 'abnormal') + member_no - 1
               END AS host_index
  FROM host_roster"""
    return _daily_vectors_sql(points, COHORT_GRID_SQL, index, COHORT_TEST_DAYS, ", cohort")


def _discovered_dataset_sql() -> str:
    from logvec.plans.flows import DISTINCT_INTERNAL_HOSTS_SQL, FILE_DAYS_SQL, FLOW_CSV_SCAN_SQL

    points = f"""
  SELECT e.host, d.day, hour(r.start_time) * 60 + minute(r.start_time) AS slot,
         count(*) AS appearance, coalesce(sum(r.byte_receive), 0) AS byte_receive,
         coalesce(sum(r.byte_send), 0) AS byte_send
  FROM ({FLOW_CSV_SCAN_SQL}) r JOIN ({FILE_DAYS_SQL}) d USING (file_name)
  CROSS JOIN LATERAL (SELECT unnest(list_distinct([r.source_ip, r.dest_ip])) AS host) e
  JOIN ({DISTINCT_INTERNAL_HOSTS_SQL}) h ON h.host = e.host
  WHERE d.folder = 'v6' AND d.day IS NOT NULL AND r.start_time IS NOT NULL
    AND CAST(r.start_time AS DATE) = d.day
  GROUP BY ALL"""
    grid = f"""
  SELECT h.host, d.day FROM ({DISTINCT_INTERNAL_HOSTS_SQL}) h,
    (SELECT DISTINCT day FROM ({FILE_DAYS_SQL}) f WHERE folder = 'v6' AND day IS NOT NULL) d"""
    index = f"""
  SELECT host, row_number() OVER (ORDER BY host) - 1 AS host_index
  FROM ({DISTINCT_INTERNAL_HOSTS_SQL}) h"""
    return _daily_vectors_sql(points, grid, index, DISCOVERY_TEST_DAYS, "")


def _host_labels_sql() -> str:
    from logvec.plans.flows import DISCOVERY_ENDPOINTS_SQL

    return f"""
SELECT host, CAST(row_number() OVER (ORDER BY first_day, host) - 1 AS INT) AS host_index, first_day
FROM (SELECT host, min(day) AS first_day
      FROM (SELECT unnest([source_ip, dest_ip]) AS host, day FROM ({DISCOVERY_ENDPOINTS_SQL}) r) e
      WHERE host LIKE '%lan_ip%' GROUP BY host) h"""


HOST_LABEL_REGISTRY_SQL = _host_labels_sql()
COHORT_DAILY_DATASET_SQL = _cohort_dataset_sql()
DISCOVERED_DAILY_DATASET_SQL = _discovered_dataset_sql()

DATASET_COVERAGE_AUDIT_SQL = f"""
WITH s AS ({COHORT_DAILY_DATASET_SQL}),
e AS (SELECT split, count(DISTINCT day) AS expected FROM s GROUP BY split),
frame AS (SELECT r.host, sp.split, f.feature FROM host_roster r,
          (VALUES ('train'), ('test')) sp(split),
          (VALUES ('appearance'), ('byte_receive'), ('byte_send')) f(feature)),
a AS (SELECT split, feature, host, count(*) AS actual FROM s GROUP BY ALL)
SELECT split, feature, host, coalesce(expected, 0) AS expected, coalesce(actual, 0) AS actual,
       coalesce(expected, 0) = coalesce(actual, 0) AS ok
FROM frame LEFT JOIN e USING (split) LEFT JOIN a USING (split, feature, host)"""

VECTOR_QUALITY_AUDIT_SQL = f"""
SELECT split, feature, count(*) AS sample_count,
       count(*) FILTER (WHERE len(vector) <> 1440) AS bad_length,
       count(*) FILTER (WHERE list_count(vector) < len(vector)
                        OR len(list_filter(vector, lambda x: isnan(x))) > 0) AS with_nan,
       count(*) FILTER (WHERE len(list_filter(vector, lambda x: x < 0 OR x > 1)) > 0) AS out_of_range,
       0 AS bad_one_hot
FROM ({COHORT_DAILY_DATASET_SQL}) s GROUP BY ALL"""

DATASET_SPLIT_LOADER_SQL = f"""
SELECT host, day, vector,
       list_transform(range(0, (SELECT count(*) FROM host_roster)),
                      lambda i: CASE WHEN i = host_index THEN 1 ELSE 0 END) AS condition
FROM ({COHORT_DAILY_DATASET_SQL}) s WHERE split = 'test' AND feature = 'appearance'"""
