"""Dataset building blocks: crediting, day clipping, numbering, batches and audits."""

from datetime import date, datetime

from pyspark.sql import functions as F

from logvec.operators import datasets
from logvec.operators.ranking import dense_index, top_k
from logvec.plans import datasets as dataset_jobs


def test_credit_both_endpoints_once(spark):
    records = spark.createDataFrame(
        [("A", "B", "c"), ("A", "A", "c"), ("A", "srv", "c"), ("X", "A", "other")],
        "source_ip string, dest_ip string, folder string")
    roster = spark.createDataFrame([("A", "c"), ("B", "c"), ("X", "d")], "host string, cohort string")
    got = sorted(r.host for r in datasets.credit_endpoints(records, roster, match_cohort=True).collect())
    assert got == ["A", "A", "A", "B"]


def test_records_outside_file_day_are_dropped(spark):
    df = spark.createDataFrame(
        [(datetime(2018, 11, 27, 23, 59, 59), date(2018, 11, 28)),
         (datetime(2018, 11, 28, 0, 0), date(2018, 11, 28)), (None, date(2018, 11, 28))],
        "start_time timestamp, day date")
    assert datasets.on_file_day(df).count() == 1


def test_dense_index_equals_global_row_number(spark):
    df = spark.range(0, 5000).select(F.pmod(F.xxhash64("id"), F.lit(997)).alias("k"),
                                     F.col("id").alias("tie"))
    got = {(r.k, r.tie): r["index"] for r in dense_index(df, [F.col("k"), F.col("tie")],
                                                    partitions=7).collect()}
    want = sorted(got)
    assert [got[key] for key in want] == list(range(5000))


def test_top_k_ties_break_on_name(spark):
    df = spark.createDataFrame([("d", "a", 5), ("d", "b", 5), ("d", "c", 1), ("e", "z", 2)],
                               "g string, h string, v bigint")
    got = [(r.g, r.h, r.rank) for r in top_k(df, ["g"], [F.desc("v"), F.asc("h")], 2)
           .orderBy("g", "rank").collect()]
    assert got == [("d", "a", 1), ("d", "b", 2), ("e", "z", 1)]


def test_shuffled_batches_are_complete_and_replayable(spark):
    samples = spark.createDataFrame([(f"h{i % 7}", date(2018, 11, 1 + i // 7)) for i in range(30)],
                                    "host string, day date")
    a = datasets.shuffled_batches(samples, seed=7).collect()
    b = datasets.shuffled_batches(samples.repartition(5), seed=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    slots = sorted((r.batch_no, r.slot) for r in a)
    assert slots == [(i // 4, i % 4) for i in range(30)]
    assert sorted((r.host, r.day) for r in a) == sorted(map(tuple, samples.collect()))


def test_one_hot_and_quality_audit_flags(spark):
    df = spark.createDataFrame(
        [("train", "appearance", [0.0, 1.0], 0), ("train", "appearance", [0.0, float("nan")], 1),
         ("train", "appearance", [0.0, 2.0], 1), ("train", "appearance", [0.0], 5)],
        "split string, feature string, vector array<double>, host_index int")
    df = df.withColumn("condition", datasets.one_hot(F.col("host_index"), 3))
    row = datasets.quality_audit(df, 3, slots=2).collect()[0]
    assert (row.sample_count, row.bad_length, row.with_nan, row.out_of_range, row.bad_one_hot) == \
        (4, 1, 1, 1, 1)


def test_cohort_dataset_is_complete(spark, sf001):
    samples = dataset_jobs.cohort_daily_dataset(spark, sf001)
    roster = spark.read.parquet(f"{sf001}/host_roster.parquet")
    days = samples.select("day").distinct().count()
    assert samples.count() == roster.count() * days * 3
    assert samples.where(F.size("vector") != 1440).count() == 0
    index = {r.host: r.host_index for r in samples.select("host", "host_index").distinct().collect()}
    assert sorted(index.values()) == list(range(roster.count()))
    abnormal = roster.where("cohort = 'abnormal'").count()
    assert index["user1"] == 0 and index["nuser1"] == abnormal
    splits = {r.day: r.split for r in samples.select("day", "split").distinct().collect()}
    assert {d for d, s in splits.items() if s == "test"} == {date(2018, 11, 28), date(2018, 11, 29)}


def test_classifiers_score_only_active_test_days(spark, sf001):
    from logvec.plans import flows as flow_jobs

    active = {(r.host, r.day) for r in flow_jobs.user_daily_activity_summary(spark, sf001)
              .where("records > 0 AND day IN (DATE'2018-11-28', DATE'2018-11-29')").collect()}
    roster = {r.host for r in spark.read.parquet(f"{sf001}/host_roster.parquet").collect()}
    ident = dataset_jobs.host_identity_classifier(spark, sf001).collect()
    assert {(r.host, r.day) for r in ident} == active and len(ident) == len(active)
    assert all(r.predicted_host in roster for r in ident)
    scored = dataset_jobs.abnormal_host_classifier(spark, sf001).collect()
    assert {(r.host, r.day) for r in scored} == active
    assert all(0.0 <= r.abnormal_score <= 1.0 and r.predicted_abnormal == (r.abnormal_score >= 0.5)
               for r in scored)


def test_classifiers_recognise_hosts_and_cohorts(spark, scratch):
    import os

    from tests.conftest import data_root

    busy = os.path.join(data_root(), "sf0.1")
    out = dataset_jobs.build_cohort_dataset(spark, busy, scratch)
    ident = dataset_jobs.host_identity_classifier(spark, busy, out)
    assert ident.agg(F.avg((F.col("host") == F.col("predicted_host")).cast("int"))).first()[0] >= 0.25
    roster = spark.read.parquet(f"{busy}/host_roster.parquet").select("host", "cohort")
    rates = (dataset_jobs.abnormal_host_classifier(spark, busy, out).join(roster, "host").groupBy("cohort")
             .agg(F.avg((F.col("predicted_abnormal") == (F.col("cohort") == "abnormal")).cast("int")).alias("rate")))
    assert rates.agg(F.avg("rate")).first()[0] >= 0.75


def test_host_labels_never_change(spark, scratch):
    from logvec.operators.ranking import register

    def labels(*hosts):
        rows = spark.createDataFrame([(h,) for h in hosts], "host string")
        return {r.host: r.host_index for r in register(rows, scratch, "host", ["host"], "host_index").collect()}

    assert labels("b", "c") == {"b": 0, "c": 1}
    assert labels("a", "c", "B") == labels("a", "c") == labels() == {"b": 0, "c": 1, "B": 2, "a": 3}


def test_the_largest_counters_end_no_flow_job(spark, scratch):
    """Made-up lines whose byte counts add up beyond 64 bits."""
    from logvec.plans import flows as flow_jobs

    def lines(folder, day, source):
        line = f"{day} 10:00:00,end,{source},1,srv-1,2,dns,allow,aged,{2**63 - 1},7,udp,1,1,{day} 10:00:00"
        return [(folder, n, line) for n in (1, 2)]

    (spark.createDataFrame(lines("normal/flows_11_19.log", "2018/11/19", "nuser1")
                           + lines("v6/flows_v6_10-24.log", "2019/10/24", "lan_ip1"),
                           "file_name string, line_no bigint, line string")
     .write.parquet(f"{scratch}/flow_logs.parquet"))
    spark.createDataFrame([("nuser1", "normal", 1, date(2018, 1, 1), None)],
                          "host string, cohort string, member_no int, added_on date, note string") \
        .write.parquet(f"{scratch}/host_roster.parquet")
    for job in (flow_jobs.network_minute_totals, flow_jobs.first_minutes, flow_jobs.cohort_host_minute_totals,
                flow_jobs.user_daily_activity_summary):
        assert {(r.byte_receive, r.byte_send) for r in job(spark, scratch).collect()} == {(2**63 - 1, 14)}
    for job in (dataset_jobs.cohort_daily_dataset, dataset_jobs.discovered_daily_dataset):
        for r in job(spark, scratch).collect():
            assert r.vector[600] == 1 and sum(r.vector) == 1
