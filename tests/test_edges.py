"""Inputs at the edge: late files, empty output, reruns, huge counters, odd JSON. All rows are made up."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import IntegerType, StringType, StructType

from logvec.functions.fields import safe_sum
from logvec.operators import classify, firewall
from logvec.plans import directory
from logvec.streaming import feeds, sinks


def test_arrival_counts_do_not_depend_on_files_or_their_order(spark, scratch):
    start = datetime(2026, 3, 2, 10)
    rows = [("h", start + timedelta(minutes=k)) for k in (0, 30, 1, 29, 2)]
    schema = "host string, arrival_ts timestamp"
    for k, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{scratch}/in/{k}")
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    sinks.start(feeds.arrival_counts(events), f"{scratch}/checkpoint", output_mode="update",
                foreach_batch=sinks.batch_writer(f"{scratch}/out")).awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").select("host", "window_start").distinct().count() == 50


def test_text_lines_stream_with_ids_of_their_own(spark, scratch):
    for k in range(2):
        spark.createDataFrame([("a",), ("b",), ("",)], "value string").coalesce(1).write.text(f"{scratch}/in/{k}")
    lines = feeds.text_lines(spark, f"{scratch}/in/*", max_files_per_trigger=1)
    sinks.start(lines, f"{scratch}/checkpoint", path=f"{scratch}/out").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r.value for r in got) == ["", "", "a", "a", "b", "b"]
    assert len({r.line_id for r in got}) == 6


def test_large_text_file_is_read_in_blocks(spark, scratch):
    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/big.log", "w", newline="") as out:
        out.write("same line\r\n" * 30_000 + "last one")
    split, rows = "spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = {name: spark.conf.get(name) for name in (split, rows)}
    spark.conf.set(split, "100000")
    spark.conf.set(rows, "1000")
    try:
        ids = []
        for run in range(2):
            lines = feeds.text_lines(spark, f"{scratch}/in")
            sinks.start(lines, f"{scratch}/checkpoint{run}", path=f"{scratch}/out{run}").awaitTermination()
            got = spark.read.parquet(f"{scratch}/out{run}")
            assert got.count() == 30_001 and got.where("value = 'same line'").count() == 30_000
            ids.append({r.line_id for r in got.select("line_id").collect()})
        assert len(ids[0]) == 30_001 and ids[0] == ids[1]
        assert len(got.inputFiles()) > 1  # several tasks read the file
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("cohort", ["normal", "abnormal"])
def test_days_of_one_cohort_only(spark, cohort):
    days = spark.createDataFrame([("h", 1, cohort, Vectors.dense([float(k), 1.0])) for k in range(4)],
                                 StructType().add("host", StringType()).add("day", IntegerType())
                                 .add("cohort", StringType()).add("features", VectorUDT()))
    scored = classify.score_abnormal(classify.fit_abnormal(days), days).collect()
    assert {r.predicted_abnormal for r in scored} == {cohort == "abnormal"}


def test_rerun_replaces_sessions(spark, sf001, scratch):
    first = directory.ldap_sessions(spark, sf001, f"{scratch}/s").count()
    assert first and directory.ldap_sessions(spark, sf001, f"{scratch}/s").count() == first


def test_sums_stop_at_the_largest_counter(spark):
    rows = spark.createDataFrame([("a", 2**63 - 1), ("a", 5), ("b", 2), ("b", None), ("c", None)], "k string, n bigint")
    got = {r.k: r.s for r in rows.groupBy("k").agg(safe_sum("n").alias("s")).collect()}
    assert got == {"a": 2**63 - 1, "b": 2, "c": None}


def test_messages_keep_null_columns(spark):
    row = firewall.event_message(spark.createDataFrame([(None, 1)], "host string, n int")).first()
    assert (row.key, row.value) == ('{"host":null}', '{"host":null,"n":1}')
