"""Streaming semantics: late rows, restarts and state across files."""

import json
import os
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from logvec.plans import directory, streams
from logvec.specs import TRAFFIC
from logvec.streaming import feeds
from logvec.streaming.ledger import MinuteLedger
from logvec.streaming.sessions import SessionLog
from tests.conftest import data_root
from tests.test_firewall import traffic_line

SCHEMA = "line_id bigint, arrival_ts timestamp, relay string, value string"


def land_minutes(spark, folder, batches):
    """Write one Parquet file per micro-batch, with rising modification times."""
    line_id = 0
    for i, (arrival, starts) in enumerate(batches):
        rows = []
        for s in starts:
            rows.append((line_id, arrival, "r", traffic_line("10.20.0.1", "x", start=s)))
            line_id += 1
        part = f"{folder}/b{i:03d}"
        if os.path.exists(part):
            continue
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            t = 1_700_000_000 + 10 * i
            os.utime(os.path.join(part, f), (t, t))


LATE_CASE = [  # (arrival, event times): one key, the late-data walk-through
    (datetime(2024, 1, 1, 0, 1), ["2024/01/01 00:00:10", "2024/01/01 00:00:20"]),
    (datetime(2024, 1, 1, 0, 2), ["2024/01/01 00:00:30", "2024/01/01 00:20:00"]),
    (datetime(2024, 1, 1, 0, 3), ["2024/01/01 00:21:00"]),
    (datetime(2024, 1, 1, 0, 4), ["2024/01/01 00:00:40", "2024/01/01 00:15:00"]),
]


def test_live_changelog_leaves_out_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    land_minutes(spark, landing, LATE_CASE)
    lines = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
             .parquet(f"{landing}/*"))
    q = feeds.start_rollup_changelog(lines, f"{scratch}/changelog", f"{scratch}/ck")
    q.awaitTermination()
    live = spark.read.parquet(f"{scratch}/changelog/changes")
    got = sorted((r.window_start.strftime("%H:%M"), r.appearance, r.batch_id) for r in live.collect())
    assert got == [("00:00", 2, 0), ("00:00", 3, 1), ("00:15", 1, 3), ("00:20", 1, 1), ("00:21", 1, 2)]


def totals(frame):
    return sorted((r.window_start.strftime("%H:%M"), r.appearance, r.bytes_sent) for r in frame.collect())


def test_resumed_rollup_equals_one_run(spark, scratch):
    """The third file has a late row right after the second moved the limit."""
    files = [*LATE_CASE[:2], (datetime(2024, 1, 1, 0, 3), ["2024/01/01 00:00:50", "2024/01/01 00:21:00"]),
             LATE_CASE[3]]

    def lines(folder):
        return spark.readStream.schema(SCHEMA).parquet(f"{folder}/*")

    land_minutes(spark, f"{scratch}/all", files)
    once = totals(streams.rollup_totals(lines(f"{scratch}/all"), f"{scratch}/once"))
    assert [t[:2] for t in once] == [("00:00", 3), ("00:15", 1), ("00:20", 1), ("00:21", 1)]

    for end in (1, 2, 3, 4, 4):
        land_minutes(spark, f"{scratch}/parts", files[:end])
        resumed = streams.rollup_totals(lines(f"{scratch}/parts"), f"{scratch}/resumed")
    assert totals(resumed) == once
    changes = spark.read.parquet(f"{scratch}/resumed/totals/changes")
    assert changes.count() == changes.select("key", "value").distinct().count() == 5


def test_fanout_goes_on_after_a_failure_between_two_sinks(spark, scratch, monkeypatch):
    land_minutes(spark, f"{scratch}/landing", LATE_CASE)

    def run():
        lines = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/landing/*"))
        feeds.start_fanout(lines, scratch, f"{scratch}/checkpoint").awaitTermination()

    add, calls = MinuteLedger.add, []

    def fail_once(self, events, batch_id):
        calls.append((self.spec.name, batch_id))
        if len(calls) == 3:
            raise OSError("made up for the test")
        add(self, events, batch_id)

    monkeypatch.setattr(MinuteLedger, "add", fail_once)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert calls == [("TRAFFIC", 0), ("THREAT", 0), ("TRAFFIC", 1), ("TRAFFIC", 1), ("THREAT", 1)]
    assert sorted(r.line_id for r in spark.read.parquet(f"{scratch}/traffic_log").collect()) == list(range(7))
    got = MinuteLedger(f"{scratch}/{TRAFFIC.rollup_topic}").totals(spark)
    assert [t[:2] for t in totals(got)] == [("00:00", 3), ("00:15", 1), ("00:20", 1), ("00:21", 1)]


def test_rollup_without_events_is_empty(spark, scratch):
    spark.createDataFrame([(1, datetime(2024, 1, 1), "r", "no record")], SCHEMA) \
        .write.parquet(f"{scratch}/landing")
    lines = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing")
    for _ in range(2):
        assert streams.rollup_totals(lines, f"{scratch}/rollup").collect() == []


def test_event_feed_resumes_with_new_lines(spark, scratch):
    for end in (2, 4):
        land_minutes(spark, f"{scratch}/landing", LATE_CASE[:end])
        lines = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing/*")
        feeds.start_event_feed(lines, f"{scratch}/events", f"{scratch}/checkpoint").awaitTermination()
    ids = [r.line_id for r in spark.read.parquet(f"{scratch}/events").collect()]
    assert sorted(ids) == list(range(7))


def test_live_fanout_runs_every_query(spark, sf001, scratch):
    rows = {r["query"]: r["rows"] for r in streams.live_fanout(spark, sf001, f"{scratch}/live").collect()}
    assert set(rows) == {"traffic_log", "threat_log", "traffic_windowed_appearance",
                         "threat_windowed_appearance"} and min(rows.values()) > 0
    debug = streams.live_fanout(spark, sf001, f"{scratch}/debug", debug=True)
    assert {r["query"]: r["rows"] for r in debug.collect()} == {
        n: rows[n] for n in ("traffic_log", "threat_log")}


def test_event_feed_restart_adds_nothing(spark, scratch):
    sf = f"{data_root()}/sf0.001"
    first = streams.traffic_event_feed(spark, sf, folder=scratch).count()
    again = streams.traffic_event_feed(spark, sf, folder=scratch).count()
    assert first == again > 0


def test_running_counts_restart_keeps_totals(spark, scratch):
    sf = f"{data_root()}/sf0.001"
    first = {r.host: r.event_count for r in streams.running_host_counts(spark, sf, scratch).collect()}
    again = {r.host: r.event_count for r in streams.running_host_counts(spark, sf, scratch).collect()}
    assert first == again and sum(first.values()) > 0


def test_session_state_carries_across_files(spark, scratch):
    sf = f"{data_root()}/sf0.001"
    lines = spark.read.parquet(f"{sf}/ldap_logs.parquet")
    landing = f"{scratch}/landing"
    names = [r.file_name for r in directory.rotated_log_scan(spark, sf)
             .groupBy("file_name").agg(F.min("seq").alias("s")).orderBy("s").collect()]
    for i, name in enumerate(names):
        part = f"{landing}/f{i:03d}"
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            t = 1_700_000_000 + i
            os.utime(os.path.join(part, f), (t, t))
    stream = (spark.readStream.schema("file_name string, line_no bigint, line string")
              .option("maxFilesPerTrigger", 1).parquet(f"{landing}/*"))
    log = SessionLog(scratch)
    log.start(stream, f"{scratch}/ck").awaitTermination()
    got = sorted(map(tuple, log.sessions(spark).collect()), key=str)
    want = sorted(map(tuple, directory.session_table(spark, sf).collect()), key=str)
    assert got == want and len(got) > 0


def test_vector_feed_redelivers_rewritten_period(spark, scratch):
    sf = f"{data_root()}/sf0.01"
    feed = streams.vector_feed(spark, sf, folder=scratch)
    per_write = {r.write_no: r.n for r in feed.groupBy("write_no").agg(F.count("*").alias("n")).collect()}
    assert set(per_write) == {1, 2, 3} and per_write[2] == per_write[3]


def test_flow_transcode_round_trips_through_json(spark, scratch):
    sf = f"{data_root()}/sf0.001"
    as_json = streams.flow_line_stream(spark, sf, folder=f"{scratch}/json", fmt="json")
    as_parquet = streams.flow_line_stream(spark, sf, folder=f"{scratch}/parquet")
    assert sorted(map(tuple, as_json.collect()), key=str) == \
        sorted(map(tuple, as_parquet.collect()), key=str)


def test_vector_feed_messages_round_trip(spark, scratch):
    sf = f"{data_root()}/sf0.01"
    feed = streams.vector_feed(spark, sf, folder=scratch).where("write_no = 2").collect()
    table = {r.host: r for r in spark.read.parquet(f"{scratch}/vectors")
             .where("end = TIMESTAMP'2026-03-10 12:00:00'").collect()}
    assert len(feed) == len(table) > 0
    for msg in feed:
        key, value = json.loads(msg.msg_key), json.loads(msg.msg_value)
        row = table[msg.host]
        assert key == {"host": row.host, "start": "2026-03-10T06:00:00.000Z",
                       "end": "2026-03-10T12:00:00.000Z"}
        for f in ("appearance", "bytes_received", "bytes_sent"):
            assert value[f] == list(row[f])


def test_sessions_carry_live_connections_from_run_to_run(spark, scratch):
    """Connection 5 is silent for nine seconds; a bind of unknown time keeps 7 alive."""
    from tests.test_sessions import BIND, CLOSE, OPEN

    runs = [[OPEN.format(t="Dec 30 01:00:00", c=c, ip=c - 4) for c in (5, 6, 7)],
            [CLOSE.format(t="Dec 30 01:00:05", c=6), BIND.format(t="Dec 30 01:00:05", c=7, cn="a", ou="x")],
            [CLOSE.format(t="Dec 30 01:00:09", c=5), CLOSE.format(t="Dec 30 01:00:09", c=7)]]

    def closed(idle_seconds, repeat=False):
        log = SessionLog(f"{scratch}/{idle_seconds}{repeat}", idle_seconds)
        for n, lines in enumerate(runs):
            rows = [(f"c/slapd.log.{9 - n}", k, line) for k, line in enumerate(lines)]
            for _ in range(1 + repeat):
                log.add(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), n)
        return sorted((r.connection_id, r.cn) for r in log.sessions(spark).collect())

    assert closed(None) == closed(None, repeat=True) == [("5", None), ("6", None), ("7", "a")]
    assert closed(4) == [("6", None), ("7", "a")]


def test_two_vector_writes_between_feeds_stay_two(spark, scratch):
    rows = spark.createDataFrame([(None, datetime(2026, 1, 1), datetime(2026, 1, 1, 6), [0.5])],
                                 "host string, start timestamp, end timestamp, appearance array<double>")
    for writes in (2, 1):
        for _ in range(writes):
            streams.record_write(rows, f"{scratch}/writes")
        streams.start_vector_feed(spark, f"{scratch}/writes", f"{scratch}/feed", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/feed").orderBy("write_no").collect()
    assert [r.write_no for r in got] == [1, 2, 3]
    assert json.loads(got[0].msg_key)["host"] is None and json.loads(got[0].msg_value)["host"] is None
