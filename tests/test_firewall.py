"""Hand cases for firewall line routing, parsing and host attribution."""

from pyspark.sql import functions as F

from logvec.operators import firewall
from logvec.specs import THREAT, TRAFFIC


def traffic_line(src, dst, sent="120", received="300", start="2024/01/01 00:00:10", extra=None):
    fields = [""] * 67
    fields[0] = "<14>Jan  1 00:00:13 fw-1 1"
    fields[3], fields[4], fields[7], fields[8] = "TRAFFIC", "end", src, dst
    fields[14], fields[24], fields[25], fields[29], fields[30] = "dns", "50412", "53", "udp", "allow"
    fields[32], fields[33], fields[35] = sent, received, start
    fields[44], fields[45], fields[46] = "1", "2", "aged-out"
    for i, v in (extra or {}).items():
        fields[i] = v
    return ",".join(fields)


def threat_line(src, dst, url="a.example/x", severity="high", received="2024/01/01 00:00:13"):
    fields = [""] * 78
    fields[0] = "<14>Jan  1 00:00:13 fw-1 1"
    fields[1], fields[3], fields[4], fields[7], fields[8] = received, "THREAT", "url", src, dst
    fields[31], fields[32], fields[34] = url, "Example Probe(1001)", severity
    return ",".join(fields)


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


def test_routing_uses_field_three_only(spark):
    df = lines(spark, [
        traffic_line("10.20.0.1", "203.0.113.1"),
        threat_line("198.51.100.1", "10.20.0.1", url='"x.example/TRAFFIC,y"'),
        "<14>Jan  1 00:00:13 fw-1 1,2024/01/01,1,SYSTEM,general,x,TRAFFIC resumed",
        None, "", "last message repeated 2 times"])
    got = {r.line_id: r.log_type for r in firewall.route_log_type(df).collect()}
    assert got == {0: "TRAFFIC", 1: "THREAT"}


def test_quoted_url_does_not_shift_threat_fields(spark):
    df = lines(spark, [threat_line("198.51.100.1", "10.20.0.1", url='"a.example/x,y"')])
    row = firewall.parse_events(df, THREAT).collect()[0]
    assert (row.threat_id, row.severity, row.host) == ("Example Probe(1001)", "high", "10.20.0.1")


def test_counters_and_short_lines(spark):
    cut = ",".join(traffic_line("10.20.0.1", "203.0.113.1").split(",")[:34])
    df = lines(spark, [traffic_line("10.20.0.1", "203.0.113.1", sent="3000000000"),
                       traffic_line("10.20.0.1", "203.0.113.1", sent="x", received="NaN"),
                       traffic_line("10.20.0.1", "203.0.113.1", sent="99999999999999999999"),
                       cut])
    rows = {r.line_id: r for r in firewall.parse_events(df, TRAFFIC).collect()}
    assert rows[0].bytes_sent == 3000000000
    assert rows[1].bytes_sent is None and rows[1].bytes_received is None
    assert rows[2].bytes_sent is None
    assert rows[3].start_time_timestamp is None and rows[3].bytes_received == 300


def test_host_attribution_keeps_destination_fallback(spark):
    pairs = [("10.20.0.1", "203.0.113.1"), ("203.0.113.1", "10.20.0.1"),
             ("10.20.0.1", "10.20.0.2"), ("198.51.100.1", "203.0.113.1"),
             ("10.20.0.1\n", None), ("10.20.300.1", "x"), ("10.200.0.1", "y"), ("10.20.01.1", "z")]
    df = lines(spark, [traffic_line(s, d or "") for s, d in pairs])
    got = [r.host for r in firewall.parse_events(df, TRAFFIC).orderBy("line_id").collect()]
    assert got == ["10.20.0.1", "10.20.0.1", "10.20.0.1", "203.0.113.1", None, "x", "y", "z"]


def test_event_time_parsing(spark):
    df = lines(spark, [traffic_line("10.20.0.1", "a", start=s) for s in
                       ("2024/01/01 00:00:10", "2024-01-01T00:00:10", "2024/02/30 00:00:00", "")])
    got = [r.start_time_unix_ts for r in firewall.parse_events(df, TRAFFIC).orderBy("line_id").collect()]
    assert got == [1704067210, None, None, None]


def test_reject_reasons(spark):
    df = lines(spark, [None, "", "junk", traffic_line("10.20.0.1", "a", start="bad"),
                       threat_line("a", "b", received="bad"), traffic_line("10.20.0.1", "a", sent="x")])
    got = {r.line_id: r.reason for r in firewall.reject_lines(df).collect()}
    assert got == {0: "empty", 1: "empty", 2: "other_type", 3: "bad_time", 4: "bad_time"}


def test_duplicate_deliveries_per_relay(spark):
    df = spark.createDataFrame(
        [(1, "a", "x"), (2, "a", "x"), (3, "a", "x"), (4, "a", ""), (5, "a", None),
         (6, "b", "x"), (7, None, "y"), (8, None, "y")], "line_id bigint, relay string, value string")
    got = {r.relay: (r.line_count, r.repeated_lines)
           for r in firewall.duplicate_deliveries(df).collect()}
    assert got == {"a": (5, 2), "b": (1, 0), None: (2, 1)}


def test_no_python_in_batch_parse_plan(spark):
    df = lines(spark, [traffic_line("10.20.0.1", "a")])
    plan = firewall.parse_events(df, TRAFFIC)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_time_is_utc_regardless_of_zone(spark):
    df = lines(spark, [traffic_line("10.20.0.1", "a")])
    row = firewall.parse_events(df, TRAFFIC).select(
        F.date_format("start_time_timestamp", "HH:mm:ss").alias("t")).collect()[0]
    assert row.t == "00:00:10"


def test_random_records_split_back_to_their_fields(spark):
    import random

    from logvec.functions import delimited_field, split_record

    rng = random.Random(5)
    alphabet = "ab c,.:/-_()=?&xyz0123"
    records = []
    for _ in range(300):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))
                  for _ in range(rng.randint(1, 50))]
        line = ",".join(f'"{f}"' if "," in f else f for f in fields)
        records.append((line, fields))
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(records)],
                               "line_id bigint, value string")
    width = max(len(f) for _, f in records)
    got = df.select("line_id", *[delimited_field(split_record(F.col("value")), i).alias(f"f{i}")
                                 for i in range(width + 1)]).orderBy("line_id").collect()
    for row, (_, fields) in zip(got, records):
        want = [f or None for f in fields] + [None] * (width + 1 - len(fields))
        assert list(row)[1:] == want


def test_relay_delay_report_close_to_exact(spark, sf01):
    from logvec.plans import firewall as firewall_jobs
    from tests.compare import duck

    got = {(r.relay, r.hour_start): r for r in firewall_jobs.relay_delay_report(spark, sf01).collect()}
    con = duck(sf01)
    want = con.sql(firewall_jobs.RELAY_DELAY_EXACT_SQL).fetchall()
    assert len(got) == len(want) > 0
    for relay, hour, lines, p50, p95, mx, late in want:
        row = got[(relay, hour)]
        assert (row.lines, row.max_delay_s, row.late_lines) == (lines, mx, late)
        for approx, exact in ((row.p50_delay_s, p50), (row.p95_delay_s, p95)):
            assert abs(approx - exact) <= max(1, 0.01 * abs(exact))
