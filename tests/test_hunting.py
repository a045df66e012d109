"""Hand cases of spreading threats and of the traffic around serious events."""

from datetime import datetime, timedelta

from logvec.operators import hunting, identities
from logvec.session import ensure_context_checkpoint_dir

T0 = datetime(2026, 3, 1, 11, 55)
THREAT = ("line_id bigint, host string, threat_id string, severity string, receive_time_timestamp timestamp")
TRAFFIC = ("host string, source_address string, destination_address string, action string, "
           "bytes_sent bigint, start_time_timestamp timestamp")
A, B, C, D = [f"10.20.0.{i}" for i in range(1, 5)]


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def contact(source, target, seconds, action="allow", sent=1):
    return source, source, target, action, sent, at(seconds)


def test_threat_spreads_forward_in_time_only(spark):
    ensure_context_checkpoint_dir(spark)
    threats = spark.createDataFrame([(1, A, "x", "critical", at(100)), (2, D, "x", "high", at(0)),
                                     (3, C, "x", "critical", at(900))], THREAT)
    traffic = spark.createDataFrame([
        contact(A, B, 50), contact(A, B, 100), contact(B, C, 300), contact(C, A, 400), contact(B, D, 99),
        contact(B, D, 500, "deny"), contact(C, "8.8.8.8", 600), contact(A, B, 700)], TRAFFIC)
    got = {r.host: (r.reached_at, r.is_seed) for r in hunting.contact_trace(threats, traffic).collect()}
    assert got == {A: (at(100), True), B: (at(100), False), C: (at(300), True)}


def test_context_counts_both_sides_across_an_hour(spark):
    t = 300  # on the hour
    threats = spark.createDataFrame([(1, A, "x", "high", at(t)), (2, B, "x", "critical", at(t)),
                                     (3, None, "x", "high", at(t)), (4, A, "x", "low", at(t))], THREAT)
    most = 2**63 - 1
    traffic = spark.createDataFrame([
        contact(A, B, t - 601), contact(A, B, t - 600, sent=most), contact(A, C, t - 1, sent=most),
        contact(A, C, t, sent=None), contact(A, D, t + 599), contact(A, D, t + 599), contact(A, "x", t + 600)], TRAFFIC)
    got = {r.line_id: tuple(r)[5:] for r in hunting.threat_context(threats, traffic).collect()}
    assert got == {1: (2, 3, 2 * most, 2, 1), 2: (0, 0, 0, 0, 0), 3: (0, 0, 0, 0, 0)}


SESSIONS = "source_ip string, started_time timestamp, cn string, ou string"
USE = "host string, start_time_timestamp timestamp, bytes_sent bigint, bytes_received bigint"
LINES = "line_digest string, host string, threat_id string, severity string, receive_time_timestamp timestamp"


def test_incidents_end_after_half_an_hour_of_quiet(spark):
    ensure_context_checkpoint_dir(spark)
    threats = spark.createDataFrame([
        ("a", A, "x", "low", at(0)), ("a", A, "x", "low", at(0)), ("b", A, "y", "High", at(1800)),
        ("c", A, None, "medium", at(3600)), ("d", A, "x", None, at(5401)), ("e", None, "x", "low", at(9)),
        ("f", B, "x", "critical", None)], LINES)
    # Made-up people at made-up addresses.
    sessions = spark.createDataFrame([(A, at(-5), "ann", "lab"), (A, at(-5), "Zoe", "lab"), (A, at(2000), "bob", "it"),
                                      (A, at(3000), None, "it")], SESSIONS)
    got = sorted(tuple(r) for r in hunting.incidents(threats, sessions).collect())
    assert got == [(A, at(0), at(3600), 3, 2, "medium", "ann", "lab", at(-5)),
                   (A, at(5401), at(5401), 1, 1, None, "bob", "it", at(2000))]


def test_usage_adds_up_to_all_events(spark):
    ensure_context_checkpoint_dir(spark)
    most = 2**63 - 1
    traffic = spark.createDataFrame([(A, at(0), 1, 1), (A, at(10), most, None), (A, at(11), most, 2), (B, at(11), 5, 5),
                                     (None, at(12), None, None), (A, None, 7, 7)], USE)
    sessions = spark.createDataFrame([(A, at(10), "ann", "lab"), (B, at(5), "ann", "lab"), (None, at(0), "bob", "it")],
                                     SESSIONS)
    got = {r.cn: tuple(r)[2:] for r in identities.traffic_usage(traffic, sessions).collect()}
    assert got == {"ann": (3, 2, 2 * most + 5, 7), None: (2, 1, 1, 1)}


def test_clockwork_needs_ten_gaps_and_four_steady_in_five(spark):
    def pair(peer, gaps):
        return [contact(A, peer, sum(gaps[:n])) for n in range(len(gaps) + 1)] * 2

    traffic = spark.createDataFrame([
        *pair("even", [100] * 8 + [110, 90]), *pair("short", [100] * 9), *pair("loose", [100] * 7 + [111, 300, 5]),
        *pair("mostly", [4000] * 8 + [1, 9]), *pair(A, [100] * 20)], TRAFFIC)
    got = {r.peer: (r.gaps, r.steady_gaps, r.typical_gap, r.last_contact)
           for r in hunting.clockwork_contacts(traffic).collect()}
    assert got == {"even": (10, 10, 100.0, at(1000)), "mostly": (10, 8, 4000.0, at(32_010))}
