"""Hand cases and a brute-force check for directory-proxy sessions."""

from datetime import datetime

import pytest

from logvec.operators import sessions
from tests.conftest import data_root

OPEN = "{t} proxy1 slapd[7]: conn={c} fd=12 ACCEPT from IP=10.20.0.{ip}:5041{ip} (IP=0.0.0.0:389)"
BIND = '{t} proxy1 slapd[7]: conn={c} op=0 BIND dn="cn={cn},ou={ou},o=example" method=128'
CLOSE = "{t} proxy1 slapd[7]: conn={c} fd=12 closed"


def log(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def run(spark, files):
    return sorted(tuple(r) for r in sessions.ldap_sessions(log(spark, files)).collect())


def test_year_rollover_and_padded_day(spark):
    got = run(spark, {"c/slapd.log.1": [
        OPEN.format(t="Dec 31 23:59:58", c=1001, ip=1),
        BIND.format(t="Dec 31 23:59:59", c=1001, cn="u1", ou="staff"),
        CLOSE.format(t="Jan  1 00:00:02", c=1001)]})
    assert got == [("1001", "10.20.0.1", "50411", datetime(2019, 12, 31, 23, 59, 58),
                    datetime(2020, 1, 1, 0, 0, 2), "u1", "staff")]


def test_first_open_wins_last_bind_wins(spark):
    got = run(spark, {"c/slapd.log.1": [
        OPEN.format(t="Dec 30 01:00:00", c=5, ip=1), OPEN.format(t="Dec 30 01:00:01", c=5, ip=2),
        BIND.format(t="Dec 30 01:00:02", c=5, cn="a", ou="x"),
        BIND.format(t="Dec 30 01:00:03", c=5, cn="b", ou="y"),
        CLOSE.format(t="Dec 30 01:00:04", c=5)]})
    assert [(g[1], g[3].second, g[5], g[6]) for g in got] == [("10.20.0.1", 0, "b", "y")]


def test_bind_before_open_and_stray_close(spark):
    got = run(spark, {"c/slapd.log.1": [
        BIND.format(t="Dec 30 01:00:00", c=6, cn="a", ou="x"), OPEN.format(t="Dec 30 01:00:01", c=6, ip=1),
        CLOSE.format(t="Dec 30 01:00:02", c=6), CLOSE.format(t="Dec 30 01:00:03", c=6)]})
    assert [(g[5], g[6]) for g in got] == [(None, None)]


def test_id_reuse_gives_separate_sessions(spark):
    got = run(spark, {"c/slapd.log.1": [
        OPEN.format(t="Dec 30 01:00:00", c=7, ip=1), CLOSE.format(t="Dec 30 01:00:01", c=7),
        OPEN.format(t="Dec 30 01:00:02", c=7, ip=2), CLOSE.format(t="Dec 30 01:00:03", c=7),
        OPEN.format(t="Dec 30 01:00:04", c=7, ip=3)]})
    assert [g[1] for g in got] == ["10.20.0.1", "10.20.0.2"]


def test_sessions_cross_rotated_files_in_numeric_order(spark):
    got = run(spark, {"c/slapd.log.10": [OPEN.format(t="Dec 30 01:00:00", c=8, ip=1)],
                      "c/slapd.log.9": [CLOSE.format(t="Dec 30 02:00:00", c=8)]})
    assert len(got) == 1 and got[0][4] == datetime(2019, 12, 30, 2, 0)


def test_bind_with_digit_in_ou_is_not_a_bind(spark):
    got = run(spark, {"c/slapd.log.1": [
        OPEN.format(t="Dec 30 01:00:00", c=9, ip=1),
        BIND.format(t="Dec 30 01:00:01", c=9, cn="a", ou="2019"),
        CLOSE.format(t="Dec 30 01:00:02", c=9)]})
    assert [(g[5], g[6]) for g in got] == [(None, None)]


def test_open_needs_proxy1_and_a_readable_time(spark):
    got = run(spark, {"c/slapd.log.1": [
        OPEN.format(t="Dec 30 01:00:00", c=11, ip=1).replace("proxy1", "proxy2"),
        OPEN.format(t="Feb 30 01:00:00", c=12, ip=1),
        CLOSE.format(t="Dec 30 01:00:02", c=11), CLOSE.format(t="Dec 30 01:00:02", c=12)]})
    assert got == []


def test_hot_connection_id_spread_over_ranges(spark):
    lines, want = [], []
    for i in range(600):
        t = f"Dec 30 {i // 60:02d}:{i % 60:02d}:00"
        lines += [OPEN.format(t=t, c=42, ip=i % 9), BIND.format(t=t, c=42, cn=f"u{i}", ou="staff"),
                  CLOSE.format(t=t, c=42)]
        want.append(("42", datetime(2019, 12, 30, i // 60, i % 60), f"u{i}", "staff"))
        if i % 50 == 0:
            lines += [OPEN.format(t=t, c=1000 + i, ip=1), CLOSE.format(t=t, c=1000 + i)]
            want.append((str(1000 + i), datetime(2019, 12, 30, i // 60, i % 60), None, None))
    half = len(lines) // 2
    files = {"c/slapd.log.2": lines[:half], "c/slapd.log.1": lines[half:]}
    got = sessions.ldap_sessions(log(spark, files)).collect()
    assert all(r.started_time == r.finished_time for r in got)
    assert sorted(((r.connection_id, r.started_time, r.cn, r.ou) for r in got), key=str) == sorted(want, key=str)


def test_an_open_cut_off_after_the_port_is_none(spark):
    cut = OPEN.format(t="Dec 30 01:00:00", c=9, ip=1).split(" (")[0]
    assert run(spark, {"c/slapd.log.1": [cut, CLOSE.format(t="Dec 30 01:00:01", c=9)]}) == []
