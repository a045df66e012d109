"""Neighbours in time: the same as sorting each key, also across stretches and for null keys."""

import random
from datetime import datetime, timedelta, timezone

from logvec.operators.timeline import with_latest, with_previous

T0 = datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc)


def made_up_times(seed, n):
    draw = random.Random(seed)
    spans = (50, 7_200, 400_000)
    return [(draw.choice(["a", "b", None]), T0 + timedelta(seconds=draw.randrange(draw.choice(spans)))) for _ in range(n)]


def plain(t):
    return t and t.replace(tzinfo=timezone.utc)


def test_previous_time_of_each_key(spark):
    rows = made_up_times(1, 300)
    got = {(r.key, plain(r.at)): plain(r.previous)
           for r in with_previous(spark.createDataFrame(rows, "key string, at timestamp"), ["key"], "at").collect()}
    want = {}
    for key in {k for k, _ in rows}:
        times = sorted({t for k, t in rows if k == key})
        want |= {(key, t): before for t, before in zip(times, [None, *times])}
    assert got == want


def test_latest_mark_at_or_before_an_event(spark):
    events = [(n, *row) for n, row in enumerate(made_up_times(2, 300))]
    marks = {row: f"m{n}" for n, row in enumerate(made_up_times(3, 40)) if row[0]}
    found = with_latest(spark.createDataFrame(events, "id int, key string, at timestamp"),
                        spark.createDataFrame([(*k, m) for k, m in marks.items()], "key string, at timestamp, mark string"),
                        "key", "at", "mark")
    got = {r.id: r.mark for r in found.collect()}
    want = {n: max(((t, m) for (k, t), m in marks.items() if k == key and t <= at), default=(None, None))[1]
            for n, key, at in events}
    assert got == want and found.columns == ["id", "key", "at", "mark"]
