"""Hand cases for the zero-filled, min-max scaled vector kernel and rollups."""

import json
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from logvec.operators import vectors


def points(spark, rows):
    return spark.createDataFrame(rows, "host string, slot int, v bigint")


def dense(spark, rows, n, scale=True):
    out = vectors.slot_vectors(points(spark, rows), ["host"], "slot", n, ("v",), scale)
    return {r.host: r.v for r in out.collect()}


def test_gap_fill_and_scale(spark):
    assert dense(spark, [("a", 0, 2), ("a", 2, 6)], 4) == {"a": pytest.approx([1 / 3, 0, 1, 0])}


def test_full_series_scale(spark):
    got = dense(spark, [("a", i, v) for i, v in enumerate([2, 4, 6, 10])], 4)
    assert got == {"a": pytest.approx([0, 0.25, 0.5, 1])}


def test_constant_series_is_zero(spark):
    assert dense(spark, [("a", i, 5) for i in range(4)], 4) == {"a": [0.0] * 4}


def test_null_counts_as_zero_and_unscaled(spark):
    got = dense(spark, [("a", 1, None), ("a", 3, 7)], 5, scale=False)
    assert got == {"a": [0.0, 0.0, 0.0, 7.0, 0.0]}


def test_lookback_bounds_are_half_open(spark):
    minutes = spark.createDataFrame(
        [("h", datetime(2026, 3, 10, 6, 0), 1), ("h", datetime(2026, 3, 10, 11, 59), 3),
         ("h", datetime(2026, 3, 10, 12, 0), 9), ("silent", datetime(2026, 3, 10, 13, 0), 1)],
        "host string, window_start timestamp, appearance bigint")
    out = vectors.lookback_vectors(minutes, datetime(2026, 3, 10, 12, 0), 6, ("appearance",)).collect()
    assert [r.host for r in out] == ["h"]
    v = out[0].appearance
    assert len(v) == 360 and v[0] == pytest.approx(1 / 3) and v[359] == 1.0 and sum(v[1:359]) == 0


def test_hopping_periods_hold_each_minute_twice(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 10, 16, 30),)], "t timestamp")
    ends = sorted(r.end for r in vectors.with_hopping_ends(df, "t").collect())
    assert ends == [datetime(2026, 3, 10, 18, 0), datetime(2026, 3, 10, 21, 0)]


def test_severity_levels_exact_text(spark):
    df = spark.createDataFrame([("a", "high"), ("a", "high"), ("a", "low"), ("a", "informational"),
                                ("b", "informational"), ("b", "High"), ("b", None)],
                               "host string, severity string")
    got = {r.host: r.f for r in df.groupBy("host").agg(
        vectors.severity_vector(F.col("severity")).alias("f")).collect()}
    assert got == {"a": [1, 0, 2, 0], "b": [0, 0, 0, 0]}


def test_random_series_match_numpy_grid(spark):
    rng = np.random.default_rng(11)
    n_slots, rows, want = 60, [], {}
    for k in range(150):
        count = int(rng.integers(1, n_slots + 1))
        slots = rng.choice(n_slots, size=count, replace=False)
        values = rng.integers(-5, 50, size=count)
        grid = np.zeros(n_slots)
        for s_, v in zip(slots, values):
            if k % 7 == 0 and s_ % 3 == 0:
                rows.append((f"k{k}", int(s_), None))
            else:
                rows.append((f"k{k}", int(s_), int(v)))
                grid[s_] = v
        lo, hi = grid.min(), grid.max()
        want[f"k{k}"] = np.zeros(n_slots) if hi == lo else (grid - lo) / (hi - lo)
    got = dense(spark, rows, n_slots)
    assert set(got) == set(want)
    for key, v in got.items():
        assert len(v) == n_slots and all(0.0 <= x <= 1.0 for x in v)
        assert np.allclose(v, want[key], atol=1e-12)


def test_top_k_is_limited_before_the_shuffle(spark):
    from logvec.operators.ranking import top_k

    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    plan = top_k(df, ["g"], [F.desc("v")], 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def bus_message(msg_id, topic, published, host, minute, **values):
    at = {"receive_time_unix_ts" if topic == "threat_log" else "window_unix_ts": minute}
    return (msg_id, topic, datetime.fromtimestamp(published, timezone.utc).replace(tzinfo=None), "{}",
            json.dumps({"host": host, **at, **values}))


BUS = "msg_id bigint, topic string, publish_ts timestamp, msg_key string, msg_value string"
