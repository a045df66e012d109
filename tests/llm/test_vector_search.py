import numpy as np
import pytest

from logvec.llm import vector_search
from logvec.llm.vector_search import Tile, bounded_cosines, nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, queries, k):
    out = []
    for q, a in queries:
        scored = []
        for v, b in rows:
            if v != q and len(a) == len(b):
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                scored.append((-float(x @ y / np.sqrt(x @ x) / np.sqrt(y @ y)), v))
        out += [(q, n + 1, v, -s) for n, (s, v) in enumerate(sorted((round(s, 12), v) for s, v in scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(50, 700), (1 << 22, 1 << 20)])
def test_equals_brute_force(spark, sizes):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 24)) * 10.0 ** rng.integers(-9, 9, (400, 1))
    vectors[100:160] = vectors[7]  # copies: ties go to the smaller id
    vectors[200:220] = vectors[0] + rng.normal(size=(20, 24)) * 1e-3 * np.abs(vectors[0]).max()
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900, [1.0, 2.0]), (950, [2.0, 1.0])]
    odd = [(500, None), (550, []), (600, [0.0] * 24), (650, [float("nan")] * 24), (700, [None] * 24),
           (750, [float("inf")] + [1.0] * 23), (None, [1.0] * 24)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], SCHEMA).repartition(5)
    got = nearest(df, df.filter("vec_id % 50 = 0"), 5, *sizes).collect()
    want = brute_force(rows, [r for r in rows if r[0] % 50 == 0], 5)
    assert sorted((r[0], r[1], r[2]) for r in got) == [w[:3] for w in want]
    assert np.allclose([r.score for r in sorted(got)], [w[3] for w in want], atol=1e-11)


def test_error_bound_holds():
    rng = np.random.default_rng(5)
    a, b = (Tile(np.arange(60), rng.standard_t(2, size=(60, 1500))) for _ in range(2))
    near, error = bounded_cosines(a, b)
    true = (a.scaled / a.norm[:, None]) @ (b.scaled / b.norm[:, None]).T
    assert (np.abs(near - true) <= error).all() and error.max() < 0.2


def test_pairs_are_taken_in_slices(monkeypatch):
    monkeypatch.setattr(vector_search, "PAIRS_AT_ONCE", 7)
    t = Tile(np.arange(9), np.eye(9) + 0.1)
    i = np.repeat(np.arange(9), 9)
    assert (vector_search.exact_cosines(t, i, t, np.tile(np.arange(9), 9)) <= 1 + 1e-12).all()


def test_no_queries(spark):
    df = spark.createDataFrame([(1, [1.0], 0)], SCHEMA)
    assert nearest(df, df.filter("vec_id = 0")).count() == 0


def test_repeated_rows_are_vectors_of_their_own(spark):
    rows = [(0, [1.0, 0.0], 0)] * 2 + [(7, [1.0, 1.0], 0)] * 3 + [(8, [0.0, 1.0], 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = nearest(df, df.filter("vec_id = 8").limit(1), 4).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [7, 7, 7, 0]


def test_no_vectors(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest(df, df).count() == 0
