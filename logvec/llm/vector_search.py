"""Exact nearest neighbours by cosine, with an int8 product to skip most pairs.

Queries are a stated set. They are dealt into blocks and all vectors into slabs, both of
bounded size, and a join brings each block together with each slab. Tiles of int8
products give each cosine with a bound on its quantisation error, pairs that cannot
enter a query's nearest are dropped, the rest are computed again in double
precision, and heaps keep the nearest of a slab. A window merges those of all slabs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rows import saved

# Components of the vectors in a block of queries and in a slab, about: what a task holds.
BLOCK_VALUES = 1 << 22
SLAB_VALUES = 1 << 20
QUERY_ROWS = 1024  # of a tile of products
TILE_ROWS = 2048
PAIRS_AT_ONCE = 50_000

PACKED = "length int, n int, ids binary, components binary"
FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vectors: pd.Series) -> np.ndarray:
    """Which vectors can be compared: not null, finite throughout, not all zero."""
    return np.fromiter((v is not None and len(v) > 0 and np.isfinite(w := np.asarray(v, float)).all()
                        and bool(w.any()) for v in vectors), bool, len(vectors))


class Tile:
    """Vectors of one length, their int8 form and the size of what it leaves out."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.exact = ids, vectors.astype(np.float64)
        peak = np.abs(self.exact).max(axis=1, keepdims=True)
        self.scaled = self.exact / peak  # keeps huge and tiny vectors inside a double's range
        self.norm = np.sqrt((self.scaled * self.scaled).sum(axis=1))
        unit = self.scaled / self.norm[:, None]
        step = np.abs(unit).max(axis=1, keepdims=True) / 127
        codes = np.rint(unit / step).astype(np.int8)
        self.codes, self.step = codes, step[:, 0]
        kept = codes * step
        self.kept = np.sqrt((kept * kept).sum(axis=1))
        self.lost = np.sqrt(((unit - kept) ** 2).sum(axis=1))


def bounded_cosines(a: Tile, b: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Cosines from int8 codes, and how far each may be from the true one.

    The codes are multiplied as floats, which is exact below 2**24, in slices of
    1,000 components; the bound adds a little for the rounding of the sum.
    """
    product = np.zeros((len(a.ids), len(b.ids)), np.float64)
    for k in range(0, a.codes.shape[1], 1000):
        product += a.codes[:, k:k + 1000].astype(np.float32) @ b.codes[:, k:k + 1000].T.astype(np.float32)
    near = product * a.step[:, None] * b.step
    error = a.kept[:, None] * b.lost + a.lost[:, None] * b.kept + a.lost[:, None] * b.lost
    return near, error + 1e-9


def exact_cosines(a: Tile, i: np.ndarray, b: Tile, j: np.ndarray) -> np.ndarray:
    out = np.empty(len(i))
    for k in range(0, len(i), PAIRS_AT_ONCE):
        x, y = i[k:k + PAIRS_AT_ONCE], j[k:k + PAIRS_AT_ONCE]
        out[k:k + PAIRS_AT_ONCE] = (a.scaled[x] * b.scaled[y]).sum(axis=1) / (a.norm[x] * b.norm[y])
    return out


def search_tile(queries: Tile, tile: Tile, k: int, heaps: list[list]) -> None:
    """Bring each query's heap of (score, -vec_id) up to date with one tile."""
    near, error = bounded_cosines(queries, tile)
    floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    own = queries.ids[:, None] == tile.ids
    low = np.where(own, -np.inf, near - error)
    if low.shape[1] > k:
        floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
    i, j = np.nonzero((near + error >= floor[:, None]) & ~own)
    score = exact_cosines(queries, i, tile, j)
    order = np.lexsort((tile.ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    for q, v, s in zip(i[rank < k].tolist(), tile.ids[j[rank < k]].tolist(), score[rank < k].tolist()):
        if len(heaps[q]) < k:
            heapq.heappush(heaps[q], (s, -v))
        else:
            heapq.heappushpop(heaps[q], (s, -v))


def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The usable vectors of each batch, those of one length in one row."""
    for batch in batches:
        batch = batch[usable(batch["embedding"])]
        rows = []
        for length, same in batch.groupby(batch["embedding"].map(len)):
            vectors = np.stack(same["embedding"].tolist())
            if vectors.dtype != np.float32:
                vectors = vectors.astype(np.float64)
            rows.append((length, len(same), same["vec_id"].to_numpy(np.int64).tobytes(), vectors.tobytes()))
        yield pd.DataFrame(rows, columns=["length", "n", "ids", "components"])


def tiles(part: pd.DataFrame, rows: int) -> Iterator[Tile]:
    """Packed vectors as tiles of one length and at most ``rows`` vectors each."""
    for length, same in part.groupby("length"):
        ids = np.concatenate([np.frombuffer(i, np.int64) for i in same["ids"]])
        vectors = np.concatenate([np.frombuffer(c, f"f{len(c) // (n * length)}").reshape(n, length)
                                  for n, c in zip(same["n"], same["components"])])
        for k in range(0, len(ids), rows):
            yield Tile(ids[k:k + rows], vectors[k:k + rows])


def search(block: pd.DataFrame, slab: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of a slab to each query of a block."""
    found, others = [], list(tiles(slab, TILE_ROWS))
    for queries in tiles(block, QUERY_ROWS):
        heaps = [[] for _ in queries.ids]
        for tile in others:
            if tile.exact.shape[1] == queries.exact.shape[1]:
                search_tile(queries, tile, k, heaps)
        found += [(q, -v, s) for q, heap in zip(queries.ids.tolist(), heaps) for s, v in heap]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def dealt(vectors: DataFrame, name: str, values: int) -> tuple[DataFrame, int]:
    """Vectors packed and dealt into groups of about ``values`` components, and how many groups.

    They are written first, so that a task that is run again deals them alike.
    """
    rows = saved(vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL").mapInPandas(packed, PACKED),
                 f"vectors-by-{name}")
    groups = 1 + (rows.agg(F.sum(F.col("length").cast("bigint") * F.col("n"))).first()[0] or 0) // values
    return rows.withColumn(name, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))), groups


def every(groups: int) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block_values: int = BLOCK_VALUES,
            slab_values: int = SLAB_VALUES) -> DataFrame:
    """Each query's ``k`` nearest other vectors: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``. The score is the cosine in
    double precision; ties go to the smaller ``vec_id``. A query's own ``vec_id``
    is never among its results. Rows without ``vec_id`` and vectors that are null, empty,
    zero or hold null or non-finite components take no part, and vectors are only
    compared with those of their length. Rows that repeat a ``vec_id`` are vectors of
    their own. Without usable queries the result is empty.
    """
    asked, blocks = dealt(queries, "block", block_values)
    others, slabs = dealt(vectors, "slab", slab_values)
    asked = asked.withColumn("slab", F.explode(every(slabs)))
    others = others.withColumn("block", F.explode(every(blocks)))
    found = (asked.groupBy("block", "slab").cogroup(others.groupBy("block", "slab"))
             .applyInPandas(lambda a, b: search(a, b, k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
