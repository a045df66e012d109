"""Find benchmark passages in documents, reordered ones included.

Greedy string tiling on words: runs of words that a document shares with a
benchmark item are found from shared five-word seeds by rolling hashes, the
longest unmarked match is marked again and again, and the share of the item's
words under marks tells whether the document holds it. Since each word is marked
once and order does not matter, passages whose sentences were moved still count.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import texts

MIN_MATCH = 5
COVERAGE = 0.8
# Benchmark items are taken in blocks of about this many characters, each of
# which every task holds in memory.
BLOCK_CHARS = 8_000_000

WORD = re.compile(r"[^\W_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def seed_hashes(ids: np.ndarray, n: int = MIN_MATCH) -> np.ndarray:
    """Karp-Rabin hash of every run of ``n`` word numbers."""
    if len(ids) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(ids) - n + 1, np.uint64)
    for k in range(n):
        out = out * _BASE + ids[k:len(ids) - n + 1 + k].astype(np.uint64) + np.uint64(1)
    return out


class Passages:
    """A block of benchmark items, indexed by their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item, words(text or "")) for item, text in items]
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(w for _, ws in split for w in ws))}
        self.items = [(item, self.encode(ws)) for item, ws in split if len(ws) >= MIN_MATCH]
        pairs = [(h, n, at) for n, (_, ids) in enumerate(self.items)
                 for at, h in enumerate(seed_hashes(ids).tolist())]
        self.at = defaultdict(list)
        for h, n, at in pairs:
            self.at[h].append((n, at))
        self.seeds = np.array(sorted(self.at), np.uint64)

    def encode(self, ws: list[str]) -> np.ndarray:
        """Word numbers; a word that no item has is -1."""
        return np.array(list(map(self.numbers.get, ws, repeat(-1))), np.int64)

    def matches(self, ids: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """For each item that shares a seed with a document: where, in either."""
        found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        if len(self.seeds) and len(ids) >= MIN_MATCH:
            known = np.concatenate([[0], np.cumsum(ids >= 0)])
            starts = np.flatnonzero(known[MIN_MATCH:] - known[:-MIN_MATCH] == MIN_MATCH)
            if len(starts):
                hashes = seed_hashes(ids)[starts]
                at = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
                for k in np.flatnonzero(self.seeds[at] == hashes).tolist():
                    for item, there in self.at[int(hashes[k])]:
                        found[item].append((int(starts[k]), there))
        return found


def tile(doc: np.ndarray, item: np.ndarray, seeds: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the document, start in the item, length), longest first.

    Seeds on one diagonal are joined to maximal matches. The longest is marked,
    unless words of it are marked already; what is free of it then competes anew.
    """
    runs = []
    for d, i in sorted(seeds, key=lambda s: (s[0] - s[1], s[0])):
        if runs and runs[-1][0] - runs[-1][1] == d - i and d <= runs[-1][0] + runs[-1][2]:
            runs[-1][2] = d + MIN_MATCH - runs[-1][0]
        elif np.array_equal(doc[d:d + MIN_MATCH], item[i:i + MIN_MATCH]):
            runs.append([d, i, MIN_MATCH])
    heap = [(-n, d, i) for d, i, n in runs]
    heapq.heapify(heap)
    in_doc, in_item = set(), bytearray(len(item))
    tiles = []
    while heap:
        n, d, i = heapq.heappop(heap)
        free = [k for k in range(-n) if not in_item[i + k] and d + k not in in_doc]
        if len(free) == -n:
            tiles.append((d, i, -n))
            in_doc.update(range(d, d - n))
            in_item[i:i - n] = b"\1" * -n
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= MIN_MATCH:
                    heapq.heappush(heap, (start - k, d + free[start], i + free[start]))
                start = k
    return tiles


def covered(passages: Passages, text: str) -> Iterator[tuple[int, float, int]]:
    """Items that share words with ``text``: item, share of its words covered, tiles."""
    ids = passages.encode(words(text))
    for n, seeds in passages.matches(ids).items():
        item, own = passages.items[n]
        tiles = tile(ids, own, seeds)
        yield item, sum(t[2] for t in tiles) / len(own), len(tiles)


def passage_blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[Passages]:
    """Benchmark items brought to the driver one bounded block at a time."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= chars:
            yield Passages(block)
            block, size = [], 0
    if block:
        yield Passages(block)


def find_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, coverage, tiles.

    ``coverage`` is the least share of the item's words under tiles of five words
    or more. Items of fewer words, and null or empty texts on either side, match
    nothing. A pair is listed once for each row that holds it, so repeated rows
    repeat. Documents are read once for each block of items and never shuffled.
    """
    spark = docs.sparkSession
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id bigint, coverage double, tiles int"
    found = spark.createDataFrame([], schema)
    for passages in passage_blocks(benchmark):
        shared = spark.sparkContext.broadcast(passages)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, item, share, n) for doc, text in zip(batch["doc_id"], batch["text"])
                        for item, share, n in covered(shared.value, text) if share >= coverage]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles"])

        found = found.union(texts(docs).mapInPandas(search, schema))
    return found


def free_of(shared: Broadcast, coverage: float):
    """A column function: whether a text holds none of a block's items."""
    @F.pandas_udf("boolean")
    def free(column: pd.Series) -> pd.Series:
        return pd.Series([not text or all(share < coverage for _, share, _ in
                                          covered(shared.value, text)) for text in column], dtype=bool)

    return free


def without_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` less the documents that hold a benchmark item; columns stay as they are."""
    spark = docs.sparkSession
    for passages in passage_blocks(benchmark):
        docs = docs.filter(free_of(spark.sparkContext.broadcast(passages), coverage)("text"))
    return docs
