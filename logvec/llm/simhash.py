"""Near-duplicate texts by SimHash, compared through distances to pivots.

A text's fingerprint has a bit set where most of its word shingles' hashes have
it. Fingerprints that differ in few bits must agree on two of several bit fields,
so only those that share a pair of fields meet. There, each one's Hamming
distances to fixed reference fingerprints (pivots) are tabled: by the triangle
inequality, two distances to one pivot differ by no more than the fingerprints
do, so most pairs fall out by their table rows. Survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import connected
from .rows import saved, texts

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# A set of fingerprints that share two fields is compared in parts of this size.
GROUP_ROWS = 20_000
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 12, np.uint64)


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, SEED)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    ends = (starts[shingle:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's 64 bits as a signed number)."""
    @F.pandas_udf("bigint")
    def hashed(column: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in column], np.uint64).view(np.int64))

    return texts(docs).select("doc_id", hashed("text").alias("print"))


def field_pairs(max_bits: int) -> list[int]:
    """Masks that cover two of ``max_bits + 2`` bit fields; close fingerprints agree on one."""
    cuts = [round(k * 64 / (max_bits + 2)) for k in range(max_bits + 3)]
    fields = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(fields, 2)]


def near_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints within each group of equal ``group``.

    Rows are ordered by group. Row i is held against row i+1, then i+2 and so on,
    in all groups at once; one link for each joined row is given, not all pairs.
    """
    table = np.stack([np.bitwise_count(prints ^ p) for p in PIVOTS]).astype(np.int8)
    order = np.lexsort((table[0], group))
    group, prints, table = group[order], prints[order], table[:, order]
    root = np.arange(len(prints))
    live, shift = root[:-1], 1
    while len(live):
        live = live[live + shift < len(prints)]
        other = live + shift
        # Ordered by the first distance, so a row too far apart ends the search of its group.
        near = (group[live] == group[other]) & (table[0][other] - table[0][live] <= max_bits)
        live = live[near]
        i, j = live, live + shift
        for distances in table[1:]:
            close = np.abs(distances[i] - distances[j]) <= max_bits
            i, j = i[close], j[close]
        close = (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits) & (root[i] != root[j])
        if close.any():
            for x, y in zip(i[close].tolist(), j[close].tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                root[max(x, y)] = min(x, y)
            while (root[root] != root).any():
                root = root[root]
        shift += 1
    joined = root != np.arange(len(root))
    return prints[joined], prints[root[joined]]


def close_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints at ``max_bits`` or fewer differing bits.

    Gives enough links to join whatever is close, directly or through others. A
    large set that shares two fields is cut into parts, and every two parts meet
    in a group of their own, so no task holds more than two parts.
    """
    masks = F.array(*[F.struct(F.lit(n).alias("pair"), F.lit(m - (m >> 63 << 64)).cast("bigint").alias("mask"))
                      for n, m in enumerate(field_pairs(max_bits))])
    fields = (prints.select("print", F.explode(masks).alias("m"))
              .select("print", F.col("m.pair").alias("pair"), F.col("print").bitwiseAND(F.col("m.mask")).alias("bits")))
    large = (fields.groupBy("pair", "bits").count().filter(F.col("count") > GROUP_ROWS)
             .select("pair", "bits", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda k: F.least(own, k) * F.col("parts") + F.greatest(own, k)))
    grouped = (fields.join(large, ["pair", "bits"], "left")
               .select("print", "pair", "bits", F.explode(cells).alias("cell"))
               .select("print", F.xxhash64("pair", "bits", "cell").alias("group")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            if len(batch) and held and batch["group"].iloc[-1] == held[0]["group"].iloc[-1]:
                held.append(batch)  # one group, still going on
                continue
            rows = pd.concat([*held, batch])
            last = rows["group"].to_numpy() == rows["group"].iloc[-1] if len(rows) else []
            held = [rows[last]]
            yield links(rows[~np.asarray(last, bool)])
        if held:
            yield links(pd.concat(held))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = near_links(rows["group"].to_numpy(), rows["print"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (grouped.repartition("group").sortWithinPartitions("group")
            .mapInPandas(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and group: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest ``doc_id`` that links of ``max_bits`` or fewer
    differing bits lead to, the document's own included; ``fingerprint`` is
    written in 16 hex digits. Upper and lower case A-Z count as equal. Texts of
    fewer words than a shingle are hashed whole; null, empty and blank texts have
    fingerprint zero and are linked like others. Rows that repeat stay repeated.
    """
    marked = saved(fingerprints(docs, shingle), "fingerprints")
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected(close_prints(prints.select("print"), max_bits))
    named = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (marked.join(named.join(smallest, "component").select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` less all but the first document of each near-duplicate group.

    Rows that share a ``doc_id`` are one document and stay or go together; rows
    without an id stay. Columns stay as they are.
    """
    grouped = near_duplicates(docs, shingle, max_bits)
    extra = (grouped.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
             .filter(~F.col("first")).select("doc_id"))
    return docs.join(extra.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
