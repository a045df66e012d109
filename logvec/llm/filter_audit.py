"""How quality filters interact: what each removes in every order they could run in.

Each document gets a mask of the filters it fails. What happens to a document at
each step of each order follows from its mask alone, so every mask is mapped once
to one wide integer with a 64-bit field for each outcome of each step. The sum of
these integers over a part of the corpus holds the counts of all orders at once;
a field never overflows into the next, as row counts stay below 2**63.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
COPY = FILTERS.index("E")
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")

AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_faults(text: Column) -> Column:
    """Mask of the filters that a text fails by itself.

    A: under 50 words. B: fewer than 65 distinct words to 100 words. C: over 5
    capitals A-Z to 100 characters. D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    faults = [F.size(words) < 50,
              100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
              100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
              text.rlike(r"[#$%&*|]")]
    return sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(faults)), F.lit(0))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part, mask, good and toxic: ``part, mask, good, toxic, n``.

    Copies are counted per distinct text before they are shuffled, so a text that
    much of the corpus repeats sends one row for each task and part.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                         F.unhex(F.sha2(text, 256)).alias("digest"), text_faults(text).alias("mask"))
    same = (judged.join(marks, "doc_id", "left")
            .select("doc_id", "part", "digest", "mask", F.coalesce("good", F.lit(False)).alias("good"),
                    F.coalesce("toxic", F.lit(False)).alias("toxic"))
            .groupBy("digest", "part", "mask", "good", "toxic")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    by_id = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic")
    originals = F.when(F.row_number().over(by_id) == 1, 1).otherwise(0)
    return (same.withColumn("originals", originals)
            .select("part", "good", "toxic", F.explode(F.array(
                F.struct("mask", F.col("originals").cast("bigint").alias("n")),
                F.struct((F.col("mask") + (1 << COPY)).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))
            )).alias("m"))
            .groupBy("part", "m.mask", "good", "toxic").agg(F.sum("m.n").alias("n")).filter("n > 0"))


@cache
def orders() -> list[str]:
    return ["".join(order) for order in permutations(FILTERS)]


@cache
def step_outcomes(mask: int) -> int:
    """All outcomes of a document with this mask, a 64-bit field for each.

    Fields are ordered by outcome (``OUTCOMES``), then by order, then by step.
    """
    failed = [order_step for order in orders() for order_step in _steps(order, mask)]
    fields = np.array(failed, "<u8").T
    return int.from_bytes(np.ascontiguousarray(fields).tobytes(), "little")


def _steps(order: str, mask: int) -> list[tuple[bool, bool, bool, bool]]:
    out, gone = [], False
    for name in order:
        bit = 1 << FILTERS.index(name)
        fails = bool(mask & bit)
        out.append((not gone and not fails, fails and not gone, fails and gone, mask == bit))
        gone |= fails
    return out


def unpacked(total: int) -> np.ndarray:
    """Counts by outcome, order and step from a sum of ``step_outcomes``."""
    shape = len(OUTCOMES), len(orders()), len(FILTERS)
    return np.frombuffer(total.to_bytes(8 * np.prod(shape).item(), "little"), "<u8").reshape(shape).astype(np.int64)


def part_audit(rows: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order for one part, from its counts by mask."""
    def packed(chosen: pd.DataFrame) -> np.ndarray:
        return unpacked(sum(n * step_outcomes(mask) for mask, n in zip(chosen["mask"].tolist(), chosen["n"].tolist())))

    every, removed = packed(rows), OUTCOMES.index("removed")
    names = np.array([list(order) for order in orders()])
    share = {name: every[removed][names == name].sum() for name in FILTERS}
    return pd.DataFrame({
        "part": rows["part"].iloc[0],
        "filter_order": np.repeat(orders(), len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders())),
        **{name: every[k].ravel() for k, name in enumerate(OUTCOMES)},
        "good_lost": packed(rows[rows["good"]])[removed].ravel(),
        "toxic_lost": packed(rows[rows["toxic"]])[removed].ravel(),
        "shapley": [share[name] for name in names.ravel()]})


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for every part of the corpus.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic. A
    part is one ``source``; null counts as the empty string. Filters A to D are
    those of ``text_faults``; E fails copies: of all rows with one text, in any
    part, only that of the smallest ``doc_id`` passes (rows without an id come
    last; of rows that repeat an id, one passes). Null texts are empty ones. A
    document is good or toxic if any of its label rows says so. An empty table
    gives no rows.

    Columns, by ``part``, ``filter_order`` and ``step``: ``kept`` after the step;
    ``removed`` in it; ``redundant``, failing its filter but removed earlier;
    ``unique_fails``, failing no other filter; ``good_lost`` and ``toxic_lost``
    among the removed; ``shapley``, what the step's filter removes summed over
    all orders.
    """
    return mask_counts(docs, labels).groupBy("part").applyInPandas(part_audit, AUDIT)
