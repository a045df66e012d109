"""Remove passages of three or more lines that appeared before.

Every three consecutive lines form a window, and windows overlap. Windows are
hashed and counted over the whole table; the first place of each stays, and lines
under any later one go. A removed line always equals one at an earlier place, so
no line is lost from the table altogether. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def lines_of(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """A row for each window: two hashes of its lines, and its place (doc_id, text hash, line)."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines_of("text").alias("lines"))
    starts = F.sequence(F.lit(0), F.size("lines") - size)
    hashed = F.transform(starts, lambda i: F.struct(
        F.xxhash64(*[F.trim(F.col("lines")[i + k]) for k in range(size)]).alias("h"),
        F.hash(*[F.trim(F.col("lines")[i + k]) for k in range(size)]).alias("g"),
        i.alias("line")))
    blank = F.xxhash64(*[F.lit("")] * size)
    return (lines.filter(F.size("lines") >= size)
            .select("doc_id", "text_hash", F.explode(hashed).alias("w"))
            .select("w.h", "w.g", F.struct("doc_id", "text_hash", "w.line").alias("place"))
            .filter(F.col("h") != blank))


def later_windows(windows: DataFrame) -> DataFrame:
    """Places of windows whose lines appeared at an earlier place."""
    first = (windows.groupBy("h", "g").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .filter(F.col("n") > 1).drop("n"))
    return windows.join(first, ["h", "g"]).filter(F.col("place") > F.col("first")).select("place.*")


def without_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; other columns stay as they are.

    Places are ordered by ``doc_id``. Blanks around a line do not count, and
    windows of blank lines alone are left alone. Texts of fewer than three lines
    are never cut; null texts stay null; a text repeated as a whole becomes empty.
    Rows equal in ``doc_id`` and text are one place and are cut alike.
    """
    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_list("line"), lambda i: F.sequence(i, i + size - 1))))
    cuts = (later_windows(line_windows(docs, size)).groupBy("doc_id", "text_hash")
            .agg(covered.alias("covered")).withColumnsRenamed({"doc_id": "cut_id", "text_hash": "cut_hash"}))
    rows = docs.alias("d").join(
        cuts.hint("shuffle_hash").alias("c"),
        F.col("d.doc_id").eqNullSafe(F.col("c.cut_id")) & (F.xxhash64("d.text") == F.col("c.cut_hash")), "left")
    lines = lines_of("d.text")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("c.covered"))
    text = F.when(F.col("c.covered").isNull(), F.col("d.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: lines[i]), "\n"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
