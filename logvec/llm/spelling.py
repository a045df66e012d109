"""Group the spelling variants of a corpus: words one letter apart.

All words are put into two tries, one read forward and one backward, whose nodes
are numbered. A word with a hole at some position is then a pair of integers: the
node before the hole and the node behind it. Words that share such a pair differ in
that one letter, and a word that closes the hole lacks it. So neighbours are found
exactly by grouping integer pairs, and no two words are ever compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import saved

LETTERS = "A-Za-z\u00C0-\u00FF"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 5
MIN_COUNT = 3
# A word becomes a form of a near one that occurs this many times as often.
FORM_RATIO = 2
ROOT = -1  # the node of the empty prefix and of the empty suffix


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for runs of letters, A-Z in lower case; null texts hold none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), 0)
    return (docs.select(F.explode(runs).alias("run"))
            .groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count))


def trie_nodes(words: DataFrame, job: str) -> DataFrame:
    """``words`` (distinct, in column ``word``) with ``nodes``: the trie node of each prefix.

    Nodes are numbered without gaps in the order of the sorted words, so a word's
    own node (the last) also tells its place in code-point order. Each range of
    words numbers its nodes from zero; those that its first word shares with the
    range before it keep their earlier numbers. Only the first and the last word
    of each range go through the driver.
    """
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, path, free = "", [], 0
        for batch in batches:
            nodes = []
            for word in batch["word"]:
                shared = len(commonprefix((last, word)))
                path = path[:shared] + list(range(free, free := free + len(word) - shared))
                nodes.append(path)
                last = word
            yield batch.assign(nodes=nodes)

    ranges = words.repartitionByRange("word").sortWithinPartitions("word").withColumn("part", F.spark_partition_id())
    local = saved(ranges.mapInPandas(number, ", ".join(
        f"`{name}` {kind}" for name, kind in [*ranges.dtypes, ("nodes", "array<bigint>")])), job)
    ends = (local.groupBy("part").agg(F.min("word").alias("first"), F.max(F.struct("word", "nodes")).alias("last"),
                                      F.max(F.array_max("nodes")).alias("top")).orderBy("part").collect())
    moves, before, path, start = [], "", [], 0
    for r in ends:
        shared = len(commonprefix((before, r["first"])))
        kept, shift = path[:shared], start - shared
        moves.append((r["part"], kept, shift))
        path = [kept[k] if k < shared else k + shift for k in r["last"]["nodes"]]
        before, start = r["last"]["word"], r["top"] + 1 + shift
    moved = words.sparkSession.createDataFrame(moves, "part int, kept array<bigint>, shift bigint")
    return (local.join(F.broadcast(moved), "part")  # one row for each range
            .withColumn("nodes", F.transform("nodes", lambda k: F.coalesce(
                F.get("kept", k.cast("int")), k + F.col("shift"))))
            .drop("part", "kept", "shift"))


def holes(words: DataFrame) -> DataFrame:
    """Every word as pairs of nodes: ``before``, ``behind``, ``id``, ``n``, ``whole``, ``first``.

    Each position gives the pair around its letter, and each place between letters
    the pair that meets there (``whole``). Leaving out either of two equal
    letters in a row gives the same string, so only the ``first`` of them counts
    when a word is matched with one that lacks a letter.
    """
    at = F.sequence(F.lit(0), F.size("letters"))

    def around(k: Column) -> Column:
        letter = F.get("letters", k)
        return F.array(
            F.struct(F.get("prefixes", k).alias("before"), F.get("suffixes", k + 1).alias("behind"),
                     F.lit(False).alias("whole"),
                     (~letter.eqNullSafe(F.get("letters", k - 1))).alias("first")),
            F.struct(F.get("prefixes", k).alias("before"), F.get("suffixes", k).alias("behind"),
                     F.lit(True).alias("whole"), F.lit(False).alias("first")))

    return (words.select("id", "n", F.explode(F.flatten(F.transform(at, around))).alias("hole"))
            .select("id", "n", "hole.*").filter(F.col("behind").isNotNull()))


def neighbours(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (n and id of the most frequent near word).

    A pair of nodes has at most one word for each letter of the alphabet and one
    that lacks the letter, however large the corpus, so its words fit in one row.
    """
    groups = (holes(words).groupBy("before", "behind")
              .agg(F.collect_list(F.struct("id", "n", "whole", "first")).alias("group")).filter(F.size("group") > 1))
    w = F.col("w")
    near = F.filter("group", lambda x: (x["id"] != w["id"]) & F.when(x["whole"], w["first"]).when(
        w["whole"], x["first"]).otherwise(True))
    return (groups.select("group", F.explode("group").alias("w")).select("w.id", near.alias("near"))
            .filter(F.size("near") > 0)
            .select("id", F.size("near").alias("k"),
                    F.array_max(F.transform("near", lambda x: F.struct(x["n"].alias("n"), (-x["id"]).alias("id")))).alias("top"))
            .groupBy("id").agg(F.sum("k").alias("n_near"), F.max("top").alias("best"))
            .select("id", "n_near", F.struct(F.col("best.n").alias("n"), (-F.col("best.id")).alias("id")).alias("best")))


def roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: where following ``id`` to ``form`` ends.

    Every round doubles the steps taken. A form occurs at least twice as often as
    its word, so chains are no longer than the logarithm of the largest count.
    """
    steps = saved(forms.select("id", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = steps.select(F.col("id").alias("root"), F.col("root").alias("further"))
        moved = saved(steps.join(ahead, "root", "left"), "word-roots")
        steps = moved.select("id", F.coalesce("further", "root").alias("root"))
        if moved.filter(F.col("further").isNotNull()).isEmpty():
            return steps


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The corpus's words with the more frequent spelling that each may stand for.

    Words are runs of ``LETTERS`` with A-Z in lower case, at least ``min_letters``
    long and found ``min_count`` times. Two are near if one inserted, deleted or
    replaced letter parts them. Columns: ``word``; ``form``, its near word of
    largest count (ties: first in code-point order) if found at least twice as
    often, else null; ``root``, the last word reached by following forms, or the
    word itself; ``n``, its count; ``n_near``, how many words are near; ``form_n``,
    the form's count. Null and empty texts hold no words; repeated documents count
    each time.
    """
    forward = trie_nodes(word_counts(docs, min_letters, min_count), "word-tries").withColumn("id", F.element_at("nodes", -1))
    words = saved(forward.select("word", "n", "id", "nodes"), "words")
    backward = trie_nodes(words.select("id", F.reverse("word").alias("word")), "word-tries")
    top = F.array(F.lit(ROOT).cast("bigint"))
    both = words.join(backward.select("id", F.col("nodes").alias("ends")), "id").select(
        "id", "n", F.split("word", "").alias("letters"), F.concat(top, "nodes").alias("prefixes"),
        F.reverse(F.concat(top, "ends")).alias("suffixes"))
    near = saved(neighbours(both), "near-words")
    known = words.select("id", "word", "n").join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= FORM_RATIO * F.col("n"), F.col("best")).alias("best"))
    reached = roots(known.filter("best is not null").select("id", F.col("best.id").alias("form")))
    names = words.select(F.col("id").alias("named"), F.col("word").alias("name"))
    return (known.join(reached, "id", "left")
            .join(names.select(F.col("named").alias("f"), F.col("name").alias("form")), F.col("best.id") == F.col("f"), "left")
            .join(names.select(F.col("named").alias("r"), F.col("name").alias("last")), F.col("root") == F.col("r"), "left")
            .select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n")))
