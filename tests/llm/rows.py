"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, h int"


def frame(spark, texts, first: int = 0):
    """Documents numbered from ``first``, with columns whose names operators also use inside."""
    rows = [(first + n, t, None, "a", len(t or ""), "x", None) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 7)))
                    for _ in range(words))


ODD = [None, "", " ", "\n\n\n\n", "a", "é ▁ 漢字 \U0001F600", "x" * 5000, "the " * 3000]
