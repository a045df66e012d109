"""Texts of over a megabyte, repeated rows and missing ids in the operators that judge single documents.

All texts are made up for the tests.
"""

import random
from collections import Counter

import pytest

from logvec.llm import passage_tiling, secret_scan, simhash, toxicity

from .rows import frame, prose

FIRST = 1000


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    long = prose(rng, 250_000)
    assert len(long) > 1_000_000
    rows = frame(spark, [long, "token = abcdefghij0123456789 " + prose(rng, 40), "z" * 1_200_000, None], FIRST)
    unnamed = frame(spark, ["a text without an id"]).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", *[c for c in rows.columns if c != "doc_id"])
    return rows.union(rows).union(unnamed).coalesce(1).persist()


def ids(rows) -> Counter:
    return Counter(r.doc_id for r in rows)


EACH = Counter({FIRST: 2, FIRST + 1: 2, FIRST + 2: 2, FIRST + 3: 2, None: 1})


def test_secrets(docs):
    got = secret_scan.secret_report(docs).collect()
    assert ids(got) == EACH
    assert {r.n_assign for r in got if r.doc_id == FIRST + 1} == {1}


def test_fingerprints(docs):
    got = simhash.near_duplicates(docs).collect()
    assert ids(got) == EACH
    assert len({(r.doc_id, r.fingerprint, r.component_id) for r in got}) == 5


def test_toxicity(spark, docs):
    labels = spark.createDataFrame([(FIRST, 0, 1), (FIRST + 1, 1, 0)], "doc_id bigint, toxic int, quality int")
    got = toxicity.toxicity_report(docs, labels).collect()
    assert ids(got) == EACH and all(0 <= r.score <= 1 for r in got)


def test_benchmark_passages(spark, docs):
    item = " ".join(docs.where(f"doc_id = {FIRST}").first().text.split()[200_000:200_030])
    benchmark = spark.createDataFrame([(5, item), (5, None)], "item_id bigint, text string")
    got = passage_tiling.find_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in got] == [(FIRST, 5, 1.0)] * 2
