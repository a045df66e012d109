"""Texts, labels and disguised words are made up for the tests."""

import math
import random
from collections import Counter

import pandas as pd

from logvec.llm import toxicity
from logvec.llm.toxicity import (DISGUISED, Spelling, learn_toxicity, toxicity_report, without_toxic,
                                 word_counts)

from .rows import ODD, frame, prose

BAD = ["idiot", "moron", "stupid"]
LABELS = "doc_id bigint, quality int, toxic int"


def corpus(rng, n):
    texts, labels = [], []
    for k in range(n):
        words = prose(rng, 40).split()
        if k % 5 == 0:
            words[3:3] = rng.sample(BAD, 2)
        texts.append(" ".join(words))
        labels.append((k, 1, int(k % 5 == 0)))
    return texts, labels


def test_restores_disguised_words():
    spelling = Spelling.learn(Counter({w: 50 for w in BAD}) + Counter(prose(random.Random(1), 500).split()))
    for written, word in {"1d10t": "idiot", "i d i o t": "idiot", "i.d.1.o.t": "idiot", "m0r0n": "moron",
                          "$tup1d": "stupid", "stuuupiiid": "stupid", "m-o-r-o-n": "moron",
                          "i d 1 0 t": "idiot", "1 d 1 0 t": "idiot", "m o r 0 n": "moron", "i  d  i  o  t": "idiot",
                          "a i d i o t": "idiot", "i d i i i o t": "idiot", "m o r o n !": "moron"}.items():
        m = DISGUISED.search(f"so {written}, you")
        assert m and m.group() == written, written
        assert word in spelling.restore(written), written
    assert spelling.restore("i d i o t s t u p i d") == ("idiot", "stupid")
    assert spelling.restore("1 0 1 7") == ()


def test_plain_words_are_not_disguised():
    assert not DISGUISED.search("a tree in 2024 has 15 leaves, see e.g. page 7!! it is good")


def test_held_out_documents(spark):
    texts, labels = corpus(random.Random(3), 600)
    hidden = ["what a m0r0n and 1d10t he is", "so s t u p i d of them, moron", "a calm and kind reply",
              "you are a i d 1 0 t  s t u p i d", "he is st" + "u" * 100 + "pid and a " + "moron".replace("o", "o" * 40)]
    docs = frame(spark, [*texts, *hidden, *ODD])
    marks = spark.createDataFrame([*labels, (None, 1, 1), (5, 1, None)], LABELS)
    rows = {r.doc_id: r for r in toxicity_report(docs, marks).collect()}
    unseen = [k for k in range(600) if rows[k].held_out]
    assert len(unseen) > 100 and sum(rows[k].predicted == (k % 5 == 0) for k in unseen) >= 0.98 * len(unseen)
    assert [rows[600 + k].predicted for k in range(5)] == [1, 1, 0, 1, 1]
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows) == 605 + len(ODD)
    kept = without_toxic(docs, marks)
    assert kept.columns == docs.columns and kept.filter("doc_id = 600").count() == 0


def test_learns_from_every_labelled_document(spark):
    n = 24_000
    docs = frame(spark, ["idiot tree" if k % 4 == 0 else "calm tree" for k in range(n)])
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(n)], LABELS)
    model = learn_toxicity(docs, labels)
    toxic, plain = n // 4, n - n // 4
    p, q = (toxic + 0.5) / (toxic + 1), 0.5 / (plain + 1)
    assert model.weights == {"idiot": math.log(p / q) - math.log((1 - p) / (1 - q))}
    assert model.spelling.words["tree"] == math.log(n / (2 * n))


def test_counts_passed_on_early_add_up(monkeypatch):
    batches = [pd.DataFrame({"text": ["a b", "b c"], "toxic": [1, 0]}), pd.DataFrame({"text": ["", "c a"], "toxic": [0, 1]})]
    whole = pd.concat(word_counts(iter(batches))).set_index("word")
    monkeypatch.setattr(toxicity, "WORDS_HELD", 1)
    parts = list(word_counts(iter(batches)))
    assert len(parts) == 2 and pd.concat(parts).groupby("word").sum().to_dict() == whole.to_dict()
    assert whole.loc[""].tolist() == [2, 2] and whole.loc["a"].tolist() == [2, 0]


def test_without_labels(spark):
    docs = frame(spark, ODD)
    model = learn_toxicity(docs, spark.createDataFrame([], LABELS))
    assert not model.weights and 0 <= model.score("") <= 1
    assert toxicity_report(docs.limit(0), spark.createDataFrame([(1, 1, 1)], LABELS)).count() == 0
