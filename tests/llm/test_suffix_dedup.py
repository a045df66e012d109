import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from logvec.llm import suffix_dedup
from logvec.llm.suffix_dedup import without_repeated_strings

from .rows import ODD, frame, prose


def slow_cut(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone.update(range(k, k + length))
        spans = sum(k - 1 not in gone for k in gone)
        out.append((len(d), spans, bytes(c for k, c in enumerate(d) if k not in gone)))
    return out


def slow_passages(texts, length):
    """Runs of words under passages that start twice or more, by brute force."""
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k:k + length]) for w in split for k in range(len(w) - length + 1))
    out = []
    for w in split:
        runs = []
        for k in range(len(w) - length + 1):
            if seen[tuple(w[k:k + length])] > 1:
                if runs and k <= runs[-1][1]:
                    runs[-1] = (runs[-1][0], k + length)
                else:
                    runs.append((k, k + length))
        out.append(runs)
    return out


def corpus(rng):
    passages = [prose(rng, 90) for _ in range(6)]
    texts = list(ODD)
    for _ in range(60):
        parts = [prose(rng, rng.randint(1, 120))]
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 3)
            parts += [p[a:len(p) - rng.randint(0, 90)], prose(rng, rng.randint(0, 40))]
        texts.append("é".join(parts))
    return texts + [texts[20], texts[21], texts[21][:-1], "ab" * 700, "b" * 399, "b" * 400, "c" * 401]


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # many runs, segments and groups
        monkeypatch.setattr(suffix_dedup, "BYTES_PER_RUN", 3000)
        monkeypatch.setattr(suffix_dedup, "SEGMENT", 700)
        monkeypatch.setattr(suffix_dedup, "GROUP_STRETCHES", 3)
    texts = corpus(random.Random(12))
    docs = frame(spark, texts)
    got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in without_repeated_strings(docs).collect()}
    assert got == dict(enumerate(slow_cut(texts, suffix_dedup.LENGTH)))


@pytest.mark.parametrize("small", [False, True])
def test_passages_equal_brute_force(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(suffix_dedup, "BYTES_PER_RUN", 3000)
        monkeypatch.setattr(suffix_dedup, "SEGMENT", 700)
        monkeypatch.setattr(suffix_dedup, "GROUP_STRETCHES", 3)
    rng = random.Random(5)
    texts = corpus(rng)
    shared = prose(rng, 55)
    texts += [f"{prose(rng, 40)} {shared} {prose(rng, 70)}", shared.replace(" ", "\n"), shared[:200]]
    got = {r.doc_id: [tuple(p) for p in r.passages] for r in without_repeated_strings(frame(spark, texts)).collect()}
    assert got == dict(enumerate(slow_passages(texts, 51)))


def test_passages_over_many_runs_segments_and_groups(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_RUN", 3000)
    monkeypatch.setattr(suffix_dedup, "SEGMENT", 700)
    monkeypatch.setattr(suffix_dedup, "GROUP_STRETCHES", 3)
    texts = [t or "" for t in corpus(random.Random(6))]
    rows = pd.DataFrame({"key": range(len(texts)), "text": texts})
    runs = pd.concat(suffix_dedup.passage_runs(iter([rows]), 3))
    found = pd.concat([suffix_dedup.repeated_passages(r) for _, r in runs.groupby("part")])
    assert found["groups"].max() > 1
    partly = found[found["groups"] > 0].assign(words=True)
    rows["stretches"] = [partly[partly["key"] == k].to_dict("records") for k in rows["key"]]
    strings = pd.concat(suffix_dedup.string_hashes(iter([rows]))).sort_values("meet")
    starts = pd.concat([found[found["groups"] == 0], *suffix_dedup.equal_strings(iter([strings]))])
    got = [suffix_dedup.joined(list(zip(own["first"], own["last"])), 51)
           for own in (starts[starts["key"] == k] for k in rows["key"])]
    assert got == slow_passages(texts, 51)


def test_short_passages_are_reported_not_cut(spark):
    rng = random.Random(8)
    shared = prose(rng, 51)
    assert len(shared) < suffix_dedup.LENGTH
    texts = [f"{prose(rng, 90)} {shared} {prose(rng, 90)}" for _ in range(2)] + [prose(rng, 200)]
    rows = suffix_dedup.repeated_string_report(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, r.n_passage_words) for r in rows} == {0: (0, 51), 1: (0, 51), 2: (0, 0)}


def test_repeated_rows_and_no_rows(spark):
    docs = frame(spark, [prose(random.Random(1), 200), "short", None])
    assert sum(len(r.spans) for r in without_repeated_strings(docs).collect()) == 0
    twice = without_repeated_strings(docs.union(docs)).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in twice) == [(0, 0)] * 2 + [(1, 5)] * 2 + [(2, 0)] * 2
    assert without_repeated_strings(docs.limit(0)).count() == 0


def test_merged_order():
    rng = random.Random(3)
    words = [bytes(rng.choice(b"ab") for _ in range(suffix_dedup.SUFFIX)) for _ in range(300)]
    words += [w[:70] + b"c" * (suffix_dedup.SUFFIX - 70) for w in words]
    runs = []
    for k in range(7):
        own = sorted(set(words[k::5]))
        lengths = [0] + [next(i for i in range(len(a) + 1) if a[i] != b[i]) for a, b in zip(own, own[1:])]
        row = pd.DataFrame([{
            "shared": suffix_dedup.pack(np.array(lengths, np.uint8)),
            "rest": suffix_dedup.pack(np.frombuffer(b"".join(w[n:] for w, n in zip(own, lengths)), np.uint8)),
            "several": suffix_dedup.pack(np.zeros(len(own), np.uint8)),
            "places": suffix_dedup.pack(np.zeros(4 * len(own), np.int64))}])
        runs += [suffix_dedup.Run(r) for r in row.itertuples()]
    out, last = [], b""
    for k, shared in suffix_dedup.merge(runs):
        text = runs[k].text
        assert shared == next((i for i, (a, b) in enumerate(zip(last, text)) if a != b), min(len(last), len(text)))
        out.append(text)
        last = text
    assert out == sorted(w for k in range(7) for w in set(words[k::5]))
