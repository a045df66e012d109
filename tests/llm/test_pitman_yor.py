import math
import random
from collections import Counter

import numpy as np
import pandas as pd
from xxhash import xxh64_intdigest

from logvec.llm import pitman_yor
from logvec.llm.pitman_yor import Totals, add_sweep, language_scores, pack, seat, unpack

from .rows import ODD, frame, prose


def corpus(rng, n):
    """Texts whose next word mostly follows from the last one."""
    words = prose(rng, 60).split()
    after = {w: rng.sample(words, 3) for w in words}
    texts = []
    for _ in range(n):
        text = [rng.choice(words)]
        while len(text) < 40:
            text.append(rng.choice(after[text[-1]]) if rng.random() < 0.9 else rng.choice(words))
        texts.append(" ".join(text))
    return texts


def test_base_counts_and_better_held_out_scores(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "TOKENS_PER_BUCKET", 2000)
    monkeypatch.setattr(pitman_yor, "TOKENS_PER_BLOCK", 700)
    texts = [*ODD, *corpus(random.Random(5), 300), "never seen words"]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in language_scores(docs, docs["doc_id"] % 7 == 2).collect()}
    split = [(t or "").encode().lower().split() + [None] for t in texts]
    seen = Counter(w for k, ws in enumerate(split) if k % 7 != 2 for w in ws)
    total = sum(seen.values())
    assert len(rows) == len(texts)
    for k, ws in enumerate(split):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9) and rows[k].score < 0
    held = [k for k in range(len(ODD), len(texts) - 1) if k % 7 == 2]
    gain = sum(rows[k].score - rows[k].base_score for k in held) / sum(rows[k].n_tokens for k in held)
    assert gain > 0.3


def test_probabilities_sum_to_one(spark):
    texts = corpus(random.Random(6), 80)
    words = sorted({w for t in texts for w in t.split()})
    asked = [f"{words[3]} {w}" for w in [*words, "unseen"]]
    rows = pd.DataFrame({"doc_id": range(len(texts) + len(asked)), "text": texts + asked,
                         "held_out": [False] * len(texts) + [True] * len(asked)})
    counts = pd.concat(pitman_yor.count_words(iter([rows])))
    order = np.argsort(counts["word"].to_numpy().view(np.uint64))
    common = counts.iloc[order[::2]]  # half of the words are dealt as frequent ones
    totals = Totals(int(counts["n"].sum()), len(counts), common["word"].to_numpy().view(np.uint64),
                    common["n"].to_numpy(), 3)
    dealt = pd.concat(pitman_yor.deal(iter([rows]), totals))
    merged = pd.concat([pitman_yor.merge(g) for _, g in dealt.groupby("bucket")])
    table = spark.createDataFrame(merged, "bucket int, words binary, pairs binary, n binary, uses binary, docs binary")
    for _ in range(3):
        add_sweep(table, totals)
    context = totals.context_of(np.array([xxh64_intdigest(words[3].encode())], np.uint64))[0]
    total = 0.0
    for row in merged.itertuples():
        own = pitman_yor.Restaurants(row, totals)
        for _ in own.run(3):
            pass
        total += own.probability(2)[own.context == context].sum()
    assert math.isclose(total, 1, abs_tol=1e-9)


def test_seating():
    """Tables follow their distribution given the customers, summed here seat by seat."""
    rng = np.random.default_rng(1)
    for discount, opening in ((0.8, 1.0), (0.8, 0.01), (0.5, 2.0), (0.8, 40.0), (0.7, 900.0)):
        weight = np.array([0.0, 1.0])
        for size in range(1, 1501):
            if size in (1, 2, 50, 1024, 1025, 1500):
                chance, t = weight / weight.sum(), np.arange(len(weight))
                mean = (chance * t).sum()
                sd = math.sqrt((chance * (t - mean) ** 2).sum())
                drawn = seat(np.full(4000, size), discount, np.full(4000, opening), rng)
                assert 1 <= drawn.min() and drawn.max() <= size
                assert abs(drawn.mean() - mean) < 0.08 * sd + 0.003 * mean, (discount, opening, size)
                assert abs(drawn.std() - sd) < 0.1 * sd + 0.05, (discount, opening, size)
            weight = np.append(weight * np.maximum(size - discount * np.arange(len(weight)), 0), 0.0) \
                + np.append(0.0, weight * opening)
            weight /= weight.sum()
    assert (seat(np.array([0, 1]), 0.5, np.ones(2), rng) == [0, 1]).all()


def test_pack_round_trip():
    for kind in (np.uint16, np.int64, np.uint64):
        x = np.random.default_rng(2).integers(0, 9999, 1000).astype(kind)
        assert (unpack(pack(x), kind) == x).all()
    assert len(unpack(pack(np.empty(0, np.int64)), np.int64)) == 0


def test_no_rows_and_repeated_ids(spark):
    docs = frame(spark, ["a b", None])
    assert language_scores(docs.limit(0)).count() == 0
    rows = language_scores(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(0, 6), (1, 2)]
