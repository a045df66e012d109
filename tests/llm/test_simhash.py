import random

import numpy as np
from xxhash import xxh64_intdigest

from logvec.llm import simhash
from logvec.llm.components import connected
from logvec.llm.simhash import fingerprint, near_duplicates, near_links, one_of_each_group

from .rows import ODD, frame, prose


def slow_fingerprint(text):
    words = [w.decode() for w in "".join(c.lower() if c.isascii() else c for c in text).encode().split()]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    left, out = dict(enumerate(prints)), {}
    while left:
        first = min(left)
        queue = [(first, left.pop(first))]
        while queue:
            n, p = queue.pop()
            out[n] = first
            near = [k for k, q in left.items() if (p ^ q).bit_count() <= bits]
            queue += [(k, left.pop(k)) for k in near]
    return out


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    texts = [*ODD, "A b", "a  B"]
    for _ in range(60):
        words = prose(rng, rng.randint(3, 400)).split()
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    prints = [slow_fingerprint(t or "") for t in texts]
    assert [fingerprint(t or "") for t in texts] == prints
    want = components(prints, 3)
    assert len(set(want.values())) < len(texts)
    monkeypatch.setattr(simhash, "GROUP_ROWS", 4)
    docs = frame(spark, texts)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        n: (f"{p:016x}", want[n]) for n, p in enumerate(prints)}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_join_all_close_prints():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 6, np.uint64)
    prints = np.unique([int(b) ^ sum(1 << int(k) for k in rng.integers(0, 64, rng.integers(0, 4)))
                        for b in base for _ in range(50)]).astype(np.uint64)
    a, b = near_links(np.zeros(len(prints), int), prints, 3)
    assert len(a) < len(prints)
    root = {int(p): int(p) for p in prints}
    for x, y in zip(a.tolist(), b.tolist()):
        root[x] = y
    find = lambda p: p if root[p] == p else find(root[p])
    want = components([int(p) for p in prints], 3)
    assert len({find(p) for p in root}) == len(set(want.values()))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}
    assert connected(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
