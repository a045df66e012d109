import random
import re
from collections import Counter

from logvec.llm.spelling import spelling_variants, trie_nodes

from .rows import ODD, frame


def slow_variants(texts):
    counts = Counter(run.translate({k: k + 32 for k in range(65, 91)})
                     for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(around[w]), counts.get(form[w]))
    return out


def test_equals_comparing_all_words(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(4, 8))) for _ in range(250)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "baaaa", "z" * 3000, "z" * 3001, "÷÷÷÷÷"]
    texts = [*ODD, *(" ".join(rng.choice("-7 \n").join([w, w.upper() if w.isascii() else w]) for w in
                              rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=80)) for _ in range(60))]
    texts += ["z" * 3000 + "," + "z" * 3001] * 3
    want = slow_variants(texts)
    assert len({root for _, root, *_ in want.values()}) < len(want)
    assert any(form and root != form for form, root, *_ in want.values())
    got = spelling_variants(frame(spark, texts)).collect()
    assert len(got) == len(want)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want


def test_trie_nodes_are_those_of_one_trie(spark):
    rng = random.Random(7)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(300)})
    got = trie_nodes(spark.createDataFrame([(w,) for w in words], "word string"), "trie").collect()
    number = {}
    for r in got:
        assert len(r.nodes) == len(r.word)
        for k, node in enumerate(r.nodes, 1):
            assert number.setdefault(r.word[:k], node) == node
    assert sorted(number.values()) == list(range(len(number)))
    assert sorted(words, key=number.get) == words


def test_no_words(spark):
    assert spelling_variants(frame(spark, [None, "", "one two"])).count() == 0
