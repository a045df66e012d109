import random

from logvec.llm.passage_tiling import Passages, covered, find_passages, tile, without_passages, words

from .rows import ODD, frame, prose

ITEMS = "item_id bigint, text string"


def greedy_tiles(doc, item, least=5):
    """Greedy string tiling by trying every pair of places, longest match first."""
    marked_doc, marked_item, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]
                       and d + n not in marked_doc and i + n not in marked_item):
                    n += 1
                if n > best[0]:
                    best = (n, -d, -i)
        n, d, i = best[0], -best[1], -best[2]
        if n < least:
            return total
        marked_doc.update(range(d, d + n))
        marked_item.update(range(i, i + n))
        total += n


def test_equals_exhaustive_tiling():
    rng = random.Random(4)
    for _ in range(150):
        item = [rng.choice("abc") for _ in range(rng.randint(5, 25))]
        doc = [rng.choice("abcd") for _ in range(rng.randint(5, 40))]
        at = rng.randint(0, len(doc))
        doc[at:at] = item[len(item) // 2:] + ["d"] + item[:len(item) // 2]
        p = Passages([(1, " ".join(item))])
        own, ids = p.items[0][1], p.encode(doc)
        tiles = [t for s in p.matches(ids).values() for t in tile(ids, own, s)]
        assert sum(t[2] for t in tiles) == greedy_tiles(doc, item)
        for k in (0, 1):
            used = [x for t in tiles for x in range(t[k], t[k] + t[2])]
            assert len(used) == len(set(used))


def test_reordered_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(2)
    items = [prose(rng, 30) for _ in range(20)]
    half = [(w[:15], w[15:]) for w in map(str.split, items)]
    texts = [*ODD, *(prose(rng, 200) for _ in range(20)),
             prose(rng, 50) + " " + items[3].upper() + "! " + prose(rng, 50),
             " ".join([*half[5][1], *prose(rng, 9).split(), *half[5][0]]),
             " ".join(half[7][0])]  # half an item is below the threshold
    docs = frame(spark, texts)
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], ITEMS)
    n = len(ODD) + 20
    found = find_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, 3), (n + 1, 5)}
    kept = without_passages(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {n, n + 1}
    assert without_passages(docs, bench.limit(0)).count() == len(texts)
    assert find_passages(docs.limit(0), bench).count() == 0


def test_periodic_text():
    p = Passages([(1, "a b a b a b a b a b")])
    assert [r[:2] for r in covered(p, "a b " * 500)] == [(1, 1.0)]
    assert words("Don't_stop") == ["don", "t", "stop"]
