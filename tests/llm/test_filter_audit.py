import random
import re
from collections import Counter
from itertools import permutations

from logvec.llm.filter_audit import filter_audit

from .rows import frame, prose


def faults(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def slow_audit(rows, labels):
    """Runs every order of the filters over every document."""
    out, seen = Counter(), {}
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        seen.setdefault(text or "", doc)
    for order in map("".join, permutations("ABCDE")):
        for doc, text, part in rows:
            fails = faults(text or "") | {"E": seen[text or ""] != doc}
            gone = False
            for step, name in enumerate(order, 1):
                key = part or "", order, step
                out[*key, "kept"] += not gone and not fails[name]
                out[*key, "removed"] += fails[name] and not gone
                out[*key, "redundant"] += fails[name] and gone
                out[*key, "unique_fails"] += fails[name] and sum(fails.values()) == 1
                if fails[name] and not gone:
                    out[*key, "good_lost"] += labels.get(doc, (0, 0))[0] == 1
                    out[*key, "toxic_lost"] += labels.get(doc, (0, 0))[1] == 1
                    out[part or "", name, "shapley"] += 1
                gone |= fails[name]
    return out


def test_equals_running_every_order(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "é\x85x " * 60, "Ab " * 70, "x" * 300_000]
    for _ in range(60):
        text = prose(rng, rng.choice([10, 49, 50, 80]))
        if rng.random() < 0.4:
            text += " " + " ".join(text.split()[:3] * 20)
        texts += [text + rng.choice(["", "", " #", " " + "Q" * 30])] * rng.choice([1, 1, 3])
    rows = [(n, text, rng.choice(["a", "b", "", None])) for n, text in enumerate(texts)]
    labels = {n: (rng.randrange(2), rng.randrange(2)) for n in range(0, len(rows), 2)}
    docs = frame(spark, texts).drop("source").join(
        spark.createDataFrame([(n, part) for n, _, part in rows], "doc_id bigint, source string"), "doc_id")
    marks = [(n, *mark) for n, mark in labels.items()]
    got = filter_audit(docs, spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")).collect()
    want = slow_audit(rows, labels)
    assert len(got) == 3 * 600
    for r in got:
        for name in ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]:
            assert r[name] == want[r.part, r.filter_order, r.step, name], (r, name)
        assert r.shapley == want[r.part, r.filter_order[r.step - 1], "shapley"]


def test_repeated_rows_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (None, "x", "a")], "doc_id bigint, text string, source string")
    marks = spark.createDataFrame([(1, 0, None), (1, 1, None)], "doc_id bigint, quality int, toxic int")
    first = filter_audit(docs, marks).filter("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (1, 2, 1, 0)
    assert filter_audit(docs.limit(0), marks).count() == 0
    assert filter_audit(docs, marks.limit(0)).count() == 600
