import random

from logvec.llm.line_dedup import without_repeated_lines

from .rows import ODD, frame


def slow_dedup(texts, size=3):
    seen, out = {}, []
    for n, text in enumerate(texts):
        lines = (text or "").split("\n")
        gone = set()
        for k in range(len(lines) - size + 1):
            window = tuple(x.strip(" ") for x in lines[k:k + size])
            if any(window) and seen.setdefault(window, (n, k)) != (n, k):
                gone.update(range(k, k + size))
        out.append(text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(9)
    texts = list(ODD)
    for _ in range(150):
        texts.append("\n".join(rng.choice(["a", "b", " b", "c", "", "déjà vu"]) for _ in range(rng.randint(1, 9))))
    texts += [texts[20], "same\n" * 50, "x\ny\nz\nown", "x\ny\nz\nother"]
    docs = frame(spark, texts)
    cut = without_repeated_lines(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == dict(enumerate(slow_dedup(texts)))


def test_repeated_rows_and_no_rows(spark):
    docs = frame(spark, ["a\nb\nc", "a\nb\nc\nd"])
    rows = sorted((r.doc_id, r.text) for r in without_repeated_lines(docs.union(docs)).collect())
    assert rows == [(0, "a\nb\nc")] * 2 + [(1, "d")] * 2
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_runs_without_python(spark):
    plan = without_repeated_lines(frame(spark, ["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
