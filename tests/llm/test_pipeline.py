"""The whole pipeline over a small corpus with known faults. All texts are made up for the test."""

import random

import pytest

from .rows import prose

pipeline = pytest.importorskip("corpus_pipeline")


def test_faulty_documents_go_and_clean_ones_stay(spark, tmp_path):
    rng = random.Random(9)
    clean = ["\n".join(prose(rng, 12) for _ in range(8)) for _ in range(150)]
    clean[1] = prose(rng, 100)  # on one line, so a copy is left to the near-duplicate stage
    item = prose(rng, 60)
    footer = "\n".join(prose(rng, 20) for _ in range(4))
    copy, leak = clean[1], f"{prose(rng, 30)} {item} {prose(rng, 30)}"
    insult = f"{prose(rng, 30)} you stupid idiot {prose(rng, 30)}"
    toxic = [f"{prose(rng, 30)} {rng.choice(['stupid idiot', 'idiot you stupid'])} {prose(rng, 9)}" for _ in range(60)]
    texts = [*clean, copy, leak, insult, f"{clean[2]}\n{footer}", f"{prose(rng, 40)}\n{footer}", *toxic, None, ""]
    rows = [(n, t, "en", "a", len(t or "")) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    marks = [(n, 1, 0) for n in range(100)] + [(155 + n, 0, 1) for n in range(60)]
    spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {r.doc_id: r.text for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(150)) - {2} <= set(kept) and all(kept[n] == clean[n] for n in range(150) if n != 2)
    assert not {150, 151, 152} & set(kept) and not set(range(155, 215)) & set(kept)
    assert footer in kept[153] and footer not in kept[154]
