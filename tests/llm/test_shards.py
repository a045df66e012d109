import random
import zlib

from logvec.llm.shards import sharded_documents

from .rows import ODD, frame, prose


def test_contiguous_equal_and_gapless(spark):
    rng = random.Random(1)
    texts = [*ODD, *(prose(rng, rng.randint(1, 80)) for _ in range(600))]
    rows = sorted(sharded_documents(frame(spark, texts), 7).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert all(r.size == len((t or "").encode()) + 8 and r.text_crc32 == zlib.crc32((t or "").encode())
               for r, t in zip(rows, texts))
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r.size for r in rows if r.shard == k) for k in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for k in range(7):
        assert [r.slot for r in rows if r.shard == k] == list(range(sum(r.shard == k for r in rows)))


def test_few_and_no_rows(spark):
    assert sharded_documents(frame(spark, []), 24).count() == 0
    rows = sharded_documents(frame(spark, ["a"]), 24).collect()
    assert [r.slot for r in rows] == [0]


def test_repeated_ids(spark):
    docs = frame(spark, ["a", "b", None])
    rows = sharded_documents(docs.union(docs), 2).collect()
    assert len(rows) == 6
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2)]
