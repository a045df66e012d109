import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from logvec.llm.pieces import Pieces, decode, decoded, encoded, sample, tokenizer_path
from logvec.llm.queries import document_pieces

from .rows import ODD, frame, prose


@pytest.fixture(scope="module")
def small():
    """Four pieces beside the bytes, with even ranks."""
    texts = [None] * 256 + [b" a", b"b", b"ab", b"bab"]
    return Pieces(texts, [0.0] * 260, list(range(256)))


def test_samples_follow_the_lattice(small):
    word = b" abab"
    weights = {}
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
            ids = [small.texts.index(p, 256) if p in small.texts[256:] else p[0] if len(p) == 1 else None
                   for p in parts]
            if None not in ids:
                weights[tuple(ids)] = np.exp(small.log_weight[ids].sum())
    total = sum(weights.values())
    drawn = Counter(tuple(x.tolist()) for x in sample(small, ["abab"] * 20_000, np.arange(20_000)))
    for ids, w in weights.items():
        assert abs(drawn[ids] / 20_000 - w / total) < 0.015
    assert set(drawn) <= set(weights)


def test_lossless_and_reproducible(spark):
    rng = random.Random(6)
    texts = [*ODD, "  two  spaces \t\r\n", "漢" * 700, *(prose(rng, 60) for _ in range(50))]
    docs, path = frame(spark, texts), tokenizer_path()
    cut = encoded(docs, path)
    first = {r.doc_id: r.pieces for r in cut.collect()}
    assert {r.doc_id: r.text for r in decoded(cut, path).collect()} == {n: t or "" for n, t in enumerate(texts)}
    again = {r.doc_id: r.pieces for r in encoded(docs.repartition(7).union(docs.limit(0)), path).collect()}
    other = {r.doc_id: r.pieces for r in encoded(docs, path, seed=1).collect()}
    assert first == again and first != other and first[0] == []
    assert encoded(docs.limit(0), path).count() == 0


def test_query_decodes_every_document(spark, tmp_path):
    frame(spark, ODD).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r.text_sha256 for r in document_pieces(spark, str(tmp_path)).collect()}
    assert rows == {n: hashlib.sha256((t or "").encode()).hexdigest() for n, t in enumerate(ODD)}


def test_whole_words_are_usual():
    pieces = Pieces.load(tokenizer_path())
    ids = sample(pieces, ["the house of the people"] * 200, np.arange(200))
    assert sum(len(x) for x in ids) / 200 < 9
    assert all(decode(pieces, x) == "the house of the people" for x in ids)


def test_every_piece_of_the_vocabulary_can_be_drawn():
    pieces = Pieces.load(tokenizer_path())
    spaces = {len(t): n for n, t in enumerate(pieces.texts) if len(t) > 1 and not t.strip(b" ")}
    assert len(spaces) > 10
    for length, piece in spaces.items():
        drawn = sample(pieces, [" " * (length - 1)] * 300, np.arange(300))
        assert any(x.tolist() == [piece] for x in drawn)
    usual = [n for n, t in enumerate(pieces.texts) if len(t) > 1 and t.startswith(b" ") and t.strip(b" ")]
    for piece in usual[::500]:
        text = pieces.texts[piece].decode()[1:]
        assert any(x.tolist() == [piece] for x in sample(pieces, [text] * 300, np.arange(300)))


def test_a_long_word_is_cut_between_pieces_only(small):
    """No vocabulary piece but the bytes holds an "a" alone, so each cut elsewhere would show."""
    text = "abb" + "ab" * 400
    ids = sample(small, [text] * 50, np.arange(50))
    assert all(x.min() >= 256 and decode(small, x) == text for x in ids)
