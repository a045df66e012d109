"""Sampled segmentation of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice. Forward filtering sums the
weights of the paths that reach each place; backward sampling then walks from the
end to the start and picks pieces in proportion. The random numbers come from the
row's key, so a row is always cut alike, wherever and whenever it is read. Every
byte is a piece of last resort, which makes decoding lossless for any text.

No piece holds a space after another character than a space, so the lattice falls apart
before every run of spaces, and each distinct word with its spaces is filtered once for
a batch. As the vocabulary
expects, a space is put before the text; decoding takes it off again.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exponent on piece probabilities: the higher, the closer to the likeliest cut.
SHARPNESS = 1.5
# Log weight of a single byte, far below that of any piece.
LAST_RESORT = -30.0
CHARS_AT_ONCE = 2_000_000
SPACED = re.compile(" +[^ ]*")


class Pieces:
    """A vocabulary as a trie over UTF-8 bytes, with a weight for each piece."""

    def __init__(self, pieces: list[bytes | None], ranks: list[float], byte_ids: list[int]):
        """``pieces``: text of each id, None for control pieces; ``byte_ids``: by byte value."""
        self.texts = [p or b"" for p in pieces]
        for value, piece in enumerate(byte_ids):
            self.texts[piece] = bytes([value])
        self.byte_ids = np.array(byte_ids, np.int32)
        nodes, edges, ends = count(1), {}, {}
        for piece, text in enumerate(pieces):
            node = 0
            for byte in text or b"":
                key = node << 8 | byte
                if key not in edges:
                    edges[key] = next(nodes)
                node = edges[key]
            if text:
                ends[node] = piece
        self.keys = np.array(sorted(edges), np.int64)
        self.next = np.array([edges[k] for k in self.keys.tolist()], np.int32)
        self.piece = np.full(next(nodes), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        # Merge ranks become probabilities by Zipf's law.
        self.log_weight = -SHARPNESS * np.log(np.array(ranks, float) + 10.0)
        self.log_weight[self.byte_ids] = LAST_RESORT

    @cached_property
    def step(self) -> np.ndarray:
        """Next node by node and byte, -1 where the trie has none; built where it is used."""
        table = np.full(len(self.piece) << 8, -1, np.int32)
        table[self.keys] = self.next
        return table

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "step"}

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model with byte pieces; its scores are merge ranks."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        texts = [None if special[i] else model.id_to_piece(i).replace("▁", " ").encode()
                 for i in range(size)]
        ranks = [min(-model.get_score(i), size) for i in range(size)]
        return cls(texts, ranks, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece that fits somewhere: start, end and id. ``ends``: where each byte's word ends."""
        at = np.arange(len(data), dtype=np.int32)
        starts, stops, ids = [at], [at + 1], [self.byte_ids[data]]
        node, here = np.zeros(len(data), np.int32), at
        while len(at):
            node = self.step[node.astype(np.int64) << 8 | data[here]]
            fits = np.flatnonzero(node >= 0)
            at, here, node = at[fits], here[fits] + 1, node[fits]
            found = np.flatnonzero(self.piece[node] >= 0)
            starts.append(at[found])
            stops.append(here[found])
            ids.append(self.piece[node[found]])
            inside = np.flatnonzero(here < ends[at])
            at, here, node = at[inside], here[inside], node[inside]
        return np.concatenate(starts), np.concatenate(stops), np.concatenate(ids)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that neighbours share nothing."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str) -> list[str]:
    """The words of a text after each first space; further spaces stay before their word."""
    if "  " in text or text.startswith(" "):
        return [word[1:] for word in SPACED.findall(" " + text)]
    return text.split(" ") if text else []


def sample(pieces: Pieces, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """Piece ids of each text, drawn with random numbers that hang on its key alone."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    split = [np.array(list(map(numbers.__getitem__, words(t))), np.int64) for t in texts]
    sizes = np.array([len(s) for s in split])
    if not numbers:
        return [np.empty(0, np.int32) for _ in texts]
    distinct = [(" " + w).encode("utf-8", "surrogatepass") for w in numbers]
    data = np.frombuffer(b"".join(distinct), np.uint8)
    lengths = np.array(list(map(len, distinct)))
    word_end = np.cumsum(lengths)
    word_start = word_end - lengths

    # Forward filtering, for all words at once by distance from their start, in logarithms.
    start, stop, piece = pieces.edges(data, np.repeat(word_end, lengths))
    order = np.argsort(stop, kind="stable")
    start, stop, piece = start[order], stop[order], piece[order]
    first = np.searchsorted(stop, np.arange(1, len(data) + 1))  # edges that end after each byte
    count_ = np.diff(np.append(first, len(stop)))
    depth = np.arange(len(data)) - np.repeat(word_start, lengths)
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    reach = np.empty(len(data))  # log weight of all paths to the place after each byte
    opening = np.repeat(word_start, lengths)[start] == start
    part = np.empty(len(stop))
    for a, b in zip(bounds[:-1], bounds[1:]):
        place = by_depth[a:b]
        n = count_[place]
        offset = np.cumsum(n) - n
        edge = np.repeat(first[place] - offset, n) + np.arange(n.sum())
        path = pieces.log_weight[piece[edge]] + np.where(opening[edge], 0.0, reach[start[edge] - 1])
        top = np.maximum.reduceat(path, offset)
        path = np.exp(path - np.repeat(top, n))
        total = np.add.reduceat(path, offset)
        part[edge] = path / np.repeat(total, n)
        reach[place] = top + np.log(total)

    # Backward sampling, for all words of all texts at once.
    word = np.concatenate(split)
    row = np.repeat(np.arange(len(texts)), sizes)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seed = mixed(keys.astype(np.uint64)[row] + mixed(nth.astype(np.uint64) + np.uint64(1)))
    live, place, steps = np.arange(len(word)), word_end[word], []
    n_pieces = np.zeros(len(word), np.int64)
    while len(live):
        draw = (mixed(seed[live] + np.uint64(len(steps))) >> np.uint64(11)) * 2.0 ** -53
        low = first[place - 1]
        edge = low + count_[place - 1] - 1  # the longest pieces come last and are the likeliest
        draw -= part[edge]
        more = np.flatnonzero((draw >= 0) & (edge > low))
        while len(more):
            edge[more] -= 1
            draw[more] -= part[edge[more]]
            more = more[(draw[more] >= 0) & (edge[more] > low[more])]
        steps.append((live, piece[edge]))
        n_pieces[live] += 1
        place = start[edge]
        going = place > word_start[word[live]]
        live, place = live[going], place[going]
    last = np.cumsum(n_pieces) - 1
    out = np.empty(int(n_pieces.sum()), np.int32)
    for k, (live, ids) in enumerate(steps):
        out[last[live] - k] = ids
    per_text = np.bincount(row, weights=n_pieces, minlength=len(texts)).astype(np.int64)
    return np.split(out, np.cumsum(per_text)[:-1])


def decode(pieces: Pieces, ids) -> str:
    return b"".join(map(pieces.texts.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


def slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The batch in parts of bounded text, one row at least."""
    part = batch["text"].str.len().cumsum() // CHARS_AT_ONCE
    for _, rows in batch.groupby(part):
        yield rows


def encoded(docs: DataFrame, model_file: str, seed: int = 0, with_text: bool = False) -> DataFrame:
    """Add to each row's ``doc_id`` its ``pieces`` (ids) and how many there are.

    The cut of a row hangs on ``seed``, its ``doc_id`` and its text. Null and
    empty texts have no pieces; rows that repeat are cut alike. ``with_text`` adds
    the text as decoded from the pieces, which is the original one. Documents are
    cut where they are read, without a shuffle.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Pieces.load(model_file))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64(F.lit(seed), "doc_id").alias("key"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                ids = sample(shared.value, part["text"].tolist(), part["key"].to_numpy())
                out = pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "pieces": ids})
                out["n_pieces"] = [len(x) for x in ids]
                if with_text:
                    out["text"] = [decode(shared.value, x) for x in ids]
                yield out

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, pieces array<int>, n_pieces int"
    return rows.mapInPandas(cut, schema + ", text string" * with_text)


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``pieces``; null pieces give a null text."""
    shared = rows.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    @F.pandas_udf("string")
    def join(column: pd.Series) -> pd.Series:
        return column.map(lambda ids: None if ids is None else decode(shared.value, ids))

    return rows.select("doc_id", join("pieces").alias("text"))


def tokenizer_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
