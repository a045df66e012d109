"""Remove long byte strings that appear more than once in a corpus.

A string of ``LENGTH`` bytes is repeated when it also starts somewhere else. All
such strings are found with a sparse suffix array. Of the places where a string
could be cut, the one whose next bytes hash lowest is its anchor, so equal strings
have equal anchors, and only the suffixes at anchors need sorting:

1. Each task sorts its suffixes into a run, writes every one as the length it
   shares with the one before and the rest, and cuts the run at common splitters.
2. Each range of the order gets its pieces of all runs. A loser tree merges them;
   it knows how much each candidate shares with the last one out and compares only
   what follows. Neighbours that are equal are suffixes that repeat.
3. Around a repeated suffix, the stretch of text that shares the anchor repeats as a
   whole, or not, or in part. Strings within the last kind are compared by hash.

Passages of ``PASSAGE`` words may be much shorter than such a string. They are found
by anchors among words, and compared by hash only.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .pitman_yor import mixed, pack, unpack
from .rows import saved

LENGTH = 400
# An anchor is chosen by the hash of so many bytes, among so many places of a string.
ANCHOR_BYTES = 16
PLACES = 320
SUFFIX = LENGTH - PLACES + 1  # bytes after its anchor that every string has
PASSAGE = 51
PASSAGE_PLACES = 32
BYTES_PER_RUN = 16_000_000
SEGMENT = 1_000_000  # longer texts are read in overlapping segments
GROUP_STRETCHES = 10_000
SPLITTER_DOCS = 2_000
COMMON_STRETCHES = 1_000

_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


class Unit(NamedTuple):
    """Length of the strings to find, and how many places in them an anchor of which length is chosen from."""

    length: int
    places: int
    anchor: int


BYTES = Unit(LENGTH, PLACES, ANCHOR_BYTES)
WORDS = Unit(PASSAGE, PASSAGE_PLACES, PASSAGE - PASSAGE_PLACES + 1)


@cache
def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


class Hashes:
    """Hashes of any parts of a segment of bytes or word hashes, from running sums modulo 2**64."""

    def __init__(self, data: np.ndarray):
        size = SEGMENT + LENGTH
        values = _BYTES[data] if data.dtype == np.uint8 else data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, size)[:len(data)], out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 2**64), size)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(np.uint64))


def bytes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def words_of(text: str) -> np.ndarray:
    """A hash of each word; words end at ASCII blanks."""
    return np.array([xxh64_intdigest(w) for w in text.encode("utf-8", "surrogatepass").split()], np.uint64)


def segments(data: np.ndarray, length: int = LENGTH) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping parts of a text that hold each string of ``length`` once."""
    for k in range(0, len(data) - length + 1, SEGMENT):
        yield k, data[k:k + SEGMENT + length - 1]


def stretches(hashes: Hashes, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a segment; for each, its strings' first and last start and their joint hash."""
    n = len(hashes.sums) - unit.length
    at = np.arange(n + unit.places - 1)
    lowest = hashes.of(at, at + unit.anchor) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    width = 1
    while 2 * width <= unit.places:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    anchor = (np.minimum(lowest[:n], lowest[unit.places - width:][:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], n) - 1
    return anchor[first], first, last, hashes.of(first, last + unit.length)


def suffixes(keys, texts) -> tuple[np.ndarray, pd.DataFrame]:
    """The suffixes at all anchors of some texts, a row of bytes each, and where they are."""
    tails, places = [], []
    for key, text in zip(keys, texts):
        for offset, part in segments(bytes_of(text)):
            anchor, first, last, stretch = stretches(Hashes(part), BYTES)
            tails.append(np.lib.stride_tricks.sliding_window_view(part, SUFFIX)[anchor])
            places.append(np.stack([np.full(len(anchor), key), first + offset, last + offset, stretch.view(np.int64)], 1))
    if not tails:
        return np.empty((0, SUFFIX), np.uint8), np.empty((0, 4), np.int64)
    return np.concatenate(tails), np.concatenate(places)


def shared_bytes(ordered: np.ndarray) -> np.ndarray:
    """How many first bytes each row shares with the row before it."""
    differs = ordered[1:] != ordered[:-1]
    same = np.where(differs.any(axis=1), differs.argmax(axis=1), SUFFIX)
    return np.concatenate([[0], same])[:len(ordered)]


def suffix_names(tails: list[bytes]) -> np.ndarray:
    return np.array([xxh64_intdigest(t) for t in tails], np.uint64).view(np.int64)


def sorted_runs(batches: Iterator[pd.DataFrame], splitters: list[bytes]) -> Iterator[pd.DataFrame]:
    """Front-coded sorted runs, cut at the splitters, one row for each range.

    Suffixes that a run has once travel with their place. One that it has several
    times repeats for certain: it is listed once, marked, and its places go in a row
    of their own to any range, so a passage in every document burdens no task.
    """
    def run(keys: list, texts: list) -> pd.DataFrame:
        tails, places = suffixes(keys, texts)
        order = np.argsort(tails.view(f"V{SUFFIX}").ravel(), kind="stable")
        tails, places = tails[order], places[order]
        shared = shared_bytes(tails)
        head = np.flatnonzero(shared < SUFFIX)
        size = np.diff(np.append(head, len(tails)))
        distinct, several = [tails[k].tobytes() for k in head.tolist()], np.repeat(size > 1, size)
        found = suffix_names([t for t, n in zip(distinct, size.tolist()) if n > 1])
        rows = [(int(places[0, 0]) % (len(splitters) + 1), b"", b"", b"",
                 pack(np.column_stack([places[several], np.repeat(found, size[size > 1])]).T.ravel()))]
        single = np.where(size == 1, np.cumsum(size == 1) - 1, -1)
        places = places[~several]
        cuts = [0, *(bisect_left(distinct, s) for s in splitters), len(distinct)]
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                lengths = shared[head[a:b]]
                lengths[0] = 0
                rest = b"".join(t[n:] for t, n in zip(distinct[a:b], lengths.tolist()))
                own = single[a:b][single[a:b] >= 0]
                rows.append((part, pack(lengths.astype(np.uint8)), pack(np.frombuffer(rest, np.uint8)),
                             pack((size[a:b] > 1).astype(np.uint8)), pack(places[own].T.ravel())))
        return pd.DataFrame(rows, columns=["part", "shared", "rest", "several", "places"])

    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            if len(text) * 4 >= LENGTH:
                keys.append(key)
                texts.append(text)
                size += len(text)
            if size >= BYTES_PER_RUN:
                yield run(keys, texts)
                keys, texts, size = [], [], 0
    if keys:
        yield run(keys, texts)


class Run:
    """Reads a front-coded run; ``shared`` is what the current suffix has in common with the last one out."""

    def __init__(self, row):
        self.lengths = unpack(row.shared, np.uint8).tolist()
        self.rest = unpack(row.rest, np.uint8).tobytes()
        self.several = unpack(row.several, np.uint8).tolist()
        self.places = unpack(row.places, np.int64).reshape(4, -1).T
        self.next = self.at = self.single = 0
        self.text, self.shared = b"", 0
        self.step()

    def step(self) -> None:
        """Go on to the next suffix; at the end the text is None."""
        if self.next == len(self.lengths):
            self.text = None
            return
        self.shared = self.lengths[self.next]
        more = SUFFIX - self.shared
        self.text = self.text[:self.shared] + self.rest[self.at:self.at + more]
        self.at += more
        self.next += 1

    def take(self) -> tuple[bool, int]:
        """Whether the current suffix was marked, and else the number of its place."""
        if self.several[self.next - 1]:
            return True, -1
        self.single += 1
        return False, self.single - 1


def merge(runs: list[Run]) -> Iterator[tuple[int, int]]:
    """Runs in merged order, by a loser tree: each time the winning run and what its suffix shares with the last.

    Of two candidates, the one that shares more with the last suffix out comes
    first. Only where both share as much are bytes compared, from there on.
    """
    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length then refers to the winner."""
        x, y = runs[a], runs[b]
        if x.text is None or y.text is None:
            return (b, a) if x.text is None else (a, b)
        if x.shared != y.shared:
            return (a, b) if x.shared > y.shared else (b, a)
        k, s, t = x.shared, x.text, y.text
        while k < SUFFIX and s[k] == t[k]:
            k += 1
        if k == SUFFIX or s[k] < t[k]:
            y.shared = k
            return a, b
        x.shared = k
        return b, a

    n = len(runs)
    losers = [0] * n
    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if n > 1 else 0
    while runs[best].text is not None:
        yield best, runs[best].shared
        runs[best].step()
        node = (best + n) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_suffixes(pieces: pd.DataFrame) -> pd.DataFrame:
    """Places of the suffixes in one range that repeat, within a run or across runs."""
    known = pieces["shared"].map(len) == 0
    found = [unpack(p, np.int64).reshape(5, -1).T for p in pieces["places"][known]]
    runs = [Run(row) for row in pieces[~known].itertuples()]
    equal: list[tuple[int, bool, int]] = []
    chosen: list[list[int]] = [[] for _ in runs]
    names: list[list[bytes]] = [[] for _ in runs]

    def close() -> None:
        if len(equal) > 1:
            for run, several, place in equal:
                if not several:
                    chosen[run].append(place)
                    names[run].append(text)

    text = None
    for run, shared in merge(runs) if runs else ():
        if shared < SUFFIX:
            close()
            equal, text = [], runs[run].text
        equal.append((run, *runs[run].take()))
    close()
    for run, places, own in zip(runs, chosen, names):
        found.append(np.column_stack([run.places[places], suffix_names(own)]))
    return pd.DataFrame(np.concatenate(found), columns=["key", "first", "last", "stretch", "suffix"])


def splitters(rows: DataFrame, parts: int) -> list[bytes]:
    """Suffixes that cut the order into ``parts`` even ranges, from a sample of documents."""
    def some(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                tails, _ = suffixes([key], [text[:SEGMENT]])
                yield pd.DataFrame({"tail": [t.tobytes() for t in tails[::max(1, len(tails) // 20)]]})

    share = min(1.0, SPLITTER_DOCS / max(1, rows.count()))
    sample = sorted(r.tail for r in rows.sample(share, 5).mapInPandas(some, "tail binary").collect())
    return [bytes(sample[k * len(sample) // parts]) for k in range(1, parts)] if sample else []


def in_order(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of passages by anchor and stretch; where each stretch begins, and how many places it has."""
    places = places[np.lexsort((places[:, 3], places[:, 4]))]
    head = np.flatnonzero(np.append(True, (places[1:, 3:5] != places[:-1, 3:5]).any(axis=1))[:len(places)])
    return places, head, np.diff(np.append(head, len(places)))


def passage_runs(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Stretches of passages, dealt by the hash of their anchor.

    As in ``sorted_runs``, a stretch that a run has several times is listed once,
    marked, and its places go to any part.
    """
    def run(found: list[np.ndarray]) -> pd.DataFrame:
        places, head, size = in_order(np.concatenate(found))
        known = places[np.repeat(size > 1, size), :3]
        listed = np.column_stack([places[head], size > 1])
        listed = listed[np.lexsort((listed[:, 1], listed[:, 0], listed[:, 4] % parts))]
        cuts = np.searchsorted(listed[:, 4] % parts, np.arange(parts + 1))
        rows = [(part, b"", pack(listed[a:b].T.ravel())) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pd.DataFrame([*rows, (int(places[0, 0]) % parts, pack(known.T.ravel()), b"")],
                            columns=["part", "known", "places"])

    found, size = [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            for offset, part in segments(words_of(text), PASSAGE):
                hashes = Hashes(part)
                anchor, first, last, stretch = stretches(hashes, WORDS)
                # Stretches are told apart by their own hash, so a short one will do for the anchor.
                name = hashes.of(anchor, anchor + WORDS.anchor) >> np.uint64(24)
                found.append(np.column_stack([np.full(len(anchor), key), first + offset, last + offset,
                                              stretch.view(np.int64), name.view(np.int64)]))
            size += len(text)
            if found and size >= BYTES_PER_RUN:
                yield run(found)
                found, size = [], 0
    if found:
        yield run(found)


def repeated_passages(pieces: pd.DataFrame) -> pd.DataFrame:
    """Stretches that repeat as a whole (``groups`` is 0), and one of each kind that may repeat in part."""
    known = [unpack(p, np.int64).reshape(3, -1).T for p in pieces["known"] if p]
    listed = [unpack(p, np.int64).reshape(6, -1).T for p in pieces["places"] if p]
    places, head, size = in_order(np.concatenate([np.empty((0, 6), np.int64), *listed]))
    whole = np.concatenate([*known, places[np.repeat(size > 1, size) & (places[:, 5] == 0), :3]])
    _, number, kinds = np.unique(places[head, 4], return_inverse=True, return_counts=True)
    partly = kinds[number] > 1
    groups = -(-kinds[number][partly] // GROUP_STRETCHES)
    return pd.DataFrame(np.concatenate([
        np.column_stack([whole, np.zeros((len(whole), 2), np.int64)]),
        np.column_stack([places[head][partly][:, [0, 1, 2, 4]], groups])]),
        columns=["key", "first", "last", "suffix", "groups"])


def string_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All strings of the given stretches, in one or more groups to meet others in.

    A stretch of bytes that goes to one group travels as it is, which takes less room
    than the hashes of its strings.
    """
    def rows(key: int, text: str, words: bool, spans: list[tuple[int, int, int, int]]) -> Iterator[tuple]:
        length = PASSAGE if words else LENGTH
        for offset, part in segments(words_of(text) if words else bytes_of(text), length):
            hashes = None
            for first, last, suffix, groups in spans:
                if not offset <= first < offset + SEGMENT:
                    continue
                if groups == 1 and not words:
                    stretch = part[first - offset:last - offset + length].tobytes()
                    yield suffix & 0x7FFFFFFFFFFFFFFF, key, words, first, None, stretch, None
                    continue
                hashes = hashes or Hashes(part)
                at = np.arange(first, last + 1)
                strings = hashes.of(at - offset, at - offset + length)
                group = strings % np.uint64(groups)
                for g in np.unique(group).tolist():
                    own = group == g
                    picked = pack(np.flatnonzero(own).astype(np.uint16)) if groups > 1 else None
                    yield suffix + g & 0x7FFFFFFFFFFFFFFF, key, words, first, picked, None, strings[own].tobytes()

    for batch in batches:
        out = []
        for key, text, found in zip(batch["key"], batch["text"], batch["stretches"]):
            for words in (False, True):
                spans = sorted((s["first"], s["last"], s["suffix"], s["groups"]) for s in found if s["words"] == words)
                if spans:
                    out += rows(key, text, words, spans)
        yield pd.DataFrame(out, columns=["meet", "key", "words", "first", "picked", "stretch", "strings"])


def runs_of(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return starts[cut], starts[np.append(cut[1:], len(starts)) - 1] if len(starts) else starts


def hashes_in(stretches: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of all strings of each stretch, for many stretches at once."""
    many = (SEGMENT + LENGTH) // (PLACES + LENGTH)
    for k in range(0, len(stretches), many):
        some = stretches[k:k + many]
        size = np.array([len(s) for s in some])
        strings = size - LENGTH + 1
        stop = np.cumsum(strings)
        at = np.arange(stop[-1]) + np.repeat(np.cumsum(size) - size - stop + strings, strings)
        yield from np.split(Hashes(np.frombuffer(b"".join(some), np.uint8)).of(at, at + LENGTH), stop[:-1])


def equal_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of starts whose strings occur twice or more in their group; rows come ordered by group."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        hashed = hashes_in([t for t in rows["stretch"] if t is not None])
        strings = [next(hashed) if s is None else np.frombuffer(s, np.uint64) for s in rows["strings"]]
        _, number, n = np.unique(np.concatenate(strings), return_inverse=True, return_counts=True)
        twice = np.split(n[number] > 1, np.cumsum([len(s) for s in strings])[:-1])
        out = []
        for key, words, start, picked, found in zip(rows["key"], rows["words"], rows["first"], rows["picked"], twice):
            at = np.arange(len(found)) if picked is None else unpack(picked, np.uint16).astype(np.int64)
            out += [(key, words, a, b) for a, b in zip(*(x.tolist() for x in runs_of(start + at[found])))]
        return pd.DataFrame(out, columns=["key", "words", "first", "last"])

    held = []
    for batch in batches:
        if held and len(batch) and batch["meet"].iloc[-1] == held[0]["meet"].iloc[-1]:
            held.append(batch)
        elif len(batch):
            rows = pd.concat([*held, batch])
            going = rows["meet"] == rows["meet"].iloc[-1]
            held = [rows[going]]
            if not going.all():
                yield compare(rows[~going])
    if held:
        yield compare(pd.concat(held))


def repeated_starts(rows: DataFrame) -> DataFrame:
    """Runs of starts of all repeated strings and passages; ``rows`` has ``key`` and ``text``.

    Gives key, words, first and last; where ``words`` is true, starts are numbers of words.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.sparkSession.sparkContext.broadcast(splitters(rows, parts))
    pieces = rows.mapInPandas(lambda b: sorted_runs(b, cuts.value), "part int, shared binary, rest binary, "
                              "several binary, places binary")
    places = saved(pieces.groupBy("part").applyInPandas(
        repeated_suffixes, "key bigint, first bigint, last bigint, stretch bigint, suffix bigint"), "suffixes")
    passages = saved(
        rows.mapInPandas(lambda b: passage_runs(b, parts), "part int, known binary, places binary")
        .groupBy("part").applyInPandas(
            repeated_passages, "key bigint, first bigint, last bigint, suffix bigint, groups bigint"), "passages")

    # A stretch seen twice repeats as a whole. One that shares only its suffix may repeat in part.
    kinds = places.groupBy("suffix", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("place"))
    # Stretches that make up a share of all places are few, so those are marked without a shuffle.
    same, often = ["suffix", "stretch"], max(2, places.count() // COMMON_STRETCHES)
    common = F.broadcast(kinds.filter(F.col("n") > often).select(*same))  # COMMON_STRETCHES rows at most
    others = kinds.filter((F.col("n") > 1) & (F.col("n") <= often)).select(*same)
    whole = places.join(common, same, "left_semi").union(
        places.join(common, same, "left_anti").join(others, same, "left_semi"))
    partly = (kinds.groupBy("suffix").count().filter("count > 1")
              .select("suffix", F.ceil(F.col("count") / GROUP_STRETCHES).cast("bigint").alias("groups")))
    partial = (kinds.join(partly, "suffix").select("place.*", "suffix", "groups", F.lit(False).alias("words"))
               .union(passages.filter("groups > 0").withColumn("words", F.lit(True))).groupBy("key")
               .agg(F.collect_list(F.struct("first", "last", "suffix", "groups", "words")).alias("stretches")))
    strings = rows.join(partial.hint("shuffle_hash"), "key").dropDuplicates(["key"]).mapInPandas(
        string_hashes, "meet bigint, key bigint, words boolean, first bigint, picked binary, stretch binary, "
                       "strings binary")
    equal = (strings.repartition("meet").sortWithinPartitions("meet")
             .mapInPandas(equal_strings, "key bigint, words boolean, first bigint, last bigint"))
    return (whole.select("key", F.lit(False).alias("words"), "first", "last").union(equal)
            .union(passages.filter("groups = 0").select("key", F.lit(True), "first", "last")))


def joined(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The runs (start, stop) under all strings of ``length`` that start in ``spans``."""
    runs = []
    for first, last in sorted(spans):
        stop = last + length
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((first, stop))
    return runs


def outside(text: str, runs: list[tuple[int, int]]) -> bytes:
    data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for start, stop in runs:
        kept.append(data[at:start])
        at = stop
    return b"".join([*kept, data[at:]])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """What is left of each text without its repeated strings: doc_id, n_bytes, spans, kept, passages.

    Texts are taken as UTF-8. Every byte under a string of ``LENGTH`` bytes that
    also starts elsewhere goes, in the same text or another, first occurrences
    included; ``spans`` has the joined runs that went (start, stop), ``kept`` the
    other bytes, which may break a character. Null and short texts stay whole. Rows
    equal in ``doc_id`` and text are copies of each other.

    ``passages`` has the runs of words (start, stop) under passages of ``PASSAGE`` words
    that also start elsewhere, whatever blanks are between the words. Those too short
    to hold a repeated string are only listed, not cut.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    starts = saved(repeated_starts(rows.select("key", "text")), "repeated-strings")
    spans = starts.groupBy("key").agg(F.collect_set(F.struct("words", "first", "last")).alias("found"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def runs(found: np.ndarray | None, words: bool, length: int) -> list[tuple[int, int]]:
            return joined([(s["first"], s["last"]) for s in ([] if found is None else found)
                           if s["words"] == words], length)

        def listed(column: list[list[tuple[int, int]]]) -> list[list[dict]]:
            return [[{"start": a, "stop": b} for a, b in r] for r in column]

        for batch in batches:
            gone = [runs(f, False, LENGTH) for f in batch["found"]]
            kept = [outside(t, g) for t, g in zip(batch["text"], gone)]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "n_bytes": [len(k) + sum(b - a for a, b in g) for k, g in zip(kept, gone)],
                                "spans": listed(gone), "kept": kept,
                                "passages": listed([runs(f, True, PASSAGE) for f in batch["found"]])})

    runs_type = "array<struct<start:bigint,stop:bigint>>"
    return (rows.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "found")
            .mapInPandas(remove, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes bigint, "
                         f"spans {runs_type}, kept binary, passages {runs_type}"))


def repeated_string_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and runs removed, a digest of what is left, and words in repeated passages."""
    def covered(runs: str) -> Column:
        return F.aggregate(runs, F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])

    return without_repeated_strings(docs).select(
        "doc_id", "n_bytes", covered("spans").alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), covered("passages").alias("n_passage_words"))
