"""Score texts with a hierarchical Pitman-Yor language model.

The model is a hierarchy of Chinese restaurants. The word before picks the context
restaurant: a frequent word has its own, and all others share ``CONTEXTS`` restaurants
by hash. They all have one parent, the restaurant of
single words, whose own parent is uniform over the vocabulary. A customer is a
token; the tables that serve a word in the contexts are its customers in the
parent. How many tables serve a word is drawn by Gibbs sampling, from its distribution
given all other tables as the last sweep left them. The probability of a token is
averaged over several sweeps.

Work is dealt by word. A task holds all tokens of its words, so counts, tables and
probabilities of a word never leave it; between sweeps only totals travel: one
number for each context and one for each frequent word. There are at most
``1 / FREQUENT`` frequent words whatever the corpus, and their tokens are spread by
context as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .rows import saved
from .toxicity import held_out

CONTEXTS = 1 << 16  # shared by the words that are not frequent
FREQUENT = 1e-5
ALL_CONTEXTS = 1 << 18  # more than CONTEXTS and 1 / FREQUENT together
SWEEPS = 8
BURN_IN = 4  # sweeps before the first that counts
EXACT = 1024  # customers of a word up to which the distribution of its tables is summed in full
# Discount and strength, of the contexts and of their parent.
CONTEXT_PRIOR = (0.8, 4.0)
WORD_PRIOR = (0.7, 20.0)

TOKENS_PER_BLOCK = 1_000_000
TOKENS_PER_BUCKET = 3_000_000
TOKENS_PER_GROUP = 16_000_000  # of documents whose sums are added together
UNITS = np.array([1.0, 1.0, 2.0 ** -32, 2.0 ** -24])  # sums travel as multiples of these
END = b" "  # no word holds a space


def pack(numbers: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane; small ones leave the upper planes empty."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T if len(numbers) else numbers
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


@dataclass
class Block:
    """Tokens of some documents: each one's word and the word before (as indexes), and its document."""

    words: np.ndarray
    word: np.ndarray
    before: np.ndarray
    doc: np.ndarray
    held: np.ndarray


def blocks(batches: Iterator[pd.DataFrame], size: int = TOKENS_PER_BLOCK) -> Iterator[Block]:
    """Words are runs without ASCII white space, A-Z in lower case; each text closes with an end token."""
    def closed() -> Block:
        words = np.array([xxh64_intdigest(w) for w in numbers], np.uint64)
        word = np.concatenate(found)
        lengths = list(map(len, found))
        before = np.empty_like(word)
        before[1:] = word[:-1]
        before[0] = numbers[END]  # each text follows an end token
        return Block(words, word, before,
                     np.repeat(np.array(docs, np.int64), lengths), np.repeat(np.array(held, bool), lengths))

    numbers, found, docs, held, n = defaultdict(count().__next__), [], [], [], 0
    for batch in batches:
        for doc, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
            tokens = text.encode("utf-8", "surrogatepass").lower().split()
            tokens.append(END)
            found.append(np.array(list(map(numbers.__getitem__, tokens)), np.int64))
            docs.append(doc)
            held.append(out)
            n += len(tokens)
            if n >= size:
                yield closed()
                numbers, found, docs, held, n = defaultdict(count().__next__), [], [], [], 0
    if found:
        yield closed()


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Training tokens of each word, by block."""
    for block in blocks(batches):
        n = np.bincount(block.word[~block.held], minlength=len(block.words))
        yield pd.DataFrame({"word": block.words.view(np.int64), "n": n})[n > 0]


@dataclass
class Totals:
    """What tasks must know of each other: the corpus, and the tables after each sweep."""

    tokens: int
    vocabulary: int
    frequent: np.ndarray  # word hashes in order
    frequent_n: np.ndarray
    buckets: int
    customers: np.ndarray = None  # of each context
    sweeps: list[dict] = field(default_factory=list)

    @property
    def contexts(self) -> int:
        return CONTEXTS + len(self.frequent)

    def context_of(self, words: np.ndarray) -> np.ndarray:
        """The restaurant that each word is the context of."""
        shared = (words % np.uint64(CONTEXTS)).astype(np.uint32)
        if not len(self.frequent):
            return shared
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, CONTEXTS + at, shared).astype(np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def deal(batches: Iterator[pd.DataFrame], totals: Totals) -> Iterator[pd.DataFrame]:
    """Each block's tokens by bucket: a word's all in one, a frequent word's by context."""
    for block in blocks(batches):
        context = totals.context_of(block.words)[block.before]
        key = np.where(np.isin(block.words, totals.frequent)[block.word],
                       mixed(block.words[block.word] + context), mixed(block.words)[block.word])
        bucket = (key % np.uint64(totals.buckets)).astype(np.int64)
        order = np.lexsort((block.doc, context, block.word, block.held, bucket))
        bucket, held, word = bucket[order], block.held[order], block.word[order]
        cuts = np.flatnonzero(np.diff(bucket * 2 + held, prepend=-1, append=-1))
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            first = np.flatnonzero(np.diff(word[a:b], prepend=-1))
            rows.append((int(bucket[a]), bool(held[a]), pack(block.words[word[a:b][first]]),
                         pack(np.diff(first, append=b - a)), pack(context[order[a:b]]),
                         pack(block.doc[order[a:b]])))
        yield pd.DataFrame(rows, columns=["bucket", "held", "words", "runs", "contexts", "docs"])


def merge(bucket: pd.DataFrame) -> pd.DataFrame:
    """All tokens of a bucket: its words, their pairs with contexts, and each pair's documents."""
    runs = [unpack(r, np.int64) for r in bucket["runs"]]
    word = np.concatenate([np.repeat(unpack(w, np.uint64), r) for w, r in zip(bucket["words"], runs)])
    words, word = np.unique(word, return_inverse=True)
    context = np.concatenate([unpack(c, np.uint32) for c in bucket["contexts"]])
    pairs, pair = np.unique(word * ALL_CONTEXTS + context, return_inverse=True)
    del word, context  # a bucket's arrays are large; no more of them than needed at a time
    held = np.repeat(bucket["held"].to_numpy(bool), [r.sum() for r in runs])
    doc = np.concatenate([unpack(d, np.int64) for d in bucket["docs"]])
    order = np.lexsort((doc, pair))
    return pd.DataFrame({
        "bucket": bucket["bucket"].iloc[:1], "words": pack(words), "pairs": pack(np.diff(pairs, prepend=0)),
        "n": pack(np.bincount(pair[~held], minlength=len(pairs))),
        "uses": pack(np.bincount(pair, minlength=len(pairs))), "docs": pack(doc[order])})


@lru_cache
def seatings(discount: float) -> np.ndarray:
    """Log weight of all ways to seat n customers at t tables, by n and t (generalized Stirling numbers)."""
    table = np.full((EXACT + 1, EXACT + 2), -np.inf)
    table[1, 1] = 0.0
    t = np.arange(1, EXACT + 2)
    for n in range(1, EXACT):
        table[n + 1, 1:] = np.logaddexp(table[n, :-1], np.log(np.maximum(n - discount * t, 1e-300)) + table[n, 1:])
    return table


def seat(customers: np.ndarray, discount: float, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw how many tables serve each word's customers.

    The chance of t tables is in proportion to ``opening`` ** t times the weight of
    all ways to seat the customers at t tables.
    """
    tables = np.minimum(customers, 1)
    some = np.flatnonzero((customers > 1) & (customers <= EXACT))
    some = some[np.argsort(customers[some], kind="stable")]
    for group in np.split(some, np.flatnonzero(np.diff(customers[some])) + 1):
        if len(group):
            n = int(customers[group[0]])
            weight = seatings(discount)[n, 1:n + 1] + np.log(opening[group])[:, None] * np.arange(1, n + 1)
            weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[group] = 1 + (weight < (rng.random(len(group)) * weight[:, -1])[:, None]).sum(axis=1)
    many = np.flatnonzero(customers > EXACT)
    if len(many):
        tables[many] = seat_many(customers[many], discount, opening[many], rng)
    return tables


def seat_many(customers: np.ndarray, discount: float, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The same for many customers, by the limit of that distribution.

    Without a fixed number of customers, the tables beside that of the first
    customer would be a Poisson process over table sizes, thinned by x ** size. With
    x such that the expected number of customers is the given one, fixing the number
    leaves the mean, to about 2 %, and takes from the variance what the two numbers share.
    """
    low, high = np.full(len(customers), -80.0), np.zeros(len(customers))  # of log(1 - x)
    for _ in range(60):
        rest = np.exp((low + high) / 2)
        expected = 1 + (1 - rest) * ((1 - discount) / rest + opening * rest ** (discount - 1))
        low, high = (np.where(expected > customers, (low + high) / 2, low),
                     np.where(expected > customers, high, (low + high) / 2))
    x, rest = -np.expm1(low), np.exp(low)
    mean = opening * -np.expm1(discount * low) / discount
    common = opening * x * rest ** (discount - 1)
    spread = opening * x * rest ** (discount - 2) * (1 - discount * x) + (1 - discount) * x / rest ** 2
    share = np.clip(common ** 2 / (mean * spread), 1e-9, 1.0)
    return np.minimum(1 + rng.binomial((mean / share + rng.random(len(mean))).astype(np.int64), share), customers)


class Restaurants:
    """The words of one bucket, seated sweep by sweep from the same seeds in every pass."""

    def __init__(self, row, totals: Totals):
        self.totals, self.bucket = totals, int(row.bucket)
        self.words, self.n = unpack(row.words, np.uint64), unpack(row.n, np.int64)
        pairs = np.cumsum(unpack(row.pairs, np.int64))
        self.word, self.context = pairs // ALL_CONTEXTS, pairs % ALL_CONTEXTS
        at = np.minimum(np.searchsorted(totals.frequent, self.words), max(len(totals.frequent) - 1, 0))
        self.shared = totals.frequent[at] == self.words if len(totals.frequent) else np.zeros(len(self.words), bool)
        self.at = at[self.shared]
        self.counts = np.bincount(self.word, self.n, len(self.words)).astype(np.int64)
        if self.shared.any():
            self.counts[self.shared] = totals.frequent_n[self.at]

    def word_probability(self, sweep: int, without_own: bool = False) -> np.ndarray:
        """The parent's probability of each pair's word after a sweep, or as if the pair had no tables."""
        total = self.totals.sweeps[sweep]
        own, customers, tables = self.seated
        if self.shared.any():
            customers, tables = customers.copy(), tables.copy()
            customers[self.shared] = total["frequent"][self.at]
            tables[self.shared] = total["frequent_tables"][self.at]
        if not without_own:
            return parent_probability(customers, tables, total, self.totals.vocabulary)[self.word]
        others = customers[self.word] - own
        return parent_probability(others, np.minimum(tables[self.word], others), total, self.totals.vocabulary)

    def run(self, sweeps: int) -> Iterator[int]:
        """Seat everyone ``sweeps`` times; the first time, each pair gets one table.

        Only the last seating is held.
        """
        for sweep in range(sweeps):
            rng = np.random.default_rng((sweep, self.bucket))
            tables = np.minimum(self.n, 1)
            if sweep:
                opening = self.totals.sweeps[sweep - 1]["openings"][self.context]
                tables = seat(self.n, CONTEXT_PRIOR[0], opening * self.word_probability(sweep - 1, True), rng)
            customers = np.bincount(self.word, tables, len(self.words)).astype(np.int64)
            self.seated = tables, customers, parent_tables(customers, sweep, self.totals, rng)
            yield sweep

    def probability(self, sweep: int) -> np.ndarray:
        """Of each pair's word in its context, after a sweep."""
        discount, strength = CONTEXT_PRIOR
        all_, tables = self.totals.customers[self.context], self.totals.sweeps[sweep]["contexts"][self.context]
        own = np.maximum(self.n - discount * self.seated[0], 0)
        return (own + (strength + discount * tables) * self.word_probability(sweep)) / (strength + all_)


def parent_tables(customers: np.ndarray, sweep: int, totals: Totals, rng: np.random.Generator) -> np.ndarray:
    discount, strength = WORD_PRIOR
    opening = totals.sweeps[sweep - 1]["word_opening"] if sweep else strength + discount * totals.vocabulary
    return seat(customers, discount, np.full(len(customers), opening / (totals.vocabulary + 1)), rng)


def draw_opening(tables: np.ndarray | int, prior: tuple[float, float], rng: np.random.Generator) -> np.ndarray | float:
    """A restaurant's weight of a new table. Given this draw, its words' tables do not depend on each other."""
    discount, strength = prior
    return discount * rng.standard_gamma(strength / discount + tables)


def parent_probability(customers, tables, total: dict, vocabulary: int) -> np.ndarray:
    discount, strength = WORD_PRIOR
    return ((np.maximum(customers - discount * tables, 0) + (strength + discount * total["word_tables"])
             / (vocabulary + 1)) / (strength + total["word_customers"]))


def tally(batches: Iterator[pd.DataFrame], totals: Totals, sweep: int) -> Iterator[pd.DataFrame]:
    """A bucket's part of the totals of one sweep: by context, by frequent word, and over all words."""
    for batch in batches:
        for row in batch.itertuples():
            own = Restaurants(row, totals)
            for _ in own.run(sweep + 1):
                pass
            tables, customers, word_tables = own.seated
            rare = ~own.shared
            parts = [("context", np.arange(totals.contexts), np.bincount(own.context, tables, totals.contexts)),
                     ("frequent", own.at, customers[own.shared]),
                     ("rare", np.array([0, 1]), np.array([customers[rare].sum(), word_tables[rare].sum()]))]
            if not sweep:
                parts.append(("customers", np.arange(totals.contexts), np.bincount(own.context, own.n, totals.contexts)))
            for kind, key, value in parts:
                out = pd.DataFrame({"kind": kind, "key": key, "value": value.astype(np.int64)})
                yield out[out["value"] > 0]


def add_sweep(restaurants: DataFrame, totals: Totals) -> None:
    """Seat all customers once more and note the totals."""
    sweep = len(totals.sweeps)
    shared = restaurants.sparkSession.sparkContext.broadcast(totals)
    sums = (restaurants.select("bucket", "words", "pairs", "n")
            .mapInPandas(lambda batches: tally(batches, shared.value, sweep), "kind string, key bigint, value bigint")
            .groupBy("kind", "key").agg(F.sum("value").alias("value")).toPandas())  # bounded by both constants
    def column(kind: str, size: int) -> np.ndarray:
        out, rows = np.zeros(size, np.int64), sums[sums["kind"] == kind]
        out[rows["key"].to_numpy(np.int64)] = rows["value"].to_numpy(np.int64)
        return out

    if not sweep:
        totals.customers = column("customers", totals.contexts)
    frequent, rare = column("frequent", len(totals.frequent)), column("rare", 2)
    rng = np.random.default_rng((sweep, 1 << 40))
    tables = parent_tables(frequent, sweep, totals, rng)
    contexts, word_tables = column("context", totals.contexts), int(tables.sum() + rare[1])
    totals.sweeps.append({
        "contexts": contexts, "openings": draw_opening(contexts, CONTEXT_PRIOR, rng),
        "frequent": frequent, "frequent_tables": tables, "word_customers": int(frequent.sum() + rare[0]),
        "word_tables": word_tables, "word_opening": draw_opening(word_tables, WORD_PRIOR, rng)})


def score(batches: Iterator[pd.DataFrame], totals: Totals) -> Iterator[pd.DataFrame]:
    """Each document's tokens in a bucket: their number and summed log probabilities.

    The sums are packed for groups of documents. There are at most as many as tokens.
    """
    for batch in batches:
        for row in batch.itertuples():
            own = Restaurants(row, totals)
            chance = sum(own.probability(s) for s in own.run(len(totals.sweeps)) if s >= BURN_IN)
            chance /= len(totals.sweeps) - BURN_IN
            uses = unpack(row.uses, np.int64)
            counts = own.counts[own.word]
            base = np.log10((counts + 1) / (totals.tokens + totals.vocabulary + 1))
            docs, doc = np.unique(unpack(row.docs, np.int64), return_inverse=True)
            sums = [np.bincount(doc, np.repeat(x, uses), len(docs)) for x in
                    (np.ones(len(uses)), counts > 0, base, np.log10(chance))]
            table = np.stack([docs, *np.rint(sums / UNITS[:, None]).astype(np.int64)])
            group = (mixed(docs.view(np.uint64)) % np.uint64(1 + totals.tokens // TOKENS_PER_GROUP)).astype(np.int32)
            yield pd.DataFrame([(g, pack(table[:, group == g].ravel())) for g in np.unique(group).tolist()],
                               columns=["docs", "sums"])


def add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """Documents' sums from all buckets that hold tokens of theirs."""
    table = np.concatenate([unpack(p, np.int64).reshape(5, -1) for p in parts["sums"]], axis=1)
    docs, doc = np.unique(table[0], return_inverse=True)
    tokens, known, base, own = (np.bincount(doc, x, len(docs)) * u for x, u in zip(table[1:], UNITS))
    return pd.DataFrame({"doc_id": docs, "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
                         "base_score": base, "score": own})


def corpus_totals(docs: DataFrame) -> Totals:
    """Count the training tokens of every word; frequent ones are kept by name."""
    counts = saved(docs.mapInPandas(count_words, "word bigint, n bigint")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.filter(F.col("n") >= max(2, tokens * FREQUENT)).toPandas()  # 1 / FREQUENT rows at most
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Totals(tokens, vocabulary, words[order], top["n"].to_numpy(np.int64)[order],
                  buckets=1 + tokens // TOKENS_PER_BUCKET)


def language_scores(docs: DataFrame, held: Column | None = None) -> DataFrame:
    """Log10 probability of every text under a model of all but those where ``held`` is true.

    Gives doc_id, n_tokens, n_known (tokens whose word the training texts have),
    base_score (add-one single-word model), score (this model) and train_tokens.
    Each text is its words and an end token, which a null or empty text has alone.
    ``doc_id`` is a whole number; rows that share one are scored together and give
    one row, rows without one likewise. Perplexity is 10 ** (-score / n_tokens).
    """
    none = -(2**63)  # stands for a missing id
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(none)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       (F.lit(False) if held is None else held).alias("held_out"))
    totals = corpus_totals(rows)
    context = docs.sparkSession.sparkContext
    first: Broadcast = context.broadcast(totals)
    dealt = rows.mapInPandas(lambda b: deal(b, first.value), "bucket int, held boolean, words binary, "
                             "runs binary, contexts binary, docs binary")
    restaurants = saved(dealt.groupBy("bucket").applyInPandas(
        merge, "bucket int, words binary, pairs binary, n binary, uses binary, docs binary"), "restaurants")
    for _ in range(SWEEPS):
        add_sweep(restaurants, totals)
    last = context.broadcast(totals)
    parts = restaurants.mapInPandas(lambda b: score(b, last.value), "docs int, sums binary")
    return (parts.groupBy("docs").applyInPandas(add_up, "doc_id bigint, n_tokens bigint, n_known bigint, "
                                                "base_score double, score double")
            .withColumns({"doc_id": F.nullif("doc_id", F.lit(none)), "train_tokens": F.lit(totals.tokens).cast("bigint")}))


def corpus_scores(docs: DataFrame) -> DataFrame:
    """Every document's scores, learned from six sevenths of the ids."""
    return language_scores(docs, held_out(F.col("doc_id"), 7, 2)).select(
        "doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
