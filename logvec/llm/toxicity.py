"""Score texts for toxicity after undoing disguised spellings.

Abusive words are often written to slip past word lists: ``1d10t``, ``i d i o t``,
``idiooot``. Each such string is read as a noisy copy of plain words: its
characters open a lattice of what they may stand for, and the Viterbi path under a
language model is the restored text. Where characters are set apart, a word may end
at any separator. A naive Bayes model over restored words, learned from labelled
documents, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import saved, texts

WORDS_HELD = 500_000  # a task passes its counts on once it holds so many words
COMMON_WORDS = 5_000  # those in most documents, for the spelling model
# Log-likelihood ratio a word needs to count as a sign of either label.
MIN_RATIO = 25.0
THRESHOLD = 0.3

# What a character may stand for besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_SIGNS = re.escape("".join(STANDS_FOR))
WORD = re.compile(r"[^\W\d_]+")
_APART = r"[\s.*_-]+"
# A run of one character is one place of the lattice, so three of it say as much as a
# hundred. Then 90 characters hold any word of 30 letters, however stretched.
_RUN = re.compile(rf"([a-z{_SIGNS}])\1{{3,}}")
DISGUISED = re.compile(
    rf"(?<![^\W_])(?:[a-z{_SIGNS}](?:{_APART}[a-z{_SIGNS}](?![^\W_])){{2,}}"  # single characters set apart
    rf"|(?=[a-z{_SIGNS}]{{3,90}}(?![^\W_]))[a-z{_SIGNS}]*?"
    rf"(?:[a-z][{_SIGNS}]+[a-z]|[{_SIGNS}][a-z]|([a-z])\1\1)[a-z{_SIGNS}]*)")
# Log probabilities, among characters set apart, of a word that the model does not
# know and of writing a letter once more than its word has it.
UNKNOWN = -5.0
STRETCHED = -2.0


class Spelling:
    """Plain words and their character bigrams, and the restoring of disguised ones."""

    def __init__(self, pairs: dict[str, float], words: dict[str, float]):
        self.pairs = pairs  # log probability of a character after another; ^ and $ are the ends
        self.words = words  # log probability of each word
        self.starts = {w[:k] for w in words for k in range(1, len(w) + 1)}
        self.unseen = min(pairs.values(), default=0.0) - 1.0
        self._remembered = lru_cache(100_000)(self._restore)

    def __reduce__(self):
        return Spelling, (self.pairs, self.words)

    @classmethod
    def learn(cls, words: Counter) -> Spelling:
        """From words and their numbers of documents."""
        pairs, firsts = Counter(), Counter()
        for word, n in words.items():
            for a, b in zip(f"^{word}", f"{word}$"):
                pairs[a + b] += n
                firsts[a] += n
        total = sum(words.values())
        return cls({p: math.log(n / firsts[p[0]]) for p, n in pairs.items()},
                   {w: math.log(n / total) for w, n in words.items()})

    def restore(self, written: str) -> tuple[str, ...]:
        return (self._remembered if len(written) < 100 else self._restore)(written)

    def _restore(self, written: str) -> tuple[str, ...]:
        """The plain words behind ``written``: those of a text set apart, or the readings of one word."""
        signs = re.sub(_APART, "", written)
        if signs == written:
            return self._word(written)
        return self._phrase(signs) if re.search("[a-z]", signs) else ()  # numbers

    def _phrase(self, signs: str) -> tuple[str, ...]:
        """The likeliest words behind characters set apart, in their order.

        A path is a score and the words it has ended, as nested pairs. Between
        separators it is inside a known word, or inside another one that the
        bigrams alone judge.
        """
        ended, known, other, before = (0.0, None), {}, {}, ""
        for sign in signs:
            inside: dict[str, tuple] = {}  # by the known word's letters so far
            spelt: dict[str, tuple] = {}  # by the last letter

            def reach(paths: dict[str, tuple], key: str, path: tuple) -> None:
                if key not in paths or path[0] > paths[key][0]:
                    paths[key] = path

            for letter in STANDS_FOR.get(sign, sign):
                for start, path in (("", ended), *known.items()):
                    if start + letter in self.starts:
                        reach(inside, start + letter, path)
                reach(spelt, letter, (ended[0] + UNKNOWN + self.pairs.get("^" + letter, self.unseen), ended[1], letter))
                for last, (score, words, text) in other.items():
                    reach(spelt, letter, (score + self.pairs.get(last + letter, self.unseen), words, text + letter))
            if sign == before:
                for start, (score, words) in known.items():
                    reach(inside, start, (score + STRETCHED, words))
            known, other, before = inside, spelt, sign
            ends = [(score + self.words[w], (words, w)) for w, (score, words) in known.items() if w in self.words]
            ends += [(score + self.pairs.get(c + "$", self.unseen), (words, text))
                     for c, (score, words, text) in other.items()]
            ended = max(ends, key=lambda path: path[0])
        found, rest = [], ended[1]
        while rest:
            rest, word = rest
            found.append(word)
        return tuple(reversed(found))

    def _word(self, written: str) -> tuple[str, ...]:
        """The likeliest readings of one word, best first.

        Every run of one character is one place of the lattice. It may stand for
        one letter or for a double one, so each reading of doubles is kept apart
        at the end.
        """
        runs = [(m.group(1), len(m.group())) for m in re.finditer(r"(.)\1*", written)]
        best = {"^": (0.0, "")}  # last letter: score and text of the best path that ends there
        for sign, length in runs:
            letters = STANDS_FOR.get(sign, sign)
            step: dict[str, tuple[float, str]] = {}
            for letter in letters:
                for times in (1, 2) if length > 1 else (1,):
                    inside = self.pairs.get(letter * 2, self.unseen) * (times - 1)
                    for last, (score, text) in best.items():
                        new = score + self.pairs.get(last + letter, self.unseen) + inside
                        if letter not in step or new > step[letter][0]:
                            step[letter] = (new, text + letter * times)
            best = step
        ends = sorted(((s + self.pairs.get(c + "$", self.unseen), t) for c, (s, t) in best.items()), reverse=True)
        return tuple(t for _, t in ends)


class ToxicityModel:
    """Naive Bayes over the presence of telling words in restored text."""

    def __init__(self, prior: float, weights: dict[str, float], spelling: Spelling):
        self.prior, self.weights, self.spelling = prior, weights, spelling

    def score(self, text: str) -> float:
        """Probability of the toxic label, from 0 to 1; an empty text has the prior's."""
        text = text.lower()
        present = self.weights.keys() & set(WORD.findall(text))
        for m in DISGUISED.finditer(_RUN.sub(r"\1\1\1", text)):
            present.update(w for w in self.spelling.restore(m.group()) if w in self.weights)
        odds = self.prior + sum(self.weights[w] for w in sorted(present))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def ratio(a: Column, n: int, b: Column, m: int) -> Column:
    """Log-likelihood ratio of a of n against b of m coming from one common rate."""
    def fit(k: Column, of: int, p: Column) -> Column:  # the logarithm of zero is null
        return F.coalesce(k * F.ln(p), F.lit(0.0)) + F.coalesce((of - k) * F.ln(1 - p), F.lit(0.0))

    p = (a + b) / (n + m)
    return 2 * (fit(a, n, a / n) + fit(b, m, b / m) - fit(a, n, p) - fit(b, m, p))


def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers of toxic and of plain texts with each word; the empty word is in every text."""
    def held() -> pd.DataFrame:
        return pd.DataFrame([(w, toxic[w], plain[w]) for w in toxic.keys() | plain.keys()],
                            columns=["word", "toxic", "plain"])

    toxic, plain = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            (toxic if label else plain).update({"", *WORD.findall(text.lower())})
        if len(toxic) + len(plain) > WORDS_HELD:
            yield held()
            toxic, plain = Counter(), Counter()
    if toxic or plain:
        yield held()


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on every document with a label: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Words are counted once for each document. Without both labels among them
    the model knows no word and scores every text alike.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # There may be as many labels as documents: neither side is sent whole to every task.
    counts = saved(texts(docs).join(known.hint("shuffle_hash"), "doc_id")
                   .mapInPandas(word_counts, "word string, toxic bigint, plain bigint")
                   .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))
                   .withColumn("both", F.col("toxic") + F.col("plain")), "toxicity-words")
    # The words in most documents, for spelling, and all that are telling signs of toxic ones.
    common = counts.orderBy(F.desc("both"), "word").limit(COMMON_WORDS).collect()
    n, m = next(((r["toxic"], r["plain"]) for r in common if r["word"] == ""), (0, 0))
    if not n or not m:
        return ToxicityModel(math.log((n + 1) / (m + 1)), {}, Spelling({}, {}))
    lean = (F.col("toxic") + 0.5) / (n + 1) / ((F.col("plain") + 0.5) / (m + 1))
    telling = (F.col("toxic") >= 3) & (lean > 2) & (ratio(F.col("toxic"), n, F.col("plain"), m) >= MIN_RATIO)
    leaning = counts.filter((F.col("word") != "") & telling).orderBy("word").collect()
    prior, weights = math.log(n / m), {}
    for r in leaning:
        p, q = (r["toxic"] + 0.5) / (n + 1), (r["plain"] + 0.5) / (m + 1)
        weights[r["word"]] = math.log(p / q) - math.log((1 - p) / (1 - q))
        prior += math.log((1 - p) / (1 - q))
    plain_words = Counter({r["word"]: r["both"] for r in (*common, *leaning) if r["word"]})
    return ToxicityModel(prior, weights, Spelling.learn(plain_words))


def toxicity_score(model: ToxicityModel, spark):
    """A column function: the score of a text; null and empty texts get the prior's."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text or "") for text in column], dtype=float)

    return score


def held_out(doc_id, parts: int, part: int):
    """Whether a row belongs to the part of the ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score and decision, learned from three quarters of the ids."""
    seen = labels.filter(~held_out(F.col("doc_id"), 4, 2))
    score = toxicity_score(learn_toxicity(docs, seen), docs.sparkSession)
    return docs.select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` less those scored as toxic; columns stay as they are."""
    score = toxicity_score(learn_toxicity(docs, labels), docs.sparkSession)
    return docs.filter(score("text") < THRESHOLD)
