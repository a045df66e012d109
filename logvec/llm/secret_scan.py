"""Find secrets in texts: known forms, and strings too random to be prose.

Known forms are matched by pattern. Beyond them, every long run of key-like
characters is a candidate: a window slides over it, the counts of the characters
inside are updated as one enters and one leaves, and windows with the Shannon
entropy of random strings of their character class and length are reported, joined
where they touch. What is on the allow list (UUIDs, digests named as such,
placeholders) is left out, and the rest of its run is scanned without it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import texts

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
    r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_MIN = 12

WINDOW = 24
SHORTEST = 16  # a shorter key has a window of its own length
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
SHORT_PART = re.compile(rf"(?<![A-Za-z0-9])[A-Za-z0-9]{{{SHORTEST},{WINDOW - 1}}}(?![A-Za-z0-9])")
HEX_BITS = 3.0
# Characters that random keys are made of: Base32 and the like, and Base64 and the like.
ONE_CASE, BOTH_CASES = 32, 62
# Standard deviations below the mean entropy of random strings that still count.
MARGIN = 1.65
# Parts of a run that are no secrets.
ALLOWED = (
    r"(?<![0-9a-zA-Z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-zA-Z])",  # UUID
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",  # the key of AWS's manuals
    r"(?i)(?<![0-9a-z])[0-9a-z]*(example|placeholder|changeme|dummy|redacted)[0-9a-z]*",
    # Digests named as such, in hex or Base64.
    r"(?i)(sha(1|256|384|512)|md5)[-_=]([0-9a-f]+|[0-9a-z+/_-]{86}|[0-9a-z+/_-]{64}|[0-9a-z+/_-]{43}|[0-9a-z+/_-]{27}"
    r"|[0-9a-z+/_-]{22})(?![0-9a-z])=*",
)

SPANS = "array<struct<kind:string,start:int,stop:int>>"
KINDS = ("assign", "access", "hex")

_HEX = frozenset("0123456789abcdefABCDEF")
_WEIGHT = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the known forms, ordered by start and then by kind as listed."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= ASSIGN_MIN]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(start, stop, KINDS[kind]) for start, kind, stop in sorted(found)]


@lru_cache
def random_bits(symbols: int, size: int) -> float:
    """Entropy that all but about a twentieth of random strings of ``size`` characters reach."""
    def chance(n: int, of: int, among: int) -> float:
        return math.comb(of, n) * (1 / among) ** n * (1 - 1 / among) ** (of - n)

    # Mean and variance of the sum of n * log2(n) over the symbols.
    one = [chance(n, size, symbols) for n in range(size + 1)]
    mean = sum(p * w for p, w in zip(one, _WEIGHT))
    square = sum(p * w * w for p, w in zip(one, _WEIGHT))
    both = sum(one[n] * _WEIGHT[n] * chance(m, size - n, symbols - 1) * _WEIGHT[m]
               for n in range(2, size + 1) for m in range(2, size - n + 1))
    variance = symbols * square + symbols * (symbols - 1) * both - (symbols * mean) ** 2
    return math.log2(size) - (symbols * mean + MARGIN * math.sqrt(variance)) / size


def random_windows(run: str, size: int = WINDOW) -> list[tuple[int, int, str]]:
    """Joined windows of ``run`` whose entropy is high for their character class.

    A window of hex digits with letters among them needs ``HEX_BITS`` bits a
    character, or less if it is short. Others need those of random strings: of one
    case and digits, or else of both cases. Windows of digits alone or without any
    digit are numbers and words.
    """
    limits = (random_bits(BOTH_CASES, size), random_bits(ONE_CASE, size))
    hex_limit = min(HEX_BITS, random_bits(16, size))
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the characters in the window
    digits = hexes = lower = upper = 0
    found: list[tuple[int, int, str]] = []
    for i, new in enumerate(run):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _WEIGHT[n + 1] - _WEIGHT[n] if n < size else 0.0
        digits += new.isdigit()
        hexes += new in _HEX
        lower += new.islower()
        upper += new.isupper()
        start = i + 1 - size
        if start < 0:
            continue
        if 0 < digits < size:
            bits = math.log2(size) - total / size
            kind = "random_hex" if hexes == size else "random_mixed"
            if bits >= (hex_limit if hexes == size else limits[digits + max(lower, upper) == size]):
                if found and start <= found[-1][1]:
                    kind = kind if kind == found[-1][2] else "random_mixed"
                    found[-1] = (found[-1][0], i + 1, kind)
                else:
                    found.append((start, i + 1, kind))
        old = run[start]
        n = counts[old]
        counts[old] = n - 1
        total += _WEIGHT[n - 1] - _WEIGHT[n]
        digits -= old.isdigit()
        hexes -= old in _HEX
        lower -= old.islower()
        upper -= old.isupper()
    return found


def random_spans(run: str) -> list[tuple[int, int, str]]:
    """Random windows of ``run``, and short keys that other characters are joined to."""
    found = random_windows(run, min(len(run), WINDOW))
    if len(run) < WINDOW:
        return found
    found += [(m.start(), m.end(), kind) for m in SHORT_PART.finditer(run)
              for _, _, kind in random_windows(m.group(), len(m.group()))]
    joined: list[tuple[int, int, str]] = []
    for start, stop, kind in sorted(found):
        if joined and start <= joined[-1][1]:
            first, last, other = joined[-1]
            joined[-1] = (first, max(last, stop), kind if kind == other else "random_mixed")
        else:
            joined.append((start, stop, kind))
    return joined


def entropy_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    found = []
    for m in CANDIDATE.finditer(text):
        run, at = m.group(), 0
        for start, stop in [*(a.span() for a in allowed.finditer(run)), (len(run), len(run))]:
            if start - at >= SHORTEST:
                found += [(m.start() + at + a, m.start() + at + b, kind) for a, b, kind in random_spans(run[at:start])]
            at = stop
    return found


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans`` (kind, start, stop).

    Offsets count code points, ``stop`` is exclusive, and spans are ordered by
    start. Entropy spans that lie inside a known form add nothing and are left
    out. Null and empty texts have no spans; repeated rows are scanned alike;
    other columns are ignored. Documents are scanned where they are read, in one
    pass without a shuffle.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allow = re.compile("|".join(f"(?:{x.replace('(?i)', '')})" for x in allowed) or "(?!)",
                           re.IGNORECASE)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known = known_spans(text)
                extra = [s for s in entropy_spans(text, allow)
                         if not any(k[0] <= s[0] and s[1] <= k[1] for k in known)]
                spans = sorted(known + extra, key=lambda s: s[0]) if extra else known
                rows.append([{"kind": k, "start": a, "stop": b} for a, b, k in spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": rows})

    return texts(docs).mapInPandas(scan, f"doc_id {dict(docs.dtypes)['doc_id']}, spans {SPANS}")


def span_text(spans) -> F.Column:
    """Spans written as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each known form counted, digested, and all spans as text."""
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(known), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"))
