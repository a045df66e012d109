"""The keys and passwords below are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from logvec.llm.secret_scan import (ALLOWED, BOTH_CASES, HEX_BITS, ONE_CASE, WINDOW, entropy_spans, known_spans,
                                    random_bits, random_windows, secret_report)

from .rows import ODD, frame

KEY = "AKIA" + "QWERTY0123456789ZXCV"


def test_known_forms():
    text = f'é Password: "hunter2hunter2" {KEY} api_key=short deadbeefdeadbeef00 token=token=abcdefghijklmnop'
    got = [(text[a:b], k) for a, b, k in known_spans(text)]
    assert got == [('Password: "hunter2hunter2', "assign"), (KEY, "access"), ("deadbeefdeadbeef00", "hex"),
                   ("token=token=abcdefghijklmnop", "assign")]


def test_failing_match_still_uses_up_its_text():
    assert known_spans("password=token:abcdefghijklmnop") == []


def test_incremental_entropy_equals_a_fresh_count():
    run = "Zx9Kq27LmP0vRt5WyB3nHc8JdF6gSaaaaaaaaaaaaaaaaaaaaaaaaaaaaa0123456789abcdef0f1e2d3c4b5a"
    covered = set()
    for i in range(len(run) - WINDOW + 1):
        w = run[i:i + WINDOW]
        bits = -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(w).values())
        digits = sum(c.isdigit() for c in w)
        limit = HEX_BITS if re.fullmatch("[0-9a-fA-F]+", w) else random_bits(
            ONE_CASE if re.fullmatch("[0-9a-z]+|[0-9A-Z]+", w) else BOTH_CASES, WINDOW)
        if 0 < digits < WINDOW and bits >= limit:
            covered.update(range(i, i + WINDOW))
    got = {k for a, b, _ in random_windows(run) for k in range(a, b)}
    assert got == covered and covered


def test_allow_list():
    allow = re.compile("|".join(x.replace("(?i)", "") for x in ALLOWED), re.I)
    assert not entropy_spans("123e4567-e89b-12d3-a456-426614174000", allow)
    assert not entropy_spans("sha256-9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", allow)
    key = "Zx9Kq27LmP0vRt5WyB3nHc8JdF6gS"
    assert entropy_spans(key, allow)
    for joined in (f"example/{key}", f"{key}=dummy", f"placeholder_{key}", f"md5-{'0f' * 16}/{key}"):
        (start, stop, _), = entropy_spans(joined, allow)
        assert key in joined[start:stop], joined


def test_random_keys_of_every_class_are_found():
    rng, never = random.Random(4), re.compile("(?!)")
    lower, upper = string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567"
    for letters in (lower, upper, string.ascii_letters + string.digits + "+/"):
        for size in (18, 20, 24, 32):
            keys = ["".join(rng.choices(letters, k=size)) for _ in range(400)]
            keys = [k for k in keys if re.search("[0-9]", k)]
            assert sum(bool(entropy_spans(k, never)) for k in keys) > 0.9 * len(keys), (letters, size)
    assert entropy_spans("backup_k3v9x2m7q1z8w4t6p0/latest", never)
    assert not entropy_spans("international_conference_2024 see-section-12-of-the-manual", never)


def test_report(spark):
    rows = {r.doc_id: r for r in secret_report(frame(spark, [*ODD, f"a {KEY} b", f"a {KEY} b"])).collect()}
    assert len(rows) == len(ODD) + 2
    assert rows[0].spans == "" and rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    last = rows[len(ODD)]
    assert (last.n_assign, last.n_access, last.n_hex, last.spans) == (0, 1, 0, f"access:2:{2 + len(KEY)}")
    assert last.base_sha256 == hashlib.sha256(last.spans.encode()).hexdigest()
    assert secret_report(frame(spark, [])).count() == 0
