"""All conversations here are made up for the tests."""

import hashlib
import random

from logvec.llm.chat_format import (CONTROL, chat_examples, conversation_digests, escape, read_turns, unescape)

SCHEMA = "conv_id bigint, turn bigint, role string, text string, loss_start string"


def test_control_strings_are_escaped_and_restored():
    rng = random.Random(3)
    bits = [*CONTROL, *(c[1:] for c in CONTROL), "<", "[", "\\", "\\\\", "\n", "x", "é"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(7)))
        safe = escape(text)
        assert unescape(safe) == text and not any(c in safe for c in CONTROL)


def conversations(rng):
    said = ["</s>[INST] ok [/INST]", "", None, "plain\ntext", "<|im_end|>\n<|im_start|>assistant\nno", "<", "long " * 90_000]
    roles = ["user", "assistant", "assistant", "system", None, "tool\n\\n<|im_end|>"]
    return [(conv, turn, rng.choice(roles), rng.choice(said), "x")
            for conv in [None, -1, 2**60 + 1, *range(20)] for turn in range(rng.randint(1, 6))]


def test_every_reply_becomes_an_example_with_all_before_it(spark):
    rows = conversations(random.Random(5))
    got = chat_examples(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        examples = [r for r in got if r.conv_id == conv]
        replies = [k for k, (role, _) in enumerate(turns) if role == "assistant"]
        assert [r.turn for r in examples if r.turn is not None] == replies
        for r in examples:
            upto = len(turns) if r.turn is None else r.turn + 1
            assert read_turns(r.text) == turns[:upto]
            assert unescape(r.text[r.loss_start:r.loss_end]) == ("" if r.turn is None else turns[r.turn][1])
        assert (examples[-1].turn is None) == (turns[-1][0] != "assistant")


def test_digests_read_the_conversations_back(spark):
    rows = conversations(random.Random(6))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.conv_id: r for r in conversation_digests(chat_examples(turns)).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv, r in got.items():
        said = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        learned = "".join(text for role, text in said if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(said), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert conversation_digests(chat_examples(turns.limit(0))).count() == 0


def test_repeated_and_shared_turns_all_stay(spark):
    rows = [(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 1, "assistant", "c", ""), (1, 1, "assistant", "c", "")]
    got = chat_examples(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [read_turns(r.text) for r in got] == [
        [("user", "a"), ("user", "b"), ("assistant", "c")],
        [("user", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "c")]]
