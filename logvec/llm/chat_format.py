"""Conversations as training text: one example for each assistant reply.

An example holds the whole conversation up to a reply, and only that reply is to be
learned. Turns are marked by control strings; wherever a text holds one itself, it
is escaped so that no text can end its turn or open another, and can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Control strings of this template and of others that a tokenizer may know.
CONTROL = (OPEN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
LEARNED = "assistant"

EXAMPLES = "conv_id bigint, turn bigint, text string, loss_start bigint, loss_end bigint"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint, n_examples bigint")
# Examples are handed on once they hold this many characters together.
CHARS_AT_ONCE = 4_000_000

_CONTROL = "|".join(f"{re.escape(c[0])}{{}}{re.escape(c[1:])})" for c in CONTROL)
_PLAIN = re.compile(_CONTROL.replace("{}", r"(?=\\*"))
_ESCAPED = re.compile(_CONTROL.replace("{}", r"\\(?=\\*"))
_TURN = re.compile(f"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Put a backslash behind the first character of every control string: ``<\/s>``.

    A control string that holds backslashes there already gets one more.
    """
    return _PLAIN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


def opening(role: str) -> str:
    """How a turn begins. A role's own line breaks are written as backslash and n."""
    return f"{OPEN}{escape(role.replace("\\", "\\\\").replace("\n", "\\n"))}\n"


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted example."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(said))
            for role, said in _TURN.findall(text)]


def chat_examples(turns: DataFrame) -> DataFrame:
    """An example for every assistant turn: ``conv_id, turn, text, loss_start, loss_end``.

    ``turns`` has conv_id, turn, role and text. ``text`` holds all turns up to
    the reply, and characters ``loss_start`` to ``loss_end`` (exclusive) are the
    reply, the only part to learn from. A conversation that ends without a reply
    gives one more example, with a null ``turn`` and nothing to learn, so nothing
    said is lost. Null roles and texts count as empty. Rows of one turn follow
    each other by role and text, repeated rows stay repeated, and rows without a
    ``conv_id`` form one conversation. Examples of a conversation are neighbours,
    in order. A task holds one conversation's text at a time; the output grows with
    the square of its turns, as every reply carries all that came before it.
    """
    ordered = (turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_expand, EXAMPLES)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("text", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    ready, size = [], 0
    for example in _examples(row for batch in batches for row in batch.to_pylist()):
        ready.append(example)
        size += len(example["text"])
        if size >= CHARS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready, size = [], 0
    yield pa.RecordBatch.from_pylist(ready, schema)


def _examples(turns: Iterator[dict]) -> Iterator[dict]:
    said, open_ended, conv = "", False, None
    for row in turns:
        if row["conv_id"] != conv:
            if open_ended:
                yield _example(conv, None, said, len(said), len(said))
            said, conv = "", row["conv_id"]
        said += opening(row["role"])
        start = len(said)
        said += escape(row["text"])
        end = len(said)
        said += f"{CLOSE}\n"
        open_ended = row["role"] != LEARNED
        if not open_ended:
            yield _example(conv, row["turn"], said, start, end)
    if open_ended:
        yield _example(conv, None, said, len(said), len(said))


def _example(conv, turn, text, start, end) -> dict:
    return {"conv_id": conv, "turn": turn, "text": text, "loss_start": start, "loss_end": end}


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their text.

    ``examples`` are those of ``chat_examples``, not shuffled since. Gives
    ``turns_sha256`` over role, line break, text and line break of every turn,
    ``loss_sha256`` over the text to be learned, ``loss_chars``, its length,
    ``formatted_chars``, the length of all examples, and their number.
    """
    return examples.mapInArrow(_digest, DIGESTS)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (column.split() for column in DIGESTS.split(", "))])
    last = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if last is None or row["conv_id"] != last["conv_id"]:
                if last:
                    done.append(_totals(last, learned, n_loss, n_chars, n))
                learned, n_loss, n_chars, n = hashlib.sha256(), 0, 0, 0
            reply = unescape(row["text"][row["loss_start"]:row["loss_end"]])
            learned.update(_bytes(reply))
            n_loss, n_chars, n, last = n_loss + len(reply), n_chars + len(row["text"]), n + 1, row
        yield pa.RecordBatch.from_pylist(done, schema)
    if last:
        yield pa.RecordBatch.from_pylist([_totals(last, learned, n_loss, n_chars, n)], schema)


def _totals(last: dict, learned, n_loss: int, n_chars: int, n: int) -> dict:
    turns, said = read_turns(last["text"]), hashlib.sha256()
    for role, text in turns:
        said.update(_bytes(f"{role}\n{text}\n"))
    return {"conv_id": last["conv_id"], "n_turns": len(turns), "turns_sha256": said.hexdigest(),
            "loss_chars": n_loss, "loss_sha256": learned.hexdigest(), "formatted_chars": n_chars, "n_examples": n}


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")
