"""Chat turns as training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it as context, and that
reply as the only part to train on.  Turns after the last reply make one example without a
trained part, so each conversation can be read back whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"
EXAMPLES = "conv_id bigint, example bigint, text string, target_start bigint, target_chars bigint"
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_BREAK = "<|br|>"  # a line break inside a role


def escape(text: str) -> str:
    """The text without any ``<|``: a backslash is put, or added, between the two characters."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the escaped text of a turn, that text, and what stands after it."""
    return f"{START}{escape(role).replace(chr(10), _BREAK)}\n", escape(text), END


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of formatted turns."""
    return [(unescape(role.replace(_BREAK, "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


def _examples(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Examples of turns that come sorted by conversation and turn."""
    conversation, context, example, rest = object(), "", 0, False
    for conv_id, role, text in turns:
        if conv_id != conversation:
            if rest:
                yield conversation, example, context, len(context), 0
            conversation, context, example = conv_id, "", 0
        before, body, after = format_turn(role or "", text or "")
        start = len(context) + len(before)
        context += before + body + after
        rest = role != "assistant"
        if not rest:
            yield conv_id, example, context, start, len(body)
            example += 1
    if rest:
        yield conversation, example, context, len(context), 0


def expand_replies(turns: DataFrame, batch_chars: int = 8_000_000) -> DataFrame:
    """Examples of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``text`` is the formatted example; ``target_start`` and ``target_chars`` give the trained
    part in code points.  Null roles and texts are empty and null turns come first; turns of
    the same number are ordered by role and text, and repeated rows are turns of their own.
    Rows with a null ``conv_id`` form one conversation.  A conversation is streamed from a
    sorted partition, so memory holds its text once however many replies it has.
    """
    def expand(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        held, chars = [], 0
        for example in _examples(rows):
            held.append(example)
            chars += len(example[2])
            if chars >= batch_chars:
                yield _batch(held, EXAMPLES)
                held, chars = [], 0
        if held:
            yield _batch(held, EXAMPLES)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(expand, EXAMPLES))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names)


DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint, n_examples bigint")


def digest_examples(examples: DataFrame) -> DataFrame:
    """One row per conversation with what its examples say when read back.

    ``turns_sha256`` covers the roles and texts of the longest example, ``loss_chars`` and
    ``loss_sha256`` the trained parts of all of them, ``formatted_chars`` their full length.
    Takes the result of ``expand_replies``, whose partitions hold conversations in order.
    """
    def close(conv_id, last, loss_chars, loss, chars, count):
        turns = read_turns(last)
        whole = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        return conv_id, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars, count

    def digest(batches):
        state = None
        for batch in batches:
            closed = []
            for conv_id, _, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv_id:
                    if state:
                        closed.append(close(*state))
                    state = [conv_id, "", 0, hashlib.sha256(), 0, 0]
                target = unescape(text[start:start + length])
                state[3].update(target.encode())
                state[1], state[2], state[4], state[5] = (
                    text, state[2] + len(target), state[4] + len(text), state[5] + 1)
            if closed:
                yield _batch(closed, DIGESTS)
        if state:
            yield _batch([close(*state)], DIGESTS)

    return examples.mapInArrow(digest, DIGESTS)
