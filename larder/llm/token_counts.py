"""Token counts of whole texts, with a shortcut for words that are one token.

Planning the job proves which vocabulary strings encode alone as a single token, and that
no token holds white space after anything else or joins a line break to anything.  A text's
count is then the sum over its pieces; proven pieces count one, the rest are merged.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from larder.llm.text import byte_texts

_PIECE = re.compile(rb" *[^ \n]+| +|\n")
_SPACE = "▁"  # the vocabulary's sign for a space
_REMEMBERED, _LONGEST = 900_000, 64


def single_tokens(model: bytes) -> frozenset[bytes]:
    """The vocabulary strings with a leading space that encode alone as one token."""
    processor = SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(processor.get_piece_size())
             if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    pieces = [processor.id_to_piece(i) for i in plain]
    if any(_SPACE in piece.lstrip(_SPACE) or "\n" in piece for piece in pieces):
        raise ValueError("tokens of this vocabulary cross white space, so texts can't be cut there")
    words = [piece[1:] for piece in pieces if piece[0] == _SPACE and len(piece) > 1]
    return frozenset(b" " + word.replace(_SPACE, " ").encode() for word, ids in
                     zip(words, processor.encode([w.replace(_SPACE, " ") for w in words], num_threads=1))
                     if len(ids) == 1)


class PieceCounter(dict):
    """Tokens per piece of text; pieces not known yet are merged and remembered."""

    def __init__(self, model: bytes, single: frozenset[bytes]):
        super().__init__(dict.fromkeys(single, 1))
        self[b"\n"] = 1
        self._single = single
        self._processor = SentencePieceProcessor(model_proto=model)

    def __missing__(self, piece: bytes) -> int:
        if piece[:1] == b" ":  # encoding puts a space in front by itself
            count = len(self._processor.encode(piece[1:].decode())) if len(piece) > 1 else 1
        else:  # after a line break, with the space and the break taken off
            count = len(self._processor.encode("\n" + piece.decode())) - 2
        if len(piece) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self._single, 1) | {b"\n": 1})
            self[piece] = count
        return count

    def count(self, text: bytes) -> int:
        if _SPACE.encode() in text:  # the sign itself counts as a space
            return len(self._processor.encode(text.decode()))
        return sum(map(self.__getitem__, _PIECE.findall(b" " + text))) if text else 0


@lru_cache(maxsize=2)
def counter(model: bytes, single: frozenset[bytes]) -> PieceCounter:
    return PieceCounter(model, single)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    A null or empty text has no tokens; repeated rows are counted each. Special strings in a
    text are ordinary text, as they are to the library.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    single = single_tokens(model)

    def count(batches):
        tokens = counter(model, single).count
        for batch in batches:
            texts = byte_texts(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(tokens, texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
