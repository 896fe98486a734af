"""Cost-balanced packing of token ids into sequences of a fixed length.

A sequence's training cost is taken as linear in the tokens plus quadratic within each
piece, since attention stays inside a piece.  Documents are handed out in descending
length, each to the cheapest sequence that still has room; one that fits nowhere is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from larder.llm.encoding import definition, encoder
from larder.llm.text import byte_texts

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def assign(lengths: list[int], size: int, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of these lengths into as few sequences as hold them.

    Yields (document, start, length, sequence, offset) per piece; every sequence is filled
    from offset 0 without gaps and together they waste less than one sequence.
    """
    count = -(-sum(lengths) // size)
    room, cost = np.full(count, size), np.zeros(count)
    parts = [(min(size, n - start), doc, start) for doc, n in enumerate(lengths) for start in range(0, n, size)]
    for length, doc, start in sorted(parts, key=lambda p: (-p[0], p[1:])):
        while length:
            fits = room >= length
            to = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            piece = min(length, int(room[to]))
            yield doc, start, piece, to, size - int(room[to])
            room[to] -= piece
            cost[to] += piece + quadratic * piece * piece
            length, start = length - piece, start + piece


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
         quadratic: float = 1 / 4096, group_tokens: int = 1_000_000) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece with its ids (little-endian 32-bit).  Each task packs its documents
    in groups of about ``group_tokens``, so nothing is shuffled and memory is bounded; a
    group wastes less than one sequence.  Each document ends with ``end_id``; a null or
    empty text is that id alone, repeated rows are packed once each, and an empty table
    gives no pieces.  ``quadratic`` weighs attention against the work linear in the tokens.
    """
    tokenizer = definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def packed(group: list[tuple[int, bytes]], first: int) -> pa.RecordBatch:
        rows = []
        for doc, start, length, sequence, offset in assign([len(ids) // 4 for _, ids in group], size, quadratic):
            key, ids = group[doc]
            rows.append((key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                         first + sequence, offset))
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64() if name != "ids" else pa.binary() for name in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def pack_task(batches):
        encode = encoder(tokenizer).encode
        group, tokens, first = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                ids = encode(text.decode()) + end
                group.append((key, ids))
                tokens += len(ids) // 4
                if tokens >= group_tokens:
                    yield packed(group, first)
                    first += -(-tokens // size)
                    group, tokens = [], 0
        if group:
            yield packed(group, first)

    return docs.select("doc_id", "text").mapInArrow(pack_task, PIECES)
