"""Removes long byte strings that occur earlier in the corpus, wherever they stand in a text.

Every window of ``length`` bytes is filed under its smallest gram of ``GRAM`` bytes, so equal
windows are filed alike, and neighbouring windows with the same gram form one stretch of text.
Only stretches whose gram occurs more than once travel; those that meet are compared by the
sorted suffixes of the whole collection (see ``larder.llm.suffixes``).
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.suffixes import repeats
from larder.llm.text import byte_texts
from larder.session import cut_lineage

GRAM = 32
_ODD = 0x9E3779B97F4A7C15
_NO_ID = -2**63
_ROWS = "row bigint, doc_id bigint, text binary, grams array<bigint>"
# Without text the windows are known to repeat.  ``at`` is the gram's place in the text, or ``_COMMON``
# where the gram has many surroundings.
_UNITS = "gram bigint, doc_id bigint, row bigint, start bigint, windows bigint, at bigint, text binary"
_COMMON = -1


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    hashes, factor, size = text.astype(np.uint64) + np.uint64(1), _ODD, 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % 2**64, 2 * size
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams that the windows of a text are filed under, the first window of each, and the grams' places.

    Of equal grams in a window the first counts, so two windows of a stretch are never equal.
    """
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = _gram_hashes(np.frombuffer(text, np.uint8))
    place, width, size = np.arange(len(least), dtype=np.int32), length - GRAM + 1, 1
    while size < width:
        step = min(size, width - size)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        place = np.where(later, place[step:], place[:-step])
        size += step
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return least[starts].view(np.int64), starts, place[starts]


def _batches(rows: Iterator[tuple], schema: str, limit: int = 5000) -> Iterator[pa.RecordBatch]:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    part = []
    for row in rows:
        part.append(row)
        if len(part) == limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*part), types)], names)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*part), types)], names)


def _cut(length: int):
    def cut(batches):
        compress, row = zstandard.ZstdCompressor(level=1).compress, TaskContext.get().partitionId() << 33

        def rows():
            nonlocal row
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                    yield row, doc_id, compress(text), stretches(text, length)[0]
                    row += 1
        return _batches(rows(), _ROWS, 500)
    return cut


def _own_gram(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _repeat(place: tuple, windows: int, later: int = 0) -> tuple:
    """Windows known to repeat travel by row, so that those of a text meet and become one."""
    _, row, start = place
    return row, None, row, start + later, windows, None, None


class _Earliest:
    """Of equal texts that a task meets only the earliest goes on; the others' windows repeat."""

    def __init__(self, memory: int):
        self._texts, self._held, self._memory = {}, 0, memory

    def add(self, text: bytes, gram: int, place: tuple, *more: int) -> Iterator[tuple]:
        known = self._texts.get(text)
        if known is None:
            self._texts[text] = gram, place, *more
            self._held += len(text) + 300
            if self._held > self._memory:
                yield from self.rest()
        else:
            if place < known[1]:
                self._texts[text], place = (gram, place, *more), known[1]
            yield _repeat(place, more[0])

    def rest(self) -> Iterator[tuple]:
        yield from ((gram, *place, *more, text) for text, (gram, place, *more) in self._texts.items())
        self._texts, self._held = {}, 0


def _joined(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repeated windows that follow each other in a text as one row."""
    held = None
    for row in rows:
        if row[-1] is not None:
            yield row
        elif held and held[2] == row[2] and held[3] + held[4] == row[3]:
            held = (*held[:4], held[4] + row[4], *held[5:])
        else:
            if held:
                yield held
            held = row
    if held:
        yield held


def _settle(length: int, memory: int):
    """The stretches whose gram repeats.  Those of a common gram travel under a hash of their own."""
    def settle(batches):
        expand = zstandard.ZstdDecompressor().decompress

        def rows():
            earliest = _Earliest(memory)
            for batch in batches:
                for row, doc_id, text, rare, common in zip(*(c.to_pylist() for c in batch.columns)):
                    text, rare, common = expand(text), set(rare), set(common)
                    grams, starts, places = (found.tolist() for found in stretches(text, length))
                    for gram, start, end, at in zip(grams, starts, [*starts[1:], len(text) - length + 1], places):
                        if gram in rare or gram in common:
                            piece, is_common = text[start:end + length - 1], gram in common
                            place = _NO_ID if doc_id is None else doc_id, row, start
                            yield from earliest.add(piece, _own_gram(piece) if is_common else gram, place,
                                                    end - start, _COMMON if is_common else at - start)
            yield from earliest.rest()
        return _batches(_joined(rows()), _UNITS)
    return settle


def _shared_parts(group: dict, length: int) -> list[tuple]:
    """(place, text) of what texts around one gram may share: a window holds the gram and half of
    the rest on one side of it, so a side that no other text has is cut off.
    """
    half = (length - GRAM) // 2
    sides = [(text[at - half:at + GRAM] if at >= half else b"", text[at:at + GRAM + half]) for text, (_, at) in group.items()]
    before, after = (Counter(side) for side in zip(*sides))
    parts = []
    for (text, ((doc_id, row, start), at)), (left, right) in zip(group.items(), sides):
        first = 0 if before[left] > 1 else max(0, at - half + 1)
        last = len(text) if after[right] > 1 else at - half + length
        if min(last, len(text)) - first >= length:
            parts.append(((doc_id, row, start + first), text[first:last]))
    return parts


def _compare(length: int, together: int, memory: int):
    """Windows that repeat earlier ones, from texts that come sorted by gram.

    What is left of a common gram's stretches is cut into windows, each under its own hash, to be
    compared in another pass.
    """
    def later_windows(met: list[tuple]) -> Iterator[tuple]:
        met.sort()
        which, offset = repeats([text for _, text in met], length)
        for first, last in _runs(which * 256 + offset):
            yield _repeat(met[first // 256][0], last - first + 1, first % 256)

    def compare(batches):
        earliest, met, group = _Earliest(memory), [], {}

        def close(is_common: bool) -> Iterator[tuple]:
            """Take up a gram's texts once all have been read."""
            if is_common:
                for text, ((doc_id, row, start), _) in group.items():
                    for at in range(len(text) - length + 1):
                        window = hashlib.blake2b(text[at:at + length], digest_size=16).digest()
                        yield from earliest.add(window, _own_gram(window), (doc_id, row, start + at), 1, 0)
            elif len(group) > 1:
                met.extend(_shared_parts(group, length))
                if len(met) >= together:
                    yield from later_windows(met)
                    met.clear()
            group.clear()

        def rows():
            current, was_common = None, False
            for batch in batches:
                for gram, doc_id, row, start, windows, at, text in zip(*(c.to_pylist() for c in batch.columns)):
                    if text is None:
                        yield _repeat((None, row, start), windows)
                        continue
                    if gram != current:
                        yield from close(was_common)
                        current, was_common = gram, at == _COMMON
                    place = doc_id, row, start
                    known = group.setdefault(text, (place, at))[0]
                    if known != place:
                        group[text] = min(known, place), at
                        yield _repeat(max(known, place), windows)
            yield from close(was_common)
            yield from later_windows(met)
            yield from earliest.rest()
        return _batches(_joined(rows()), _UNITS)
    return compare


def _runs(numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    edges = np.flatnonzero(np.diff(numbers, prepend=-2) != 1)
    return zip(numbers[edges].tolist(), numbers[np.append(edges[1:], len(numbers)) - 1].tolist() if len(edges) else [])


def _remove(batches):
    expand = zstandard.ZstdDecompressor().decompress

    def rows():
        for batch in batches:
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                text, kept, end, n_spans, removed = expand(text), [], 0, 0, 0
                for start, stop in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > end or not n_spans:
                        kept.append(text[end:start])
                        n_spans += 1
                        removed += stop - start
                    else:
                        removed += max(stop - end, 0)
                    end = max(end, stop)
                yield doc_id, len(text), removed, n_spans, b"".join([*kept, text[end:]])
    return _batches(rows(), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", 500)


def remove_repeats(docs: DataFrame, length: int = 100, common: int = 1000, together: int = 1000,
                   memory: int = 64_000_000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is in a row with a smaller ``doc_id`` (null first, then the row read first) or before
    in the same text; strings overlap freely and are judged on the texts as given.  Returns per
    row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``,
    the UTF-8 bytes that stay.  Null counts as empty, and texts shorter than ``length`` stay
    whole.  Of rows repeated in full the first stays.  ``length`` may be 64 to 140.

    A gram that more than ``common`` stretches hold has its distinct windows compared one by one;
    ``together`` is about how many stretches share one suffix sort, ``memory`` about how many
    bytes of them a task holds to settle copies among its own rows.
    """
    rows = cut_lineage(docs.select("doc_id", "text").mapInArrow(_cut(length), _ROWS))
    held = rows.select("row", F.explode("grams").alias("gram"))
    repeated = cut_lineage(held.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"))
    marks = cut_lineage(
        held.join(repeated, "gram").groupBy("row")
        .agg(F.collect_set(F.when(F.col("n") <= common, F.col("gram"))).alias("rare"),
             F.collect_set(F.when(F.col("n") > common, F.col("gram"))).alias("common")))
    units = (rows.select("row", "doc_id", "text").join(marks, "row").select("row", "doc_id", "text", "rare", "common")
             .mapInArrow(_settle(length, memory), _UNITS))
    for _ in range(2):  # first by stretches, then by the windows of common grams
        units = units.repartition("gram").sortWithinPartitions("gram", "start").mapInArrow(_compare(length, together, memory), _UNITS)
    end = F.col("start") + F.col("windows") + (length - 1)
    spans = cut_lineage(units.groupBy("row").agg(F.collect_list(F.struct("start", end.alias("end"))).alias("spans")))
    return (rows.select("row", "doc_id", "text").join(spans, "row", "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
