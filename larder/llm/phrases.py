"""A positional inverted index over documents, and phrase search in it.

The index is kept in segments: each holds some documents whole, and for every word the
places where it stands.  A phrase is looked up from its rarest word, whose places are
narrowed down by those of its other words, each shifted by its distance.  Phrases are sent to
the segments in blocks of bounded size, so the postings never move.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text import alnum_words, byte_texts
from larder.session import cut_lineage

SEGMENTS = ("rows array<bigint>, doc_ids array<bigint>, starts array<bigint>, n_words array<bigint>, "
            "terms binary, counts binary, places binary")
_MATCHES = ("row bigint, doc_id bigint, n_words bigint, hits array<array<bigint>>, "
            "items array<string>, near_items array<string>")
_GAP = 64  # unused places between documents, more than a phrase and its play cover


def build_index(docs: DataFrame, segment_words: int = 2_000_000) -> DataFrame:
    """Segments of about ``segment_words`` words with the postings of all documents.

    Words are runs of letters and digits with A-Z in lower case.  Null and empty texts are in
    the index without words; repeated rows are documents of their own.  The index is stored
    in the shared checkpoint folder.
    """
    def segment(rows, doc_ids, sizes, vocabulary, terms) -> pa.RecordBatch:
        compress = zstandard.ZstdCompressor(level=1).compress
        starts = np.cumsum([0] + [n + _GAP for n in sizes[:-1]])
        term = np.concatenate(terms)
        place = np.arange(len(term)) + np.repeat(_GAP * np.arange(len(sizes)), sizes)
        order = np.argsort(term, kind="stable")
        columns = [pa.array([c], pa.list_(pa.int64())) for c in (rows, doc_ids, starts.tolist(), sizes)]
        payload = [b" ".join(vocabulary), np.bincount(term, minlength=len(vocabulary)).astype("<u4").tobytes(),
                   np.diff(place[order], prepend=0).astype("<i4").tobytes()]
        columns += [pa.array([compress(p)], pa.binary()) for p in payload]
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SEGMENTS.split(", ")])

    def fresh():
        vocabulary = defaultdict()
        vocabulary.default_factory = vocabulary.__len__  # the next free number
        return [], [], [], vocabulary, []

    def index(batches):
        row, held, parts = TaskContext.get().partitionId() << 33, 0, fresh()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                rows, doc_ids, sizes, vocabulary, terms = parts
                words = alnum_words(text)
                terms.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
                for column, value in ((rows, row), (doc_ids, doc_id), (sizes, len(words))):
                    column.append(value)
                row, held = row + 1, held + len(words) + _GAP
                if held >= segment_words:
                    yield segment(*parts)
                    held, parts = 0, fresh()
        if parts[0]:
            yield segment(*parts)

    return cut_lineage(docs.select("doc_id", "text").mapInArrow(index, SEGMENTS))


def phrase_blocks(items: DataFrame, length: int, block_words: int = 2_000_000) -> Iterator[dict[tuple, set[str]]]:
    """The items' windows of ``length`` words with the ids of their items, in blocks.

    An item with fewer words is one window, one without words has none.
    """
    block, words_held = defaultdict(set), 0
    for item_id, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = alnum_words((text or "").encode())
        for start in range(max(1, len(words) - length + 1) if words else 0):
            block[tuple(words[start:start + length])].add(item_id)
            words_held += length
        if words_held >= block_words:
            yield dict(block)
            block, words_held = defaultdict(set), 0
    yield dict(block)


def _starts(lists: list[np.ndarray], play: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase starts, given its words' places in order, and which are exact.

    Words other than the rarest may stand up to ``play`` places off.
    """
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    found = lists[order[0]] - order[0]
    for i in order[1:]:
        at = np.searchsorted(lists[i], found + i - play)
        near = lists[i].take(at, mode="clip")
        found = found[(at < len(lists[i])) & (near <= found + i + play)]
        if not len(found):
            break
    exact = np.ones(len(found), bool)
    if play and len(found):
        for i, places in enumerate(lists):
            exact &= places.take(np.searchsorted(places, found + i), mode="clip") == found + i
    return found, exact


def find_phrases(index: DataFrame, blocks: Iterable[dict[tuple, set[str]]], play: int = 2) -> DataFrame:
    """Per document the words inside phrases and the ids behind the phrases.

    ``hits`` are ranges [first word, last word] covered by exact matches, possibly overlapping;
    ``items`` the ids of phrases found exactly, ``near_items`` of those found with some word up
    to ``play`` places off.  Every document of the index has a row.
    """
    spark = index.sparkSession
    found = None
    for number, block in enumerate(blocks):
        shared = spark.sparkContext.broadcast(block)
        part = index.mapInArrow(_search(shared, play, number == 0), _MATCHES)
        found = part if found is None else found.unionAll(part)
    merged = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                     merged("hits"), merged("items"), merged("near_items")).drop("row"))


def _search(shared, play: int, report_all: bool):
    def search(batches):
        expand = zstandard.ZstdDecompressor().decompress
        phrases = list(shared.value.items())
        terms = sorted({word for phrase, _ in phrases for word in phrase})
        number = {word: i for i, word in enumerate(terms)}
        numbered = [[number[word] for word in phrase] for phrase, _ in phrases]
        for batch in batches:
            for segment in batch.to_pylist():
                vocabulary = {word: i for i, word in enumerate(expand(segment["terms"]).split())}
                ends = np.cumsum(np.frombuffer(expand(segment["counts"]), "<u4"), dtype=np.int64)
                places = np.cumsum(np.frombuffer(expand(segment["places"]), "<i4"), dtype=np.int64)
                starts = np.array(segment["starts"])
                lists = [places[ends[i - 1] if i else 0:ends[i]] if i is not None else None
                         for i in map(vocabulary.get, terms)]
                hits, items, near = defaultdict(list), defaultdict(set), defaultdict(set)
                for (phrase, ids), words in zip(phrases, numbered):
                    own = [lists[i] for i in words]
                    if any(places is None for places in own):
                        continue
                    found, exact = _starts(own, play)
                    docs = np.searchsorted(starts, found + play, side="right") - 1
                    for at, doc, same in zip((found - starts[docs]).tolist(), docs.tolist(), exact.tolist()):
                        (items if same else near)[doc] |= ids
                        if same and hits[doc] and hits[doc][-1][0] <= at <= hits[doc][-1][1] + 1:
                            hits[doc][-1][1] = max(hits[doc][-1][1], at + len(phrase) - 1)
                        elif same:
                            hits[doc].append([at, at + len(phrase) - 1])
                shown = range(len(starts)) if report_all else sorted(items.keys() | near.keys())
                rows = [(segment["rows"][d], segment["doc_ids"][d], segment["n_words"][d], hits.get(d, []),
                         sorted(items.get(d, ())), sorted(near.get(d, ()))) for d in shown]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (
                            pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())),
                            pa.list_(pa.string()), pa.list_(pa.string())))],
                        [field.split()[0] for field in _MATCHES.split(", ")])
    return search


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, play: int = 2) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``near_items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any exact occurrence of ``length`` consecutive words of an
    item of ``items`` (``item_id``, ``text``); shorter items count as a whole.  Null texts have
    no words; items with a null id are named by the empty string, and repeated ids count once.
    """
    found = find_phrases(build_index(docs), phrase_blocks(items, length), play)
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda r: F.sequence(r[0], r[1]))))
    return found.select("doc_id", "n_words", F.size(covered).cast("bigint").alias("n_hit"), "items", "near_items")
