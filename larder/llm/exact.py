"""Exact duplicates by radix tries over full texts, white space aside.

Texts meet in buckets of the same length and content hash.  A bucket's compressed radix trie
holds the whole byte strings, so equal texts, and only they, end at the same node, and the
node keeps the best row seen.  Scan tasks first settle the copies among their own rows;
only one row for each of their distinct texts travels further, so no text is ever hot.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text import byte_texts
from larder.session import cut_lineage

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LOCAL = ("row bigint, doc_id bigint, text_sha256 string, local bigint, length bigint, hash bigint, "
          "copies bigint, n_chars bigint, best_id bigint, best_row bigint, text binary")
_OWNERS = "local bigint, keep_id bigint, keep_row bigint, group_size bigint"


class Node:
    """A trie node: the bytes that lead to it, its children, and the rows whose text ends here."""

    __slots__ = ("edge", "children", "rows")

    def __init__(self, edge: bytes = b""):
        self.edge, self.children, self.rows = edge, {}, []

    def insert(self, text: bytes) -> Node:
        """The node where ``text`` ends below this one, made if need be."""
        node, at = self, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.edge, at):
                edge, rest = child.edge, text[at:at + len(child.edge)]
                common = bisect_left(range(1, len(rest) + 1), True, key=lambda n: edge[:n] != rest[:n])
                child.edge = edge[common:]
                fork = node.children[text[at]] = Node(edge[:common])
                fork.children[child.edge[0]] = child
                child = fork
            node, at = child, at + len(child.edge)
        return node

    def texts(self) -> Iterator[tuple[bytes, Node]]:
        """The texts that end below this node, with their nodes."""
        open_ = [(b"", self)]
        while open_:
            before, node = open_.pop()
            text = before + node.edge
            if node.rows:
                yield text, node
            open_.extend((text, child) for child in node.children.values())


def _rank(row: tuple) -> tuple:
    """Best first: most code points, then smallest id, then first row; null ids come last."""
    n_chars, doc_id, number = row
    return -n_chars, doc_id is None, doc_id or 0, number


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names)


def _settle_own_rows(memory: int):
    def settle(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        number, held, buckets = TaskContext.get().partitionId() << 33, 0, {}

        def spill():
            """Each bucket's subtree as rows; the first row of a text carries the text."""
            for (length, digest), root in buckets.items():
                for text, node in root.texts():
                    best, first = min(node.rows, key=_rank), node.rows[0][2]
                    key = (digest.hex(), first, length, int.from_bytes(digest[:8], "big", signed=True))
                    for n_chars, doc_id, row in node.rows:
                        own = (len(node.rows), *best, compress(text)) if row == first else (None,) * 5
                        yield (row, doc_id, *key, *own)

        def batches_of(rows, limit=2000):
            part = []
            for row in rows:
                part.append(row)
                if len(part) == limit:
                    yield _batch(part, _LOCAL)
                    part = []
            if part:
                yield _batch(part, _LOCAL)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                bare = text.translate(None, WHITE_SPACE)
                node = buckets.setdefault((len(bare), hashlib.sha256(bare).digest()), Node()).insert(bare)
                if not node.rows:
                    held += len(bare) + 500
                node.rows.append((len(text.decode()), doc_id, number))
                number, held = number + 1, held + 100
                if held > memory:
                    yield from batches_of(spill())
                    buckets, held = {}, 0
        yield from batches_of(spill())
    return settle


def _settle_owners(batches):
    """Joins the tasks' distinct texts, which come sorted by bucket; one trie at a time."""
    expand = zstandard.ZstdDecompressor().decompress
    bucket, root = None, Node()

    def owners():
        for _, node in root.texts():
            _, keep_id, keep_row = min((best for _, _, best in node.rows), key=_rank)
            size = sum(copies for _, copies, _ in node.rows)
            yield from ((local, keep_id, keep_row, size) for local, _, _ in node.rows)

    for batch in batches:
        done = []
        for local, length, digest, copies, n_chars, best_id, best_row, text in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != (length, digest):
                done.extend(owners())
                bucket, root = (length, digest), Node()
            root.insert(expand(text)).rows.append((local, copies, (n_chars, best_id, best_row)))
        if done:
            yield _batch(done, _OWNERS)
    if bucket:
        yield _batch(list(owners()), _OWNERS)


def exact_duplicates(docs: DataFrame, memory: int = 64_000_000) -> DataFrame:
    """One row per row of ``docs`` with the group of texts equal to its own.

    Texts are equal when they are after deleting spaces, tabs and line breaks; null counts as
    empty.  The row with the most code points in its original text stays, then the smallest
    ``doc_id``; of rows repeated in full one stays.  ``keep_id`` is that row's id, ``kept``
    tells whether this is it, and ``text_sha256`` is of the text without white space.
    ``memory`` is about how many bytes of text a scan task holds before it passes its subtrees on.
    """
    local = cut_lineage(docs.select("doc_id", "text").mapInArrow(_settle_own_rows(memory), _LOCAL))
    texts = local.where("text is not null").select(
        "local", "length", "hash", "copies", "n_chars", "best_id", "best_row", "text")
    owners = (texts.repartition("length", "hash").sortWithinPartitions("length", "hash")
              .mapInArrow(_settle_owners, _OWNERS))
    return (local.select("row", "doc_id", "text_sha256", "local").join(owners, "local")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))
