"""The Merkle manifest against a plain tree built from lists."""

from __future__ import annotations

import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.manifest import fold, path_digest, prove, row_digest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings (left, right) per level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, i in zip(paths, at):
            first = i - i % fanout
            path.append(("".join(leaves[first:i]), "".join(leaves[i + 1:first + fanout])))
        leaves = [sha(*leaves[i:i + fanout]) for i in range(0, len(leaves), fanout)]
        at = [i // fanout for i in at]
    return leaves[0], paths


def leaf(row: tuple, lower: bool = False) -> str:
    doc_id, text, lang, source, n_chars = row
    if lower and text is not None:
        text = "".join(c.lower() if c.isascii() else c for c in text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    """(doc_id, leaf, subroot, root, siblings) of every row."""
    first = lambda v: (v is not None, v or 0)
    groups = {}
    for row in sorted(rows, key=lambda r: (first(r[0]), leaf(r))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf(r) for r in groups[lang]], fanout) for lang in langs]
    root, tops = tree([subroot for subroot, _ in trees], fanout)
    return [(row[0], leaf(row), subroot, root, path + top, row)
            for lang, (subroot, paths), top in zip(langs, trees, tops) for row, path in zip(groups[lang], paths)]


@pytest.fixture(scope="module")
def rows():
    langs = ["en"] * 60 + ["fr"] * 9 + ["é"] * 8 + [None] * 3 + ["de"] + ["x%d" % i for i in range(7)]
    rows = [(i * 7 % 90, f"Text {i} É" if i % 5 else None, lang, "s" if i % 4 else None, i if i % 3 else None)
            for i, lang in enumerate(langs)]
    return rows + [rows[1], rows[1], (None, "", "en", "", 0), (None, None, "en", "", 0), (5, "long " * 30_000, "fr", "s", 1)]


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_proofs_match_a_plain_tree(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("doc_id", "lang", row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
                         .alias("leaf"), F.lit(1).alias("tree"), F.lit(2).alias("position"))
    got = prove(leaves, "leaf", "lang", "doc_id", fanout).select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")), fold(F.col("leaf"), F.col("path")), "tree")
    want = [(i, own, sub, root, sha(*(a + b for a, b in path)), root, 1) for i, own, sub, root, path, _ in expected(rows, fanout)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_altered_documents_fail_their_proof(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    want = []
    for doc_id, own, sub, root, path, row in expected(rows, 8):
        folded = leaf(row, lower=doc_id is not None and crc32(str(doc_id).encode()) % 3 == 0)
        for left, right in path:
            folded = sha(left, folded, right)
        want.append((doc_id, own, sub, root, sha(*(a + b for a, b in path)), folded, folded == root))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.verified for r in got} == {True, False}


def test_an_empty_table_has_no_proofs(spark):
    leaves = spark.createDataFrame([], "doc_id bigint, lang string, leaf string")
    assert prove(leaves, "leaf", "lang", "doc_id").count() == 0
