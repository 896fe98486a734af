"""Importance resampling of documents towards the word use of a target collection.

Runs of consecutive words are hashed into buckets.  A bucket that the target fills more
densely than the documents do has a positive gain; a document's weight is the mean gain of
its runs, and a draw without replacement prefers heavy documents (Gumbel top-k).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text import LOWER_ALNUM, byte_texts
from larder.operators.rows import dense_ordinal
from larder.session import cut_lineage


@lru_cache
def _run_of(length: int) -> regex.Pattern:
    """Matches ``length`` words with a boundary at either end, in text with single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (length - 1))


def word_runs(text: bytes, longest: int) -> Iterator[bytes]:
    """Every run of 1 to ``longest`` consecutive words, joined by single spaces.

    Words are runs of letters and digits with A-Z in lower case; other alphabets count as letters.
    """
    spaced = b" ".join(text.translate(LOWER_ALNUM).split())
    for length in range(1, longest + 1):
        for run in _run_of(length).finditer(spaced, overlapped=True):
            yield run[0]


def _hashed(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """The bucket of every run of every text, as unsigned 32-bit numbers, and the number of words."""
    def scan(batches):
        for batch in batches:
            n_words, runs = [], []
            for text in byte_texts(batch.column(1)):
                found = np.array([crc32(run) % buckets for run in word_runs(text, longest)], "<u4")
                n_words.append(len(text.translate(LOWER_ALNUM).split()))
                runs.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(runs, pa.binary())],
                ["doc_id", "n_words", "runs"])
    return texts.mapInArrow(scan, "doc_id bigint, n_words bigint, runs binary")


def _filled(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Runs per bucket; each task sends one row per bucket that it met."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(runs, "<u4"), minlength=buckets)
        met = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])
    filled = np.zeros(buckets, np.int64)
    for row in hashed.select("runs").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        filled[row[0]] = row[1]
    return filled


def bucket_gains(filled: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much denser the target fills each bucket: a thousandth of the log ratio, rounded down."""
    all_filled, all_target = float(filled.sum() + len(filled)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_filled / ((s + 1) * all_target)))
                     for s, t in zip(filled.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``min_words`` words.

    Returns every row's ``doc_id``, ``n_features`` (its runs of up to ``longest`` words),
    ``weight``, ``score`` (the weight plus noise from ``seed`` and the id) and ``rank`` in the
    draw, best first, ties to the smaller id; null where not drawn.  ``target`` needs a
    ``text``.  A null or empty text has no words and weight 0, a null id has the noise of an
    empty one, repeated rows are ranked each, and an empty table gives no rows.  Texts are
    hashed whole, one at a time, so memory follows the longest.  The driver sees one number
    per bucket.
    """
    hashed = cut_lineage(_hashed(docs.select("doc_id", "text"), longest, buckets))
    wanted = _hashed(target.select(F.lit(0).cast("bigint"), "text"), longest, buckets)
    gains = bucket_gains(_filled(hashed, buckets), _filled(wanted, buckets))

    def weigh(batches):
        for batch in batches:
            runs = [np.frombuffer(r, "<u4") for r in batch.column(2).to_pylist()]
            weights = [int(gains[r].sum()) // len(r) if len(r) else 0 for r in runs]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(map(len, runs), pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = (hashed.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
              .withColumn("in_draw", F.col("n_words") >= min_words)
              .withColumn("row", F.monotonically_increasing_id()))
    ranked = dense_ordinal(scored, [F.desc("in_draw"), F.desc("score"), F.asc("doc_id"), F.asc("row")], "place")
    drawn = hashed.where(F.col("n_words") >= min_words).count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
