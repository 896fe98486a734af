"""Importance resampling against plain counting."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from larder.llm.importance import resample, word_runs
from tests.llm.test_tokens import order


def runs(text: str | None, longest: int) -> list[bytes]:
    lower = (text or "").encode().lower()
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_runs_of_words():
    assert list(word_runs("One  two-Three é".encode(), 2)) == [
        b"one", b"two", b"three", "é".encode(), b"one two", b"two three", "three é".encode()]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_draw_matches_plain_counting(spark, docs, texts, no_docs, longest, buckets):
    target = [texts[3][1], texts[8][1][:200], None, ""]
    hashed = [[crc32(run) % buckets for run in runs(t, longest)] for _, t in texts]
    filled = Counter(b for h in hashed for b in h)
    wanted = Counter(crc32(run) % buckets for t in target for run in runs(t, longest))
    gain = lambda b: math.floor(1000 * math.log(
        (wanted[b] + 1) * (filled.total() + buckets) / ((filled[b] + 1) * (wanted.total() + buckets))))
    expected = []
    for (doc_id, text), h in zip(texts, hashed):
        weight = sum(map(gain, h)) // len(h) if h else 0
        key = f"2024:{'' if doc_id is None else doc_id}"
        uniform = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        expected.append((len(runs(text, 1)) >= 20, score, doc_id, len(h), weight))
    long = sorted((e for e in expected if e[0]), key=lambda e: (-e[1], e[2] is not None, e[2] or 0))
    drawn = len(long) * 40 // 100
    want = ([(i, n, weight, score, place + 1 if place < drawn else None) for place, (_, score, i, n, weight) in enumerate(long)]
            + [(i, n, weight, score, None) for is_long, score, i, n, weight in expected if not is_long])
    items = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id bigint, text string")
    got = resample(docs, items, longest, buckets, percent=40)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)
    assert resample(no_docs, items).count() == 0
