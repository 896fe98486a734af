"""Removal of repeated passages, and the suffix sort beneath it, against brute force."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from larder.llm.passages import remove_repeats
from larder.llm.suffixes import repeats, transform
from tests.llm.conftest import prose
from tests.llm.test_tokens import order

small_texts = st.lists(st.lists(st.sampled_from(b"ab\x00"), max_size=12).map(bytes), min_size=1, max_size=8)


def common_prefix(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@given(small_texts)
def test_transform_matches_sorted_suffixes(texts):
    shown = [t.replace(b"\0", b"\xc0") for t in texts]
    suffixes = sorted((t[at:], i, at) for i, t in enumerate(shown) for at in range(len(t) + 1))
    symbols, prefixes = transform(texts)
    assert symbols.tolist() == [shown[i][at - 1] if at else 0 for _, i, at in suffixes]
    assert prefixes.tolist() == [0] + [common_prefix(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])]


@given(small_texts, st.integers(1, 5))
def test_repeats_match_a_set_of_strings(texts, length):
    seen, expected = set(), []
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            if text[at:at + length] in seen:
                expected.append((i, at))
            seen.add(text[at:at + length])
    text, offset = repeats(texts, length)
    assert list(zip(text.tolist(), offset.tolist())) == expected


def removed(rows: list[tuple[int | None, str | None]], length: int = 100) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            window = text[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        result.append((doc_id, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return result


@pytest.fixture(scope="module")
def quoting(texts):
    """Documents with passages of each other, periods of every length, and very common passages."""
    rng = random.Random(3)
    passages = [prose(rng, 40)[:n] for n in (99, 100, 101, 130, 170, 200)]
    made = [prose(rng, rng.randint(0, 12)) + rng.choice(passages) + prose(rng, rng.randint(0, 12)) for _ in range(120)]
    periodic = ["-" * 5000, "ab" * 90, "x" * 99, "x" * 100, "x" * 101, "\0" * 150, ("period %d " * 3 % (1, 2, 3)) * 30]
    rows = [(1000 + i, t) for i, t in enumerate([*made, *periodic, *periodic[:3], made[0] + made[0]])]
    ids = dict.fromkeys(i for i, _ in texts if i not in (3, None))
    return [(i, t) for i, t in texts if i in ids] + rows + [(5000, made[1]), (5000, made[1]), (None, made[2])]


@pytest.mark.parametrize("settings", [{}, {"length": 101}, {"common": 5, "together": 50, "memory": 20_000}])
def test_removed_bytes_match_brute_force(spark, quoting, no_docs, settings):
    shuffled = random.Random(1).sample(quoting, len(quoting))
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in shuffled],
                                 "doc_id bigint, text string, row string, gram string, start string").repartition(5)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, **settings).collect()]
    assert sorted(got, key=order) == sorted(removed(quoting, settings.get("length", 100)), key=order)
    assert remove_repeats(no_docs).count() == 0
