"""Burrows-Wheeler transform and common prefixes of a collection of short texts, built column-wise.

Every round puts one more symbol of each text, from its end, before the suffix that the last
round placed, so the suffixes of all texts grow in sorted order together.  A round passes once
over the transform and the common prefixes in sequence and writes both anew.
"""

from __future__ import annotations

import numpy as np

# No byte of UTF-8 text is 0xC0, so it stands for a zero byte and zero marks a text's begin.
_SYMBOLS = bytes([0xC0, *range(1, 256)])


def _columns(texts: list[bytes]) -> np.ndarray:
    """A row per column from the texts' ends; zero where a text has begun."""
    longest = max(map(len, texts), default=0)
    joined = b"".join(t.translate(_SYMBOLS).rjust(longest + 1, b"\0") for t in texts)
    return np.frombuffer(joined, np.uint8).reshape(len(texts), longest + 1)[:, ::-1].T.copy()


def _least(prefixes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest common prefix between two places, for each pair of them."""
    bounds = np.stack([first, last + 1], axis=1).ravel()
    return np.minimum.reduceat(np.append(prefixes, np.uint8(0)), bounds)[::2]


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The symbol before each suffix of the sorted collection, and its common prefix with the one before.

    Texts hold up to 250 bytes.  Suffixes that are equal to their end keep the order of the texts.
    """
    columns, n = _columns(texts), len(texts)
    symbols, prefixes = columns[0].copy(), np.zeros(n, np.uint8)
    texts_at, at = np.arange(n), np.arange(n)
    for column in columns[1:]:
        more = symbols[at] != 0
        texts_at, at = texts_at[more], at[more]
        if not len(at):
            break
        by_symbol = np.argsort(symbols, kind="stable").astype(np.int32)
        rank = np.empty(len(symbols), np.int32)
        rank[by_symbol] = np.arange(len(symbols), dtype=np.int32)
        # New suffixes stand in the order of the symbols that begin them, after the n empty ones.
        shift = n - np.count_nonzero(symbols == 0)
        order = np.argsort(rank[at])
        texts_at, at = texts_at[order], at[order]
        own, first = rank[at], symbols[at]
        before = by_symbol[own - 1]
        after = by_symbol[np.minimum(own + 1, len(symbols) - 1)]
        shares_before = (own > 0) & (symbols[before] == first)
        shares_after = (own + 1 < len(symbols)) & (symbols[after] == first)
        with_before, with_after = np.zeros(len(at), np.uint8), np.zeros(len(at), np.uint8)
        by_place = np.argsort(at)  # so that the passes below run forward
        here = by_place[shares_before[by_place]]
        with_before[here] = 1 + _least(prefixes, before[here] + 1, at[here]) if len(here) else 0
        here = by_place[shares_after[by_place]]
        with_after[here] = 1 + _least(prefixes, at[here] + 1, after[here]) if len(here) else 0
        at = own + shift
        old = np.ones(len(symbols) + len(at), bool)
        old[at] = False
        symbols_now, prefixes_now = np.empty(len(old), np.uint8), np.empty(len(old), np.uint8)
        symbols_now[old], prefixes_now[old] = symbols, prefixes
        symbols_now[at] = column[texts_at]
        follows = at + 1 < len(old)
        prefixes_now[at[follows] + 1] = with_after[follows]
        prefixes_now[at] = with_before
        symbols, prefixes = symbols_now, prefixes_now
    return symbols, prefixes


def repeats(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a string of ``length`` bytes starts that also starts earlier: (text, offset) in ascending order.

    Earlier means in a text before, or before in the same text.
    """
    symbols, prefixes = transform(texts)
    rank = np.empty(len(symbols), np.int64)
    rank[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    group = np.cumsum(prefixes < length)
    sizes = np.array([len(t) for t in texts], np.int64)
    at, text, found = np.arange(len(texts)), np.arange(len(texts)), []
    for size in range(1, int(sizes.max(initial=0)) + 1):  # each text's suffixes, from the shortest
        more = sizes[text] >= size
        text, at = text[more], rank[at[more]]
        if size >= length:
            found.append(np.stack([group[at], text, sizes[text] - size]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    group_of, text, offset = np.concatenate(found, axis=1)
    order = np.lexsort((offset, text, group_of))
    later = order[1:][group_of[order[1:]] == group_of[order[:-1]]]
    later = later[np.lexsort((offset[later], text[later]))]
    return text[later], offset[later]
