"""Exact and near duplicates against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from larder.llm.exact import Node, exact_duplicates


def order(row):
    return tuple((v is not None, v) for v in row)


def test_trie_ends_equal_texts_at_one_node():
    root = Node()
    words = [b"", b"a", b"abc", b"abd", b"ab", b"abcdef", b"b", b"abd"]  # splits at every depth
    for n, word in enumerate(words):
        root.insert(word).rows.append(n)
    assert {text: node.rows for text, node in root.texts()} == {
        w: [n for n, other in enumerate(words) if other == w] for w in words}


def expected_copies(texts):
    groups = {}
    for n, (i, text) in enumerate(texts):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), i is None, i or 0, i))
    out = []
    for bare, rows in groups.items():
        best = min(rows, key=lambda r: r[:3])
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(r[3], best[3], len(rows), digest) for r in rows]
    return out


def test_exact_copies(docs, texts, no_docs):
    for memory in (64_000_000, 1000):  # one subtree at a time as well
        found = exact_duplicates(docs, memory).collect()
        rows = [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found]
        assert sorted(rows, key=order) == sorted(expected_copies(texts), key=order)
        kept = [r for r in found if r.kept]
        assert len(kept) == len({r.text_sha256 for r in found}) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates(no_docs).count() == 0


def word_sets(texts):
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield i, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(texts):
    """Component by comparing all pairs; rows without words stand alone."""
    rows = list(word_sets(texts))
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {}
    for g, (i, _) in zip(group, rows):
        ids.setdefault(g, []).append(i)
    return [(i, len(x), min((k for k in ids[g] if k is not None), default=None) if x else i) for g, (i, x) in zip(group, rows)]
