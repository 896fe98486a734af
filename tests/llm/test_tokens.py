"""Token counts, packing and the token store against the tokenizer libraries themselves."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from larder.llm.packing import assign, pack
from larder.llm.token_counts import count_tokens
from larder.llm.token_store import PerfectHash, look_up, read_store, write_store
from larder.session import fresh_dir
from tests.llm.conftest import tokenizer

PIECES, WORDS, BYTES = map(tokenizer, ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"))


def order(row):
    return tuple((v is not None, v) for v in row)


def ids(path, text, end):
    encoded = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*encoded, end], "<u4").tobytes()


def test_counts_match_the_library(docs, texts, no_docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts]
    assert sorted(map(tuple, count_tokens(docs, PIECES).collect()), key=order) == sorted(expected, key=order)
    assert count_tokens(no_docs, PIECES).count() == 0


def test_packed_pieces_hold_every_id_once(docs, texts, no_docs):
    size = 256
    rows = pack(docs, WORDS, size=size, group_tokens=20_000).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.doc_tokens, row.start, row.ids))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    expected = defaultdict(int)
    for i, text in texts:
        expected[i] += zlib.crc32(ids(WORDS, text, 1)) if i not in (3, None) else len(ids(WORDS, text, 1))
    for i, pieces in documents.items():
        joined = b"".join(p for _, _, p in sorted(pieces))
        assert expected[i] == (zlib.crc32(joined) if i not in (3, None) else len(joined))
    total = sum(row.length for row in rows)
    assert len(sequences) * size - total < size * (total // 20_000 + docs.rdd.getNumPartitions() + 1)
    assert pack(no_docs, WORDS).count() == 0


def test_costs_are_balanced():
    pieces = list(assign([100] * 8 + [50] * 16 + [900], 500, 1 / 100))
    costs = defaultdict(float)
    for _, _, length, sequence, _ in pieces:
        costs[sequence] += length + length * length / 100
    full = sorted(costs.values())
    assert len(costs) == 5 and full[-3] < 1.3 * full[0]


def test_store_returns_every_document(spark, docs, texts, no_docs):
    path = fresh_dir(spark, "store")
    write_store(docs, path, BYTES, shard_tokens=5000)
    found = sorted((tuple(r) for r in read_store(spark, path).collect()), key=lambda r: r[1])
    start = 0
    for doc_id, first, n_tokens, payload in found:
        assert first == start and len(payload) == 4 * n_tokens
        start += n_tokens
    keys = [r[0] for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    expected = sorted(((i, ids(BYTES, t, 0)) for i, t in texts), key=order)
    assert sorted(((r[0], r[3]) for r in found), key=order) == expected
    by_key = dict(look_up(spark, path, [0, 7, 44, 10_000, -5]).collect())
    assert by_key == {k: v for k, v in expected if k in (0, 7, 44)}
    empty = fresh_dir(spark, "store")
    write_store(no_docs, empty, BYTES)
    assert read_store(spark, empty).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    for keys in (np.array([], np.uint64), np.array([5], np.uint64), np.unique(np.arange(0, 10**6, 37, np.uint64) ** np.uint64(2))):
        assert sorted(PerfectHash.build(keys)(keys).tolist() if len(keys) else []) == list(range(len(keys)))
