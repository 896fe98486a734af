"""Document likelihood under a subword lattice.

A public subword vocabulary spans a lattice over each word: every way to spell the word with
vocabulary strings is a path, and a forward recursion in log space sums the paths'
probabilities.  Words met in training are strings of the vocabulary too, so frequent words
have a path of their own.  There is one set of distributions per language label of the training
documents; a text's probability is the sum over them, weighted by their share of documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from larder.llm.text import byte_texts, words
from larder.session import cut_lineage

OWN = 0.9  # weight of a word's share in its language against its share in all training text
END = b""  # the token that ends every text
BLOCK = 10_000  # places of a word whose stretches are held at once


class Lattice:
    """All spellings of words with vocabulary strings, and their probabilities per class.

    ``scores`` holds the natural logarithm of each string's probability in each class.
    """

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self._scores = scores
        self._numbers = {p[:n]: -1 for p in pieces for n in range(1, len(p))} | {p: i for i, p in enumerate(pieces)}

    def _steps(self, words: list[bytes], first: int) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, strings) for the stretches that vocabulary strings cover, in order.

        They start in the ``BLOCK`` places from ``first`` on.
        """
        numbers, steps = self._numbers, defaultdict(lambda: ([], []))
        for i, word in enumerate(words):
            for start in range(first, min(first + BLOCK, len(word))):
                for end in range(start + 1, len(word) + 1):
                    number = numbers.get(word[start:end])
                    if number is None:
                        break  # no vocabulary string starts so
                    if number >= 0:
                        at, found = steps[start, end]
                        at.append(i)
                        found.append(number)
        return [(*step, np.array(at), np.array(found)) for step, (at, found) in sorted(steps.items())]

    def _forward(self, words: list[bytes], steps: Callable[[int], list]) -> np.ndarray:
        """Log probability of reaching each place of each word, summed over all spellings."""
        reached = np.full((len(words), max(map(len, words)) + 1, self._scores.shape[1]), -np.inf)
        reached[:, 0] = 0
        for first in range(0, max(map(len, words)), BLOCK):
            for start, end, at, found in steps(first):
                reached[at, end] = np.logaddexp(reached[at, end], reached[at, start] + self._scores[found])
        return reached

    def score(self, words: list[bytes]) -> np.ndarray:
        """The log marginal probability of each word in each class."""
        return self._forward(words, partial(self._steps, words))[range(len(words)), [len(w) for w in words]]

    def expected(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each string is expected in the spellings of these words, per class."""
        steps = lru_cache(1)(partial(self._steps, words))  # most words have one block, used both ways
        forward = self._forward(words, steps)
        sizes = [len(w) for w in words]
        total = forward[range(len(words)), sizes]
        backward = np.full(forward.shape, -np.inf)
        backward[range(len(words)), sizes] = 0
        counts = np.zeros(self._scores.shape)
        for first in reversed(range(0, max(sizes), BLOCK)):
            for start, end, at, found in reversed(steps(first)):
                onward = self._scores[found] + backward[at, end]
                backward[at, start] = np.logaddexp(backward[at, start], onward)
                np.add.at(counts, found, weights[at] * np.exp(forward[at, start] + onward - total[at]))
        return counts


def _batches(words: list[bytes], places: int = 200_000) -> Iterator[np.ndarray]:
    """Positions of words of similar length, so that a batch's lattices take bounded memory."""
    order = np.argsort([len(w) for w in words], kind="stable")
    while len(order):
        sizes = np.array([len(words[i]) + 2 for i in order[:20_000]])
        n = max(1, int(np.searchsorted(sizes * np.arange(1, len(sizes) + 1), places)))
        yield order[:n]
        order = order[n:]


def _vocabulary(model: bytes) -> tuple[list[bytes], np.ndarray]:
    """The strings of a vocabulary and first log probabilities that follow its own scores.

    A string's score is its negative rank, and the share of a rank is taken as its inverse.
    All single bytes are among the strings, so any word can be spelled.
    """
    processor = SentencePieceProcessor(model_proto=model)
    shares = {}
    for i in range(processor.get_piece_size()):
        if not (processor.is_control(i) or processor.is_unknown(i)):
            piece = processor.id_to_piece(i)
            text = bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("\u2581", " ").encode()
            share = 1e-6 if processor.is_byte(i) else 1 / (10 - processor.get_score(i))
            shares[text] = max(shares.get(text, 0), share)
    shares_of = np.array(list(shares.values()))
    return list(shares), np.log(shares_of / shares_of.sum())


def _train(counts: DataFrame, model: bytes, classes: int, rounds: int) -> Lattice:
    """Fit the strings' probabilities per class to the distinct training words.

    A word counts once in each class that has it: the lattice matters for new words, which are
    like rare ones.  Each round replaces the probabilities by the expected shares.
    """
    pieces, scores = _vocabulary(model)
    lattice = Lattice(pieces, np.repeat(scores[:, None], classes, axis=1))
    fields = [f"n_{i}" for i in range(classes)]
    for _ in range(rounds):
        def expect(batches, lattice=lattice):
            total = np.zeros((len(pieces), classes))
            for batch in batches:
                words = [b" " + w for w in batch.column(0).to_pylist()]
                weights = np.stack([c.to_numpy() > 0 for c in batch.columns[1:]], axis=1)
                for at in _batches(words):
                    total += lattice.expected([words[i] for i in at], weights[at])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["piece", *fields])

        found = counts.where("n > 0").select("word", *fields).mapInArrow(
            expect, ", ".join(["piece bigint", *(f"{f} double" for f in fields)]))
        seen = np.full((len(pieces), classes), 0.001)
        for piece, *own in found.groupBy("piece").agg(*(F.sum(f) for f in fields)).collect():  # a row per string
            seen[piece] += own
        seen += 0.01 * seen.sum(axis=1, keepdims=True) / classes  # a little of the other classes
        lattice = Lattice(pieces, np.log(seen / seen.sum(axis=0)))
    return lattice


def _count_words(docs: DataFrame, languages: list[str], classes: int) -> DataFrame:
    """``word``, its count ``n`` in training texts, ``total`` in all, and ``n_<i>`` per language."""
    place = {language: i for i, language in enumerate(languages)}

    def count(batches):
        def rows(held):
            keys, counts = zip(*held.items())
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.binary()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array(counts, pa.int64())], ["word", "place", "n"])

        held = {}
        for batch in batches:
            for text, language, out in zip(byte_texts(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:])):
                own = held.setdefault(-1 if out else place.get(language, len(languages)), Counter())
                own.update(words(text))
                own[END] += 1
            if sum(map(len, held.values())) > 1_000_000:
                yield rows({(w, p): n for p, own in held.items() for w, n in own.items()})
                held = {}
        if held:
            yield rows({(w, p): n for p, own in held.items() for w, n in own.items()})

    counted = docs.select("text", "lang", "held_out").mapInArrow(count, "word binary, place int, n bigint")
    of = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return counted.groupBy("word").agg(
        of(F.col("place") >= 0).alias("n"), F.sum("n").alias("total"),
        *(of(F.col("place") == i).alias(f"n_{i}") for i in range(classes)))


def _score_words(counts: DataFrame, sums: dict, lattice: Lattice, classes: int) -> DataFrame:
    """Per word ``values``: log10 probability in each language, the smoothed share, and known or not."""
    sizes = [max(1, sums[f"n_{i}"]) for i in range(classes)]
    # The share of words met once is that of words still to be met, which only the lattice covers.
    spell = (sums["once"] + 1) / (sums["n"] + 2)
    smoothed = sums["n"] + 0.1 * (sums["types"] + 1)

    def score(batches):
        for batch in batches:
            words = [b" " + word for word in batch.column(0).to_pylist()]
            spelled = np.zeros((len(words), classes))
            for at in _batches(words):
                spelled[at] = lattice.score([words[i] for i in at])
            n = batch.column(1).to_numpy()
            own = [batch.column(3 + i).to_numpy() / sizes[i] for i in range(classes)]
            with np.errstate(divide="ignore"):  # a new word has no share of its own
                shares = [np.log((1 - spell) * (OWN * o + (1 - OWN) * n / max(1, sums["n"]))) for o in own]
            columns = [np.logaddexp(share, np.log(spell) + s) / np.log(10) for share, s in zip(shares, spelled.T)]
            values = np.stack([*columns, np.log10((n + 0.1) / smoothed), n > 0], axis=1)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, classes + 2), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), flat], ["word", "total", "values"])

    return counts.mapInArrow(score, "word binary, total bigint, values array<double>")


def _frequent(scored: DataFrame, limit: int) -> tuple[dict[bytes, int], np.ndarray]:
    """At most ``limit`` of the words, the most frequent: their numbers, and their values."""
    least, held = 1 << 62, 0
    for total, n in scored.groupBy("total").count().orderBy(F.desc("total")).toLocalIterator():
        if held + n > limit:
            break
        least, held = total, held + n
    table = scored.where(F.col("total") >= least).select("word", "values").toArrow()
    width = len(scored.first()["values"])
    values = table["values"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return {word: i for i, word in enumerate(table["word"].to_pylist())}, values


def score_documents(docs: DataFrame, model_path: str, held_out: Column, languages: int = 8,
                    rounds: int = 1, frequent: int = 300_000) -> DataFrame:
    """Log10 probabilities of every row's whole text, learned from the rows not ``held_out``.

    Tokens are words between white space, A-Z in lower case, and one end per text.  Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (of the tokens' smoothed shares) and ``score`` (of the lattice model).
    ``rounds`` times the vocabulary's probabilities are fitted to the training words.  The
    ``languages`` most frequent values of ``lang`` have distributions of their own, other
    training rows share one.  A null or empty text is its end alone; a null ``held_out`` counts as
    false; repeated rows are learned from and scored each.

    Values of up to ``frequent`` words are sent to all tasks; other words meet theirs in a join,
    which therefore has no hot keys.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    with open(model_path, "rb") as file:
        model = file.read()
    labels = docs.where("not held_out").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages + 1).collect()
    names = [row.lang for row in labels if row.lang is not None][:languages]
    classes = max(1, len(names) + (len(labels) > len(names)))  # one for all other rows, if there are any
    counts = cut_lineage(_count_words(docs, names, classes))
    sums = counts.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("types"),
                      F.count_if(F.col("n") == 1).alias("once"),
                      *(F.sum(f"n_{i}").alias(f"n_{i}") for i in range(classes))).first().asDict()
    if sums["n"] is None:
        sums = dict.fromkeys(sums, 0)
    ends = counts.where(F.col("word") == F.lit(END)).first()
    weights = np.array([ends[f"n_{i}"] if ends else 0 for i in range(classes)]) + 1e-9
    weights = np.log10(weights / weights.sum())
    scored = cut_lineage(_score_words(counts, sums, _train(counts, model, classes, rounds), classes))
    known, values = _frequent(scored, frequent) if ends else ({}, np.zeros((0, classes + 2)))
    shared = docs.sparkSession.sparkContext.broadcast((known, values))

    def look_up(batches):
        known, values = shared.value
        row = TaskContext.get().partitionId() << 33
        kind = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
        for batch in batches:
            sizes, own, others = [], [], []
            for text in byte_texts(batch.column(1)):
                tokens = [*words(text), END]
                at = np.fromiter((known.get(t, -1) for t in tokens), np.int64, len(tokens))
                sizes.append(len(tokens))
                own.append(values[at[at >= 0]].sum(axis=0))
                rare = Counter(tokens[i] for i in np.flatnonzero(at < 0).tolist())
                others.append([{"word": w, "n": n} for w, n in rare.items()])
            rows = pa.array(range(row, row + len(sizes)), pa.int64())
            row += len(sizes)
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column(0), batch.column(2), pa.array(sizes, pa.int64()),
                 pa.array(own, pa.list_(pa.float64())), pa.array(others, kind)],
                ["row", "doc_id", "held_out", "n_tokens", "own", "others"])

    rows = cut_lineage(docs.select("doc_id", "text", "held_out").mapInArrow(
        look_up, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, own array<double>, "
                 "others array<struct<word:binary,n:bigint>>"))
    others = rows.select("row", F.inline("others")).join(scored.select("word", "values"), "word")
    others = others.groupBy("row").agg(*(F.sum(F.col("n") * F.col("values")[i]).alias(f"s_{i}") for i in range(classes + 2)))
    sums_of = [F.col("own")[i] + F.coalesce(f"s_{i}", F.lit(0.0)) for i in range(classes + 2)]
    joint = [s + float(w) for s, w in zip(sums_of, weights)]
    best = F.array_max(F.array(*joint))
    total = reduce(lambda a, b: a + b, [F.pow(F.lit(10.0), j - best) for j in joint])
    return rows.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", F.round(sums_of[-1]).cast("bigint").alias("n_known"),
        F.lit(int(sums["n"])).cast("bigint").alias("train_tokens"), sums_of[-2].alias("base_score"),
        (best + F.log10(total)).alias("score"))
