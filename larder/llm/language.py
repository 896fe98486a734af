"""Language identification with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over fixed-length windows of a text,
each filter keeps its strongest response in a window, and a softmax layer turns those into
language probabilities.  A text's probabilities are the mean over all its bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.text import byte_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
_LATIN = re.compile(rb"[A-Za-z]")


@dataclass
class ByteNetwork:
    """``embedding`` is 256 x e; ``filters`` is (widest x e) x f, zero beyond a filter's width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strongest response of each filter per window, where it was, and the inputs."""
        embedded = self.embedding[windows]
        span = embedded.shape[2] * max(WIDTHS)
        inputs = sliding_window_view(embedded.reshape(len(windows), -1), span, axis=1)[:, ::embedded.shape[2]]
        inputs = np.ascontiguousarray(inputs)
        responses = (inputs.reshape(-1, span) @ self.filters).reshape(*inputs.shape[:2], -1)
        strongest = responses.max(axis=1) + self.bias
        return strongest, responses, inputs

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray, batch: int = 64) -> np.ndarray:
        """Language probabilities per window of bytes."""
        parts = [self.classify(self.pooled(windows[i:i + batch])[0]) for i in range(0, len(windows), batch)]
        return np.concatenate(parts)


def windows_of(text: bytes) -> np.ndarray:
    """The whole text in windows of ``WINDOW`` bytes, the last one padded with spaces."""
    padded = text + b" " * (-len(text) % WINDOW)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], embedded: int = 6,
          filters: int = 8, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit a network to labelled windows by gradient descent with Adam's step sizes."""
    rng = np.random.default_rng(seed)
    widths = np.repeat(WIDTHS, filters)
    inside = (np.arange(max(WIDTHS))[:, None] < widths).repeat(embedded, axis=0)
    net = ByteNetwork(languages, rng.normal(0, 0.5, (256, embedded)).astype("f4"),
                      (rng.normal(0, 0.3, inside.shape) * inside).astype("f4"), np.zeros(len(widths), "f4"),
                      rng.normal(0, 0.3, (len(widths), len(languages))).astype("f4"), np.zeros(len(languages), "f4"))
    weights = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            rows = np.arange(len(chosen))
            pooled, responses, inputs = net.pooled(windows[chosen])
            error = net.classify(pooled)
            error[rows, labels[chosen]] -= 1
            error /= len(chosen)
            hidden = np.maximum(pooled, 0)
            back = (error @ net.output.T) * (pooled > 0)
            at = responses.argmax(axis=1)  # only the strongest place of a filter gets its gradient
            seen = inputs[rows[:, None], at]  # window x filter x span
            to_filters = np.einsum("nf,nfs->sf", back, seen) * inside
            to_bytes = (back[:, :, None] * net.filters.T).reshape(*at.shape, -1, embedded)
            places = at[:, :, None] + np.arange(max(WIDTHS))
            to_embedding = np.zeros_like(net.embedding)
            np.add.at(to_embedding, windows[chosen][rows[:, None, None], places], to_bytes)
            step += 1
            gradients = (to_embedding, to_filters, back.sum(0), hidden.T @ error, error.sum(0))
            for weight, gradient, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient * gradient - v)
                weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, per_language: int = 1000) -> ByteNetwork | None:
    """Train on one window from each of at most ``per_language`` documents of every ``lang``.

    The documents with the smallest hashes are taken, and a window starts at a hashed place.
    Rows without text or label are left out; without any labelled text there is no network.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.select("doc_id", "lang", F.substring("text", place.cast("int") + 1, F.lit(WINDOW)).alias("text"))
    sample = (labelled.where("lang is not null and text rlike '\\\\p{L}'")
              .withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= per_language)
              .select("lang", "text").toPandas())
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "text"])
    languages = sorted(sample.lang.unique())
    windows = np.concatenate([windows_of(text.encode())[:1] for text in sample.text])
    return train(windows, np.searchsorted(languages, sample.lang), languages)


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its mean probability) for every row's whole text.

    A null text or one without a letter is ``und`` with score 0, as is any text without a
    network.  Repeated rows are classified each; no other column is looked at.
    """
    def predict(text: bytes) -> tuple[str, float]:
        if network is None or not (_LATIN.search(text) or any(map(str.isalpha, text.decode()))):
            return UNKNOWN, 0.0
        windows = windows_of(text)
        sizes = np.minimum(WINDOW, len(text) - WINDOW * np.arange(len(windows)))
        mean = sizes @ network.probabilities(windows) / sizes.sum()
        return network.languages[mean.argmax()], min(1.0, float(mean.max()))

    def predict_batches(batches):
        for batch in batches:
            languages, scores = zip(*map(predict, byte_texts(batch.column(1)))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict_batches, "doc_id bigint, lang_pred string, score double")
