"""Text classification by averaged subword embeddings.

Words, word pairs and byte n-grams are hashed to buckets; every bucket has a
learned vector. A text is the average of its vectors, and a softmax layer turns
that into class probabilities. Vectors and layer are trained together by
stochastic gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from netframe.llm import text_arrays as arrays

BUCKET_BITS = 16
GRAM_BYTES = (3, 4)


class Classifier(NamedTuple):
    """Bucket vectors, and weights and offsets of the two classes."""

    vectors: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def _word_buckets(texts: arrays.Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and text numbers of single words and of word pairs; all pairs of equal words share one."""
    found = arrays.words(texts)
    pair, at = arrays.windows(found, 2)
    pair[found.hash[at] == found.hash[at + 1]] = 0
    shift = np.uint64(64 - BUCKET_BITS)
    return [((found.hash >> shift).astype(np.int64), found.text), ((pair >> shift).astype(np.int64), found.text[at])]


def _gram_buckets(texts: arrays.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram that starts at each byte, and whether it ends within its text."""
    data = texts.data
    n = max(len(data) - size + 1, 0)
    value = np.full(n, size, dtype=np.uint32)
    for step in range(size):
        value = value * np.uint32(0x01000193) ^ data[step:step + n]
    inside = np.ones(len(data), dtype=bool)
    for step in range(1, size):
        inside[np.maximum(texts.bounds[1:] - step, texts.bounds[:-1])[np.diff(texts.bounds) > 0]] = False
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), inside[:n]


def _bags(texts: arrays.Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets, and the share of its features in each."""
    n = len(texts.bounds) - 1
    parts = [(b + kind * (1 << BUCKET_BITS), t) for kind, (b, t) in enumerate(_word_buckets(texts))]
    for kind, size in enumerate(GRAM_BYTES, 2):
        bucket, inside = _gram_buckets(texts, size)
        at = np.flatnonzero(inside)
        parts.append((bucket[at].astype(np.int64) + kind * (1 << BUCKET_BITS),
                      np.searchsorted(texts.bounds, at, side="right") - 1))
    bucket, owner = (np.concatenate(x) for x in zip(*parts))
    bags = []
    for i in range(n):
        distinct, count = np.unique(bucket[owner == i], return_counts=True)
        bags.append((distinct, count / max(count.sum(), 1)))
    return bags


def fit(examples: list[tuple[str, int]], width: int = 8, epochs: int = 8, rate: float = 4.0,
        seed: int = 7) -> Classifier:
    """Train on (text, 0 or 1) pairs. Without examples every text scores one half."""
    random = np.random.default_rng(seed)
    model = Classifier(random.normal(0, 0.1, ((2 + len(GRAM_BYTES)) << BUCKET_BITS, width)),
                       np.zeros((2, width)), np.zeros(2))
    bags = []
    for chunk in arrays.chunks(pa.array([text for text, _ in examples], pa.string()), 1 << 14):
        bags += _bags(chunk)
    total = max(epochs * len(bags), 1)
    done = 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            bucket, share = bags[i]
            vectors = model.vectors[bucket]
            mean = share @ vectors
            score = model.weights @ mean + model.offsets
            probability = np.exp(score - score.max())
            error = np.eye(2)[examples[i][1]] - probability / probability.sum()
            step = rate * (1 - done / total)
            change = step * (error @ model.weights)
            model.weights[:] += step * 0.1 * np.outer(error, mean)
            model.offsets[:] += step * 0.02 * error
            model.vectors[bucket] = vectors + np.outer(share * len(share) ** 0.5, change)
            done += 1
    return model


def probability(text: Column, model: Classifier) -> Column:
    """Probability of class 1 for each whole text; null and empty texts get the model's prior."""
    table = (model.vectors @ (model.weights[1] - model.weights[0])).astype(np.float32)
    offset = float(model.offsets[1] - model.offsets[0])
    size = 1 << BUCKET_BITS

    def score(column: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for texts in arrays.chunks(column):
            total, count = np.zeros(len(texts.bounds) - 1), np.zeros(len(texts.bounds) - 1)
            for kind, (bucket, owner) in enumerate(_word_buckets(texts)):
                total += arrays.count_per_text(texts, owner, table[kind * size:][bucket])
                count += arrays.count_per_text(texts, owner)
            for kind, gram in enumerate(GRAM_BYTES, 2):
                bucket, inside = _gram_buckets(texts, gram)
                running = np.zeros(len(texts.data) + 1)
                np.cumsum(table[kind * size:(kind + 1) * size][bucket] * inside, out=running[1:len(bucket) + 1])
                running[len(bucket) + 1:] = running[len(bucket)]
                total += running[texts.bounds[1:]] - running[texts.bounds[:-1]]
                count += np.maximum(np.diff(texts.bounds) - gram + 1, 0)
            found.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + offset, -500, 500))))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(score, "double")(text)
