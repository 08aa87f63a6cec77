"""Text quality from supervised subword embeddings.

A document is the average of learned vectors: one for each hashed word, pair of neighbouring
words and character n-gram (of UTF-8 bytes, case and punctuation kept). A softmax over the
average gives the classes. All vectors are trained together by stochastic gradient descent.

Since the output is linear in the average, a trained model folds into one number per bucket,
and scoring a document is the average of its buckets' numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
GRAMS = (2, 4)
# Labelled documents that a model is fitted on at most.
SAMPLE_ROWS = 4000
# Bytes of a text that are hashed at a time.
PIECE = 1 << 19

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, np.uint64))])


_UP, _DOWN = _powers(_PRIME, PIECE + 1), _powers(_INVERSE, PIECE + 1)


def _pieces(data: bytes) -> Iterator[bytes]:
    """`data` in pieces that end at a space where there is one."""
    at = 0
    while at < len(data):
        end = at + PIECE
        if end < len(data):
            end = data.rfind(b" ", at, end) + 1 or end
        yield data[at:end]
        at = end


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Buckets 1 and up; bucket 0 marks a repeated word."""
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return 1 + ((hashes >> np.uint64(33)) % np.uint64(BUCKETS - 1)).astype(np.int64)


def features(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of a text's n-grams, words and pairs of words, with repeats. A word that
    repeats the one before it counts as that, whatever word it is."""
    for piece in _pieces(b" ".join((text or "").encode("utf-8", "surrogatepass").split())):
        data = np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)
        gram = data
        for n in range(2, max(GRAMS) + 1):
            if len(data) < n:
                break
            gram = gram[:-1] * _PRIME + data[n - 1:]
            if n in GRAMS:
                yield _spread(gram + np.uint64(n))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _UP[:len(data)])])
        spaces = np.flatnonzero(data == 33)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
        full = ends > starts
        starts, ends = starts[full], ends[full]
        words = (sums[ends] - sums[starts]) * _DOWN[starts]
        same = words[1:] == words[:-1]
        pairs = np.where(same, 0, _spread(words[1:] * _PRIME + words[:-1]))
        yield _spread(words)
        yield np.repeat(pairs, 1 + 4 * same)


def counted(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(distinct buckets, their shares of all)."""
    n = np.zeros(BUCKETS, np.int64)
    for f in features(text):
        n += np.bincount(f, minlength=BUCKETS)
    ids = np.flatnonzero(n)
    return ids.astype(np.int32), (n[ids] / max(1, n.sum())).astype(np.float32)


@dataclass
class EmbeddingClassifier:
    """`folded` is the log-odds that each bucket adds to class 1, `bias` those of an empty text."""

    folded: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = n = 0.0
        for f in features(text):
            total += float(self.folded[f].sum(dtype=np.float64))
            n += len(f)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -30, 30))))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray, int]], dims: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 7
) -> EmbeddingClassifier:
    """Trains word vectors and the softmax layer on (buckets, shares, label 0 or 1) rows."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    ones = sum(r[2] for r in rows)
    output = np.zeros((2, dims), np.float32)
    bias = np.log(np.array([len(rows) - ones + 1, ones + 1], np.float32) / (len(rows) + 2))
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, shares, label = rows[i]
            pace = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[ids]
            logits = output @ mean + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            back = p @ output
            output -= pace * np.outer(p, mean)
            bias -= 0.01 * pace * p
            # Shares are small, so vectors take steps as if a document had a few dozen features.
            vectors[ids] -= (pace * 30 * shares)[:, None] * back
    return EmbeddingClassifier(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit_classifier(sample: DataFrame) -> EmbeddingClassifier:
    """Fits a model on (text, label) rows, whose number the caller bounds."""

    @F.pandas_udf("struct<ids: binary, shares: binary>")
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[a.tobytes() for a in counted(t)] for t in texts], columns=["ids", "shares"])

    got = sample.select(count("text").alias("f"), "label").select("f.*", "label").toPandas()
    rows = [
        (np.frombuffer(i, np.int32), np.frombuffer(s, np.float32), int(y)) for i, s, y in got.itertuples(index=False)
    ]
    # Spark returns the rows in any order.
    return fit(sorted(rows, key=lambda r: (r[2], r[0].tobytes(), r[1].tobytes())))
