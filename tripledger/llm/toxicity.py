"""Toxicity by a linear classifier over character n-grams.

Features are the distinct character 3-, 4- and 5-grams of the lower-cased text,
hashed to a fixed number of buckets. Each is scaled by its naive Bayes
log-count ratio between toxic and other texts, and a logistic regression is
fitted on the scaled features. N-grams that few texts hold, or that toxic and
other texts hold about equally often, say nothing and are left out. The fit uses at most ``rows_per_class`` labelled
rows of each class, chosen by a hash of their key, so its cost does not grow
with the collection; scoring reads every whole text.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.sampling import lowest_hashes

BITS = 20
ROWS_PER_CLASS = 1000
# An n-gram counts if this share of the fitted texts holds it, and if its shares
# in the two classes differ by this many standard errors.
MIN_SHARE = 0.0075
MIN_ERRORS = 2.0
# Labelled rows longer than this are left out of the fit (not of scoring).
MAX_FIT_CHARS = 20_000


@functools.cache
def _flags(bits: int) -> np.ndarray:
    """One flag for each bucket, all false between calls."""
    return np.zeros(1 << bits, dtype=bool)


def ngram_buckets(text: str | None, bits: int = BITS) -> np.ndarray:
    """Distinct buckets of the text's character 3-, 4- and 5-grams."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = _flags(bits)
    grams = codes
    for n in range(2, 6):
        if len(codes) < n:
            break
        grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :] * np.uint32(0x9E3779B1)
        if n > 2:
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            seen[mixed >> np.uint32(32 - bits)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def _length_norm(n_grams):
    """What a text's sum is divided by: long texts hold more n-grams, but one insult stays one."""
    return np.maximum(n_grams, 1) ** 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each bucket, already scaled by its log-count ratio, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = ngram_buckets(text)
        z = self.weights[found].sum() / _length_norm(len(found)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit_texts(texts: list[str | None], toxic: list[int], steps: int = 60, rate: float = 0.5, decay: float = 1e-4) -> ToxicityModel:
    """Fit on texts in memory. With one class only, every score is that class's share."""
    y = np.array(toxic, dtype=np.float64)
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), 10.0 if len(y) and y[0] else -10.0)
    found = [ngram_buckets(t) for t in texts]
    sizes = np.array([len(f) for f in found])
    rows = np.repeat(np.arange(len(found)), sizes)
    buckets, cols = np.unique(np.concatenate(found), return_inverse=True)
    n = len(buckets)
    of_class = np.array([(1 - y).sum(), y.sum()])
    held = np.stack([np.bincount(cols[y[rows] == k], minlength=n) for k in (0, 1)])
    shares = (held + 1) / (of_class[:, None] + 2)
    errors = np.sqrt((shares * (1 - shares) / of_class[:, None]).sum(axis=0))
    telling = (held.sum(axis=0) >= MIN_SHARE * len(y)) & (np.abs(shares[1] - shares[0]) >= MIN_ERRORS * errors)
    ratio = np.log(shares[1] / shares[0])
    if telling.any():  # else the texts are too few to tell, and every n-gram counts
        ratio[~telling] = 0.0
    values = ratio[cols] / _length_norm(sizes)[rows]
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    # Gradient descent with a step size for each weight; both classes weigh the same.
    w, bias, past, past_bias = np.zeros(n), 0.0, np.full(n, 1e-8), 1e-8
    for _ in range(steps):
        z = np.bincount(rows, weights=values * w[cols], minlength=len(y)) + bias
        slope = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y) * share
        gradient = np.bincount(cols, weights=values * slope[rows], minlength=n) + decay * w
        past += gradient**2
        past_bias += slope.sum() ** 2
        w -= rate * gradient / np.sqrt(past)
        bias -= rate * slope.sum() / np.sqrt(past_bias)
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[buckets] = w * ratio
    return ToxicityModel(weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text", rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on a bounded sample of ``labels`` (key, 0/1 label) joined with the texts of ``docs``."""
    fit = docs.select(F.col(key).alias("key"), F.char_length(text).alias("size")).where(F.coalesce("size", F.lit(0)) <= MAX_FIT_CHARS)
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label in (0, 1)").dropDuplicates(["key"])
    chosen = lowest_hashes(known.join(fit.select("key"), "key", "left_semi").withColumn("hash", F.xxhash64("key")), "label", "hash", rows_per_class)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("text", "label").toArrow()
    return fit_texts(rows["text"].to_pylist(), rows["label"].to_pylist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1, higher for likelier toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text)
