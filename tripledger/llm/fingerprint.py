"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once. The hash names one of 512 bins and
competes for that bin's minimum. Empty bins are filled by optimal densification:
each draws bins from its own fixed random order until one is filled, and mixes
its own number into the minimum it finds there. Of each minimum the low four
bits are stored, one hexadecimal digit per bin. Unequal minima agree in those
bits one time in sixteen, which ``likeness`` corrects.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.words import split_words

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
_BIN_SHIFT = np.uint64(64 - (BINS.bit_length() - 1))


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@functools.cache
def _draws(block: int, width: int = 64) -> np.ndarray:
    """Bins that each empty bin tries, in order; ``block`` continues the order."""
    tries = np.arange(block * width, (block + 1) * width, dtype=np.uint64)
    bins = np.arange(BINS, dtype=np.uint64)[:, None] << np.uint64(32)
    return (_mixed(bins + tries + np.uint64(1)) >> _BIN_SHIFT).astype(np.int64)


def fingerprint_text(text: str | None) -> str:
    """BINS hexadecimal digits; a text of fewer than five words is one shingle, also an empty one."""
    words = split_words(text)
    hashes = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in words] or [0], dtype=np.uint64)
    width = min(SHINGLE_WORDS, len(hashes))
    shingles = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for k in range(width):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(shingles)]
    shingles = np.sort(_mixed(shingles))
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    least, filled = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    least[bins[first]] = shingles[first]
    filled[bins[first]] = True
    empty, block = np.flatnonzero(~filled), 0
    while len(empty):
        tried = _draws(block)[empty]
        hit = filled[tried]
        found = hit.any(axis=1)
        donors = tried[found, hit[found].argmax(axis=1)]
        # With the donor's bits alone, a text of one shingle would have one digit in all bins.
        least[empty[found]] = _mixed(least[donors] + empty[found].astype(np.uint64))
        empty, block = empty[~found], block + 1
    digits = (least & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return ((digits[::2] << 4) | digits[1::2]).tobytes().hex()


def likeness_of(one: str, other: str) -> float:
    """Estimated share of shingles that two fingerprinted texts have in common."""
    a, b = (np.frombuffer(f.encode(), np.uint8) for f in (one, other))
    chance = 1 / (1 << BITS)
    return float(min(1.0, max(0.0, ((a == b).mean() - chance) / (1 - chance))))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; a null text counts as empty."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(t) for t in texts.to_pylist()], pa.string())

    return prints(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two columns of fingerprints."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if a is None or b is None else likeness_of(a, b) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return compare(one, other)


def with_next(rows: DataFrame, key: str, columns: list[str], rows_per_range: int = 2000) -> DataFrame:
    """``rows`` with ``next_<column>`` from the row with the next larger key; the last row gets the first.

    Keys are cut into ranges of about ``rows_per_range`` rows, up to 100,000
    ranges. The first row of each range also travels to the range before, so
    no range needs to see another. Rows with a null key are left out; rows
    with equal keys follow each other in any order.
    """
    keys = rows.select(F.col(key).alias("key")).where("key is not null")
    n = keys.count()
    if not n:
        return rows.where("false").select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    ranges = min(100_000, max(1, n // rows_per_range))
    shares = [k / ranges for k in range(1, ranges)]
    low, cuts = keys.agg(F.min("key"), F.percentile_approx("key", shares or [0.5], max(10_000, 10 * ranges))).first()
    bounds = np.unique([low, *(cuts if shares else [])])

    @F.arrow_udf("array<int>")
    def ranges_of(values: pa.Array) -> pa.Array:
        """The key's range and, for the first key of a range, the range before (as a guest)."""
        ids = values.to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, ids, side="right") - 1
        starts = bounds[own] == ids
        return pa.array([[o, (o - 1) % len(bounds)] if s else [o] for o, s in zip(own.tolist(), starts.tolist())], pa.list_(pa.int32()))

    placed = rows.where(F.col(key).isNotNull()).select("*", F.posexplode(ranges_of(F.col(key))).alias("__guest", "__range"))
    order = Window.partitionBy("__range").orderBy("__guest", key)
    following = placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.where("__guest = 0").drop("__guest", "__range")
