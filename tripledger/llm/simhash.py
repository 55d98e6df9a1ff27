"""SimHash near-duplicates with pigeonring filtering.

A text's 64-bit fingerprint has a bit set where over half of its shingles'
hashes have it. Two fingerprints are near when at most three bits differ.

Candidates come from the ring of eight 8-bit segments. If two fingerprints
differ in at most three bits, then from some segment on, going round the ring,
the differences summed over the first 1, 2, ... 8 segments never exceed their
share 3/8, 6/8, ... of three. The budgets are thus 0 0 1 1 1 2 2 3 bits: the
first two segments are equal and the next three hold one difference at most, so
two of those three are equal too. A fingerprint is therefore filed under 24 keys
(eight starts, three choices of the segment left out), each with 32 equal bits.
Within a key, pairs must keep to all budgets before their full distance counts.

A key's fingerprints are not expanded into pairs. Only links that join parts
not yet joined leave the task, at most one less than there are fingerprints.
Keys with more than ``run_limit`` different fingerprints take an exact way that
needs no comparison of all with all (see ``_meetings``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.components import connected_components
from tripledger.llm.words import ascii_lower, split_words
from tripledger.sources.storage import staged

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BUDGETS = (0, 0, 1, 1, 1, 2, 2, 3)
RUN_LIMIT = 2048


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint; zero for a text without words."""
    words = split_words(ascii_lower(text)) if text else []
    if not words:
        return 0
    joined = " ".join(words).encode("utf-8", "replace")
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces[shingle_words - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)])
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 19):
        bits = np.unpackbits(np.frombuffer(hashes[at : at + (1 << 19)], np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big")


def simhash(text: Column) -> Column:
    """Fingerprint of a text column, as the signed long with the same bits."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64))

    return prints(text)


def _rotated(prints: np.ndarray, start: int) -> np.ndarray:
    """The ring read from segment ``start`` on, first segment in the highest bits."""
    turn = np.uint64(8 * start)
    return prints if start == 0 else (prints << turn) | (prints >> (np.uint64(64) - turn))


def _ring_keys(prints: Column) -> Column:
    """The 24 keys of a fingerprint: 5 bits for start and left-out segment in front of 32 equal bits."""
    keys = []
    for start in range(8):
        ring = F.shiftleft(prints, 8 * start).bitwiseOR(F.shiftrightunsigned(prints, 64 - 8 * start)) if start else prints
        part = [F.shiftrightunsigned(ring, 56 - 8 * k).bitwiseAND(F.lit(255)) for k in range(5)]
        for out in (2, 3, 4):
            a, b = (part[k] for k in (2, 3, 4) if k != out)
            keys.append(F.lit((start * 3 + out - 2) << 32) + part[0] * F.lit(1 << 24) + part[1] * F.lit(1 << 16) + a * F.lit(1 << 8) + b)
    return F.array(*keys)


def _near(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ring-rotated fingerprints keep to every budget against ``one``."""
    differ = one ^ others
    near = np.ones(len(differ), dtype=bool)
    for n, budget in enumerate(BUDGETS, start=1):
        if n >= 5:
            near &= np.bitwise_count(differ >> np.uint64(64 - 8 * n)) <= budget
    return near


def _links(run_limit: int) -> Callable:
    """Links within each run of equal keys; rows of longer runs pass on with ``b`` null."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64) for _ in range(2)]
        flowing = None  # the key of a run that is too long to hold
        for batch in _with_end(batches):
            if batch is not None:
                held = [np.concatenate([h, batch.column(k).to_numpy()]) for k, h in enumerate(held)]
            keys, prints = held
            if not len(keys):
                continue
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.append(edges[1:], len(keys))
            out: list[list[np.ndarray]] = [[], [], [], []]

            def emit(key, a, b, crowded) -> None:
                for column, values in zip(out, (key, a, b, np.full(len(a), crowded))):
                    column.append(values)

            sizes = ends - edges
            last = len(edges) - 1
            keep_from = len(keys)
            for i in np.flatnonzero((sizes > 1) | (np.arange(len(edges)) == last) | (keys[edges] == (-1 if flowing is None else flowing))):
                lo, hi = edges[i], ends[i]
                open_end = i == last and batch is not None
                if keys[lo] == flowing or hi - lo > run_limit:
                    flowing = keys[lo]
                    emit(keys[lo:hi], prints[lo:hi], prints[lo:hi], True)
                elif open_end:
                    keep_from = lo
                elif hi - lo > 1:
                    a, b = _forest(_rotated(prints[lo:hi].view(np.uint64), int(keys[lo] >> 32) // 3), prints[lo:hi])
                    if len(a):
                        emit(np.zeros(len(a), np.int64), a, b, False)
            held = [h[keep_from:] for h in held]
            if out[0]:
                key, a, b, crowded = (np.concatenate(c) for c in out)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(a), pa.array(b, mask=crowded)], names=["key", "a", "b"])

    return link


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _forest(ring: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every group of near fingerprints, without a circle."""
    if len(ring) == 2:
        near = _near(ring[0], ring[1:])
        return nodes[:1][near], nodes[1:][near]
    left = np.arange(len(ring))
    a, b = [], []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            one = front.pop()
            near = _near(ring[one], ring[left])
            found, left = left[near], left[~near]
            front.extend(found.tolist())
            a.extend([nodes[one]] * len(found))
            b.extend(nodes[found].tolist())
    return np.array(a, np.int64), np.array(b, np.int64)


def _meetings(crowded: DataFrame) -> DataFrame:
    """Links of keys with very many fingerprints, in time that grows with their number.

    Two fingerprints differ in at most three bits exactly if one of them with
    one bit turned (or none) equals the other with two turned (or fewer). Each
    is filed under all such values; of those that meet in a value, everyone
    links to the smallest that turned at most one bit. A value has a bounded
    number of neighbours, so no group is large.
    """

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.uint64(1) << np.arange(64, dtype=np.uint64)
        i, j = np.triu_indices(64, 1)
        masks = np.concatenate([np.zeros(1, np.uint64), one, one[i] | one[j]])
        few = np.arange(len(masks)) <= 64
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            prints = nodes.view(np.uint64)
            for at in range(0, len(prints), 100):
                p, n = prints[at : at + 100], nodes[at : at + 100]
                values = (p[:, None] ^ masks).ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values), pa.array(np.repeat(n, len(masks))), pa.array(np.tile(few, len(p)))], names=["value", "node", "few"]
                )

    filed = crowded.select("a").distinct().mapInArrow(turned, "value long, node long, few boolean")
    first = F.min(F.when(F.col("few"), F.col("node"))).over(Window.partitionBy("value"))
    return filed.select(F.col("node").alias("a"), first.alias("b")).where("b is not null and a != b").distinct()


def _groups(prints: DataFrame, run_limit: int) -> DataFrame:
    """(print, component) of every different fingerprint; the component is its group's smallest ``key``."""
    different = staged(prints.groupBy("print").agg(F.min("key").alias("least")))
    keyed = different.select(F.explode(_ring_keys(F.col("print"))).alias("ring"), "print")
    found = staged(keyed.repartition("ring").sortWithinPartitions("ring").mapInArrow(_links(run_limit), "key long, a long, b long"))
    links = found.where("b is not null").select("a", "b")
    crowded = found.where("b is null")
    if not crowded.isEmpty():
        links = links.union(_meetings(crowded))
    linked = connected_components(links).select(F.col("node").alias("print"), F.col("component").alias("root"))
    roots = different.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = roots.groupBy("root").agg(F.min("least").alias("component"))
    return roots.join(smallest, "root").select("print", "component")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", run_limit: int = RUN_LIMIT) -> DataFrame:
    """(key, fingerprint, component): the smallest key reachable over near fingerprints.

    Nulls and texts without words have fingerprint zero and link like any other.
    Rows with a null key link too, but lend their group no key; a group of such
    rows alone has a null component. Rows that repeat a key each give a row.
    """
    prints = staged(docs.select(F.col(key).alias("key"), simhash(F.col(text)).alias("print")))
    return prints.join(_groups(prints, run_limit), "print").select("key", "print", "component")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each group one row stays, that with the smallest key.

    Rows are told apart by key and text, so another text with the same key is
    judged by itself. Of equal rows one stays. Null keys come last in a group.
    """
    digest = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = staged(docs.select(F.col(key).alias("key"), digest.alias("digest"), simhash(F.col(text)).alias("print")))
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "digest"))
    groups = _groups(rows.select(F.col("print").alias("key"), "print"), RUN_LIMIT)
    grouped = rows.join(groups, "print").select("key", "digest", "component")
    stays = grouped.groupBy("component").agg(first.alias("first")).select(F.col("first.key").alias("key"), F.col("first.digest").alias("digest"))
    counted = staged(
        rows.groupBy("key", "digest").count()
        .join(stays.select(F.col("key").alias("__key"), F.col("digest").alias("__digest")), F.col("key").eqNullSafe(F.col("__key")) & (F.col("digest") == F.col("__digest")), "left")
        .select("key", "digest", F.col("__digest").isNotNull().alias("stays"), "count")
    )
    same = lambda df: df.select(F.col("key").alias("__key"), F.col("digest").alias("__digest"))
    is_same = F.col(key).eqNullSafe(F.col("__key")) & (digest == F.col("__digest"))
    kept = docs.join(same(counted.where("not stays")), is_same, "left_anti")
    repeated = counted.where("stays and count > 1")
    if repeated.isEmpty():
        return kept
    once = kept.join(same(repeated), is_same, "left_semi").withColumn("__digest", digest).dropDuplicates([key, "__digest"])
    return kept.join(same(repeated), is_same, "left_anti").union(once.select(*docs.columns))
