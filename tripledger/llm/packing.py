"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized where they are read. Their pieces, a few numbers each,
are then dealt over the tasks by hash, so that every task gets a mix of lengths
however the table is sorted, and packs its pieces best-fit, longest first. Nearly full sequences
are final. The underfull rest is merged up a tree: sequences of several tasks
meet, each as one item, and are packed best-fit again, until one group is left.
A group passes on at most ``carry`` underfull sequences, the emptiest; fuller
ones close as they are, so memory stays bounded and no piece is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.byte_bpe import byte_tokenizer
from tripledger.sources.storage import staged

SEQUENCE_TOKENS = 2048
# A sequence with at most this many free places is final at once.
NEARLY_FULL = 4
FAN_IN = 16
CARRY = 5000
END_OF_DOCUMENT = 0

LENGTHS = "key long, piece int, start long, length long, ids_crc32 long"
PIECES = "key long, piece int, start long, length long, ids_crc32 long, bin long, offset long, underfull boolean"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of every item, and the bins' free places; each item goes to the fullest bin that holds it, longest items first."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set if a bin with s free places exists
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - space
        free[b] = space - size
        if free[b]:
            by_space[free[b]].append(b)
            spaces |= 1 << free[b]
    return bins, offsets, free


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which may be shorter."""
    first = total % capacity
    return ([first] if first else []) + [capacity] * (total // capacity)


def _cut_task(ranks: bytes, capacity: int) -> Callable:
    """Tokenize and cut the documents of one task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = byte_tokenizer(ranks).encode(text) + END_OF_DOCUMENT.to_bytes(4, "little")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    rows.append((key, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start += length
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "piece", "start", "length", "ids_crc32"])

    return cut


def _pack_task(capacity: int) -> Callable:
    """Pack the pieces of one task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        pieces = pa.Table.from_batches(held).combine_chunks()
        bins, offsets, free = best_fit(pieces["length"].to_numpy(), capacity)
        first_bin = TaskContext.get().partitionId() << 33
        underfull = np.array(free, dtype=np.int64)[bins] > NEARLY_FULL
        for name, values in (("bin", first_bin + bins), ("offset", offsets), ("underfull", underfull)):
            pieces = pieces.append_column(name, pa.array(values))
        yield from pieces.to_batches(max_chunksize=50_000)

    return pack


def _merge_group(capacity: int, carry: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pack the underfull sequences of one group of tasks, each as one item."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        items, of_item = np.unique(rows["sequence"].to_numpy(), return_inverse=True)
        sizes = np.bincount(of_item, weights=rows["fill"]).astype(np.int64)
        bins, offsets, free = best_fit(sizes, capacity)
        named = np.full(len(free), np.iinfo(np.int64).max)
        np.minimum.at(named, bins, items)
        free = np.array(free)
        emptiest = np.zeros(len(free), dtype=bool)
        emptiest[np.argsort(-free, kind="stable")[:carry]] = True
        still_open = emptiest & (free > NEARLY_FULL)
        return rows.assign(sequence=named[bins][of_item], shift=rows["shift"] + offsets[of_item], open=still_open[bins][of_item])

    return merge


def merge_underfull(pieces: DataFrame, capacity: int, fan_in: int = FAN_IN, carry: int = CARRY) -> DataFrame:
    """(bin, sequence, shift) for every underfull bin of the packed pieces."""
    schema = "bin long, fill long, task long, sequence long, shift long, open boolean"
    rows = pieces.where("underfull").groupBy("bin").agg(F.sum("length").alias("fill"))
    rows = staged(rows.select(
        "bin", "fill", F.shiftright("bin", 33).alias("task"), F.col("bin").alias("sequence"), F.lit(0).cast("long").alias("shift"), F.lit(True).alias("open")
    ))
    closed = rows.where("false")
    groups = (rows.agg(F.max("task")).first()[0] or 0) + 1
    while True:
        groups = -(-groups // fan_in)
        moved = rows.withColumn("task", F.floor(F.col("task") / fan_in))
        rows = staged(moved.groupBy("task").applyInPandas(_merge_group(capacity, carry), schema))
        if groups == 1:
            return closed.union(rows).select("bin", "sequence", "shift")
        closed, rows = closed.union(rows.where("not open")), rows.where("open")


def pack_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its ids and a closing id 0; a null text counts as empty.
    Only documents over ``capacity`` are cut. ``ranks`` is the content of a
    byte-level BPE rank file. Rows with a null or repeated key are packed each.
    """
    lengths = docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(_cut_task(ranks, capacity), LENGTHS)
    pieces = staged(lengths.repartition("key", "piece", "ids_crc32").mapInArrow(_pack_task(capacity), PIECES))
    merged = merge_underfull(pieces, capacity)
    return pieces.join(merged, "bin", "left").select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
        F.coalesce("sequence", "bin").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
