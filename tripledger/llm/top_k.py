"""Exact search for the nearest vectors, by selection on global score histograms.

All candidates are scored against every query, block against block. Nothing is
kept of the scores but a histogram for each query, summed over all tasks: the
bin that holds a query's k-th best score becomes the range of the next, finer
histogram, until the k-th score itself is known. A last pass then keeps what
beats that score, and as many of its ties as are still missing, smallest keys
first. So no task holds, sorts or sends more than k rows of a query.

Vectors become whole numbers first. Their products are exact in floating point
as long as no product of two lengths passes what the number format holds, so
the format is chosen by the longest vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.sources.storage import staged

N_BINS = 2048
CANDIDATE_ROWS = 4096
QUERY_ROWS = 1024
# Histograms that a task holds at a time, one for each block of queries.
HELD_BLOCKS = 8
# A block's vectors have at most so many components in all.
BLOCK_VALUES = 1 << 18
# Scores past these limits count as the limit.
MOST = 2**61
# Low end of a query with fewer than k candidates, below every score.
TAKE_ALL = -MOST - 1

_BLOCK = "size int, n_rows int, keys binary, vectors binary, longest double"


def _vectors(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each length of vector; those with null or non-finite components are left out."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = column.value_lengths().fill_null(-1).to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
    starts = np.concatenate([[0], np.cumsum(np.maximum(sizes, 0))])
    for size in np.unique(sizes[sizes >= 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        sound = np.isfinite(matrix).all(axis=1)
        yield rows[sound], np.floor(matrix[sound] * scale)


def _blocks(scale: int, block_rows: int) -> Callable:
    """Packs (key, vector) rows into blocks of equally long vectors, in order of their keys."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for rows, matrix in _vectors(batch.column(1), scale):
                order = np.argsort(keys[rows], kind="stable")
                step = min(block_rows, max(1, BLOCK_VALUES // max(1, matrix.shape[1])))
                for at in range(0, len(order), step):
                    some = order[at : at + step]
                    block = matrix[some]
                    with np.errstate(over="ignore"):  # an infinite length only means exact arithmetic of any size
                        longest = float(np.sqrt((block**2).sum(axis=1)).max(initial=0))
                    yield pa.RecordBatch.from_pydict(
                        {"size": [block.shape[1]], "n_rows": [len(some)], "keys": [keys[rows[some]].tobytes()], "vectors": [block.astype(_format(longest)).tobytes()], "longest": [longest]},
                        schema=pa.schema([("size", pa.int32()), ("n_rows", pa.int32()), ("keys", pa.binary()), ("vectors", pa.binary()), ("longest", pa.float64())]),
                    )

    return pack


def _format(longest: float) -> str:
    return "f4" if longest < 2**24 else "f8"


def _matrix(vectors: bytes, n_rows: int, size: int) -> np.ndarray:
    return np.frombuffer(vectors, "f4" if len(vectors) == 4 * n_rows * size else "f8").reshape(n_rows, size)


def _scores(queries: np.ndarray, candidates: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products; ``longest`` is the product of both sides' greatest lengths, which no partial sum passes."""
    if longest < 2**53:
        exact = np.float32 if longest < 2**24 else np.float64
        return (queries.astype(exact) @ candidates.astype(exact).T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (queries, candidates)]
    return np.clip(whole[0] @ whole[1].T, -MOST, MOST).astype(np.int64)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(query block, its keys, lows and missing, candidate keys, scores) of each pair of blocks.

    A query's own row gets a score below all ranges.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            pair = {name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns)}
            if pair["size"] != pair["q_size"]:
                continue
            ids, keys = np.frombuffer(pair["q_keys"], np.int64), np.frombuffer(pair["keys"], np.int64)
            lows, missing = np.array(pair["lows"], np.int64), np.array(pair["missing"], np.int64)
            queries = _matrix(pair["q_vectors"], len(ids), pair["size"])
            scores = _scores(queries, _matrix(pair["vectors"], len(keys), pair["size"]), pair["longest"] * pair["q_longest"])
            scores[ids[:, None] == keys] = -2 * MOST
            yield pair["block"], ids, lows, missing, keys, scores


def _histograms(shift: int) -> Callable:
    """Counts scores in bins of width 2**shift above each query's low end, summed over a task's blocks."""

    def rows(key: tuple[int, bytes, bytes], held: np.ndarray) -> pa.RecordBatch:
        block, lows, missing = key[0], np.frombuffer(key[1], np.int64), np.frombuffer(key[2], np.int64)
        above = held[:, ::-1].cumsum(axis=1)[:, ::-1] - held
        # Lower bins than this task's own k-th score can't hold the k-th of all tasks.
        query, bins = np.nonzero((held > 0) & (above < missing[:, None]))
        columns = [np.full(len(query), block), query, lows[query], missing[query], bins, held[query, bins]]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["block", "place", "low", "missing", "bin", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bytes, bytes], np.ndarray] = {}
        for block, _, lows, missing, _, scores in _pairs(batches):
            key = (block, lows.tobytes(), missing.tobytes())
            if key not in held and len(held) == HELD_BLOCKS:
                yield from (rows(*item) for item in held.items())
                held.clear()
            bins = (scores - lows[:, None]) >> shift
            counted = (bins >= 0) & (bins < N_BINS) & (lows != TAKE_ALL)[:, None]
            bins += np.arange(len(lows))[:, None] * N_BINS
            found = np.bincount(bins[counted], minlength=len(lows) * N_BINS).reshape(-1, N_BINS)
            held[key] = held[key] + found if key in held else found
        yield from (rows(*item) for item in held.items())

    return count


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that beat their query's k-th score, and its ties with the smallest keys."""
    for block, ids, lows, missing, keys, scores in _pairs(batches):
        ties = scores == lows[:, None]
        many = np.flatnonzero(ties.sum(axis=1) > missing)
        ties[many] &= ties[many].cumsum(axis=1) <= missing[many, None]
        query, row = np.nonzero(ties | (scores > lows[:, None]))
        columns = [np.full(len(query), block), query, ids[query], keys[row], scores[query, row]]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["block", "place", "query_id", "key", "score"])


def _narrowed(queries: DataFrame, counts: DataFrame, shift: int, first: bool) -> DataFrame:
    """Queries with the bin of their k-th score as their new range; those with fewer than k candidates take all."""
    per_bin = counts.groupBy("block", "place", "low", "missing", "bin").agg(F.sum("count").alias("count"))
    running = F.sum("count").over(Window.partitionBy("block", "place").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0))
    chosen = per_bin.withColumn("running", running).where("running >= missing and running - count < missing").select(
        "block", "place", (F.col("low") + F.col("bin") * F.lit(1 << shift)).alias("new_low"), F.expr("missing - running + count").alias("new_missing")
    )
    states = queries.select("block", F.posexplode(F.arrays_zip("lows", "missing")).alias("place", "now")).join(chosen, ["block", "place"], "left")
    state = F.struct(
        "place", F.coalesce("new_low", F.lit(TAKE_ALL) if first else F.col("now.lows")).alias("lows"), F.coalesce("new_missing", "now.missing").alias("missing")
    )
    narrowed = states.groupBy("block").agg(F.sort_array(F.collect_list(state)).alias("s"))  # a block has QUERY_ROWS queries at most
    return staged(queries.drop("lows", "missing").join(narrowed.select("block", F.col("s.lows").alias("lows"), F.col("s.missing").alias("missing")), "block"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """(query_id, rank, <key>, score): the k best rows of ``vectors`` for each row of ``queries``.

    Components count as floor(scale * x); the score is the inner product. Ties
    go to the smaller key. Rows with the query's own key are no candidates, nor
    are vectors of another length. Rows without a key, without a vector or with
    null or non-finite components take no part on either side. Repeated rows
    count each time. A query with fewer than k candidates gets them all.
    """
    rows = lambda df: df.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).cast("long"), vector)
    candidates = staged(rows(vectors).mapInArrow(_blocks(scale, CANDIDATE_ROWS), _BLOCK))
    asked = staged(rows(queries).mapInArrow(_blocks(scale, QUERY_ROWS), _BLOCK).withColumn("block", F.monotonically_increasing_id()))
    longest = [df.agg(F.max("longest")).first()[0] or 0.0 for df in (candidates, asked)]
    bound = int(min(MOST, longest[0] * longest[1] + 1))
    asked = asked.select(
        "block", F.col("size").alias("q_size"), F.col("keys").alias("q_keys"), F.col("vectors").alias("q_vectors"), F.col("longest").alias("q_longest"),
        F.array_repeat(F.lit(-bound), F.col("n_rows")).alias("lows"), F.array_repeat(F.lit(k).cast("long"), F.col("n_rows")).alias("missing"),
    )
    shift = (2 * bound).bit_length()
    first = True
    while shift > 0:
        shift = max(0, shift - N_BINS.bit_length() + 1)
        counts = candidates.crossJoin(asked).mapInArrow(_histograms(shift), "block long, place long, low long, missing long, bin long, count long")
        asked = _narrowed(asked, counts, shift, first)
        first = False
    best = candidates.crossJoin(asked).mapInArrow(_best, "block long, place long, query_id long, key long, score long")
    rank = F.row_number().over(Window.partitionBy("block", "place").orderBy(F.desc("score"), "key"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
