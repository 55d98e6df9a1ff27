"""Phrases whose words stand together far more often than chance would have it.

Counting takes two passes over the texts. The first counts words and pairs of
words. A longer phrase can only be frequent if all pairs in it are, so the
second pass counts phrases of three and more words only where every pair may be
frequent. It looks pairs up in a bit table of bounded size: a wrong hit costs
some work, a frequent pair is never missed.

What follows uses sorted streams of the frequent phrases, never a hash table.
Sorted by its first words, a candidate meets the counts of its left parts;
sorted by its last words, those of its right parts. Sort-merge joins walk the
streams in step. A longer phrase meets the phrases it extends in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.word_columns import Words, as_text, byte_kinds, find_words, in_parts
from tripledger.sources.storage import staged

KINDS = byte_kinds(gaps=b" \t", breaks=b".,;:!?\n\x0b\x0c\r")
NO_LANGUAGE = "und"
MAX_WORDS = 5
# The table of frequent pairs has 16 bits for each of them, up to 2**27 bits (16 MB) in all.
MAX_TABLE_BITS = 27

# Texts that a task takes apart at a time.
PART_BYTES = 4 << 20

_COUNTS = "lang string, n_words int, phrase string, count long"


def _hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], dtype=np.uint64)


def _bit(lang: np.ndarray, one: np.ndarray, two: np.ndarray, bits: int) -> np.ndarray:
    """Place of a pair of words in a table of 2**bits bits, from the hashes of its parts."""
    mixed = (lang * np.uint64(3) + one) * np.uint64(0x9E3779B97F4A7C15) + two
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)


def _tally(words: Words, langs: np.ndarray, at: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases that start at ``at``: one place of each different phrase, and its count."""
    key = langs[words.rows[at]]
    for k in range(n_words):
        if k > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(words.spellings) + words.ids[at + k]
    _, where, counts = np.unique(key, return_index=True, return_counts=True)
    return at[where], counts


def _phrase_rows(words: Words, names: pa.Array, langs: np.ndarray, at: np.ndarray, n_words: int) -> pa.RecordBatch:
    places, counts = _tally(words, langs, at, n_words)
    parts = [words.spellings.take(pa.array(words.ids[places + k])) for k in range(n_words)]
    phrase = pc.binary_join_element_wise(*parts, b" ") if n_words > 1 else parts[0]
    lang = names.take(pa.array(langs[words.rows[places]]))
    return pa.RecordBatch.from_arrays(
        [lang, pa.array(np.full(len(places), n_words, np.int32)), as_text(phrase), pa.array(counts.astype(np.int64))],
        names=["lang", "n_words", "phrase", "count"],
    )


def _text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array, np.ndarray, np.ndarray]]:
    """Words, language names, each text's language, and which words have a neighbour to the right in their piece."""
    for batch in batches:
        for part in in_parts(batch, 1, PART_BYTES):
            lang = part.column(0).dictionary_encode()
            words = find_words(part.column(1), KINDS)
            beside = (words.rows[1:] == words.rows[:-1]) & (words.pieces[1:] == words.pieces[:-1])
            yield words, lang.dictionary, lang.indices.to_numpy().astype(np.int64), beside


def _short_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, names, langs, beside in _text_parts(batches):
        yield _phrase_rows(words, names, langs, np.arange(len(words.ids)), 1)
        yield _phrase_rows(words, names, langs, np.flatnonzero(beside), 2)


def _long_phrases(table: np.ndarray, bits: int, max_words: int):
    """Counts phrases of three or more words in which every pair is marked in ``table``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, names, langs, beside in _text_parts(batches):
            hashes, lang_hashes = _hashes(words.spellings), _hashes(names.cast(pa.binary()))
            at = np.flatnonzero(beside)
            bit = _bit(lang_hashes[langs[words.rows[at]]], hashes[words.ids[at]], hashes[words.ids[at + 1]], bits)
            marked = np.zeros(len(words.ids) + max_words, dtype=bool)
            marked[at] = table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
            at = np.flatnonzero(marked)
            for n_words in range(3, max_words + 1):
                at = at[marked[at + n_words - 2]]
                yield _phrase_rows(words, names, langs, at, n_words)

    return count


def _pair_table(pairs: DataFrame) -> tuple[np.ndarray, int]:
    """Bit table of the given (lang, phrase) pairs of words; it reaches the driver in 64-bit blocks, 2**21 at most."""
    bits = min(MAX_TABLE_BITS, max(10, (16 * pairs.count()).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, phrase = (c.cast(pa.binary()) for c in batch.columns)
            halves = pc.split_pattern(phrase, b" ").flatten()
            hashes = _hashes(halves)
            yield pa.RecordBatch.from_arrays([pa.array(_bit(_hashes(lang), hashes[::2], hashes[1::2], bits).astype(np.int64))], names=["bit"])

    blocks = (
        pairs.select("lang", "phrase").mapInArrow(places, "bit long")
        .groupBy((F.col("bit") / 64).cast("long").alias("block")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("held"))
        .toArrow()
    )
    table = np.zeros(2**bits // 64, dtype=np.int64)
    table[blocks["block"].to_numpy()] = blocks["held"].to_numpy()
    return table.view(np.uint8), bits


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = MAX_WORDS, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, n_words, phrase, count) of every phrase with at least ``min_count`` occurrences in its language.

    The row with no words holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counted = texts.mapInArrow(_short_phrases, _COUNTS).groupBy("lang", "n_words", "phrase").agg(F.sum("count").alias("count"))
    short = staged(counted.where((F.col("count") >= min_count) | (F.col("n_words") == 1)))
    # A language's words in all include the rare ones.
    words = short.where("n_words = 1").groupBy("lang").agg(F.lit(0).alias("n_words"), F.lit("").alias("phrase"), F.sum("count").alias("count"))
    table, bits = _pair_table(short.where("n_words = 2"))
    longer = texts.mapInArrow(_long_phrases(table, bits, max_words), _COUNTS).groupBy("lang", "n_words", "phrase").agg(F.sum("count").alias("count"))
    return staged(short.unionByName(longer).where(F.col("count") >= min_count).unionByName(words))


def collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language that chance explains least, from the result of ``frequent_phrases``.

    A candidate of two or more words with count ``a`` is cut in two where that
    gives the lowest score floor(1000 * a * n / (l * r)), at the first such
    place; ``l`` and ``r`` count its parts and ``n`` all words of the language.
    A candidate that occurs only inside one longer phrase is dropped. Ranks go
    by score, count and then the phrase itself, so that ties have one order.
    """
    counts = phrases.where("n_words > 0").select("lang", "phrase", "n_words", F.col("count").alias("a"))
    candidates = counts.where("n_words > 1")
    prefix = F.expr("substring_index(phrase, ' ', n_words - 1)")
    suffix = F.expr("substring_index(phrase, ' ', 1 - n_words)")
    # A longer phrase is never more frequent than what it extends, so equal counts
    # tell that the shorter one never stands alone. One more word is enough to look at:
    # any phrase between the two has the same count.
    extended = candidates.where("n_words > 2").select("lang", F.explode(F.array(prefix, suffix)).alias("phrase"), "a")
    alone = candidates.join(extended.hint("merge"), ["lang", "phrase", "a"], "left_anti")

    cuts = alone.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - n_words)").alias("right")
    )
    in_prefix_order = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    in_suffix_order = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    words = phrases.where("n_words = 0").select("lang", F.col("count").alias("n"))
    weighed = (
        cuts.join(in_prefix_order.hint("merge"), ["lang", "left"])
        .join(in_suffix_order.hint("merge"), ["lang", "right"])
        .join(words, "lang")
        # Decimals hold the products of three counts, which may pass 64 bits.
        .withColumn("score", F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    )
    lowest = weighed.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
