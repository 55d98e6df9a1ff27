"""How the vocabulary of each source differs from the other sources of its language.

Each task folds whole documents into stripes, a hash table from term to the
number of documents that hold it and its occurrences per source. A full table
is spilled as rows. Rows of one term are then merged in term order, so a term
that all tasks know is read as a stream and never held as a group.

A merged stripe gives every source's share of the term, smoothed and rounded
to whole billionths, and from these its part of each divergence. All numbers
are whole, so results are exact at any size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.word_columns import as_text, byte_kinds, find_words, in_parts
from tripledger.sources.storage import staged

# Terms are runs of ASCII letters and all characters beyond ASCII.
KINDS = byte_kinds(gaps=bytes(b for b in range(128) if not chr(b).isalpha()))
UNIT = 1_000_000_000
SMOOTHING = 5
SPILL_STRIPES = 400_000
SPILL_ROWS = 20_000
# Parts that the terms of a language are dealt over, each with a copy of the language's sources.
PARTS = 64

_STRIPE = "lang string, term string, n_docs long, sources array<string>, counts array<long>"
_STRIPE_ARROW = pa.schema(
    [("lang", pa.string()), ("term", pa.binary()), ("n_docs", pa.int64()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]
)


class _Stripes:
    """Hash table of stripes: (language, term) to document count and occurrences per source."""

    def __init__(self) -> None:
        self.n_docs: dict[tuple[str, bytes], int] = defaultdict(int)
        self.counts: dict[tuple[str, bytes], dict[str, int]] = defaultdict(dict)

    def add(self, lang: str, term: bytes, source: str, n_docs: int, count: int) -> None:
        self.n_docs[lang, term] += n_docs
        held = self.counts[lang, term]
        held[source] = held.get(source, 0) + count

    def spill(self) -> Iterator[pa.RecordBatch]:
        keys = list(self.n_docs)
        for at in range(0, len(keys), SPILL_ROWS):
            some = keys[at : at + SPILL_ROWS]
            stripes = [self.counts[k] for k in some]
            yield _stripe_batch([k[0] for k in some], [k[1] for k in some], [self.n_docs[k] for k in some], stripes)
        self.n_docs.clear()
        self.counts.clear()


def _stripe_batch(langs: list[str], terms: list[bytes], n_docs: list[int], stripes: list[dict[str, int]]) -> pa.RecordBatch:
    columns = [langs, terms, n_docs, [list(s) for s in stripes], [list(s.values()) for s in stripes]]
    arrays = [pa.array(c, f.type) for c, f in zip(columns, _STRIPE_ARROW)]
    arrays[1] = as_text(arrays[1])
    return pa.RecordBatch.from_arrays(arrays, names=_STRIPE_ARROW.names)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of (lang, source, text) rows; the empty term counts the documents of each source."""
    stripes = _Stripes()
    for batch in batches:
        for part in in_parts(batch, 2):
            groups = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
            for lang, source in groups:
                stripes.add(lang, b"", source, 1, 1)
            numbers = {g: n for n, g in enumerate(dict.fromkeys(groups))}
            group_of = np.array([numbers[g] for g in groups], dtype=np.int64)
            words = find_words(part.column(2), KINDS)
            n = len(words.spellings)
            # Occurrences within each document first, then documents and occurrences within each group.
            in_doc, counts = np.unique(words.rows * n + words.ids, return_counts=True)
            in_group = group_of[in_doc // n] * n + in_doc % n if n else in_doc
            order = np.argsort(in_group, kind="stable")
            keys, firsts, docs = np.unique(in_group[order], return_index=True, return_counts=True)
            totals = np.add.reduceat(counts[order], firsts) if len(keys) else keys
            terms, named = words.spellings.to_pylist(), list(numbers)
            for key, n_docs, count in zip(keys.tolist(), docs.tolist(), totals.tolist()):
                lang, source = named[key // n]
                stripes.add(lang, terms[key % n], source, n_docs, count)
            if len(stripes.n_docs) > SPILL_STRIPES:
                yield from stripes.spill()
    yield from stripes.spill()


def _merge(min_docs: int):
    """Joins stripes of equal terms, which follow each other, and keeps terms in enough documents."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[str, bytes, int, dict[str, int]]] = []
        key, n_docs, stripe = None, 0, {}
        for batch in batches:
            columns = [batch.column(0), batch.column(1).cast(pa.binary()), *batch.columns[2:]]
            for lang, term, docs, sources, counts in zip(*(c.to_pylist() for c in columns)):
                if (lang, term) != key:
                    if key and (n_docs >= min_docs or not key[1]):
                        done.append((*key, n_docs, stripe))
                    key, n_docs, stripe = (lang, term), 0, {}
                n_docs += docs
                for source, count in zip(sources, counts):
                    stripe[source] = stripe.get(source, 0) + count
            if len(done) >= SPILL_ROWS:
                yield _stripe_batch(*map(list, zip(*done)))
                done = []
        if key and (n_docs >= min_docs or not key[1]):
            done.append((*key, n_docs, stripe))
        if done:
            yield _stripe_batch(*map(list, zip(*done)))

    return merge


def term_stripes(docs: DataFrame, min_docs: int = 30, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, term, n_docs, sources, counts) of every term in at least ``min_docs`` documents of its language.

    Nulls count as empty strings. The row with the empty term counts documents.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))])
    stripes = rows.mapInArrow(_fold, _STRIPE)
    return staged(stripes.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merge(min_docs), _STRIPE))


def _shares(counts: np.ndarray, in_all: np.ndarray | int) -> np.ndarray:
    """Smoothed shares in whole billionths, at least one."""
    if not len(counts):
        return counts
    if counts.max(initial=0) > 2**62 // UNIT:
        counts = counts.astype(object)  # whole numbers of any size
    return 1 + UNIT * (counts + SMOOTHING) // in_all


def _diverge(top: int):
    """Each batch's part of the pairwise divergences, and the ``top`` terms of each source in it."""

    def rows(lang: str, source: str, part: str, items: list, values: list) -> pa.RecordBatch:
        n = len(items)
        columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array([part] * n, pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(items, pa.string()), pa.array(values, pa.int64())], names=["lang", "source", "part", "item", "value"])

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                of_lang = batch.filter(pa.array(langs == lang))
                names, totals, n_terms = (of_lang.column(c)[0].as_py() for c in ("names", "totals", "n_terms"))
                at_source = {s: k for k, s in enumerate(names)}
                # The documents' row takes part with no terms: it gives every pair of sources a row.
                held = [r for r in zip(*(of_lang.column(c).to_pylist() for c in ("term", "sources", "counts"))) if r[0]]
                held.sort(key=lambda r: r[0].encode())
                terms = [r[0] for r in held]
                for at in range(0, max(1, len(terms)), step := max(1, (1 << 21) // len(names))):
                    counts = np.zeros((len(terms[at : at + step]), len(names)), dtype=np.int64)
                    for row, (_, sources, numbers) in zip(counts, held[at : at + step]):
                        row[[at_source[s] for s in sources]] = numbers
                    yield from of_sources(lang, names, totals, n_terms, terms[at : at + step], counts)

    def of_sources(lang: str, names: list[str], totals: list[int], n_terms: int, terms: list[str], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        shares = _shares(counts, np.array(totals) + SMOOTHING * n_terms)
        of_lang = _shares(counts.sum(axis=1), sum(totals) + SMOOTHING * n_terms)
        for k, source in enumerate(names):
            apart = np.abs(shares - shares[:, [k]]).sum(axis=0)
            others = [n for n in range(len(names)) if n != k]
            yield rows(lang, source, "pair", [names[n] for n in others], [int(apart[n]) for n in others])
            above = np.flatnonzero((counts[:, k] > 0) & (shares[:, k] > of_lang))
            values = (shares[above, k] - of_lang[above]).astype(np.int64)
            first = np.argsort(-values, kind="stable")[:top]
            yield rows(lang, source, "term", [terms[n] for n in above[first]], values[first].tolist())

    return diverge


def source_divergence(stripes: DataFrame, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Takes the result of ``term_stripes``. Part ``pair`` has a row for each other
    source of the language with the summed differences of their shares. Part
    ``term`` has the ``top`` terms that a source uses more than its language
    does. A source without terms has pairs only; a language's only source has
    no pairs. Ranks go by value and then by item.
    """
    terms = F.when(F.col("term") != "", F.col("held.counts")).otherwise(0)
    totals = (
        stripes.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("held"))
        .groupBy("lang", F.col("held.sources").alias("source")).agg(F.sum(terms).alias("total"))
    )
    languages = (
        totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("s"))
        .join(stripes.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("n_terms")), "lang")
        .select("lang", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("dealt"), F.col("s.source").alias("names"), F.col("s.total").alias("totals"), "n_terms")
    )
    found = staged(
        stripes.withColumn("dealt", F.pmod(F.hash("term"), F.lit(PARTS))).join(languages, ["lang", "dealt"])
        .select("lang", "term", "sources", "counts", "names", "totals", "n_terms")
        .mapInArrow(_diverge(top), "lang string, source string, part string, item string, value long")
    )
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    marking = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(marking)
