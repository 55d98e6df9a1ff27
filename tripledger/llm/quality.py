"""Document quality by distribution divergence.

Prose of one language uses character classes (lower case, upper case, digits,
separators, symbols ...) and its most common words in steady shares. Shouted
text, symbol soup, word lists and repeated phrases do not. Each document's two
histograms are compared with those of every language by Jensen-Shannon
distance; a document far from all languages is rejected.

The language references are counted over every document with a language, in
two passes: the first finds each language's most common words, the second
counts them and the character classes exactly. Only these counts, a few
hundred numbers per language, reach the driver.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.words import split_words

CHAR_CLASSES = ("lower", "upper", "digit", "separator", "symbol", "punctuation", "other")
SEPARATORS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 50

# Largest accepted Jensen-Shannon distances (0 to 1) to the nearest language.
# Short texts scatter more, so SCATTER / sqrt(size) is added to both.
MAX_CHAR_DISTANCE = 0.13
MAX_WORD_DISTANCE = 0.12
SCATTER = 2.6
# Texts below these sizes are not judged by the histogram in question.
MIN_CHARS = 100
MIN_WORDS = 50

RESULT = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "base_failed:boolean,kept:boolean,char_distance:double,word_distance:double,language:string>"
)


@functools.cache
def _class_table() -> np.ndarray:
    """Character class of every code point up to 0xFFFF; the last stands for all above."""
    kinds = {"Ll": 0, "Lu": 1, "Nd": 2, "Pc": 5, "Pd": 5, "Ps": 5, "Pe": 5, "Pi": 5, "Pf": 5, "Po": 5}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c)), 6) for c in range(0x10000)), np.uint8, 0x10000)
    table[[ord(c) for c in SEPARATORS]] = 3
    table[[ord(c) for c in SYMBOLS]] = 4
    return table


def char_histogram(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(_class_table()[np.minimum(codes, 0xFFFF)], minlength=len(CHAR_CLASSES))


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip(SEPARATORS))


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window which the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts p to the counts q."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(q / max(q.sum(), 1), p.shape)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


@dataclass(frozen=True)
class LanguageReferences:
    """Histograms of each language: character classes, and common words with the rest last."""

    languages: list[str]
    words: dict[str, int]
    chars: list[np.ndarray]
    word_ids: list[np.ndarray]
    word_counts: list[np.ndarray]

    def nearest(self, chars: np.ndarray, words: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distances of each row to the language whose two distances add up to the least."""
        to_chars = np.stack([js_distance(chars, ref) for ref in self.chars])
        to_words = np.stack([
            js_distance(np.column_stack([words[:, ids], n_words - words[:, ids].sum(axis=1)]), ref)
            for ids, ref in zip(self.word_ids, self.word_counts)
        ])
        best = (to_chars + to_words).argmin(axis=0)
        rows = np.arange(len(best))
        return best, to_chars[best, rows], to_words[best, rows]


def _frequent_words(batches: Iterator[pa.RecordBatch], window: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Words of each language with their counts in this task, by lossy counting.

    After every ``window`` words all counts fall by one and zeros go, so memory
    stays bounded and a count is short by at most one in ``window`` words. All
    words that are left leave the task, so the ranking rests on the summed counts.
    """
    counts: dict[str, Counter] = {}
    seen: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = split_words(text)
            of_lang = counts.setdefault(lang, Counter())
            for start in range(0, len(words), window):
                part = words[start : start + window]
                of_lang.update(part)
                before = seen[lang] // window
                seen[lang] += len(part)
                if seen[lang] // window > before:
                    of_lang = counts[lang] = Counter({w: n - 1 for w, n in of_lang.items() if n > 1})
    rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "word", "n"])


def _reference_counts(words: dict[str, int]) -> Callable:
    """Sums of the two histograms per language; item -1 counts all words, below it the classes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chars: dict[str, np.ndarray] = {}
        uses: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = split_words(text)
                chars[lang] = chars.get(lang, 0) + char_histogram(text)
                c = uses.setdefault(lang, Counter())
                c.update(words[w] for w in found if w in words)
                c[-1] += len(found)
        rows = [(lang, item, int(n)) for lang, c in uses.items() for item, n in c.items()]
        rows += [(lang, -2 - k, int(n)) for lang, h in chars.items() for k, n in enumerate(h)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "item", "n"])

    return count


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = COMMON_WORDS) -> LanguageReferences:
    """Count the references over every row that has a text and a language.

    ``docs`` without such rows gives empty references, which reject nothing.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    found = known.mapInArrow(_frequent_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = found.withColumn("rank", rank).where(F.col("rank") <= top).orderBy("lang", "rank").collect()
    words = {w: i for i, w in enumerate(dict.fromkeys(r.word for r in common))}
    sums = known.mapInArrow(_reference_counts(words), "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).collect()
    by_lang: dict[str, dict[int, int]] = {}
    for r in sums:
        by_lang.setdefault(r.lang, {})[r["item"]] = r.n
    languages = sorted(k for k, v in by_lang.items() if v.get(-1))
    ids = [np.array([words[r.word] for r in common if r.lang == k], dtype=np.int64) for k in languages]
    chars = [np.array([by_lang[k].get(-2 - c, 0) for c in range(len(CHAR_CLASSES))]) for k in languages]
    counts = []
    for k, own in zip(languages, ids):
        uses = [by_lang[k].get(int(i), 0) for i in own]
        counts.append(np.array([*uses, by_lang[k][-1] - sum(uses)]))
    return LanguageReferences(languages, words, chars, ids, counts)


def judge_texts(texts: list[str | None], refs: LanguageReferences) -> dict[str, list]:
    """The fields of RESULT for each text."""
    n = len(texts)
    chars = np.zeros((n, len(CHAR_CLASSES)), dtype=np.int64)
    uses = np.zeros((n, len(refs.words)), dtype=np.int64)
    n_words, dup_lines, repeats = (np.zeros(n, dtype=np.int64) for _ in range(3))
    for i, text in enumerate(texts):
        if not text:
            continue
        words = split_words(text)
        n_words[i] = len(words)
        chars[i] = char_histogram(text)
        dup_lines[i] = duplicate_lines(text)
        repeats[i] = repeated_words(words)
        if found := [refs.words[w] for w in words if w in refs.words]:
            uses[i] = np.bincount(found, minlength=len(refs.words))
    size = chars.sum(axis=1)
    base_failed = (n_words < 50) | (100 * repeats > 50 * n_words)
    if refs.languages:
        best, to_chars, to_words = refs.nearest(chars, uses, n_words)
        odd = (size >= MIN_CHARS) & (to_chars > MAX_CHAR_DISTANCE + SCATTER / np.sqrt(np.maximum(size, 1)))
        odd |= (n_words >= MIN_WORDS) & (to_words > MAX_WORD_DISTANCE + SCATTER / np.sqrt(np.maximum(n_words, 1)))
        language = [refs.languages[b] for b in best]
    else:
        to_chars = to_words = np.zeros(n)
        odd, language = np.zeros(n, dtype=bool), [None] * n
    return {
        "n_words": n_words, "word_chars": size - chars[:, 3], "n_symbols": chars[:, 4], "n_dup_lines": dup_lines,
        "n_repeat_words": repeats, "base_failed": base_failed, "kept": ~(base_failed | odd),
        "char_distance": to_chars, "word_distance": to_words, "language": language,
    }


def quality(text: Column, refs: LanguageReferences) -> Column:
    """Quality figures and verdict of a text column, as a struct (see RESULT).

    ``kept`` is false for texts under 50 words, for texts in which over half of
    the words lie in repeated three-word windows, and for texts far from every
    language. A null text counts as empty and is not kept.
    """

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        fields = judge_texts(texts.to_pylist(), refs)
        return pa.StructArray.from_arrays([pa.array(v, pa.string() if k == "language" else None) for k, v in fields.items()], names=list(fields))

    return judge(text)


def reject_low_quality(docs: DataFrame, refs: LanguageReferences | None = None, text: str = "text") -> DataFrame:
    """The rows whose text is kept, with all their columns."""
    refs = refs or language_references(docs, text)
    return docs.where(quality(F.col(text), refs).getField("kept"))
