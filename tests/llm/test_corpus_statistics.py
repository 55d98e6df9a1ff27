"""Top-k search, collocations and source divergences against plain readings of their definitions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tripledger.llm import divergence, phrases, top_k
from tripledger.llm.jobs import nearest_vectors, phrase_collocations, source_vocabulary

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, term string, count int"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def plain_top_k(vectors, queries, k, scale=1024):
    """Every candidate's score for every query, sorted."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, qv in whole:
        if q in queries:
            scored = sorted((-sum(a * b for a, b in zip(qv, v)), i) for i, v in whole if i != q and len(v) == len(qv))
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_top_k_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_ROWS", 16)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 4)
    rng = random.Random(3)
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(3)]) for i in range(300)]
    vectors += [(i, [0.7, 0.7, 0.7]) for i in range(300, 400)]
    vectors += [(500, None), (510, [1.0, None, 0.5]), (520, [math.nan, 1.0, 1.0]), (530, [math.inf, 0.0, 0.0]), (540, []), (550, [1.0, 2.0]), (560, [-3.0, 0.1]), (570, [1e6, -1e6, 3.3])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(5)
    found = top_k.top_k(df, df.where("vec_id % 10 = 0"), 7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert rows_of(found) == plain_top_k(vectors, set(range(0, 600, 10)), 7)
    assert top_k.top_k(df.where("false"), df.where("false"), 7).count() == 0


def test_top_k_on_huge_components(spark):
    vectors = [(1, [1e9, 1.0]), (2, [1e9, 5.0]), (3, [1e9, 7.0]), (4, [1e300, 1.0]), (5, [-2e9, 1.0])]
    df = spark.createDataFrame(vectors[:3] + vectors[4:], "vec_id long, embedding array<double>")
    assert rows_of(top_k.top_k(df, df.where("vec_id = 1"), 3, scale=1)) == plain_top_k(vectors[:3] + vectors[4:], {1}, 3, 1)
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert [r.vec_id for r in top_k.top_k(df, df.where("vec_id = 1"), 1).collect()] == [2]  # all positive scores lie past the limit and tie


def plain_collocations(docs, min_count, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for longer, a in kept.items():
            for size in range(2, len(longer)):
                inside |= {p for i in range(len(longer) - size + 1) if 100 * a >= 100 * kept[p := longer[i : i + size]]}
        scored = []
        for p, a in kept.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_docs():
    """Invented texts with odd breaks, scripts, languages and repeats."""
    rng = random.Random(8)
    words = ["the", "New", "york", "Ünder", "été", "of", "x", "\x00a", "日本", " b", "it's"]
    docs = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b", "?!"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "en", "de", None, ""]), rng.choice(["a", "b", "c", None, "é"])) for i in range(300)]
    docs += [(1, "new york new york new york", "en", "a"), (1, None, "fr", "z"), (2, "", "xx", "b"), (3, "12 34 ...", "xx", "c"), (None, "of the new york " * 500, None, "a")]
    return [(*d, "t", 7) for d in docs]


def test_collocations_equal_counting_every_phrase(spark, monkeypatch):
    docs = made_docs()
    df = spark.createDataFrame(docs, DOCS).repartition(4)
    found = phrases.collocations(phrases.frequent_phrases(df, min_count=5), top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert rows_of(found) == plain_collocations(docs, 5, 40)
    assert phrases.collocations(phrases.frequent_phrases(df.where("false"))).count() == 0


def test_collocation_scores_pass_64_bits(spark):
    n, a = 9 * 10**13, 8 * 10**12
    counts = [("en", 0, "", n), ("en", 1, "a", a), ("en", 1, "b", a + 1), ("en", 2, "a b", a - 1)]
    row = phrases.collocations(spark.createDataFrame(counts, "lang string, n_words int, phrase string, count long")).first()
    assert row.score == 1000 * (a - 1) * n // (a * (a + 1))


def plain_divergence(docs, min_docs, top):
    n_docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in docs:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        groups[lang].add(source)
        n_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        of_lang = shares(sum((counts[lang, s] for s in sources), Counter()))
        of = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((of_lang[t] - of[s][t], t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > of_lang[t])
            for part, items in (("pair", pairs), ("term", terms[:top])):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("spill", [3, 400_000])
def test_divergence_equals_a_plain_count(spark, monkeypatch, spill):
    monkeypatch.setattr(divergence, "SPILL_STRIPES", spill)
    docs = made_docs()
    df = spark.createDataFrame(docs, DOCS).repartition(4)
    found = divergence.source_divergence(divergence.term_stripes(df, min_docs=20), top=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert rows_of(found) == plain_divergence(docs, 20, 4)
    assert divergence.source_divergence(divergence.term_stripes(df.where("false"))).count() == 0


def test_divergence_counts_past_64_bits(spark):
    n = 4 * 10**12
    rows = [("en", "", 9, ["a", "b"], [5, 4]), ("en", "the", 40, ["a", "b"], [n, 3]), ("en", "cat", 40, ["b"], [n - 1])]
    found = divergence.source_divergence(spark.createDataFrame(rows, "lang string, term string, n_docs long, sources array<string>, counts array<long>"))
    share = lambda c, total: 1 + 10**9 * (c + 5) // (total + 10)
    apart = abs(share(n, n) - share(3, n + 2)) + abs(share(0, n) - share(n - 1, n + 2))
    assert [r.value for r in found.where("part = 'pair'").collect()] == [apart, apart]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_equal_plain_readings_of_the_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", "lang", "source").collect()]
    vectors = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").distinct().collect()]
    ids = {i for i, _ in vectors if i is not None and i % 100 == 0}
    if len(vectors) == spark.read.parquet(f"{path}/embeddings.parquet").count():
        assert rows_of(nearest_vectors(spark, path)) == plain_top_k(vectors, ids, 10)
    assert rows_of(phrase_collocations(spark, path)) == plain_collocations(docs, 100, 2000)
    assert rows_of(source_vocabulary(spark, path)) == plain_divergence(docs, 30, 50)
