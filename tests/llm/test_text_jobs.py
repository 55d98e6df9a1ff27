"""The ready-made text queries against plain readings of the same tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from tripledger.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, tables) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text) for r in jobs.documents(spark, tables).select("doc_id", "text").collect()]


def plain_quality(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        again += bool(WORD.search(line)) and line in seen
        seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated), failed


def test_quality_counts(spark, tables, texts):
    got = sorted(tuple(r)[:8] for r in jobs.document_quality(spark, tables).collect())
    assert [g[:7] for g in got] == sorted((i, *plain_quality(t)) for i, t in texts)
    assert not any(g[6] and g[7] for g in got)


def plain_simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], dtype=np.uint64)
    root = dict.fromkeys(ids)
    for i in ids:
        if root[i] is None:
            root[i], front = i, [i]
            while front:
                one = front.pop()
                for k in np.flatnonzero(np.bitwise_count(values ^ np.uint64(prints[one])) <= 3):
                    if root[ids[k]] is None:
                        root[ids[k]] = i
                        front.append(ids[k])
    return root


def test_near_duplicates(spark, tables, texts):
    prints = {i: plain_simhash(t) for i, t in texts}
    roots = plain_components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicates(spark, tables).collect()}
    assert got == {i: (f"{p:016x}", roots[i]) for i, p in prints.items()}


def test_token_round_trip(spark, tables, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for i, t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:4] for r in jobs.token_round_trip(spark, tables).collect()} == expected


def test_packed_sequences(spark, tables, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = jobs.packed_sequences(spark, tables).collect()
    by_doc: dict[int, list] = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    assert by_doc.keys() == {i for i, _ in texts}
    total = 0
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        start = 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, start)
            assert r.length == 2048 or k == 0
            assert r.ids_crc32 == zlib.crc32(ids[start : start + r.length].tobytes())
            start += r.length
        assert start == len(ids)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.12 * total / 2048 + 1


def shingles(text: str) -> set:
    words = WORD.findall(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_document_fingerprints(spark, tables, texts):
    rows = sorted((i, t or "") for i, t in texts)
    got = {r.doc_id: r for r in jobs.document_fingerprints(spark, tables).collect()}
    assert len(got) == len(rows)
    off = []
    for (i, t), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(t) // 2
        edited = t[: len(t) - half] + following[:half]
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, got[i].near_edited), (following, got[i].near_next)):
            a, b = shingles(t), shingles(other)
            off.append(abs(near - len(a & b) / len(a | b)))
    assert np.mean(off) < 0.02
    assert np.quantile(off, 0.99) < 0.12


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: (r.lang, r.text) for r in jobs.documents(spark, folder).select("doc_id", "lang", "text").collect()}
    rows = jobs.document_language(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == truth[r.doc_id][0] for r in rows if r.held_out and truth[r.doc_id][0] and truth[r.doc_id][1]]
    assert np.mean(right) > 0.95


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.document_toxicity(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [(r.score, truth[r.doc_id]) for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    toxic, others = ([s for s, t in held if t == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in others]) > 0.9
