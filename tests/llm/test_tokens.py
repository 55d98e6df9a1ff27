"""Word-wise encoding and joined halves against the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripledger.llm.byte_bpe import ByteTokenizer
from tripledger.llm.jobs import tokenizer_file
from tripledger.llm.tokens import WordTokenizer, encode_documents, join_all

# Made-up texts with characters that are easy to get wrong.
ODD = [
    "", " ", "don't we'll 'S ''s x'y", "a<|endoftext|>b <|endoftext|>  c", "Ünïcödé ÀÉ ß ŉ Ǆ İstanbul ΣΑΣ µm 1ª 2º x²y ½",
    "été ́x", "tabs\tand\x0bmore\x1cless\x1f wide space end", "漢字かな 한국어 🙂🙂!! 12345 3.14%%%", "a_b-c__d 5'11 O'Neil's",
    "  two  spaces \n\n lines \r\n", "x" * 3000, "!?" * 500, "it's''s'''s'll", "\x00\x7f\x85end",
]


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_word_ids_and_decoding():
    plain = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    ours = WordTokenizer(tokenizer_file("word_bpe_49k.json").decode())
    for text in ODD:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert ids_of(ours.encode(text)) == expected, text
        assert ours.decode(ours.encode(text)) == plain.decode(expected, skip_special_tokens=False)


def test_byte_level_ids():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours = ByteTokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))
    for text in ODD:
        assert ids_of(ours.encode(text)) == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("alphabet", ["thean", "the an", "a'sl!", "éè aß1 ", "<|endoftext|> x"])
def test_joined_halves_equal_the_whole(alphabet):
    encode = WordTokenizer(tokenizer_file("word_bpe_49k.json").decode()).encode
    random.seed(7)
    for size in (1, 150, 1100):
        text = "".join(random.choices(alphabet, k=size))
        for cut in (7, 200, 333):
            pieces = [text[i : i + cut] for i in range(0, len(text), cut)]
            assert join_all(encode, [(p, encode(p)) for p in pieces]) == encode(text)


def test_long_documents_are_cut_and_joined(spark):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    encode = WordTokenizer(definition).encode
    random.seed(3)
    long = "".join(random.choices("ethaon ", k=5000))
    rows = [(1, long, "x"), (2, long, None), (2, long, None), (3, None, "y"), (4, "", "z"), (None, "n" * 700, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((r.doc_id or 0, bytes(r.ids)) for r in encode_documents(docs, definition, piece_chars=300).collect())
    assert got == sorted((i or 0, encode(t)) for i, t, _ in rows)
    assert encode_documents(docs.where(F.lit(False)), definition).count() == 0
