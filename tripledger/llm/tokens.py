"""BPE encoding and decoding, with long texts encoded in parallel pieces.

A text is encoded word by word through a cache, which gives the ids of the
whole text because the tokenizer never merges across white space.

A long text is cut into pieces that different tasks encode. Neighbouring halves
are then joined pairwise up a tree: the text around each join is encoded anew in
a growing window until the window's ids agree with both halves away from the
join. A cut may therefore fall anywhere, inside a word too.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.words import WORD

PIECE_CHARS = 32_768
CACHED_WORDS = 350_000
# Ids that a window must share with a half before the two are joined.
AGREEING_IDS = 4


# Lower-case letters below U+0250. A run of them needs no normalizing and no
# splitting, so the merges alone give its ids. Words with a character above that
# bound, a special token's first character, an apostrophe (which can split
# letters) or unusual white space take the long way.
_LETTER = "a-z\xdf-\xf6\xf8-\u024f"  # as they are after lower-casing
_PARTS = re.compile(f"[{_LETTER}]+|[^{_LETTER}\x20\x09-\x0D]+")
_LONG_WAY = re.compile("['<\x1c-\x1f\x85\xa0\xaa\xb5\xbaİɐ-\U0010ffff]")


def _byte_letters() -> dict[int, str]:
    """The printable stand-in for every byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Learned(dict):
    """A cache that works out what it lacks."""

    def __init__(self, learn: Callable[[str], bytes]) -> None:
        self.learn = learn

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.learn(part)
        return ids


class WordTokenizer:
    """A lower-casing BPE tokenizer that drops white space, with a cache of encoded words.

    ``definition`` is the JSON text of a ``tokenizers`` file.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.stand_ins = _byte_letters()
        self.tokens = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        self.ids = _Learned(self._encode_word)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word in lower case, or of one that takes the long way."""
        if _LONG_WAY.search(word):
            return self._encode(word)
        parts = _PARTS.findall(word)
        if len(parts) > 1:
            return b"".join([self.ids[p] for p in parts])
        if not word.isalpha():
            return self._encode(word)
        plain = word if word.isascii() else word.encode().decode("latin-1").translate(self.stand_ins)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(plain)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if _LONG_WAY.search(text):
            words = [w if _LONG_WAY.search(w) else w.lower() for w in WORD.findall(text)]
        else:
            words = text.lower().split()
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        return b"".join(map(self.ids.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        values = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:  # then tokens are joined by spaces
            return " ".join(map(self.tokens.__getitem__, values))
        return self.tokenizer.decode(values, skip_special_tokens=False)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def join_halves(encode: Callable[[str], bytes], left: tuple[str, bytes], right: tuple[str, bytes], window: int = 64) -> tuple[str, bytes]:
    """Text and ids of two neighbouring halves as one, with the ids that encoding the whole gives."""
    (lt, lb), (rt, rb) = left, right
    whole = lt + rt
    l_ids, r_ids = np.frombuffer(lb, "<u4"), np.frombuffer(rb, "<u4")
    while window < max(len(lt), len(rt)):
        tail, head = lt[-window:], rt[:window]
        near_l, near_r, both = (np.frombuffer(encode(t), "<u4") for t in (tail, head, tail + head))
        # Ids of the tail on which the left half, the window's encoding and the joined text agree.
        from_left = _common(near_l[::-1], l_ids[::-1])
        before = _common(near_l, both)
        from_right = _common(near_r, r_ids)
        after = _common(near_r[::-1], both[::-1])
        agree = before + from_left - len(near_l) >= AGREEING_IDS and after + from_right - len(near_r) >= AGREEING_IDS
        if agree and before + after <= len(both):
            parts = l_ids[: len(l_ids) - len(near_l) + before], both[before : len(both) - after], r_ids[len(near_r) - after :]
            return whole, np.concatenate(parts).astype("<u4").tobytes()
        window *= 2
    return whole, encode(whole)


def join_all(encode: Callable[[str], bytes], pieces: list[tuple[str, bytes]]) -> bytes:
    """Ids of the text that the encoded pieces make up, joined pairwise up a tree."""
    while len(pieces) > 1:
        pairs = [join_halves(encode, a, b) for a, b in zip(pieces[::2], pieces[1::2])]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0][1] if pieces else b""


@functools.cache
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer, with its cache, for all tasks of a Python worker."""
    return WordTokenizer(definition)


def _both(encoded: list[bytes], definition: str) -> pa.Array:
    """Ids with the texts they decode to."""
    decoded = pa.array([_tokenizer(definition).decode(ids) for ids in encoded], pa.string())
    return pa.StructArray.from_arrays([pa.array(encoded, pa.binary()), decoded], names=["ids", "decoded"])


def encode_and_decode(text: Column, definition: str) -> Column:
    """A text column's ids, as little-endian unsigned 32-bit integers, and the text they decode to; both empty for null.

    One function does both, so that a task needs one Python worker.
    """

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encode(texts: pa.Array) -> pa.Array:
        return _both([_tokenizer(definition).encode(t.as_py()) for t in texts], definition)

    return encode(text)


def encode_ids(text: Column, definition: str) -> Column:
    """Ids of a text column as little-endian unsigned 32-bit integers; none for null."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([_tokenizer(definition).encode(t.as_py()) for t in texts], pa.binary())

    return encode(text)


def encode_documents(docs: DataFrame, definition: str, text: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``docs`` with columns ``ids`` and ``decoded`` in place of the text; other columns stay.

    Texts over ``piece_chars`` are cut, encoded in parallel and joined; equal
    long texts are encoded once.
    """
    others = [c for c in docs.columns if c not in (text, "ids", "decoded")]
    is_long = F.coalesce(F.char_length(text) > piece_chars, F.lit(False))
    short = docs.where(~is_long).select(*others, encode_and_decode(F.col(text), definition).alias("__both"))
    long = docs.where(is_long).select(*others, F.sha2(text, 256).alias("__text"), F.col(text).alias("__whole"))

    starts = F.sequence(F.lit(0), F.char_length("__whole") - 1, F.lit(piece_chars))
    cut = long.select("__text", "__whole", F.explode(starts).alias("start"))
    pieces = cut.select("__text", "start", F.substring("__whole", F.col("start") + 1, F.lit(piece_chars)).alias("piece"))
    encoded = pieces.dropDuplicates(["__text", "start"]).select("__text", "start", "piece", encode_ids(F.col("piece"), definition).alias("ids"))
    gathered = encoded.groupBy("__text").agg(F.array_sort(F.collect_list(F.struct("start", "piece", "ids"))).alias("pieces"))
    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def join(rows: pa.Array) -> pa.Array:
        encode = _tokenizer(definition).encode
        return _both([join_all(encode, [(p["piece"], p["ids"]) for p in r.as_py()]) for r in rows], definition)

    joined = gathered.select("__text", join("pieces").alias("__both"))
    return short.union(long.join(joined, "__text").select(*others, "__both")).select(*others, "__both.*")
