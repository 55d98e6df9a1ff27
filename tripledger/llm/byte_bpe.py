"""Byte-level BPE encoding with a cache of encoded words."""

from __future__ import annotations

import base64
import functools
import re

import numpy as np

# How the tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CACHED_WORDS = 300_000

# White space goes with the word after it, as in the split above, so ids of the
# parts are ids of the whole. Four control characters are white space to one
# library and symbols to another; texts with them are encoded in one go.
_WITH_SPACE = re.compile(r"\s*\S+|\s+")
_UNCLEAR = re.compile("[\x1c-\x1f]")


class ByteTokenizer:
    """Encodes with a rank file's content: lines of a base64 token and its id."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})
        self.ids: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if _UNCLEAR.search(text):
            return self._encode(text)
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        known, out = self.ids, []
        for word in _WITH_SPACE.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._encode(word)
            out.append(ids)
        return b"".join(out)


@functools.cache
def byte_tokenizer(ranks: bytes) -> ByteTokenizer:
    """One tokenizer, with its cache, for all tasks of a Python worker."""
    return ByteTokenizer(ranks)
