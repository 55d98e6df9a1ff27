"""Words of a whole column of texts at once, without a Python object for each word.

A table says for every byte whether it belongs to a word, separates two words
or ends a piece of text. Words are found in the column's bytes with array
operations, which also makes them independent of how characters are encoded:
every class that is used here consists of ASCII characters and "all others".
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD, GAP, BREAK = 0, 1, 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words in reading order; ``spellings`` holds every different word once, A-Z in lower case."""

    ids: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray
    spellings: pa.Array


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """Table of the kinds of all bytes; those named in neither argument make up words."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text starts in them; null counts as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, content = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    return held[starts[0] : starts[-1]], starts - starts[0]


def in_parts(batch: pa.RecordBatch, text: int, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows whose texts have at most so many bytes, or a single longer text."""
    _, starts = _content(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def find_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """Every word of the texts; words of one text with an equal ``pieces`` value have no break between them."""
    content, starts = _content(texts)
    kind = kinds[content]
    inside = np.zeros(len(content) + 2, dtype=bool)
    inside[1:-1] = kind == WORD
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    seams = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(content))]
    first[seams] = inside[seams + 1]
    last[seams - 1] = inside[seams]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
    letters = _LOWER[content[inside[1:-1]]]
    words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(np.searchsorted(begins, starts)))
    breaks = np.searchsorted(begins, np.flatnonzero(kind == BREAK))
    pieces = np.repeat(np.arange(len(breaks) + 1), np.diff(np.concatenate([[0], breaks, [len(begins)]])))
    return Words(words.indices.to_numpy().astype(np.int64), rows, pieces, words.dictionary)


def as_text(words: pa.Array) -> pa.Array:
    return words.view(pa.string())
