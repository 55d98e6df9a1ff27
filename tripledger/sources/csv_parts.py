"""Cuts a CSV file into parts of whole records, so that many tasks can read it.

A line break ends a record only outside quotes, and whether it lies outside is
known only from all quotes before it. The file is therefore cut while it is
unpacked, in one pass that looks at quotes and line breaks alone. Splitting
records into cells, the costly part, is left to the tasks that get the parts.
"""

from __future__ import annotations

import codecs
import sys
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from pyspark import cloudpickle

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'


class OpenQuote(ValueError):
    """The file ends inside a quoted cell."""


def cell_quotes(data: np.ndarray) -> np.ndarray:
    """Places of the quotes that open and close cells, in turn, in text that starts with a record.

    A doubled quote inside a cell counts as closing and opening it again, or
    not at all; what lies between is the same. A quote within a plain cell,
    as in ``5" pipe``, is only a character.
    """
    quotes = np.flatnonzero(data == _QUOTE)
    opening = quotes[::2]
    before = data[np.maximum(opening - 1, 0)]
    if np.all((opening == 0) | (before == _COMMA) | (before == _LF) | (before == _CR) | (before == _QUOTE)):
        return quotes
    found: list[int] = []
    doubled = -1
    for place in quotes.tolist():
        if place == doubled:
            continue
        if len(found) % 2:
            if place + 1 < len(data) and data[place + 1] == _QUOTE:
                doubled = place + 1
            else:
                found.append(place)
        elif place == 0 or data[place - 1] in (_COMMA, _LF, _CR):
            found.append(place)
    return np.array(found, dtype=np.int64)


def last_record_end(data: np.ndarray) -> int:
    """Where the last record that is surely complete ends; 0 if there is none."""
    ends = np.flatnonzero((data == _LF) | (data == _CR))
    # CR may be the first half of a line end, which must not be cut.
    following = np.append(data[1:], _LF)[ends]
    ends = ends[(data[ends] == _LF) | (following != _LF)]
    outside = ends[np.searchsorted(cell_quotes(data), ends) % 2 == 0]
    return int(outside[-1]) + 1 if len(outside) else 0


def record_parts(file: BinaryIO, part_bytes: int) -> Iterator[bytes]:
    """The file's text in parts of about ``part_bytes`` that end with a record's end.

    A part is larger only where one record is. Raises ``OpenQuote`` after the
    last whole part if the file ends inside quotes.
    """
    held = file.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while block := file.read(max(part_bytes, len(held))):
        held += block
        end = last_record_end(np.frombuffer(held, np.uint8))
        if end:
            yield held[:end]
            held = held[end:]
    if held:
        if len(cell_quotes(np.frombuffer(held, np.uint8))) % 2:
            raise OpenQuote
        yield held
