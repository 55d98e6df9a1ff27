"""Words of a text, as the text operators of this package count them."""

from __future__ import annotations

import re

# A word is a run of anything but the ASCII white-space characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text) if text else []


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only, so that the length and every other letter stay."""
    return text.translate(_ASCII_LOWER) if not text.isascii() else text.lower()
