"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language
a zstandard raw-content dictionary is cut from a bounded sample of labelled
texts; a text is encoded block by block with every dictionary, the smallest
total names the language, and the text is rejected when the runner-up is
nearly as small. Whole texts are encoded; blocks keep a long text from
becoming its own dictionary. Dictionaries and texts hold lower-case letters
and single spaces only, so that case, digits and symbols play no part.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.sampling import lowest_hashes

DICTIONARY_BYTES = 96 * 1024
# Characters that one text adds to a dictionary, from its middle; short, so that
# no single text (or its copies elsewhere) decides a comparison.
SLICE_CHARS = 480
ROWS_PER_LANGUAGE = 400
BLOCK_CHARS = 500
LEVEL = 6
# A prediction is rejected unless the runner-up is larger by this share.
MIN_MARGIN = 0.02
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")

RESULT = "struct<lang_pred:string,score:double,margin:double,accepted:boolean>"


def letters(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def language_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> dict[str, bytes]:
    """Raw dictionary content for each language with a labelled, non-blank text.

    Takes at most ``rows_per_language`` different texts of each language, in
    the order of their hash, and SLICE_CHARS characters of each.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    hashed = known.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("h"))
    # Copies share a hash, so they are dropped among the chosen, not before.
    chosen = lowest_hashes(hashed.dropDuplicates(), "lang", "h", rows_per_language)
    middle = F.greatest(F.lit(1), (F.char_length(text) - SLICE_CHARS) / 2).cast("int")
    rows = (
        known.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("h"), F.substring(F.col(text), middle, F.lit(SLICE_CHARS)).alias("text"))
        .join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"]).orderBy("lang", "h").collect()
    )
    content: dict[str, bytes] = {}
    for r in rows:
        content[r.lang] = content.get(r.lang, b"") + letters(r.text).encode("utf-8", "replace") + b" "
    return {k: v[:DICTIONARY_BYTES] for k, v in content.items()}


class Classifier:
    """Encoders with one dictionary each."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self.encoders = []
        for k in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[k], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.encoders.append(zstandard.ZstdCompressor(dict_data=content, level=LEVEL, write_content_size=False))
        # What an empty block costs: the frame, not the text.
        self.frame = [len(e.compress(b"")) for e in self.encoders]

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, score, margin and acceptance; ``und`` for a text without a letter."""
        text = letters(text or "")
        # Characters such as a half or a superscript two are parts of words, but no letters.
        if not any(map(str.isalpha, text)) or not self.languages:
            return UNDETERMINED, 0.0, 0.0, False
        blocks = [text[i : i + BLOCK_CHARS].encode("utf-8", "replace") for i in range(0, len(text), BLOCK_CHARS)]
        sizes = sorted(
            (sum(len(e.compress(b)) - frame for b in blocks), k)
            for e, frame, k in zip(self.encoders, self.frame, self.languages)
        )
        if len(sizes) == 1:
            return sizes[0][1], 1.0, 1.0, True
        best, second = max(sizes[0][0], 1), max(sizes[1][0], 1)
        margin = 1 - best / second
        return sizes[0][1], min(1.0, 0.5 + 2.5 * margin), margin, margin >= MIN_MARGIN


@functools.cache
def _classifier(dictionaries: tuple[tuple[str, bytes], ...]) -> Classifier:
    """One classifier for all tasks of a Python worker."""
    return Classifier(dict(dictionaries))


def identify_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Prediction for a text column, as a struct (see RESULT).

    Texts that are null or have no letter are ``und`` with score 0. Languages
    that compress a text equally well tie; the first by name wins, with the
    lowest score, and the text is not accepted.
    """
    content = tuple(sorted(dictionaries.items()))

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        classifier = _classifier(content)
        columns = list(zip(*(classifier.predict(t) for t in texts.to_pylist()))) or [[], [], [], []]
        types = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang_pred", "score", "margin", "accepted"])

    return predict(text)


def reject_undetermined(docs: DataFrame, dictionaries: dict[str, bytes] | None = None, text: str = "text") -> DataFrame:
    """The rows whose language is accepted, with all their columns."""
    if dictionaries is None:
        dictionaries = language_dictionaries(docs, text)
    return docs.where(identify_language(F.col(text), dictionaries).getField("accepted"))
