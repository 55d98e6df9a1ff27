"""Trip archives: ZIP files holding one month's CSV export each.

Archives arrive as rows of (path, modification_time, length, content), either
from a landing folder through Spark's ``binaryFile`` source or from a table
that already holds the files' bytes. Listing and name filtering never touch
``content``; only archives that survive them are opened.

Spark cannot read CSV inside ZIP files, so opening an archive is the one step
that runs Python on executors: ``mapInArrow`` hands each task a few archives,
and each is unpacked and decoded there with the standard ``zipfile`` and
``csv`` modules. The output is plain rows (one per CSV record) that all later
steps process with native Spark expressions.

A large archive would keep one task busy for long. Such a file is only unpacked
by one task, which cuts it into parts of whole records; many tasks then read
the parts.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions import base_name
from tripledger.schema import DEFAULT_DATASET
from tripledger.sources.csv_parts import OpenQuote, record_parts
from tripledger.sources.storage import staged

ARCHIVE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Output of the decoder: one "header" row per archive (row_no NULL) carrying
# the chosen member, its header and an error code, then one row per record.
DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

# The decoder below is the only code of this library that runs in Python
# workers. Pickling this module by value ships it with each task, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_CSV = "no_csv"
READ_ERROR = "read_error"


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.zip`` file under a landing folder, as binary-file rows."""
    return from_binary_files(
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def read_archive_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The files with these paths, as binary-file rows; no other file is opened."""
    return from_binary_files(spark.read.format("binaryFile").load(paths))


# Schema of Spark's binaryFile source, needed to declare a file stream.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def from_binary_files(files: DataFrame) -> DataFrame:
    """Rename the binaryFile columns to the archive column names."""
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Archives stored as a Parquet table of (path, modification_time, length, content)."""
    return spark.read.parquet(path).select(*[f.name for f in ARCHIVE_FILE_SCHEMA.fields])


def archive_scan(archives: DataFrame) -> DataFrame:
    """ZIP archives of the landing folder with their sizes; bytes are not read.

    Only paths ending in '.zip' (case-sensitive) count, so checksum files
    and upper-case '.ZIP' names are left out.
    """
    return archives.where(F.col("path").endswith(".zip")).select(
        "path",
        base_name("path").alias("archive_name"),
        "modification_time",
        "length",
    )


def archive_name_pattern(dataset: str = DEFAULT_DATASET) -> str:
    """Case-insensitive pattern of monthly archive names; anything may follow."""
    return rf"(?i)^(\d{{4}})(\d{{2}})-{dataset}-tripdata\.zip"


def filter_archive_names(scan: DataFrame, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Archives named YYYYMM-<dataset>-tripdata.zip, with the named year and month.

    A month outside 1-12 fails the filter.
    """
    pattern = archive_name_pattern(dataset)
    year = F.regexp_extract("archive_name", pattern, 1).try_cast("int")
    month = F.regexp_extract("archive_name", pattern, 2).try_cast("int")
    return (
        scan.where(F.col("archive_name").rlike(pattern))
        .select("path", "archive_name", year.alias("year"), month.alias("month"))
        .where(F.col("month").between(1, 12))
    )


# --- decoding ---------------------------------------------------------------


# Python's csv module refuses cells over 131,072 characters unless told otherwise.
_LONGEST_CELL = 2**31 - 1

_READ_ERRORS = (csv.Error, UnicodeDecodeError, zipfile.BadZipFile, zlib.error, OSError, EOFError, RuntimeError)


class _Unreadable(Exception):
    pass


def _records(file: BinaryIO) -> Iterator[list[str]]:
    """RFC 4180 records of a file, streamed; blank lines are not records."""
    csv.field_size_limit(_LONGEST_CELL)
    with file:
        text = io.TextIOWrapper(file, encoding="utf-8-sig", newline="")
        for record in csv.reader(text, strict=True):
            if record:
                yield record


def _check_member(zf: zipfile.ZipFile, member: str) -> list[str]:
    """First pass over a member: its header, or ``_Unreadable``.

    A member is unreadable when it is empty, is not UTF-8, leaves a quote
    open, or has a record with more fields than the header. The whole file
    is checked before any of its rows is emitted, so a file loads whole or
    not at all, without holding its rows in memory.
    """
    try:
        it = _records(zf.open(member))
        header = next(it, None)
        if header is None:
            raise _Unreadable("empty member")
        width = len(header)
        for record in it:
            if len(record) > width:
                raise _Unreadable("record wider than header")
        return header
    except _READ_ERRORS as exc:
        raise _Unreadable(str(exc)) from exc


_STRING_LIST = pa.list_(pa.string())
_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("header", _STRING_LIST),
        ("error", pa.string()),
        ("row_no", pa.int64()),
        ("cells", _STRING_LIST),
    ]
)


def _header_batch(path: str, member: str | None, header: list[str] | None, error: str | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"path": [path], "member": [member], "header": [header], "error": [error], "row_no": [None], "cells": [None]},
        schema=_ARROW_SCHEMA,
    )


def _rows_batch(path: str, row_nos: list[int], cells: list[list[str | None]]) -> pa.RecordBatch:
    n = len(row_nos)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([path] * n, pa.string()),
            pa.nulls(n, pa.string()),
            pa.nulls(n, _STRING_LIST),
            pa.nulls(n, pa.string()),
            pa.array(row_nos, pa.int64()),
            pa.array(cells, _STRING_LIST),
        ],
        schema=_ARROW_SCHEMA,
    )


# A record put behind a file's end while it is checked. If a quote is still
# open there, the record ends up inside a cell instead of coming back.
_END = "end-of-file"


class _MarkedFile(io.RawIOBase):
    """A file followed by a line with _END in every field."""

    def __init__(self, file: io.BufferedIOBase, width: int) -> None:
        self.parts = [file, io.BytesIO(("\n" + ",".join([_END] * width) + "\n").encode())]

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self.parts:
            data = self.parts[0].read(len(buffer))
            if data:
                buffer[: len(data)] = data
                return len(data)
            self.parts.pop(0)
        return 0


def _arrow_reader(file: BinaryIO, width: int, block_size: int, marked: bool = False):
    names = [f"c{i}" for i in range(width)]
    return pacsv.open_csv(
        io.BufferedReader(_MarkedFile(file, width)) if marked else file,
        read_options=pacsv.ReadOptions(column_names=names, block_size=block_size),
        parse_options=pacsv.ParseOptions(newlines_in_values=True, ignore_empty_lines=True),
        convert_options=pacsv.ConvertOptions(
            column_types={n: pa.string() for n in names},
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=True,
        ),
    )


def _as_cells(batch: pa.RecordBatch) -> pa.Array:
    """Row-major list<string> array from a batch's string columns."""
    n, k = batch.num_rows, batch.num_columns
    values = pa.concat_arrays([batch.column(i) for i in range(k)])
    order = (np.arange(n)[:, None] + np.arange(k)[None, :] * n).ravel()
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, values.take(pa.array(order)))


def _arrow_accepts(zf: zipfile.ZipFile, member: str, header: list[str], block_size: int) -> bool:
    """First pass with Arrow's CSV reader: does every record have the header's width?

    Arrow rejects a record of another width, an unclosed quote or invalid
    UTF-8; such files go to the Python reader, which pads short records and
    reports the rest as unreadable.
    """
    try:
        first = last = None
        for batch in _arrow_reader(zf.open(member), len(header), block_size, marked=True):
            if batch.num_rows:
                first, last = first or batch.slice(0, 1), batch.slice(batch.num_rows - 1)
    except (pa.ArrowException, OSError, UnicodeDecodeError, zipfile.BadZipFile, zlib.error, EOFError, ValueError):
        return False
    texts = lambda row: [row.column(i)[0].as_py() or "" for i in range(len(header))]
    return first is not None and texts(first) == header and texts(last) == [_END] * len(header)


def _arrow_rows(zf: zipfile.ZipFile, member: str, path: str, width: int, block_size: int) -> Iterator[pa.RecordBatch]:
    """Record batches from Arrow's CSV reader, the header record left out."""
    row_no = -1
    for batch in _arrow_reader(zf.open(member), width, block_size):
        if row_no < 0 and batch.num_rows:
            batch = batch.slice(1)
            row_no = 0
        n = batch.num_rows
        if n == 0:
            continue
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([path] * n, pa.string()),
                pa.nulls(n, pa.string()),
                pa.nulls(n, _STRING_LIST),
                pa.nulls(n, pa.string()),
                pa.array(np.arange(row_no, row_no + n, dtype=np.int64)),
                _as_cells(batch),
            ],
            schema=_ARROW_SCHEMA,
        )
        row_no += n


def _first_record(zf: zipfile.ZipFile, member: str) -> list[str] | None:
    try:
        return next(_records(zf.open(member)), None)
    except _READ_ERRORS:
        return None


def _open_first_csv(content: bytes) -> tuple[zipfile.ZipFile | None, str | None, str | None]:
    """The opened archive with the name of its first CSV member, or an error code."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = [info.filename for info in zf.infolist()]
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None, None, READ_ERROR
    member = next((n for n in names if n.endswith(".csv")), None)
    return zf, member, None if member else NO_CSV


def decode_archive(path: str, content: bytes, chunk_rows: int = 50_000, block_size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Header row, then record rows in Arrow batches, of one archive's first CSV member.

    The first entry in stored order whose name ends in '.csv' (case-sensitive)
    is the member; later members are ignored. The file is read by Arrow's
    CSV reader when Arrow accepts all of it, otherwise by Python's ``csv``
    module, which also pads short records with nulls. Either way the whole
    file is checked before any row is emitted.
    """
    zf, member, error = _open_first_csv(content)
    if error:
        yield _header_batch(path, None, None, error)
        return
    header = _first_record(zf, member)
    if header is not None and _arrow_accepts(zf, member, header, block_size):
        yield _header_batch(path, member, header, None)
        yield from _arrow_rows(zf, member, path, len(header), block_size)
        return
    try:
        header = _check_member(zf, member)
    except _Unreadable:
        yield _header_batch(path, member, None, READ_ERROR)
        return
    yield _header_batch(path, member, header, None)
    yield from _python_rows(zf, member, path, len(header), chunk_rows)


def _padded(record: list[str], width: int) -> list[str | None]:
    return [c if c != "" else None for c in record] + [None] * (width - len(record))


def _python_rows(zf: zipfile.ZipFile, member: str, path: str, width: int, chunk_rows: int) -> Iterator[pa.RecordBatch]:
    row_nos: list[int] = []
    cells: list[list[str | None]] = []
    records = _records(zf.open(member))
    next(records)
    for row_no, record in enumerate(records):
        row_nos.append(row_no)
        cells.append(_padded(record, width))
        if len(row_nos) >= chunk_rows:
            yield _rows_batch(path, row_nos, cells)
            row_nos, cells = [], []
    if row_nos:
        yield _rows_batch(path, row_nos, cells)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            yield from decode_archive(path, content if content is not None else b"")


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch.column("content")
        for i, path in enumerate(batch.column("path").to_pylist()):
            yield next(decode_archive(path, contents[i].as_py() or b""))


# Archives over this size, packed, are read in parts of PART_BYTES, unpacked.
SPLIT_ABOVE = 64 << 20
PART_BYTES = 32 << 20

_PART_SCHEMA = "path string, part int, member string, header array<string>, error string, content binary"
_PART_ARROW = pa.schema(
    [("path", pa.string()), ("part", pa.int32()), ("member", pa.string()), ("header", _STRING_LIST), ("error", pa.string()), ("content", pa.binary())]
)
# Part number of the row that describes a whole archive.
_WHOLE = -1


def _unpack_parts(part_bytes: int) -> Callable:
    """Unpacks archives into parts; a row without content describes the archive or reports that it can't be used."""

    def one(path: str, content: bytes) -> Iterator[tuple]:
        zf, member, error = _open_first_csv(content)
        header = None if error else _first_record(zf, member)
        yield _WHOLE, member, header, error or (None if header else READ_ERROR), None
        if header is None:
            return
        try:
            for part, text in enumerate(record_parts(zf.open(member), part_bytes)):
                yield part, None, header, None, text
        except (OpenQuote, *_READ_ERRORS):
            yield _WHOLE, None, None, READ_ERROR, None

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                for row in one(path.as_py(), content.as_py() or b""):
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((path.as_py(), *row), _PART_ARROW)], schema=_PART_ARROW)

    return unpack


def _part_cells(text: bytes, header: list[str], first: bool) -> list[pa.Array]:
    """Cells of a part's records, without the header record of the first part."""
    width = len(header)
    try:
        batches = [b for b in _arrow_reader(io.BytesIO(text), width, PART_BYTES) if b.num_rows]
        if first and [c[0].as_py() or "" for c in batches[0].columns] == header:
            batches[0] = batches[0].slice(1)
            first = False
        if not first:
            return [_as_cells(b) for b in batches if b.num_rows]
    except pa.ArrowException:
        pass  # short records and worse are for Python's reader
    records = list(_records(io.BytesIO(text)))[1 if first else 0 :]
    if any(len(r) > width for r in records):
        raise _Unreadable("record wider than header")
    return [pa.array([_padded(r, width) for r in records], _STRING_LIST)]


_READ_PART_SCHEMA = "path string, part int, member string, header array<string>, error string, n_rows long, row long, cells array<string>"


def _read_parts(headers_only: bool) -> Callable:
    """Reads each part: one row that counts its records or reports an error, then the records."""
    names = ["path", "part", "member", "header", "error", "n_rows", "row", "cells"]
    types = [pa.string(), pa.int32(), pa.string(), _STRING_LIST, pa.string(), pa.int64(), pa.int64(), _STRING_LIST]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                path, part, member, header, error, text = (c[row].as_py() for c in batch.columns)
                cells: list[pa.Array] = []
                if text is not None:
                    try:
                        cells = _part_cells(text, header, part == 0)
                    except (_Unreadable, *_READ_ERRORS):
                        error = READ_ERROR
                about = (path, part, member, header if text is None else None, error, sum(map(len, cells)), None, None)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(about, types)], names=names)
                at = 0
                for some in [] if headers_only else cells:
                    n = len(some)
                    blank = [pa.nulls(n, t) for t in types[2:6]]
                    yield pa.RecordBatch.from_arrays([pa.array([path] * n), pa.array([part] * n, types[1]), *blank, pa.array(np.arange(at, at + n)), some], names=names)
                    at += n

    return read


def _decode_in_parts(archives: DataFrame, headers_only: bool, part_bytes: int) -> DataFrame:
    """What ``decode_archives`` gives, with the parts of each file read by many tasks.

    Parts know neither how many records came before nor whether the others are
    readable. Their one-row summaries tell both, once all parts are read.
    """
    parts = archives.mapInArrow(_unpack_parts(part_bytes), _PART_SCHEMA).repartition("path", "part")
    read = staged(parts.mapInArrow(_read_parts(headers_only), _READ_PART_SCHEMA))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = read.where("row is null").select(
        "path", "part", "member", "header",
        F.max("error").over(Window.partitionBy("path")).alias("error"),
        F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start"),
    )
    about = files.where((F.col("part") == _WHOLE) & (F.col("member").isNotNull() | F.col("error").isNotNull()))
    about = about.groupBy("path").agg(F.max("member").alias("member"), F.max("header").alias("header"), F.max("error").alias("error"))
    rows = read.where("row is not null").join(files.where("error is null and part >= 0").select("path", "part", "start"), ["path", "part"])
    none = lambda kind: F.lit(None).cast(kind)
    return about.select(
        "path", "member", F.when(F.col("error").isNull(), F.col("header")).alias("header"), "error", none("long").alias("row_no"), none("array<string>").alias("cells")
    ).unionByName(
        rows.select("path", none("string").alias("member"), none("array<string>").alias("header"), none("string").alias("error"), (F.col("start") + F.col("row")).alias("row_no"), "cells")
    )


def decode_archives(
    archives: DataFrame, headers_only: bool = False, spread: bool = True, split_above: int = SPLIT_ABOVE, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Decode archives into header rows and record rows (see ``DECODED_SCHEMA``).

    With ``headers_only`` every file is still checked whole, but no record
    leaves its task.

    One table file may hold many archives, so the archives are first dealt
    round-robin over as many partitions as there are archives. Files of a
    landing folder need no such step: with ``spread`` off, each is unpacked by
    the task that reads it, and Spark deals files to tasks by their sizes.

    Archives over ``split_above`` bytes are read in parts by many tasks.
    """
    large = F.coalesce(F.col("length") > split_above, F.lit(False))
    n, n_large = archives.agg(F.count("*"), F.count_if(large)).first()
    deal = lambda df, n: df.select("path", "content").repartition(n) if spread else df.select("path", "content")
    decode = _header_batches if headers_only else _decode_batches
    if not n_large:
        return deal(archives, max(n, 1)).mapInArrow(decode, DECODED_SCHEMA)
    in_parts = _decode_in_parts(deal(archives.where(large), n_large), headers_only, part_bytes)
    if n == n_large:
        return in_parts
    return deal(archives.where(~large), n - n_large).mapInArrow(decode, DECODED_SCHEMA).unionByName(in_parts)


def zip_first_csv(decoded: DataFrame) -> DataFrame:
    """Per archive: first CSV member, its header and an error code (or NULL)."""
    return decoded.where(F.col("row_no").isNull()).select("path", "member", "header", "error")


def csv_rows(decoded: DataFrame) -> DataFrame:
    """Every data record of each readable archive, as text cells in header order."""
    return decoded.where(F.col("row_no").isNotNull()).select("path", "row_no", "cells")


def schema_drift_report(decoded: DataFrame) -> DataFrame:
    """Distinct exact headers of readable archives, how many use each, and where first."""
    return (
        zip_first_csv(decoded)
        .where(F.col("error").isNull())
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("n_archives"), F.min("path").alias("first_path"))
        .select("header", F.size("header").alias("n_columns"), "n_archives", "first_path")
    )
