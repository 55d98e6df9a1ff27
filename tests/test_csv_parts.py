"""Large archives read in parts give what reading them whole gives. All files are made up."""

import csv
import io
import random

import pytest

from tests.archive_fixtures import archives_df, golden_files, odd_files, zip_bytes
from tripledger.sources import archives as arc
from tripledger.sources.csv_parts import OpenQuote, record_parts


def _records(text: bytes) -> list[list[str]]:
    return [r for r in csv.reader(io.TextIOWrapper(io.BytesIO(text), "utf-8-sig", newline=""), strict=True) if r]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_parts_hold_whole_records_at_every_cut(end):
    rng = random.Random(4)
    plain = ["a", "", "é", '5" pipe', "x y", '""', 'b"']
    quoted = ['"a,b"', '"two\nlines"', '"two\r\nlines"', '"say ""hi"""', '""', '"\n"', '""""', '","', '"\r"']
    for _ in range(60):
        cells = plain[:3] + quoted if rng.random() < 0.5 else [*plain[:5], "b\"", *quoted]
        text = end.join(",".join(rng.choice(cells) for _ in range(3)) for _ in range(rng.randint(1, 12))) + rng.choice(["", end, end * 3])
        data = rng.choice([b"", b"\xef\xbb\xbf"]) + text.encode()
        for part_bytes in (1, 2, 7, 40, 1000):
            parts = list(record_parts(io.BytesIO(data), part_bytes))
            assert b"".join(parts) == data.removeprefix(b"\xef\xbb\xbf")
            assert [r for part in parts for r in _records(part)] == _records(data)


def test_an_open_quote_is_reported():
    with pytest.raises(OpenQuote):
        list(record_parts(io.BytesIO(b'a,b\n1,"2\n3,4\n'), 4))


def _decoded(df):
    key = lambda r: (r.path, -1 if r.row_no is None else r.row_no)
    return [tuple(r) for r in sorted(df.collect(), key=key)]


def test_archives_in_parts_decode_as_whole_ones(spark):
    lines = [f'{n},"quoted\nbreak {n}",{n % 7 or ""}' for n in range(500)]
    files = {
        **golden_files(), **odd_files(),
        "file:/landing/202401-demo-tripdata.zip": zip_bytes([("big.csv", "a,b,c\n" + "\n".join(lines))]),
        "file:/landing/202402-demo-tripdata.zip": zip_bytes([("short.csv", "a,b,c\n1,2,3\n" * 50 + "4,5\n")]),
        "file:/landing/202403-demo-tripdata.zip": zip_bytes([("wide.csv", "a,b,c\n" + "1,2,3\n" * 50 + "4,5,6,7\n")]),
        "file:/landing/202404-demo-tripdata.zip": zip_bytes([("bytes.csv", b"a,b,c\n" + b"1,2,3\n" * 50 + b"4,\xff,6\n")]),
    }
    archives = archives_df(spark, files)
    whole = _decoded(arc.decode_archives(archives))
    assert _decoded(arc.decode_archives(archives, split_above=0, part_bytes=64)) == whole
    assert _decoded(arc.decode_archives(archives, split_above=300, part_bytes=64)) == whole
    heads = [r for r in whole if r[4] is None]
    assert _decoded(arc.decode_archives(archives, headers_only=True, split_above=0, part_bytes=64)) == heads


def test_a_long_cell_next_to_a_short_record(spark):
    files = {"file:/x/201901-demo-tripdata.zip": zip_bytes([("a.csv", "a,b\n" + "x" * 140_000 + ",1\n2\n")])}
    rows = arc.csv_rows(arc.decode_archives(archives_df(spark, files))).orderBy("row_no").collect()
    assert [[len(c or "") for c in r.cells] for r in rows] == [[140_000, 1], [1, 0]]
