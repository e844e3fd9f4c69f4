"""The delimited source on made-up export files with every quirk the exports show."""

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viaduct.sources import delimited
from viaduct.sources.delimited import FIELDS, LINE, parse_delimited, read_delimited, read_zip_members, with_extras

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b", "c")])

# Made-up lines: doubled quotes, a ';' inside quotes, a trailing backslash,
# CRLF and LF inside quotes, values that look like NULL, a short and a long line.
LINES = [
    '"h1";"h2";"h3"',
    '"001";"São ""x""; y";"c:\\"',
    '"2";"line\r\nbreak";" p "',
    '"3";"short"',
    '"4";"NA";"NULL"',
    '"5";"lf\ninside";""',
]
LONG = '"6";"x";"y";"extra"'


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(("\n".join(lines) + "\n").encode("iso-8859-1"))
    return path


def test_values_are_kept_byte_for_byte(spark):
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    _write(folder, "a.csv", LINES)
    _write(folder, "b.csv", LINES[:1] + LINES[1:3])
    got = sorted(tuple(r) for r in read_delimited(spark, folder, SCHEMA).collect())
    expected = sorted([
        ("001", 'São "x"; y', "c:\\"), ("2", "line\r\nbreak", " p "), ("3", "short", ""),
        ("4", "NA", "NULL"), ("5", "lf\ninside", ""), ("001", 'São "x"; y', "c:\\"), ("2", "line\r\nbreak", " p "),
    ])
    assert got == expected


def test_long_lines_fail_or_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    _write(folder, "a.csv", LINES + [LONG])
    with pytest.raises(Exception) as failure:
        read_delimited(spark, folder, SCHEMA).collect()
    assert "LongLineError" in str(failure.value) and "4 fields" in str(failure.value)
    kept = read_delimited(spark, folder, with_extras(SCHEMA, FIELDS, LINE), long_lines="keep")
    odd = {(r.a, r[FIELDS]) for r in kept.collect() if r[FIELDS] != 3}
    assert odd == {("3", 2), ("6", 4)}


def test_zip_member_is_read_in_place(spark):
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    archive = os.path.join(folder, "x.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("2025_A.csv", ("\n".join(LINES) + "\n").encode("iso-8859-1"))
        z.writestr("2025_B.csv", ("\n".join(LINES[:2]) + "\n").encode("iso-8859-1"))
    a = read_zip_members(spark, archive, ["2025_A.csv"], SCHEMA).collect()
    b = read_zip_members(spark, archive, ["2025_B.csv"], SCHEMA).collect()
    assert len(a) == 5 and [tuple(r) for r in b] == [("001", 'São "x"; y', "c:\\")]


def test_long_fields_and_rows_load_and_no_mode_drops_fields(spark, tmp_path):
    # Made-up lines: a long field in a short line, a row of 9 MB, and one field too many.
    path = tmp_path / "long.csv"
    path.write_text("a;b;c\n" + "x" * 200_000 + ";1\n" + "y" * 9_000_000 + ";2;3\n1;2;3;4\n")
    kept = read_delimited(spark, str(path), with_extras(SCHEMA, FIELDS, LINE), long_lines="keep")
    assert sorted((len(r.a), r[FIELDS]) for r in kept.collect()) == [(1, 4), (200_000, 2), (9_000_000, 3)]
    assert kept.where(F.col(FIELDS) > 3).first()[LINE] == "1;2;3;4"
    with pytest.raises(Exception, match="_line"):
        read_delimited(spark, str(path), SCHEMA, long_lines="keep").collect()


def test_long_files_are_read_piece_by_piece():
    # Made-up rows, 24 MB of them.
    raw = io.BytesIO(b"a;b\n" + b'"1";"some; \ntext"\n' * 1_300_000)
    batches = parse_delimited(raw, ["a", "b"])
    rows = next(batches).num_rows
    assert raw.tell() < 10_000_000
    assert rows + sum(b.num_rows for b in batches) == 1_300_000


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 50])
def test_pieces_end_where_rows_end(monkeypatch, piece):
    # Made-up lines: stray quotes, doubled quotes and line breaks in quotes, blank and short lines, no final line break.
    text = b'"a\r\n1"2;x\n"q""\n;";"\r\n"\r\n\n3;4"5\r"6"7"\n;"8'

    def rows():
        return sorted(tuple(r.values()) for b in parse_delimited(io.BytesIO(text), ["a", "b"]) for r in b.to_pylist())

    whole = rows()
    assert whole == sorted([('1"2', "x"), ('q"\n;', "\r\n"), ("3", '4"5'), ('67"', ""), ("", "8")])
    monkeypatch.setattr(delimited, "PIECE", piece)
    assert rows() == whole
