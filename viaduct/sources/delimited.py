"""All-text reader for delimited exports, plain or inside ZIP archives.

Spark's CSV reader turns a quoted CRLF into LF and reads '' as NULL, so it
cannot keep export values byte for byte. This source parses with Arrow's CSV
reader instead, inside Spark tasks: one input partition per file or per ZIP
member (neither a deflate stream nor a file with quoted line breaks can be
split), decoded on the executors and streamed as Arrow record batches, never
unpacked to disk and never passed through the driver. A task holds one piece of
whole rows at a time, however long its file is: Arrow's own streaming reader
would load dozens of blocks ahead.

Fields bind by position; header names are ignored. A short line is padded with
''. A line with more fields than the schema either fails the read
(``long_lines="fail"``) or is kept with its text (``long_lines="keep"``, which
needs the column ``_line``, so that no field is lost). A row may take up to
``block_size`` bytes, 64 MiB unless a read asks for more.
Besides the data columns, a schema may ask for these columns:

* ``_fields`` (int): number of fields found on the line;
* ``_line`` (string): raw text of a line whose field count is not the schema's;
* ``_source`` (string): the file, or ``archive!member``, the row came from.
"""

from __future__ import annotations

import codecs
import csv
import io
import json
import re
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FIELDS, LINE, SOURCE = "_fields", "_line", "_source"
EXTRA_COLUMNS = (FIELDS, LINE, SOURCE)
FORMAT = "viaduct_delimited"
BLOCK_SIZE = 1 << 26
#: Bytes that are read and parsed at a time, unless a row is longer.
PIECE = 1 << 22


class LongLineError(ValueError):
    """A line carries more fields than the declared schema."""


def _odd_rows(lines: list[str], columns: list[str], sep: str) -> Iterator[tuple[list[str], int, str]]:
    csv.field_size_limit((1 << 31) - 1)  # fields are as long as their row allows
    for text in lines:
        for fields in csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True):
            yield fields, len(fields), text


def whole_rows(raw: io.RawIOBase | io.BufferedIOBase, sep: str, encoding: str, header: bool, block_size: int) -> Iterator[str]:
    """The text in pieces that end where a row ends; the first holds the header line, which is skipped as it is, quotes or not."""
    # A quote opens a quoted field only at its start; what follows the closing one is plain text.
    field = rf'(?:"[^"]*+")*+(?!")[^{re.escape(sep)}\r\n]*+'
    rows = re.compile(rf"(?:(?:{field}{re.escape(sep)})*+{field}[\r\n])*+")
    decoder = codecs.getincrementaldecoder(encoding)()
    rest, first = "", True
    while data := raw.read(max(PIECE, len(rest))):
        rest += decoder.decode(data)
        rest = rest.removeprefix("\ufeff") if first else rest
        line = re.search(r"[\r\n]", rest) if first and header else None
        begin = line.end() if line else 0
        end = rows.match(rest, begin).end() if line or not (first and header) else 0
        if end > begin:
            yield rest[:end]
            rest, first = rest[end:], False
        elif len(rest) - begin > block_size:
            raise ValueError(f"a row takes more than {block_size} bytes")
    rest += decoder.decode(b"", True)
    if rest or first:
        yield rest


def parse_delimited(
    raw: io.RawIOBase | io.BufferedIOBase,
    columns: list[str],
    *,
    sep: str = ";",
    encoding: str = "iso-8859-1",
    header: bool = True,
    long_lines: str = "fail",
    source: str = "",
    extras: tuple[str, ...] = (),
    block_size: int = BLOCK_SIZE,
):
    """Yields Arrow record batches of ``columns`` (all strings) plus the requested extras."""
    import pyarrow as pa
    import pyarrow.csv as pc

    if long_lines == "keep" and LINE not in extras:
        raise ValueError(f"keeping long lines needs the column {LINE}, which holds their surplus fields")
    n = len(columns)
    odd: list[str] = []
    too_long: list[tuple[int, str]] = []

    def handler(row) -> str:
        # Arrow ignores exceptions raised here, so long lines are noted and
        # raised after the batch.
        if row.actual_columns > n and long_lines == "fail":
            too_long.append((row.actual_columns, row.text))
        else:
            odd.append(row.text)
        return "skip"

    def check_long() -> None:
        if too_long:
            fields, text = too_long[0]
            raise LongLineError(f"{source}: line with {fields} fields, {n} declared: {text!r}")

    def finish(batch_cols: dict[str, pa.Array], size: int, fields, lines) -> pa.RecordBatch:
        out = dict(batch_cols)
        if FIELDS in extras:
            out[FIELDS] = pa.array(fields if fields is not None else [n] * size, pa.int32())
        if LINE in extras:
            out[LINE] = pa.array(lines if lines is not None else [None] * size, pa.string())
        if SOURCE in extras:
            out[SOURCE] = pa.array([source] * size, pa.string())
        return pa.RecordBatch.from_pydict(out)

    def flush_odd() -> Iterator[pa.RecordBatch]:
        if not odd:
            return
        parsed = list(_odd_rows(odd, columns, sep))
        odd.clear()
        cols = {c: [] for c in columns}
        counts, texts = [], []
        for fields, count, text in parsed:
            padded = (fields + [""] * n)[:n]
            for c, v in zip(columns, padded):
                cols[c].append(v)
            counts.append(count)
            texts.append(text)
        yield finish({c: pa.array(v, pa.string()) for c, v in cols.items()}, len(counts), counts, texts)

    parse_options = pc.ParseOptions(
        delimiter=sep, quote_char='"', double_quote=True, escape_char=False,
        newlines_in_values=True, invalid_row_handler=handler,
    )
    convert_options = pc.ConvertOptions(
        column_types={c: pa.string() for c in columns}, strings_can_be_null=False, quoted_strings_can_be_null=False
    )
    skipped = 1 if header else 0
    for text in whole_rows(raw, sep, encoding, header, block_size):
        data = text.encode()
        # The whole piece is one block.
        read_options = pc.ReadOptions(use_threads=False, skip_rows=skipped, column_names=columns, block_size=len(data) + 1)
        table = pc.read_csv(pa.BufferReader(data), read_options, parse_options, convert_options)
        skipped = 0
        check_long()
        for batch in table.to_batches():
            if batch.num_rows:
                yield finish({c: batch.column(c) for c in columns}, batch.num_rows, None, None)
        yield from flush_odd()


def _plain(path: str) -> str:
    """A local path without Hadoop's 'file:' in front, which pyarrow doesn't take; other paths as they are."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


def open_file(path: str):
    """A seekable binary file on any filesystem pyarrow knows (local, HDFS, S3, ...)."""
    from pyarrow import fs

    path = _plain(path)
    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return filesystem.open_input_file(inner)


def list_files(path: str) -> list[str]:
    """The data files of a folder, by name, or a single file, on any filesystem pyarrow knows."""
    from pyarrow import fs

    path = _plain(path)
    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    info = filesystem.get_file_info(inner)
    if info.type == fs.FileType.Directory:
        found = filesystem.get_file_info(fs.FileSelector(inner, recursive=True))
        names = sorted(f.path for f in found if f.type == fs.FileType.File and not f.base_name.startswith((".", "_")))
        prefix = path[: len(path) - len(inner)] if "://" in path else ""
        return [prefix + p for p in names]
    return [path]


class _Input(InputPartition):
    def __init__(self, path: str, member: str | None):
        super().__init__((path, member))
        self.path = path
        self.member = member


class DelimitedReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.options = options
        self.extras = tuple(f.name for f in schema.fields if f.name in EXTRA_COLUMNS)
        self.columns = [f.name for f in schema.fields if f.name not in EXTRA_COLUMNS]

    def partitions(self):
        paths = json.loads(self.options["paths"]) if "paths" in self.options else [self.options["path"]]
        members = json.loads(self.options["members"]) if "members" in self.options else None
        parts = []
        for p in paths:
            if members is not None:
                parts.extend(_Input(p, m) for m in members)
            else:
                parts.extend(_Input(f, None) for f in list_files(p))
        return parts

    def read(self, partition: _Input):
        opts = self.options
        kwargs = dict(
            sep=opts.get("sep", ";"),
            encoding=opts.get("encoding", "iso-8859-1"),
            header=opts.get("header", "true").lower() == "true",
            long_lines=opts.get("long_lines", "fail"),
            block_size=int(opts.get("block_size", BLOCK_SIZE)),
            extras=self.extras,
        )
        names = [f.name for f in self.schema.fields]
        with open_file(partition.path) as handle:
            if partition.member is None:
                batches = parse_delimited(handle, self.columns, source=partition.path, **kwargs)
                yield from (b.select(names) for b in batches)
            else:
                with zipfile.ZipFile(handle) as archive, archive.open(partition.member) as stream:
                    source = f"{partition.path}!{partition.member}"
                    batches = parse_delimited(stream, self.columns, source=source, **kwargs)
                    yield from (b.select(names) for b in batches)


class DelimitedSource(DataSource):
    """``spark.read.format("viaduct_delimited").schema(all_text_schema)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("the delimited source needs an explicit all-text schema")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return DelimitedReader(schema, self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(DelimitedSource)


def with_extras(schema: T.StructType, *extras: str) -> T.StructType:
    types = {FIELDS: T.IntegerType(), LINE: T.StringType(), SOURCE: T.StringType()}
    return T.StructType(list(schema.fields) + [T.StructField(e, types[e], True) for e in extras])


def read_delimited(
    spark: SparkSession,
    paths: list[str] | str,
    schema: T.StructType,
    *,
    sep: str = ";",
    encoding: str = "iso-8859-1",
    header: bool = True,
    long_lines: str = "fail",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Rows of plain delimited files (files or folders), all text, bound by position."""
    register(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.format(FORMAT).schema(schema)
        .option("paths", json.dumps(paths)).option("sep", sep).option("encoding", encoding)
        .option("header", str(header).lower()).option("long_lines", long_lines)
        .option("block_size", block_size)
        .load()
    )


def read_zip_members(
    spark: SparkSession,
    archives: list[str] | str,
    members: list[str],
    schema: T.StructType,
    *,
    sep: str = ";",
    encoding: str = "iso-8859-1",
    header: bool = True,
    long_lines: str = "fail",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Rows of the named CSV members of ZIP archives, read in place, all text, by position."""
    register(spark)
    archives = [archives] if isinstance(archives, str) else list(archives)
    return (
        spark.read.format(FORMAT).schema(schema)
        .option("paths", json.dumps(archives)).option("members", json.dumps(members))
        .option("sep", sep).option("encoding", encoding)
        .option("header", str(header).lower()).option("long_lines", long_lines)
        .option("block_size", block_size)
        .load()
    )
