"""Distributed reading of sales sheets delivered as CSV or Parquet files.

Whole files are dealt out to tasks, as workbooks are, and every file gives its rows as
sheet text plus one status row, so the same cleaning and batch rules apply to all.  A
file that cannot be read, or lacks a required header, fails alone.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.contract import SALES, ReadError
from ledgerline.sources.workbooks import SCAN_SCHEMA, spread_files

# Remarks may be long; the default of the csv module refuses fields above 128 KB.
FIELD_LIMIT = 1 << 30


def csv_table(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of a UTF-8 CSV file; quoted fields may hold commas, quotes and line breaks.

    Rows that end early are filled up with nothing.  A row that is too long and a
    quote that never closes, as in a file that was cut off, are errors.
    """
    csv.field_size_limit(FIELD_LIMIT)
    rows = [row for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True) if row]
    if not rows:
        raise ReadError("no header")
    header = rows.pop(0)
    for number, row in enumerate(rows, 1):
        if len(row) > len(header):
            raise ReadError(f"row {number} has {len(row)} fields, the header {len(header)}")
    return header, [row + [None] * (len(header) - len(row)) for row in rows]


def column_text(values: pa.ChunkedArray) -> list[str | None]:
    """A typed column as a sheet would show it: no point in whole numbers, dates without time or zone."""
    kind = values.type
    if pa.types.is_timestamp(kind) or pa.types.is_date(kind):
        return pc.strftime(values.cast(pa.timestamp("us"), safe=False), format="%Y-%m-%d").to_pylist()
    if pa.types.is_decimal(kind):
        return [None if v is None else _plain(format(v, "f")) for v in values.to_pylist()]
    text = values.cast(pa.string()).to_pylist()
    return [None if v is None else _plain(v) for v in text] if pa.types.is_floating(kind) else text


def _plain(number: str) -> str:
    return number.rstrip("0").rstrip(".") if "." in number and "e" not in number else number


def parquet_table(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    table = pq.read_table(io.BytesIO(content))
    wanted = [i for i, name in enumerate(table.column_names) if name in SALES.sheet_headers]
    # columns that nobody asks for may have types without a text form
    texts = [column_text(table.column(i)) if i in wanted else [None] * table.num_rows for i in range(table.num_columns)]
    return table.column_names, [list(row) for row in zip(*texts)]


READERS = {"csv": csv_table, "parquet": parquet_table}


def read_sheet_file(content: bytes, kind: str) -> tuple[list[str], list[list[str | None]]]:
    """Header texts, and the rows' cells of the required headers in their order, or :class:`ReadError`."""
    if kind not in READERS:
        raise ReadError(f"unknown format {kind!r}")
    try:
        header, rows = READERS[kind](content)
    except (csv.Error, UnicodeDecodeError, pa.ArrowException, OSError, ValueError) as error:
        raise ReadError(f"unreadable {kind} file: {error}") from error
    missing = [name for name in SALES.sheet_headers if name not in header]
    if missing:
        raise ReadError(f"missing columns {missing}")
    places = [header.index(name) for name in SALES.sheet_headers]
    return header, [[row[place] for place in places] for row in rows]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    none = [None] * len(SALES.sheet_headers)
    for batch in batches:
        for file_id, kind, content in zip(batch["file_id"], batch["format"], batch["content"]):
            try:
                found, rows = read_sheet_file(bytes(content or b""), kind)
                out = [(file_id, "status", None, *none, True, found, None)]
                # the header is row 1 of the file
                out += [(file_id, "row", number, *row, None, None, None) for number, row in enumerate(rows, 2)]
            except ReadError as error:
                out = [(file_id, "status", None, *none, False, None, str(error))]
            yield pd.DataFrame(out, columns=SCAN_SCHEMA.fieldNames(), dtype=object)


def scan_sheet_files(files: DataFrame) -> DataFrame:
    """Decode every file of ``files`` (file_id, format, content); the result is that of a workbook scan."""
    sized = files.select("file_id", "format", "content", F.octet_length("content").alias("length"))
    return spread_files(sized.drop("length"), sized).mapInPandas(_decode, SCAN_SCHEMA)
