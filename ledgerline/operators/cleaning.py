"""Turning raw sheet rows (all text) into typed, validated fact rows.

The work is a chain of narrow projections and filters, fused by whole-stage code
generation.  The only shuffles are the removal of landing copies, keyed on
(file_id, sheet_row), and a per-file aggregate that decides which files are
rejected; that aggregate combines map-side, so one very large file does not land
in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.contract import SALES, ReadError, TableContract
from ledgerline.functions.parse import (
    INT_MAX,
    INT_MIN,
    double_of,
    fractional_of,
    money_of,
    number_text,
    out_of_range_of,
    parse_date,
    whole_of,
)
from ledgerline.functions.text import is_blank, strip, to_text

ROW_KEY = ("file_id", "sheet_row")


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fail unless every name is a column of ``df``, compared exactly (case and spaces)."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ReadError(f"missing columns {missing}; found {df.columns}")
    return df


def project(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Give columns their stored names."""
    return df.withColumnsRenamed(mapping)


def dedupe_rows(raw: DataFrame, keys: Iterable[str] = ROW_KEY) -> DataFrame:
    """One row per (file_id, sheet_row).

    Landing copies of a sheet row are identical in every column, so keeping any
    one row per key is exact.  Deduplicating on the key alone (rather than a
    ``distinct`` over every column) compares two small columns and lets column
    pruning drop the cells a job does not read before the shuffle.
    """
    return raw.dropDuplicates(list(keys))


def _raw(header: str) -> Column:
    return F.col(f"`{header}`")


def normalize_text(raw: DataFrame, contract: TableContract = SALES) -> dict[str, Column]:
    """Stored text forms: the key stripped, other text kept exactly; missing becomes 'nan'."""
    out = {}
    for header, name in contract.headers:
        if not isinstance(contract.types[name], T.StringType):
            continue
        text = to_text(header)
        out[name] = strip(text) if name == contract.key else text
    return out


def prepare(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Type every row and flag why it would be dropped, without dropping anything.

    Output columns: the row key, the stored columns (``qty`` as bigint, money as
    decimal(18,2)), ``qty_fractional``, the completeness flags ``no_<col>`` /
    ``blank_<col>``, ``incomplete``, the sign flags ``<col>_negative``,
    ``negative`` (only for complete rows), ``kept``, ``out_of_range`` and ``misfit``
    (a number that its column cannot hold, also in rows that are not kept).

    Three projections: the first tests each cell's shape once (texts, dates,
    the number text of each numeric cell); the second reads the numbers from
    those texts (typed values, plain doubles, the fractional and range tests);
    the third derives the flags by column name, so no regular expression or
    cast is evaluated twice for one cell and the generated code stays small.
    """
    require_columns(raw, contract.sheet_headers)
    texts = normalize_text(raw, contract)
    # First projection: stored texts, dates, and each numeric cell's number
    # text (one shape test per cell); the numeric readings derive from it.
    base: dict[str, Column] = {}
    for header, name in contract.headers:
        dtype = contract.types[name]
        if isinstance(dtype, T.StringType):
            base[name] = texts[name]
        elif isinstance(dtype, T.DateType):
            base[name] = parse_date(_raw(header), contract.date_formats)
        elif isinstance(dtype, (T.IntegerType, T.DecimalType)):
            base[f"_t_{name}"] = number_text(_raw(header))
        else:
            raise TypeError(f"unsupported column type {dtype} for {name}")
    typed = raw.select(*[F.col(k) for k in ROW_KEY], *[c.alias(n) for n, c in base.items()])
    cells: dict[str, Column] = {}
    numbers: list[str] = []
    int_cols: list[str] = []
    money_cols: list[str] = []
    for _, name in contract.headers:
        dtype = contract.types[name]
        text = F.col(f"_t_{name}")
        if isinstance(dtype, T.IntegerType):
            cells[name] = whole_of(text)
            cells[f"_num_{name}"] = double_of(text)
            cells[f"_frac_{name}"] = fractional_of(text)
            numbers.append(name)
            int_cols.append(name)
        elif isinstance(dtype, T.DecimalType):
            cells[name] = money_of(text, dtype.precision)
            cells[f"_num_{name}"] = double_of(text)
            cells[f"_oor_{name}"] = out_of_range_of(text)
            numbers.append(name)
            money_cols.append(name)
        else:
            cells[name] = F.col(name)
    parsed = typed.select(*[F.col(k) for k in ROW_KEY], *[c.alias(n) for n, c in cells.items()])

    def any_of(flags: Iterable[Column]) -> Column:
        out = F.lit(False)
        for flag in flags:
            out = out | flag
        return out

    flags: dict[str, Column] = {}
    for name in contract.not_null:
        # A number too large for the stored type is present, not missing: the
        # load refuses its batch as out of range instead of dropping the row.
        present = F.col(f"_num_{name}") if name in numbers else F.col(name)
        flags[f"no_{name}"] = present.isNull()
    for name in contract.not_blank:
        prefix = "no" if name == contract.key else "blank"
        flags[f"{prefix}_{name}"] = F.coalesce(is_blank(F.col(name)), F.lit(True))
    incomplete = any_of(flags.values())
    sign_flags = {
        f"{name}_negative": F.coalesce(F.col(f"_num_{name}") < 0, F.lit(False))
        for _, name in contract.non_negative
    }
    kept = ~incomplete & ~any_of(sign_flags.values())
    big_int = any_of(F.coalesce(F.col(f"_num_{n}") > INT_MAX, F.lit(False)) for n in int_cols)
    small_int = any_of(F.coalesce(F.col(f"_num_{n}") < INT_MIN, F.lit(False)) for n in int_cols)
    fractional = any_of(F.col(f"_frac_{n}") for n in int_cols)
    out_of_range = big_int | any_of(F.col(f"_oor_{n}") for n in money_cols)
    return parsed.select(
        *[F.col(k) for k in ROW_KEY],
        *[F.col(n) for n in cells if not n.startswith("_")],
        fractional.alias("qty_fractional"),
        *[c.alias(n) for n, c in flags.items()],
        incomplete.alias("incomplete"),
        *[c.alias(n) for n, c in sign_flags.items()],
        (~incomplete & ~kept).alias("negative"),
        kept.alias("kept"),
        (kept & out_of_range).alias("out_of_range"),
        (kept & big_int).alias("qty_out_of_range"),
        (fractional | small_int | out_of_range).alias("misfit"),
    )


def spread_rows(raw: DataFrame, keys: Iterable[str] = ROW_KEY) -> DataFrame:
    """Raw rows hash-partitioned on the row key.

    All copies of a sheet row meet in one partition, so deduplicating after
    this needs no further exchange; the rows of one large file still spread
    over every partition, since the key includes the sheet row.  The cell
    parsing that follows runs on the shuffled partitions, in parallel however
    the landed files are split.
    """
    return raw.repartition(*[F.col(k) for k in keys])


def typed_rows(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """``prepare`` over one copy of each sheet row.

    The rows are shuffled once on the row key, typed, then deduplicated within
    their partition: copies are identical, so they type identically.  A filter
    on a flag (``kept``, ``incomplete``...) then reads the deduplicating
    aggregate's output and stays above it; placed before the deduplication,
    Catalyst would push it down and inline every parsing expression into it,
    parsing each cell twice and generating much larger code.
    """
    return dedupe_rows(prepare(spread_rows(raw), contract))


def stored_columns(prepared: DataFrame, contract: TableContract = SALES) -> list[Column]:
    """The contract's columns in stored order and stored types."""
    return [
        F.col(name).try_cast(contract.types[name]).alias(name)
        if isinstance(contract.types[name], T.IntegerType)
        else F.col(name)
        for name in contract.columns
    ]


def refused_files(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Files in which a row holds a fractional quantity or a kept quantity out of range.

    Only the quantity is read from every row; the few rows whose quantity is
    suspect are typed in full.
    """
    suspect = F.lit(False)
    for header, name in contract.headers:
        if isinstance(contract.types[name], T.IntegerType):
            text = number_text(_raw(header))
            suspect = suspect | fractional_of(text) | (double_of(text) > INT_MAX)
    typed = prepare(raw.where(suspect), contract)
    return typed.where("qty_fractional OR qty_out_of_range").select("file_id").distinct()


def clean(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Typed, valid rows: complete, non-negative, from files without fractional or oversized quantities.

    Columns: file_id, sheet_row and the contract's stored columns.
    """
    prepared = typed_rows(raw, contract)
    return (
        prepared.where("kept")
        .join(refused_files(raw, contract), "file_id", "left_anti")
        .select(*[F.col(k) for k in ROW_KEY], *stored_columns(prepared, contract))
    )


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())
