"""Sales sheets as CSV and Parquet files: what is read, and what is refused."""

from __future__ import annotations

import datetime as dt
import io
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline import jobs
from ledgerline.contract import SALES
from ledgerline.sources.sheet_files import scan_sheet_files

HEAD = ",".join(SALES.sheet_headers)
LINE = "S1,2025-03-04,Norland,Caskfield,Granola,Oat Bar,2,1.50,3.00"


def parquet(**columns) -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out)
    return out.getvalue()


def sale_columns(**other) -> dict:
    text = {name: pa.array([value]) for name, value in zip(SALES.sheet_headers, LINE.split(","))}
    return text | other


def scan(spark, files: dict[str, tuple[str, bytes | None]]) -> tuple[dict, dict]:
    """Rows and error of each file, by name."""
    names = list(files)
    df = spark.createDataFrame([(n, *files[name]) for n, name in enumerate(names)], "file_id bigint, format string, content binary")
    rows, errors = {name: [] for name in names}, {}
    for r in scan_sheet_files(df).orderBy("file_id", "sheet_row").collect():
        if r["kind"] == "row":
            rows[names[r["file_id"]]].append(tuple(r[h] for h in SALES.sheet_headers))
        else:
            errors[names[r["file_id"]]] = r["error"]
    return rows, errors


def test_csv_forms(spark):
    expected = tuple(LINE.split(","))
    quoted = ",".join(f'"{c}"' for c in expected)
    turned = ",".join(reversed(SALES.sheet_headers)) + "\n" + ",".join(reversed(expected))
    long = "x" * 300_000
    files = {
        "plain": f"{HEAD}\n{LINE}\n",
        "mark and carriage returns": f"﻿{HEAD}\r\n{LINE}\r\n",
        "line breaks in quotes": f'Remarks,{HEAD}\n"a, ""b""\nc",{quoted}\n',
        "other order": turned,
        "long remark": f"{HEAD},Remarks\n{LINE},{long}\n",
    }
    rows, errors = scan(spark, {name: ("csv", text.encode()) for name, text in files.items()})
    assert rows == {name: [expected] for name in files} and not any(errors.values())


def test_parquet_values_become_text(spark):
    moment = dt.datetime(2025, 3, 4, 23, 59, tzinfo=dt.timezone.utc)
    files = {
        "floats": parquet(**sale_columns(Qty=pa.array([2.0]), UnitPrice=pa.array([1.5], pa.float32()), TotalPrice=pa.array([3.25]))),
        "decimals": parquet(**sale_columns(UnitPrice=pa.array([Decimal("1.50")]), TotalPrice=pa.array([Decimal("30.00")]))),
        "times": parquet(**sale_columns(ID=pa.array([70]), Date=pa.array([moment], pa.timestamp("ns", "America/New_York")))),
        "dates": parquet(**sale_columns(Date=pa.array([moment.date()]), Other=pa.array([[1]]))),
        "nothing": parquet(**sale_columns(Qty=pa.array([None], pa.float64()), Date=pa.array([None], pa.date32()))),
    }
    rows, errors = scan(spark, {name: ("parquet", content) for name, content in files.items()})
    assert not any(errors.values())
    got = {name: dict(zip(SALES.sheet_headers, r[0])) for name, r in rows.items()}
    assert (got["floats"]["Qty"], got["floats"]["UnitPrice"], got["floats"]["TotalPrice"]) == ("2", "1.5", "3.25")
    assert (got["decimals"]["UnitPrice"], got["decimals"]["TotalPrice"]) == ("1.5", "30")
    assert (got["times"]["ID"], got["times"]["Date"]) == ("70", "2025-03-04")
    assert got["dates"]["Date"] == "2025-03-04"
    assert got["nothing"]["Qty"] is None and got["nothing"]["Date"] is None


def test_damaged_files_fail_alone(spark):
    whole = parquet(**sale_columns())
    files = {
        "good": ("csv", f"{HEAD}\n{LINE}".encode()),
        "open quote": ("csv", f'{HEAD}\n{LINE}\n"S2,2025'.encode()),
        "too long a row": ("csv", f"{HEAD}\n{LINE},more\n".encode()),
        "other encoding": ("csv", f"{HEAD}\nS2,Crème\n".encode("latin-1")),
        "misspelt header": ("csv", f"{HEAD.replace('Qty', 'qty')}\n{LINE}".encode()),
        "empty": ("csv", b""),
        "missing": ("csv", None),
        "cut off": ("parquet", whole[: len(whole) // 2]),
        "unknown": ("orc", whole),
    }
    rows, errors = scan(spark, files)
    assert {name for name, error in errors.items() if error is None} == {"good"}
    assert [name for name, r in rows.items() if r] == ["good"]


def test_load_of_delivered_sheets(spark, tiny_tables):
    target, load = jobs.run_sheet_file_load(spark, tiny_tables)
    audit = {r["file_id"]: r for r in load.audit.collect()}
    files = jobs.read(spark, tiny_tables, "sheet_files")
    assert len(audit) == files.count()
    stored = jobs.read(spark, tiny_tables, "food_sales")
    assert spark.table(target).count() == stored.count() + load.rows_inserted
    assert spark.table(target).select("id").distinct().count() == spark.table(target).count()
    assert stored.exceptAll(spark.table(target)).count() == 0
