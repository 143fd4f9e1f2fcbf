"""Workbook decoding: exact round trips of small workbooks built by the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import types as T

from ledgerline import jobs
from ledgerline.contract import SALES
from ledgerline.sources import workbooks
from tests.xlsx_maker import workbook

HEADERS = list(SALES.sheet_headers)


def serial_1900(day: dt.date) -> int:
    return (day - dt.date(1899, 12, 30)).days


def serial_1904(day: dt.date) -> int:
    return (day - dt.date(1904, 1, 1)).days


def header_cells(row: int, order: list[str]) -> dict:
    return {(row, c): h for c, h in enumerate(order, 1)}


# Invented sales rows; the layouts mimic what landed workbooks look like.
SHUFFLED = ["Region", "ID", "Date", "City", "Remarks", "Category", "Product", "Qty", "UnitPrice", "TotalPrice"]


def book_one() -> bytes:
    """ReadMe first, a title line above the header, shuffled columns, an empty row, mixed cell kinds."""
    pos = {h: i for i, h in enumerate(SHUFFLED, 1)}
    cells = {(1, 1): "Food sales, March"}
    cells.update(header_cells(2, SHUFFLED))
    cells.update(
        {
            (3, pos["ID"]): ("inline", "SO01-00000001"),
            (3, pos["Date"]): ("date", serial_1900(dt.date(2025, 3, 4))),
            (3, pos["Region"]): "Norland",
            (3, pos["City"]): ("rich", ["Cask", "field"]),
            (3, pos["Category"]): "Granola",
            (3, pos["Product"]): "Honey Oat Cluster",
            (3, pos["Qty"]): 12.0,
            (3, pos["UnitPrice"]): 3.5,
            (3, pos["TotalPrice"]): ("formula", "H3*I3", 42.0),
            (3, pos["Remarks"]): "ignored",
            (5, pos["ID"]): "SO01-00000002",
            (5, pos["Date"]): "3/5/2025",
            (5, pos["Qty"]): ("bool", True),
            (5, pos["UnitPrice"]): ("error", "#DIV/0!"),
            (5, pos["TotalPrice"]): 0.1,
        }
    )
    return workbook({"ReadMe": {(1, 1): "about this file"}, "FoodSales": cells})


def book_two() -> bytes:
    """The 1904 date system, a custom date style, header on the first row, a named sheet."""
    cells = header_cells(1, HEADERS)
    cells.update(
        {
            (2, 1): "SO02-00000001",
            (2, 2): ("custom_date", serial_1904(dt.date(2024, 12, 31))),
            (2, 3): "Ostvale ",
            (2, 4): "Marrowby",
            (2, 5): "Jerky",
            (2, 6): "Café Strips",
            (2, 7): 2,
            (2, 8): 1.005,
            (2, 9): 2.01,
        }
    )
    return workbook({"Sales 2024": cells, "ReadMe": {}}, date1904=True)


def book_without_sheet() -> bytes:
    return workbook({"ReadMe": {(1, 1): "no sales here"}})


def book_with_bad_header() -> bytes:
    cells = header_cells(2, [h if h != "Qty" else "qty" for h in HEADERS] + ["Remarks"])
    cells[(3, 1)] = "SO04-00000001"
    return workbook({"FoodSales": cells})


FILES = [
    (1, "landing/one.xlsx", book_one(), None, 1),
    (2, "landing/two (copy).xlsx", book_two(), "Sales 2024", 0),
    (3, "landing/[three].xlsx", book_without_sheet(), None, None),
    (4, "landing/four.xlsx", book_with_bad_header(), None, None),
    (5, "landing/broken.xlsx", b"not a zip file", None, None),
]


@pytest.fixture(scope="module")
def landed(spark):
    when = dt.datetime(2025, 6, 1)
    files = spark.createDataFrame(
        [(i, path, when, len(content), bytearray(content)) for i, path, content, _, _ in FILES],
        "file_id bigint, path string, modified_at timestamp, length bigint, content binary",
    )
    manifest = spark.createDataFrame(
        [(i, path, "workbook", sheet, header, when, "test") for i, path, _, sheet, header in FILES],
        T.StructType(
            [
                T.StructField("file_id", T.LongType()),
                T.StructField("file_path", T.StringType()),
                T.StructField("kind", T.StringType()),
                T.StructField("sheet_name", T.StringType()),
                T.StructField("header_row", T.IntegerType()),
                T.StructField("received_at", T.TimestampType()),
                T.StructField("source", T.StringType()),
            ]
        ),
    )
    return files, manifest


def test_scan_decodes_rows_exactly(landed):
    files, manifest = landed
    rows = workbooks.sheet_rows_of(workbooks.scan_workbooks(files, manifest)).collect()
    got = sorted(tuple(r) for r in rows)
    empty = [None] * len(HEADERS)
    assert got == [
        (1, 3, "SO01-00000001", "2025-03-04", "Norland", "Caskfield", "Granola",
         "Honey Oat Cluster", "12", "3.5", "42"),
        (1, 4, *empty),
        (1, 5, "SO01-00000002", "3/5/2025", None, None, None, None, "True", None, "0.1"),
        (2, 2, "SO02-00000001", "2024-12-31", "Ostvale ", "Marrowby", "Jerky", "Café Strips",
         "2", "1.005", "2.01"),
    ]


def test_failed_scans_name_the_reason(landed):
    files, manifest = landed
    scan = workbooks.scan_workbooks(files, manifest)
    failures = {r.file_id: r.error for r in workbooks.scan_status(scan).where("error is not null").collect()}
    assert set(failures) == {3, 4, 5}
    assert "FoodSales" in failures[3]
    assert "Qty" in failures[4]


def test_header_checks(landed):
    files, manifest = landed
    checks = {r.file_id: r for r in workbooks.header_checks(files, manifest).collect()}
    assert checks[1].ok and checks[1].extra == ["Remarks"] and checks[1].missing == []
    assert checks[1].found == SHUFFLED
    assert checks[2].ok and checks[2].extra == []
    assert not checks[3].sheet_found and checks[3].missing == HEADERS and checks[3].found == []
    assert checks[4].sheet_found and not checks[4].ok
    assert checks[4].missing == ["Qty"] and checks[4].extra == ["qty", "Remarks"]
    assert not checks[5].ok and checks[5].missing == HEADERS


def with_part(content: bytes, name: str, part: bytes) -> bytes:
    """The workbook with one of its parts replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for item in old.namelist():
            new.writestr(item, part if item == name else old.read(item))
    return out.getvalue()


def sales_book(number: int, rows: int = 1, date=45720) -> bytes:
    """A plain workbook with invented sales."""
    cells = header_cells(2, HEADERS)
    for k in range(rows):
        values = [f"SO{number:02d}-{k}", ("date", date), "Norland", "Caskfield", "Granola", "Oat Bar", 2, 1.5, 3]
        cells.update({(3 + k, c): v for c, v in enumerate(values, 1)})
    return workbook({"FoodSales": cells})


# deliberately damaged copies of a good workbook, each in another part
DAMAGED = {
    "cut.xlsx": sales_book(1)[:900],
    "strings.xlsx": with_part(sales_book(2), "xl/sharedStrings.xml", b"<sst><si>"),
    "styles.xlsx": with_part(sales_book(3), "xl/styles.xml", b"\x00\x01"),
    "sheet.xlsx": with_part(sales_book(4), "xl/worksheets/sheet1.xml", b"<worksheet><sheetData><row"),
    "dates.xlsx": sales_book(5, date=10**12),
}


def test_damaged_workbooks_are_refused_and_the_others_load(spark, tiny_tables, tmp_path):
    folder = tmp_path / "store [north] #1"
    (folder / "sub").mkdir(parents=True)
    books = DAMAGED | {"good [1].xlsx": sales_book(6, 2), "header only.xlsx": sales_book(7, 0), "sub/again.xlsx": sales_book(6, 3)}
    for name, content in books.items():
        (folder / name).write_bytes(content)
    target, result = jobs.load_workbook_folder(spark, tiny_tables, str(folder), "FoodSales", 1)
    paths, _ = workbooks.workbooks_in(spark, str(folder))
    names = {r.file_id: r.path.split("#1/")[1] for r in paths.select("file_id", "path").collect()}
    audit = {names[r.file_id]: tuple(r)[1:] for r in result.audit.collect()}
    assert audit == {name: (0, None, None, None, 0, "rejected", "scan_failed") for name in DAMAGED} | {
        "good [1].xlsx": (2, 0, 0, 2, 2, "loaded", None),
        "header only.xlsx": (0, 0, 0, 0, 0, "loaded", None),
        "sub/again.xlsx": (3, 0, 0, 3, 1, "loaded", None),
    }
    stored = spark.table(f"{target}_load_audit").drop("load_id").collect()
    assert sorted(stored, key=lambda r: r.file_id) == sorted(result.audit.collect(), key=lambda r: r.file_id)
    reasons = spark.table(f"{target}_scan_failures").collect()
    assert {names[r.file_id] for r in reasons} == set(DAMAGED) and all(r.error for r in reasons)
    added = spark.table(target).where("id like 'SO06-%'").count()
    assert added == 3


def test_workbook_loads_agree(spark, tiny_tables):
    audit = {r.file_id: r for r in jobs.workbook_load_audit_by_file(spark, tiny_tables).collect()}
    before = spark.read.parquet(f"{tiny_tables}/food_sales.parquet").count()
    loaded = jobs.load_workbooks_to_fact(spark, tiny_tables)
    assert loaded.count() == before + sum(r.rows_inserted for r in audit.values())
    files = spark.read.parquet(f"{tiny_tables}/workbook_files.parquet").select("file_id").collect()
    assert set(audit) == {r.file_id for r in files}
    everything = jobs.load_all_sources_to_fact(spark, tiny_tables)
    rows_only = jobs.load_sheet_rows_to_fact(spark, tiny_tables)
    ids = rows_only.select("id").unionByName(loaded.select("id")).distinct()
    assert sorted(r.id for r in everything.select("id").collect()) == sorted(r.id for r in ids.collect())
