"""Distributed reading of landed workbooks.

The workbook bytes are dealt out to tasks and each task decodes its files with
:mod:`ledgerline.sources.xlsx` inside ``mapInPandas``, so decoding runs on the
executors in parallel and no workbook passes through the driver.  Every file
yields its rows plus one status row; the status rows tell which workbooks
failed and why, and carry the header texts for the header check.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import ledgerline
from ledgerline.contract import SALES
from ledgerline.session import fresh_folder
from ledgerline.sources.xlsx import read_sheet_table

# The decoding functions travel to the executors by value, so a job works even
# where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(ledgerline)

DEFAULT_SHEET = "FoodSales"
DEFAULT_HEADER_ROW = 1
SCAN_COLUMNS = ["file_id", "sheet_row", *SALES.sheet_headers]

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        *[T.StructField(h, T.StringType()) for h in SALES.sheet_headers],
        T.StructField("sheet_found", T.BooleanType()),
        T.StructField("found", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    headers = SALES.sheet_headers
    for batch in batches:
        for file_id, content, sheet, header_row in zip(
            batch["file_id"], batch["content"], batch["sheet_name"], batch["header_row"]
        ):
            table = read_sheet_table(bytes(content or b""), sheet, int(header_row), headers)
            none = [None] * len(headers)
            out = [(file_id, "status", None, *none, table.sheet_found, table.found, table.error)]
            out += [(file_id, "row", *row, None, None, None) for row in table.rows]
            yield pd.DataFrame(out, columns=SCAN_SCHEMA.fieldNames(), dtype=object)


def _with_layout(files: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Workbook bytes with the sheet name and header row the manifest registers."""
    if manifest is None:
        return files.select(
            "file_id",
            "content",
            F.lit(DEFAULT_SHEET).alias("sheet_name"),
            F.lit(DEFAULT_HEADER_ROW).alias("header_row"),
        )
    layout = manifest.groupBy("file_id").agg(
        F.first("sheet_name", ignorenulls=True).alias("sheet_name"),
        F.first("header_row", ignorenulls=True).alias("header_row"),
    )
    return files.join(layout, "file_id", "left").select(
        "file_id",
        "content",
        F.coalesce("sheet_name", F.lit(DEFAULT_SHEET)).alias("sheet_name"),
        F.coalesce("header_row", F.lit(DEFAULT_HEADER_ROW)).cast("int").alias("header_row"),
    )


# Workbook bytes per decoding task; also bounds the Arrow batch handed to Python.
TARGET_PARTITION_BYTES = 32 * 1024 * 1024


def spread_files(files: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal whole workbooks out to tasks in turn, so that none waits while another has several.

    The number of tasks comes from the stored ``length`` column: enough for
    about ``TARGET_PARTITION_BYTES`` each, and at least two per core of the
    cluster so small landings still decode in parallel, never more than one
    per file.
    """
    stats = sizes.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).first()
    count, total = int(stats["files"] or 0), int(stats["bytes"] or 0)
    parallel = 2 * files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, min(count, max(-(-total // TARGET_PARTITION_BYTES), parallel))))


def scan_workbooks(workbook_files: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Decode the sales sheet of every workbook: its rows plus one status row per file.

    Columns: file_id, kind ('row' or 'status'), sheet_row, the nine sheet
    headers as text, and for status rows sheet_found, found (header texts left
    to right) and error (null when the scan succeeded).
    """
    files = _with_layout(workbook_files.select("file_id", "content"), manifest)
    return spread_files(files, workbook_files).mapInPandas(_decode, SCAN_SCHEMA)


def workbooks_in(
    spark: SparkSession, folder: str, sheet: str = DEFAULT_SHEET, header_row: int = DEFAULT_HEADER_ROW
) -> tuple[DataFrame, DataFrame]:
    """The ``.xlsx`` files in and below ``folder``, and a manifest that gives all the same layout.

    The results suit :func:`scan_workbooks` and the load.  ``file_id`` numbers the
    files in the order of their paths, which is also the order in which they load.
    The list of paths is written to the shared work folder, so the numbers stay.
    Brackets and other special characters in names are taken as they are.
    """
    exact = re.sub(r"([\\\[\]{}*?^])", r"\\\1", folder)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    files = reader.load(exact)
    numbered = fresh_folder(spark, "workbook_paths")
    files.select("path").orderBy("path").withColumn("file_id", F.monotonically_increasing_id()).write.parquet(numbered)
    manifest = spark.read.parquet(numbered).select(
        "file_id",
        F.col("path").alias("file_path"),
        F.lit(sheet).alias("sheet_name"),
        F.lit(header_row).alias("header_row"),
        F.lit(None).cast("timestamp").alias("received_at"),
    )
    paths = manifest.select("file_id", F.col("file_path").alias("path"))
    return files.join(paths, "path").select("file_id", "path", "length", "content"), manifest


def sheet_rows_of(scan: DataFrame) -> DataFrame:
    """The decoded rows of successful scans, shaped like the landed sheet rows."""
    return scan.where("kind = 'row'").select(*SCAN_COLUMNS)


def scan_status(scan: DataFrame) -> DataFrame:
    """One row per workbook: file_id and error, the reason why its scan failed, or null."""
    return scan.where("kind = 'status'").select("file_id", "error")


def header_checks(workbook_files: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Per workbook: whether the sheet exists, its headers, the missing and the extra ones."""
    scan = scan_workbooks(workbook_files, manifest)
    required = F.array(*[F.lit(h) for h in SALES.sheet_headers])
    found = F.coalesce(F.col("found"), F.array().cast("array<string>"))
    status = scan.where("kind = 'status'")
    return status.select(
        "file_id",
        "sheet_found",
        found.alias("found"),
        F.filter(required, lambda h: ~F.array_contains(found, h)).alias("missing"),
        F.filter(found, lambda h: ~F.array_contains(required, h)).alias("extra"),
    ).withColumn("ok", F.col("sheet_found") & (F.size("missing") == 0))
