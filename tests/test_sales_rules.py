"""Rules of cleaning, loading and summaries on small invented inputs, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.contract import SALES, LoadError
from ledgerline.functions.parse import is_fractional, parse_date, parse_whole
from ledgerline.operators.cleaning import clean
from ledgerline.session import fresh_folder, unique_name
from ledgerline.sources import tables as stored

SALE = "category string, region string, totalprice decimal(18,2)"


def test_whole_numbers_of_any_size(spark):
    cases = {
        "12": (12, False),
        "12.0": (12, False),
        "12.50": (None, True),
        "1e22": (None, False),
        "-1e23": (None, False),
        "1e-19": (None, True),
        "0e-5": (0, False),
        "1200e-2": (12, False),
        "125e-1": (None, True),
        "1.25e2": (125, False),
        " 125e-1  ": (None, True),
        "\t125e-1": (None, False),
        "125e-1\n": (None, False),
        "\u00a012": (None, False),
        "many": (None, False),
        None: (None, False),
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    got = rows.select("t", parse_whole(F.col("t")), is_fractional(F.col("t"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases


def test_dates_end_where_the_text_ends(spark):
    day = dt.date(2025, 3, 4)
    cases = {"2025-03-04": day, "2025-03-04\n": None, "3/4/2025": day, "3/4/2025\n": None, "2025-03-04T10:00:00\n": None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    assert dict(map(tuple, rows.select("t", parse_date(F.col("t"))).collect())) == cases


def test_further_date_notations(spark):
    day = dt.date(2025, 3, 4)
    cases = {"04.03.2025": day, "2025-03-04": day, "3/4/2025": day, "25/3/2025": dt.date(2025, 3, 25), "31.02.2025": None, "soon": None, None: None}
    texts = spark.createDataFrame([(t,) for t in cases], "t string")
    formats = ("dd.MM.yyyy", "d/M/yyyy")
    assert dict(map(tuple, texts.select("t", parse_date(F.col("t"), formats)).collect())) == cases
    # a made-up sheet row whose date only the wider contract reads
    row = (1, 1, "a", "04.03.2025", "Norland", "Caskfield", "Granola", "Oat", "1", "2.00", "2.00")
    raw = spark.createDataFrame([row], ["file_id", "sheet_row", *SALES.sheet_headers])
    assert clean(raw).count() == 0
    assert clean(raw, replace(SALES, date_formats=formats)).first().date == day


def sheet(file_id: int, number: int, qty: str, price: str = "1.50") -> tuple:
    return (file_id, number, f"S{file_id}-{number}", "2025-03-04", "Norland", "Caskfield", "Granola", "Oat Bar", qty, price, price)


def test_files_with_unusable_quantities_are_left_out(spark):
    rows = [
        sheet(1, 1, "2"), sheet(1, 2, "3"), sheet(1, 2, "3"),
        sheet(2, 1, "2"), sheet(2, 2, "0.5"),
        sheet(3, 1, "2"), sheet(3, 2, "1e22"),
        sheet(4, 1, "2"), sheet(4, 2, "1e22", "-1"),
        sheet(5, 1, "-1e23"), sheet(5, 2, "2"),
    ]
    columns = ["file_id bigint", "sheet_row int", *[f"{h} string" for h in SALES.sheet_headers]]
    kept = clean(spark.createDataFrame(rows, ", ".join(columns))).select("file_id", "sheet_row").collect()
    assert sorted(map(tuple, kept)) == [(1, 1), (1, 2), (4, 1), (5, 2)]


def test_a_stage_cannot_be_the_target_or_another_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS default")
    name = unique_name("fact")
    stored.ensure_table(spark, name)
    sale = [("a", dt.date(2025, 1, 1), "r", "c", "k", "p", 1, Decimal(1), Decimal(1))]
    stored.append_rows(spark.createDataFrame(sale, SALES.schema()), name)
    other = unique_name("other")
    spark.sql(f"CREATE TABLE {other} (x int) USING parquet")
    for stage in (name, name.upper(), f"default.{name}", f"DEFAULT.{name}", f"spark_catalog.default.{name}", other):
        for target in (name, f"default.{name}", f"spark_catalog.default.{name.upper()}"):
            with pytest.raises(LoadError):
                stored.create_stage(spark, target, stage)
    assert spark.table(name).count() == 1


def test_a_load_stopped_twice_ends_like_one_run(spark, tiny_tables):
    target, resumed = jobs.stopped_and_resumed_load(spark, tiny_tables)
    whole, once = jobs.run_sheet_load(spark, tiny_tables)
    assert sorted(map(tuple, spark.table(target).collect()), key=str) == sorted(map(tuple, spark.table(whole).collect()), key=str)
    assert sorted(map(tuple, resumed.audit.collect()), key=str) == sorted(map(tuple, once.audit.collect()), key=str)


def test_lookups_skip_most_of_a_clustered_table(spark, large_tables):
    sales = spark.read.parquet(f"{large_tables}/food_sales.parquet")
    path = fresh_folder(spark, "clustered")
    stored.write_clustered(sales, path)
    laid = stored.read_clustered(spark, path)
    files = laid.select(F.input_file_name()).distinct().count()
    lookups = [
        {"dates": ("2025-03-01", "2025-03-31")},
        {"region": "Norland"},
        {"city": "Caskfield"},
        {"category": "Granola", "product": "Honey Oat Cluster"},
    ]
    for wanted in lookups:
        plan = stored.lookup(laid, **wanted)._jdf.queryExecution().toString()
        folders = plan.split("PartitionFilters: [")[1].split("]")[0]
        assert folders or "city" in wanted
        # dictionaries and Bloom filters keep readers out of row groups without the value, so those with a match are read
        hits = laid.withColumn("file", F.input_file_name())
        for column, value in wanted.items():
            hits = hits.where(F.col("date").between(*value)) if column == "dates" else hits.where(F.col(column) == value)
        assert hits.select("file").distinct().count() < files / 2, wanted
        assert stored.lookup(laid, **wanted).count() == stored.lookup(sales, **wanted).count()
    indexed = duckdb.sql(
        f"SELECT path_in_schema, count(coalesce(bloom_filter_offset, dictionary_page_offset)) = count(*) FROM parquet_metadata('{path}/*/*/*/*.parquet') "
        "WHERE path_in_schema IN ('region', 'city', 'category', 'product') GROUP BY 1"
    ).fetchall()
    assert len(indexed) == 4 and all(complete for _, complete in indexed)
