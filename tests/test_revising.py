"""Corrections, withdrawn files, unified spellings and checked writes on small invented sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.contract import SALES
from ledgerline.plans import checked_writing, loading, revising
from ledgerline.session import fresh_folder, unique_name
from ledgerline.sources import tables

DAY = dt.date(2025, 3, 4)
SHEET = ", ".join(["file_id bigint", "sheet_row int", *[f"{h} string" for h in SALES.sheet_headers]])
MANIFEST = "file_id bigint, received_at timestamp, source string"


def sale(file_id: int, number: int, key: str, qty: str = "1", city: str | None = "Caskfield") -> tuple:
    return (file_id, number, key, "2025-03-04", "Norland", city, "Granola", "Oat Bar", qty, "1.50", "1.50")


@pytest.fixture
def target(spark) -> str:
    namespace = unique_name("revised")
    tables.ensure_namespace(spark, namespace, fresh_folder(spark, "warehouse"))
    name = f"{namespace}.food_sales"
    tables.ensure_table(spark, name, buckets=4)
    old = [("A", DAY, "Norland", "Caskfield", "Granola", "Oat Bar", 1, Decimal("1.50"), Decimal("1.50"), None)]
    tables.append_rows(spark.createDataFrame(old, spark.table(name).schema), name)
    return name


def manifest(spark, *files: tuple[int, int, str]):
    return spark.createDataFrame([(f, dt.datetime(2025, 4, day), source) for f, day, source in files], MANIFEST)


def rows(spark, name: str) -> dict:
    return {r["id"]: (r["qty"], r["file_id"]) for r in spark.table(name).collect()}


def test_last_accepted_batch_decides(spark, target):
    raw = spark.createDataFrame(
        # file 3 arrives before file 2, and file 4 is refused for its half unit
        [sale(2, 1, "A", "7"), sale(3, 1, "A", "5"), sale(3, 2, "B", "n/a"), sale(4, 1, "A", "9"), sale(4, 2, "C", "0.5")], SHEET
    )
    order = manifest(spark, (2, 9, "x"), (3, 8, "x"), (4, 10, "x"))
    revision = revising.apply_corrections(raw, order, target)
    assert rows(spark, target) == {"A": (7, 2), "B": (None, 3)}
    assert revision.changed.count() == 2
    place = tables.describe(spark, target)["Location"]
    assert revising.apply_corrections(raw, order, target).changed.count() == 0
    assert tables.describe(spark, target)["Location"] == place


def test_stop_before_publishing_keeps_the_old_rows(spark, target, monkeypatch):
    raw = spark.createDataFrame([sale(2, 1, "A", "7")], SHEET)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(revising, "publish_rows", stop)
        with pytest.raises(RuntimeError):
            revising.apply_corrections(raw, None, target)
    assert rows(spark, target) == {"A": (1, None)}
    revising.apply_corrections(raw, None, target)
    assert rows(spark, target) == {"A": (7, 2)}


def test_merge_leaves_stored_rows_where_they_are(spark, target):
    staged = loading.plan_load(spark.createDataFrame([sale(2, 1, "A"), sale(2, 2, "B")], SHEET), None).accepted
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inserts = loading.first_write_wins(staged, spark.table(target).select("id"), buckets=4)
        plan = inserts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = plan.splitlines()
    scan = next(n for n, step in enumerate(steps) if "Bucketed: true" in step)
    # from the join down to the table there are only a sort, a projection and a filter
    assert "Join" in plan and [step.split("- ")[1].split()[0] for step in steps[scan - 3 : scan]] == ["Sort", "Project", "Filter"]
    assert [r["id"] for r in inserts.collect()] == ["B"]


def test_withdrawn_files_give_way_to_the_next(spark, target):
    raw = spark.createDataFrame(
        [sale(2, 1, "A", "2"), sale(2, 2, "B", "2"), sale(2, 3, "C", "2"), sale(3, 1, "B", "3"), sale(4, 1, "B", "4")], SHEET
    )
    order = manifest(spark, (2, 1, "x"), (3, 2, "y"), (4, 3, "z"))
    loading.load(raw, order, target, fresh_folder(spark, "loads"))
    assert rows(spark, target) == {"A": (1, None), "B": (2, 2), "C": (2, 2)}
    revising.withdraw_files(order.where("source = 'x'"), target)
    assert rows(spark, target) == {"A": (1, None), "B": (3, 3)}
    # a second withdrawal does not bring back what the first one took
    revising.withdraw_files(order.where("source = 'y'"), target)
    assert rows(spark, target) == {"A": (1, None), "B": (4, 4)}


def test_names_take_their_most_frequent_spelling(spark, target):
    cities = ["Caskfield ", "CASKFIELD", "CASKFIELD", "Crème", "Crème", " ", "\t", None, "nan"]
    raw = spark.createDataFrame([sale(2, n, f"N{n}", city=city) for n, city in enumerate(cities)], SHEET)
    loading.load(raw, None, target, fresh_folder(spark, "loads"))
    revising.unify_spellings(spark, target)
    got = {r["id"]: r["city"] for r in spark.table(target).collect()}
    expected = ["CASKFIELD", "CASKFIELD", "CASKFIELD", "Crème", "Crème", "\t", "\t", "nan", "nan"]
    assert got == {"A": "CASKFIELD", **{f"N{n}": city for n, city in enumerate(expected)}}
    place = tables.describe(spark, target)["Location"]
    revising.unify_spellings(spark, target)
    assert tables.describe(spark, target)["Location"] == place


def test_refused_write_leaves_no_row(spark, target):
    def write(*values: tuple[str | None, int | None, str]):
        made = [(k, DAY, "Norland", None, "Granola", "Oat Bar", q, None, Decimal(t), None) for k, q, t in values]
        schema = ", ".join([SALES.ddl().replace(" NOT NULL", ""), "file_id bigint"])
        return checked_writing.append_checked(spark.createDataFrame(made, schema), target)

    refused = {
        ("primary_key",): [("X", 1, "1.00"), ("X", 2, "1.00")],
        ("primary_key", "chk_totalprice_nonneg"): [("A", 1, "1.00"), ("Y", 1, "-0.01")],
        ("chk_qty_nonneg",): [("X", -1, "1.00")],
    }
    for names, values in refused.items():
        with pytest.raises(checked_writing.ConstraintError) as error:
            write(*values)
        assert tuple(error.value.violated) == names
        assert set(rows(spark, target)) == {"A"}
    assert write(("X", None, "1.00"), ("Y", 0, "0.00")) == 2
    assert set(rows(spark, target)) == {"A", "X", "Y"}
    assert write() == 0


def test_a_resumed_load_types_no_sheet_row_again(spark, target):
    raw = spark.createDataFrame([sale(2, 1, "B", "2"), sale(3, 1, "B", "3"), sale(3, 2, "C", "3"), sale(4, 1, "C", "4"), sale(4, 2, "D", "4")], SHEET)
    order, work = manifest(spark, (2, 8, "x"), (3, 9, "x"), (4, 10, "x")), fresh_folder(spark, "loads")

    def stop(group):
        raise RuntimeError("stopped")

    def load(df, **hooks):
        return loading.load(df, order, target, work, load_id="one", commit_interval_seconds=86400, hooks=loading.LoadHooks(**hooks))

    with pytest.raises(RuntimeError, match="stopped"):
        load(raw, after_commit=stop)
    unreadable = raw.withColumn(SALES.sheet_headers[0], F.raise_error(F.lit("read again")).cast("string"))
    with pytest.raises(RuntimeError, match="stopped"):
        load(unreadable, after_prepare=stop)
    audit = load(unreadable).audit
    assert rows(spark, target) == {"A": (1, None), "B": (2, 2), "C": (3, 3), "D": (4, 4)}
    assert {r.file_id: r.rows_inserted for r in audit.collect()} == {2: 1, 3: 1, 4: 1}
    assert spark.table(f"{target}_deliveries").count() == 5
