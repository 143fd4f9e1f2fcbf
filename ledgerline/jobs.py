"""Ready-to-run jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the Parquet tables
``sheet_rows``, ``workbook_files``, ``file_manifest`` and ``food_sales`` and
returns a DataFrame.  Jobs that write (loads, staging, layouts) work in a new
namespace below the session's shared ``spark.checkpoint.dir``, starting from a
copy of ``food_sales`` as the target, so they never touch the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.contract import SALES
from ledgerline.operators import profiling, quality, sketches, subtotals, summary
from ledgerline.operators.cleaning import clean, dedupe_rows, normalize_text, typed_rows
from ledgerline.functions.parse import is_fractional, parse_date, parse_money, parse_whole
from ledgerline.functions.text import is_blank, is_missing
from ledgerline.plans import checked_writing, history, loading, revising
from ledgerline.session import fresh_folder, unique_name
from ledgerline.sources import sheet_files, tables, workbooks


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


# ---------------------------------------------------------------- cleaning


def clean_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid sales rows of every landed sheet row."""
    return clean(read(spark, folder, "sheet_rows"))


def parse_sheet_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar date of each sheet row's Date text, null where unreadable."""
    rows = dedupe_rows(read(spark, folder, "sheet_rows"))
    return rows.select("file_id", "sheet_row", F.col("Date").alias("raw"), parse_date(F.col("Date")).alias("date"))


def parse_sheet_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities and money of each sheet row as numbers, with fractional quantities flagged."""
    rows = dedupe_rows(read(spark, folder, "sheet_rows"))
    return rows.select(
        "file_id",
        "sheet_row",
        parse_whole(F.col("Qty")).alias("qty"),
        is_fractional(F.col("Qty")).alias("qty_fractional"),
        parse_money(F.col("UnitPrice")).alias("unitprice"),
        parse_money(F.col("TotalPrice")).alias("totalprice"),
    )


def normalize_sheet_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stored text forms of each sheet row with blank flags."""
    rows = dedupe_rows(read(spark, folder, "sheet_rows"))
    texts = normalize_text(rows)
    return rows.select(
        "file_id",
        "sheet_row",
        *[texts[c].alias(c) for c in ("id", "region", "city", "category", "product")],
        (texts["id"] == "").alias("id_empty"),
        is_blank(texts["region"]).alias("region_blank"),
        is_blank(texts["category"]).alias("category_blank"),
        is_blank(texts["product"]).alias("product_blank"),
    )


def incomplete_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.incomplete_rows(read(spark, folder, "sheet_rows"))


def negative_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_rows(read(spark, folder, "sheet_rows"))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(read(spark, folder, "sheet_rows"))


def batch_rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batch_rejections(read(spark, folder, "sheet_rows"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_violations(read(spark, folder, "food_sales"))


def date_format_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.date_format_mix(read(spark, folder, "sheet_rows"))


def dedupe_landing_copies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sheet row with its copy count, written as a table and read back."""
    out = fresh_folder(spark, "deduped_sheet_rows")
    profiling.dedupe_landing_copies(read(spark, folder, "sheet_rows")).write.parquet(out)
    return spark.read.parquet(out)


def unicode_variant_products(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.unicode_variants(read(spark, folder, "sheet_rows"), "Product")


def product_in_many_categories(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.product_in_many_categories(clean_sheet_rows(spark, folder))


def duplicate_ids_across_files(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_ids_across_files(clean_sheet_rows(spark, folder))


def conflicting_resent_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.conflicting_resent_rows(clean_sheet_rows(spark, folder), read(spark, folder, "food_sales"))


def late_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_sales(clean_sheet_rows(spark, folder), read(spark, folder, "file_manifest"))


def manifest_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.manifest_duplicates(read(spark, folder, "file_manifest"))


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.file_reconciliation(
        read(spark, folder, "file_manifest"),
        read(spark, folder, "sheet_rows"),
        read(spark, folder, "workbook_files").select("file_id"),
    )


# ---------------------------------------------------------------- sketches


def approx_distinct_ids_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_ids_per_product(clean_sheet_rows(spark, folder))


def approx_total_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.total_quantiles_by_category(read(spark, folder, "food_sales"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_products(clean_sheet_rows(spark, folder))


# ---------------------------------------------------------------- summaries


def category_region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by category and region with a total per category: the pivot summary."""
    return summary.pivot_summary(read(spark, folder, "food_sales"))


def summary_by_city_or_year(spark: SparkSession, folder: str) -> DataFrame:
    """The category summary with one column per city, and again per sale year, listed cell by cell.

    Both are built in a session that tells names apart by case, since cities do.
    """
    exact = tables.exact_session(spark)
    sales = read(exact, folder, "food_sales").withColumn("year", F.year("date").cast("string"))
    cells = [
        summary.summary_cells(summary.pivot_summary(sales, column=pivot)).select(F.lit(pivot).alias("pivot"), "*")
        for pivot in ("city", "year")
    ]
    out = fresh_folder(spark, "summaries")
    cells[0].unionByName(cells[1]).write.parquet(out)
    return spark.read.parquet(out)


def distinct_regions(spark: SparkSession, folder: str) -> DataFrame:
    return summary.distinct_values(read(spark, folder, "food_sales"), "region")


def region_list_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return summary.region_list_per_category(read(spark, folder, "food_sales"))


def category_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.pair_totals_long(read(spark, folder, "food_sales"))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_totals(read(spark, folder, "food_sales"))


def region_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.region_month_totals(read(spark, folder, "food_sales"))


def product_ranking_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return summary.product_ranking(read(spark, folder, "food_sales"))


def region_share_of_category(spark: SparkSession, folder: str) -> DataFrame:
    return summary.region_share_of_category(read(spark, folder, "food_sales"))


def product_catalog_extract(spark: SparkSession, folder: str) -> DataFrame:
    return summary.product_catalog(read(spark, folder, "food_sales"))


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """One stored report of totals and subtotals by place, goods and time, read back."""
    out = fresh_folder(spark, "subtotals")
    report = subtotals.sales_subtotals(read(spark, folder, "food_sales"))
    subtotals.write_subtotals(report, out)
    return spark.read.schema(report.schema).parquet(out).select(*report.columns)


def region_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.region_name_conflicts(read(spark, folder, "food_sales"))


def total_price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.total_price_mismatch(read(spark, folder, "food_sales"))


def fact_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(read(spark, folder, "food_sales"))


def city_in_many_regions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.city_in_many_regions(read(spark, folder, "food_sales"))


# ---------------------------------------------------------------- lookups


def fact_lookup_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return tables.lookup(read(spark, folder, "food_sales"), dates=("2025-03-01", "2025-03-31"))


def fact_lookup_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return tables.lookup(read(spark, folder, "food_sales"), region="Norland")


def fact_lookup_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return tables.lookup(read(spark, folder, "food_sales"), city="Caskfield")


def fact_lookup_by_category_product(spark: SparkSession, folder: str) -> DataFrame:
    return tables.lookup(read(spark, folder, "food_sales"), category="Granola", product="Honey Oat Cluster")


def clustered_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table rewritten with a lookup-friendly layout, read back."""
    path = fresh_folder(spark, "food_sales_clustered")
    size = tables.stored_bytes(spark, f"{folder}/food_sales.parquet")
    tables.write_clustered(read(spark, folder, "food_sales"), path, size)
    return tables.read_clustered(spark, path).select(*SALES.columns)


# ---------------------------------------------------------------- loading


def new_target(spark: SparkSession, folder: str, by_file: bool = False) -> str:
    """A fresh namespace holding ``food_sales``, filled with a copy of the landed fact table.

    ``by_file`` makes a table that knows the file of each row, stored in buckets of the id.
    """
    location = fresh_folder(spark, "warehouse")
    namespace = unique_name("sales")
    tables.ensure_namespace(spark, namespace, location)
    target = f"{namespace}.food_sales"
    buckets = tables.buckets_for(spark, f"{folder}/food_sales.parquet") if by_file else None
    tables.ensure_table(spark, target, buckets=buckets)
    tables.append_rows(read(spark, folder, "food_sales").withColumn("file_id", F.lit(None)), target)
    return target


def ensure_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the target if absent (twice, to show it is left alone) and return its rows."""
    target = new_target(spark, folder)
    tables.ensure_table(spark, target)
    return tables.ensure_table(spark, target)


def run_sheet_load(
    spark: SparkSession, folder: str, by_file: bool = False, **options
) -> tuple[str, loading.LoadResult]:
    target = new_target(spark, folder, by_file)
    result = loading.load(
        read(spark, folder, "sheet_rows"),
        read(spark, folder, "file_manifest"),
        target,
        fresh_folder(spark, "loads"),
        **options,
    )
    return target, result


def load_sheet_rows_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    target, _ = run_sheet_load(spark, folder)
    return spark.table(tables.quote(target))


def apply_corrections_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after sheet rows replaced the stored sales that they correct, with the file of each row."""
    target = new_target(spark, folder, by_file=True)
    revising.apply_corrections(read(spark, folder, "sheet_rows"), read(spark, folder, "file_manifest"), target)
    return spark.table(tables.quote(target))


def withdraw_source_from_fact(spark: SparkSession, folder: str, source: str = "partner_sftp") -> DataFrame:
    """The loaded fact table after all files of one delivery channel were taken back, with the file of each row."""
    target, _ = run_sheet_load(spark, folder, by_file=True)
    files = read(spark, folder, "file_manifest").where(F.col("source") == source)
    revising.withdraw_files(files, target)
    return spark.table(tables.quote(target))


def unify_name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded fact table with one spelling per region, city, category and product."""
    target, _ = run_sheet_load(spark, folder)
    revising.unify_spellings(spark, target)
    return spark.table(tables.quote(target))


def write_with_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's complete rows written to a table of its own that keeps the key and the checks, or refused."""
    typed = fresh_folder(spark, "typed_rows")
    typed_rows(read(spark, folder, "sheet_rows")).write.parquet(typed)
    rows = spark.read.parquet(typed)
    written = checked_writing.write_each(rows.where("NOT incomplete"), fresh_folder(spark, "checked_tables"), "file_id")
    return rows.select("file_id").distinct().join(written, "file_id", "left").select(
        "file_id",
        F.coalesce("violated", F.array().cast("array<string>")).alias("violated"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
    )


def load_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    target, result = run_sheet_load(spark, folder)
    return spark.table(tables.quote(f"{target}_load_audit")).where(
        F.col("load_id") == result.load_id
    ).drop("load_id")


def load_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    _, result = run_sheet_load(spark, folder)
    return loading.run_totals(result.audit)


def rerun_load_is_noop(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of a second load of the same sheet rows into the loaded target."""
    target, _ = run_sheet_load(spark, folder)
    second = loading.load(
        read(spark, folder, "sheet_rows"),
        read(spark, folder, "file_manifest"),
        target,
        fresh_folder(spark, "loads"),
    )
    return second.audit


def rows_to_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: the cleaned rows a load would insert, with no table changed."""
    rows, manifest = read(spark, folder, "sheet_rows"), read(spark, folder, "file_manifest")
    plan = loading.plan_load(rows, manifest, materialize=fresh_folder(spark, "typed_rows"))
    return plan.inserts(read(spark, folder, "food_sales"))


def sale_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each sale that earlier loads and the landed sheets hold, stored as a table."""
    rows, manifest = read(spark, folder, "sheet_rows"), read(spark, folder, "file_manifest")
    plan = loading.plan_load(rows, manifest, materialize=fresh_folder(spark, "typed_rows"))
    namespace = unique_name("sales")
    tables.ensure_namespace(spark, namespace, fresh_folder(spark, "warehouse"))
    name = tables.quote(f"{namespace}.sale_history")
    history.sale_versions(plan.accepted, read(spark, folder, "food_sales")).write.saveAsTable(name)
    return spark.table(name)


def stage_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What each accepted batch put into the staging table, captured before the stage is dropped."""
    captured = fresh_folder(spark, "staged")
    run_sheet_load(spark, folder, stage_copy=captured)
    return spark.read.parquet(captured).select("file_id", *SALES.columns)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows that did not reach the fact table, with the reason, written as a table."""
    _, result = run_sheet_load(spark, folder)
    out = fresh_folder(spark, "quarantine")
    loading.quarantine(result.plan, result.inserted, read(spark, folder, "sheet_rows")).write.parquet(out)
    return spark.read.parquet(out)


class Stopped(Exception):
    """Raised to stop a load part way."""


def stopped_and_resumed_load(spark: SparkSession, folder: str) -> tuple[str, loading.LoadResult]:
    """A load in monthly commits, stopped after one commit, then between a write and its record, then finished."""
    target = new_target(spark, folder)
    work = fresh_folder(spark, "loads")

    def stop(group: int) -> None:
        raise Stopped(group)

    def run(hooks: loading.LoadHooks) -> loading.LoadResult:
        return loading.load(
            read(spark, folder, "sheet_rows"),
            read(spark, folder, "file_manifest"),
            target,
            work,
            load_id="resumable",
            commit_interval_seconds=90 * 24 * 3600,
            hooks=hooks,
        )

    for hooks in (loading.LoadHooks(after_commit=stop), loading.LoadHooks(after_append=stop)):
        try:
            run(hooks)
        except Stopped:
            pass
    return target, run(loading.LoadHooks())


def restart_load_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after a load that was stopped twice and resumed each time."""
    target, _ = stopped_and_resumed_load(spark, folder)
    return spark.table(tables.quote(target))


def external_db_append(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.sources import jdbc

    rows = rows_to_insert(spark, folder).select(*SALES.columns)
    url = jdbc.embedded_url(unique_name("sales"))
    jdbc.create_fact_table(spark, url, "FOOD_SALES")
    jdbc.append_jdbc(rows, url, "FOOD_SALES")
    return jdbc.read_fact_table(spark, url, "FOOD_SALES")


# ---------------------------------------------------------------- workbooks


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    scan = workbooks.scan_workbooks(read(spark, folder, "workbook_files"), read(spark, folder, "file_manifest"))
    return workbooks.sheet_rows_of(scan)


def require_sheet_columns(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.header_checks(read(spark, folder, "workbook_files"), read(spark, folder, "file_manifest"))


def scan_once(scan: DataFrame) -> DataFrame:
    """The scan of all files, written to the shared work folder and read back."""
    out = fresh_folder(scan.sparkSession, "scan")
    scan.write.parquet(out)
    return scan.sparkSession.read.schema(workbooks.SCAN_SCHEMA).parquet(out)


def run_file_load(
    spark: SparkSession, folder: str, scan: DataFrame, manifest: DataFrame
) -> tuple[str, loading.LoadResult]:
    """Load scanned files into a fresh copy of the folder's fact table."""
    scan = scan_once(scan)
    target = new_target(spark, folder)
    result = loading.load(
        workbooks.sheet_rows_of(scan), manifest, target, fresh_folder(spark, "loads"), scanned=workbooks.scan_status(scan)
    )
    return target, result


def run_landed_workbooks(spark: SparkSession, folder: str) -> tuple[str, loading.LoadResult]:
    manifest = read(spark, folder, "file_manifest")
    scan = workbooks.scan_workbooks(read(spark, folder, "workbook_files"), manifest)
    return run_file_load(spark, folder, scan, manifest)


def load_workbooks_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    target, _ = run_landed_workbooks(spark, folder)
    return spark.table(tables.quote(target))


def workbook_load_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The stored audit of a load of all workbooks, those that could not be read included."""
    _, result = run_landed_workbooks(spark, folder)
    return result.audit


def load_workbook_folder(
    spark: SparkSession, folder: str, path: str, sheet: str = "FoodSales", header_row: int = 1
) -> tuple[str, loading.LoadResult]:
    """Load every ``.xlsx`` file below ``path``, in the order of their paths, one batch each."""
    files, manifest = workbooks.workbooks_in(spark, path, sheet, header_row)
    return run_file_load(spark, folder, workbooks.scan_workbooks(files, manifest), manifest)


def run_sheet_file_load(spark: SparkSession, folder: str) -> tuple[str, loading.LoadResult]:
    files = read(spark, folder, "sheet_files")
    return run_file_load(spark, folder, sheet_files.scan_sheet_files(files), files.select("file_id", "received_at"))


def load_csv_or_parquet_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after a load of the sheets that were delivered as CSV or Parquet files."""
    target, _ = run_sheet_file_load(spark, folder)
    return spark.table(tables.quote(target))


def load_all_sources_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sheet rows and workbooks loaded as one arrival-ordered sequence of batches."""
    manifest = read(spark, folder, "file_manifest")
    scan = scan_once(workbooks.scan_workbooks(read(spark, folder, "workbook_files"), manifest))
    rows = read(spark, folder, "sheet_rows").select(*workbooks.SCAN_COLUMNS)
    target = new_target(spark, folder)
    loading.load(
        rows.unionByName(workbooks.sheet_rows_of(scan)),
        manifest,
        target,
        fresh_folder(spark, "loads"),
        scanned=workbooks.scan_status(scan),
    )
    return spark.table(tables.quote(target))
