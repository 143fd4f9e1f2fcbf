"""Each job compared with its reference SQL over the small scale's tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs, jobs_sql
from tests.compare import assert_same, duck

PAIRS = [
    ("clean_sheet_rows", "CLEAN_SHEET_ROWS"),
    ("parse_sheet_dates", "PARSE_SHEET_DATES"),
    ("parse_sheet_numbers", "PARSE_SHEET_NUMBERS"),
    ("normalize_sheet_text", "NORMALIZE_SHEET_TEXT"),
    ("incomplete_row_report", "INCOMPLETE_ROW_REPORT"),
    ("negative_value_report", "NEGATIVE_VALUE_REPORT"),
    ("primary_key_violations", "PRIMARY_KEY_VIOLATIONS"),
    ("batch_rejection_report", "BATCH_REJECTION_REPORT"),
    ("date_format_mix", "DATE_FORMAT_MIX"),
    ("dedupe_landing_copies", "DEDUPE_LANDING_COPIES"),
    ("constraint_violations", "CONSTRAINT_VIOLATIONS"),
    ("product_in_many_categories", "PRODUCT_IN_MANY_CATEGORIES"),
    ("duplicate_ids_across_files", "DUPLICATE_IDS_ACROSS_FILES"),
    ("conflicting_resent_rows", "CONFLICTING_RESENT_ROWS"),
    ("late_sales_report", "LATE_SALES_REPORT"),
    ("manifest_duplicates", "MANIFEST_DUPLICATES"),
    ("file_reconciliation", "FILE_RECONCILIATION"),
    ("approx_top_products", "APPROX_TOP_PRODUCTS"),
    ("distinct_regions", "DISTINCT_REGIONS"),
    ("region_list_per_category", "REGION_LIST_PER_CATEGORY"),
    ("category_region_totals", "CATEGORY_REGION_TOTALS"),
    ("category_totals", "CATEGORY_TOTALS"),
    ("region_month_totals", "REGION_MONTH_TOTALS"),
    ("product_ranking_by_region", "PRODUCT_RANKING_BY_REGION"),
    ("region_share_of_category", "REGION_SHARE_OF_CATEGORY"),
    ("product_catalog_extract", "PRODUCT_CATALOG_EXTRACT"),
    ("total_price_mismatch", "TOTAL_PRICE_MISMATCH"),
    ("city_in_many_regions", "CITY_IN_MANY_REGIONS"),
    ("fact_column_profile", "FACT_COLUMN_PROFILE"),
    ("unicode_variant_products", "UNICODE_VARIANT_PRODUCTS"),
    ("region_name_conflicts", "REGION_NAME_CONFLICTS"),
    ("external_db_append", "EXTERNAL_DB_APPEND"),
    ("fact_lookup_by_date", "FACT_LOOKUP_BY_DATE"),
    ("fact_lookup_by_region", "FACT_LOOKUP_BY_REGION"),
    ("fact_lookup_by_city", "FACT_LOOKUP_BY_CITY"),
    ("fact_lookup_by_category_product", "FACT_LOOKUP_BY_CATEGORY_PRODUCT"),
    ("clustered_fact_write", "FACT_ROWS"),
    ("ensure_fact_table", "FACT_ROWS"),
    ("rows_to_insert", "ROWS_TO_INSERT"),
    ("load_sheet_rows_to_fact", "LOAD_SHEET_ROWS_TO_FACT"),
    ("load_audit_by_file", "LOAD_AUDIT_BY_FILE"),
    ("load_run_totals", "LOAD_RUN_TOTALS"),
    ("rerun_load_is_noop", "RERUN_LOAD_IS_NOOP"),
    ("stage_batch_rows", "STAGE_BATCH_ROWS"),
    ("quarantine_rejected_rows", "QUARANTINE_REJECTED_ROWS"),
    ("restart_load_after_stop", "LOAD_SHEET_ROWS_TO_FACT"),
    ("apply_corrections_to_fact", "APPLY_CORRECTIONS"),
    ("withdraw_source_from_fact", "WITHDRAW_SOURCE"),
    ("unify_name_spellings", "UNIFY_NAME_SPELLINGS"),
    ("write_with_constraints", "WRITE_WITH_CONSTRAINTS"),
    ("sale_history", "SALE_HISTORY"),
    ("sales_subtotals", "SALES_SUBTOTALS"),
]


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, tables, con, job, sql):
    assert_same(getattr(jobs, job)(spark, tables), con, getattr(jobs_sql, sql))
