"""Data-quality checks: table constraints, key uniqueness and per-file batch decisions.

Every check is an aggregate that combines map-side, so its shuffle carries one
row per group and partition, however the rows are spread over the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.contract import SALES, TableContract
from ledgerline.operators.cleaning import ROW_KEY, stored_columns, typed_rows

# Reasons a whole batch is refused, in the order they are tested.
REJECT_REASONS = ("fractional_qty", "duplicate_id", "out_of_range")


def check_violations(df: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """One row per named non-negativity check with the number of rows breaking it."""
    counts = df.agg(
        *[
            F.count_if(F.coalesce(F.col(c) < 0, F.lit(False))).alias(name)
            for name, c in contract.non_negative
        ]
    )
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in contract.non_negative)
    return counts.selectExpr(
        f"stack({len(contract.non_negative)}, {stack}) AS (check_name, violations)"
    )


def key_violations(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Key values that occur more than once, or are null, with their count ``n``."""
    keys = [key] if isinstance(key, str) else list(key)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max(null_key).alias("_null"))
        .where((F.col("n") > 1) | F.col("_null"))
        .drop("_null")
    )


def cleaned_rows_all_files(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Cleaned rows of every file, including files a load would reject."""
    prepared = typed_rows(raw, contract)
    return prepared.where("kept").select(
        *[F.col(k) for k in ROW_KEY], *stored_columns(prepared, contract)
    )


def primary_key_violations(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Per file, ids carried by two or more cleaned rows (``file_id, id, n``)."""
    return key_violations(
        cleaned_rows_all_files(raw, contract).select("file_id", contract.key),
        ["file_id", contract.key],
    ).where(F.col("n") > 1)


def file_counts(prepared: DataFrame, key: str = "id") -> DataFrame:
    """Per file: rows read, incomplete, negative, kept, fractional and out-of-range rows, and repeated ids.

    Rows are counted per file and id first, so the typed rows are read once;
    ``n_duplicate_ids`` is the number of ids on two or more kept rows.
    """
    flags = {
        "n_incomplete": F.col("incomplete"),
        "n_negative": F.col("negative"),
        "n_kept": F.col("kept"),
        "n_fractional": F.col("qty_fractional"),
        "n_out_of_range": F.col("out_of_range") | F.col("qty_out_of_range"),
    }
    per_id = prepared.groupBy("file_id", key).agg(
        F.count(F.lit(1)).alias("rows_read"), *[F.count_if(flag).alias(name) for name, flag in flags.items()]
    )
    return per_id.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in ("rows_read", *flags)],
        F.count_if(F.col("n_kept") > 1).alias("n_duplicate_ids"),
    )


def batch_decisions(prepared: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Per file, the counts of a load and whether its batch is accepted.

    Columns: file_id, rows_read, rows_incomplete, rows_negative, rows_in,
    status, reason, offending.  A file refused for a fractional quantity has
    null cleaning counts, since its rows never get that far.
    """
    counts = file_counts(prepared, contract.key)
    dups = F.col("n_duplicate_ids")
    reason = (
        F.when(F.col("n_fractional") > 0, F.lit("fractional_qty"))
        .when(dups > 0, F.lit("duplicate_id"))
        .when(F.col("n_out_of_range") > 0, F.lit("out_of_range"))
    )
    offending = (
        F.when(reason == "fractional_qty", F.col("n_fractional"))
        .when(reason == "duplicate_id", dups)
        .when(reason == "out_of_range", F.col("n_out_of_range"))
    )
    fractional = reason.eqNullSafe("fractional_qty")
    return counts.select(
        "file_id",
        "rows_read",
        F.when(~fractional, F.col("n_incomplete")).alias("rows_incomplete"),
        F.when(~fractional, F.col("n_negative")).alias("rows_negative"),
        F.when(~fractional, F.col("n_kept")).alias("rows_in"),
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        offending.cast("bigint").alias("offending"),
    )


def batch_rejections(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Files whose whole batch a load refuses: ``file_id, reason, offending``."""
    decisions = batch_decisions(typed_rows(raw, contract), contract)
    return decisions.where("status = 'rejected'").select("file_id", "reason", "offending")


def incomplete_rows(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Rows failing the completeness test, one flag per condition."""
    prepared = typed_rows(raw, contract)
    return prepared.where("incomplete").select(
        *ROW_KEY,
        F.col("no_id"),
        F.col("no_date"),
        F.col("no_totalprice").alias("no_total"),
        "blank_region",
        "blank_category",
        "blank_product",
    )


def negative_rows(raw: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """Complete rows dropped for a negative value, one flag per guarded column."""
    prepared = typed_rows(raw, contract)
    flags = [f"{c}_negative" for _, c in contract.non_negative]
    return prepared.where("negative").select(*ROW_KEY, *flags)
