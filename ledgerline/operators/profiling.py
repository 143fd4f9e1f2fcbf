"""Reports that find problems in the fact table and the landed sheets.

All of them are grouped aggregates with partial aggregation; where a report
lists values per group (``collect_set``), the list holds the group's distinct
values, which a first ``distinct`` has already reduced.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ledgerline.functions.parse import date_notation
from ledgerline.functions.text import UNICODE_SPACES, is_missing
from ledgerline.operators.cleaning import ROW_KEY, dedupe_rows

VALUE_COLUMNS = ("date", "region", "city", "category", "product", "qty", "unitprice", "totalprice")


@pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (Spark has no built-in normaliser)."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def total_price_mismatch(df: DataFrame) -> DataFrame:
    """Rows whose total differs from quantity times unit price, with the difference."""
    expected = (F.col("qty").cast(T.DecimalType(10, 0)) * F.col("unitprice")).cast(
        T.DecimalType(28, 2)
    )
    return (
        df.where(F.col("qty").isNotNull() & F.col("unitprice").isNotNull() & F.col("totalprice").isNotNull())
        .select("id", "qty", "unitprice", "totalprice", expected.alias("expected"))
        .where(F.col("expected") != F.col("totalprice"))
        .withColumn("difference", (F.col("totalprice") - F.col("expected")).cast(T.DecimalType(28, 2)))
    )


def _render(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: null count, distinct non-null count, minimum and maximum as text.

    One scan computes every column's statistics; the distinct counts are
    exact, each one a distinct aggregate that Spark expands into a single
    shuffle of (group, value) pairs.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
            F.count_distinct(c).alias(f"{f.name}__distinct"),
            _render(F.min(c), f.dataType).alias(f"{f.name}__min"),
            _render(F.max(c), f.dataType).alias(f"{f.name}__max"),
        ]
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{f.name}__distinct").cast("bigint").alias("distinct_values"),
                F.col(f"{f.name}__min").alias("min_value"),
                F.col(f"{f.name}__max").alias("max_value"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.inline(cells))


def values_in_many(df: DataFrame, by: str, values: str, out: str) -> DataFrame:
    """Per non-null ``by`` value: its distinct non-null ``values`` (binary order) when two or more."""
    pairs = df.where(F.col(by).isNotNull()).groupBy(by, values).agg(F.count(F.lit(1)).alias("rows"))
    listed = pairs.groupBy(by).agg(F.array_sort(F.collect_list(values)).alias(out), F.sum("rows").alias("rows"))
    return listed.where(F.size(out) >= 2)


def city_in_many_regions(df: DataFrame) -> DataFrame:
    return values_in_many(df, "city", "region", "regions")


def product_in_many_categories(cleaned: DataFrame) -> DataFrame:
    return values_in_many(cleaned, "product", "category", "categories")


def unicode_variants(raw: DataFrame, header: str = "Product") -> DataFrame:
    """Groups of texts equal in NFC form but stored in two or more raw forms."""
    texts = dedupe_rows(raw).select(F.col(f"`{header}`").alias("raw")).where(~is_missing(F.col("raw")))
    per_text = texts.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_text.withColumn("canonical", nfc("raw")).groupBy("canonical").agg(
        F.collect_list(F.struct(F.encode("raw", "UTF-8").alias("b"), F.col("raw"))).alias("_v"),
        F.sum("n").alias("rows"),
    )
    return grouped.where(F.size("_v") >= 2).select(
        "canonical", F.transform(F.array_sort("_v"), lambda s: s["raw"]).alias("variants"), "rows"
    )


def region_name_conflicts(df: DataFrame, reserved: tuple[str, ...] = ("Category", "Grand Total")) -> DataFrame:
    """Region values that would break or split the pivot, with the first problem found."""
    regions = df.select("region").distinct()
    canonical = F.lower(F.btrim(nfc("region"), F.lit(UNICODE_SPACES)))
    forms = regions.withColumn("canonical", F.when(F.col("region").isNotNull(), canonical))
    variants = (
        forms.where(F.col("region").isNotNull())
        .groupBy(F.col("canonical").alias("_canonical"))
        .agg(F.count(F.lit(1)).alias("_forms"))
    )
    joined = forms.join(variants, forms["canonical"].eqNullSafe(variants["_canonical"]), "left")
    problem = (
        F.when(F.col("region").isNull(), F.lit("null"))
        .when(F.col("region") == "", F.lit("empty"))
        .when(F.col("region").isin(*reserved), F.lit("reserved"))
        .when(F.col("_forms") >= 2, F.lit("variant"))
    )
    return joined.select("region", problem.alias("problem"), "canonical").where(
        F.col("problem").isNotNull()
    )


def _same_values(cols: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def duplicate_ids_across_files(cleaned: DataFrame) -> DataFrame:
    """Ids delivered in two or more files, and whether all their cleaned rows agree."""
    values = _same_values(VALUE_COLUMNS)
    per_file = cleaned.groupBy("id", "file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(values).alias("low"), F.max(values).alias("high")
    )
    per_id = per_file.groupBy("id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("rows"),
        F.min("low").eqNullSafe(F.max("high")).alias("same_values"),
    )
    return per_id.where("files >= 2")


def conflicting_resent_rows(cleaned: DataFrame, fact: DataFrame) -> DataFrame:
    """Cleaned rows whose id is stored with different values, naming the differing columns."""
    stored = fact.select("id", *[F.col(c).alias(f"_s_{c}") for c in VALUE_COLUMNS])
    joined = cleaned.join(stored, "id")
    changed = F.filter(
        F.array(
            *[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in VALUE_COLUMNS]
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select(*ROW_KEY, "id", changed.alias("changed")).where(F.size("changed") > 0)


def days_late(cleaned: DataFrame, manifest: DataFrame) -> DataFrame:
    """Cleaned rows of registered files with ``received_at`` and the days between sale and arrival."""
    arrivals = manifest.groupBy("file_id").agg(F.min("received_at").alias("received_at"))
    wall_clock = F.col("received_at").cast("timestamp_ntz")
    arrived = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall_clock))
    return cleaned.join(arrivals, "file_id").withColumn(
        "days_late", F.datediff(arrived, F.col("date")).cast("int")
    )


def late_sales(cleaned: DataFrame, manifest: DataFrame, days: int = 60) -> DataFrame:
    return days_late(cleaned, manifest).where(F.col("days_late") > days).select(
        *ROW_KEY, "id", "date", "received_at", "days_late"
    )


def date_format_mix(raw: DataFrame) -> DataFrame:
    """Per file, how many rows use each Date notation."""
    notation = date_notation(F.col("Date"))
    kinds = ("missing", "iso_date", "iso_datetime", "us_date", "unreadable")
    return (
        dedupe_rows(raw)
        .groupBy("file_id")
        .agg(*[F.count_if(notation == k).alias(k) for k in kinds])
    )


def manifest_duplicates(manifest: DataFrame) -> DataFrame:
    """Files registered more than once, with how many registrations differ."""
    cols = [F.col(c) for c in manifest.columns]
    per_row = manifest.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("file_id")
        .agg(F.sum("_n").alias("registrations"), F.count(F.lit(1)).alias("distinct_rows"))
        .where("registrations >= 2")
    )


def file_reconciliation(manifest: DataFrame, raw: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per file seen anywhere: manifest kind, decoded sheet rows and whether bytes are stored."""
    m = manifest.groupBy("file_id").agg(F.first("kind").alias("kind"), F.lit(True).alias("in_manifest"))
    s = raw.select(*ROW_KEY).distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("sheet_rows"))
    w = workbooks.select("file_id").distinct().withColumn("in_workbooks", F.lit(True))
    return (
        m.join(s, "file_id", "full")
        .join(w, "file_id", "full")
        .select(
            "file_id",
            F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
            "kind",
            F.coalesce("sheet_rows", F.lit(0)).cast("bigint").alias("sheet_rows"),
            F.coalesce("in_workbooks", F.lit(False)).alias("in_workbooks"),
        )
    )


def dedupe_landing_copies(raw: DataFrame) -> DataFrame:
    """One row per (file_id, sheet_row) with every column and the number of stored copies."""
    others = [c for c in raw.columns if c not in ROW_KEY]
    return raw.groupBy(*ROW_KEY).agg(
        *[F.first(F.col(f"`{c}`")).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    )
