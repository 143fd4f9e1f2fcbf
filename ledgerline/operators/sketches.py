"""Approximate statistics with mergeable sketches.

Each sketch is an aggregate buffer that Spark builds per partition and merges
after the shuffle, so memory per group is fixed whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketch size: 2^14 retained hashes.  Exact while a group has fewer
# distinct values than that; beyond it the relative standard error is about
# 1 / sqrt(2^14) = 0.8 %.
THETA_LG_ENTRIES = 14

# Quantile sketch accuracy: rank error at most n / accuracy (0.1 % here).
QUANTILE_ACCURACY = 1000


def distinct_ids_per_product(cleaned: DataFrame) -> DataFrame:
    """Estimated distinct ids and exact rows per product."""
    return cleaned.groupBy("product").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("id", THETA_LG_ENTRIES)).cast("bigint").alias(
            "ids_estimate"
        ),
        F.count(F.lit(1)).alias("rows"),
    )


QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def total_quantiles_by_category(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totalprice per category.

    A quantile sketch gives, per category and target rank, the smallest value
    whose estimated rank reaches it.  Where many rows share one total, that
    value's block of ties can end far above the target, while the value just
    below it lands closer.  A second aggregate pass counts, per candidate, the
    rows below and at or below it and finds the largest value below; the
    closer of the two to the target rank is kept.  Both passes combine
    map-side, so a category holding most of the rows costs no more than any
    other, and the candidates (three per category) join onto the rows without
    moving them.
    """
    values = fact.where(F.col("totalprice").isNotNull()).select("category", "totalprice")
    q = F.percentile_approx("totalprice", [p for _, p in QUANTILES], QUANTILE_ACCURACY)
    candidates = values.groupBy("category").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        "category", "rows", *[F.col("_q")[i].alias(f"_c{i}") for i in range(len(QUANTILES))]
    )
    t = F.col("totalprice")
    stats = []
    for i in range(len(QUANTILES)):
        c = F.col(f"_c{i}")
        stats += [
            F.count_if(t < c).alias(f"_lt{i}"),
            F.count_if(t <= c).alias(f"_le{i}"),
            F.max(F.when(t < c, t)).alias(f"_prev{i}"),
        ]
    keys = F.col("category").eqNullSafe(F.col("_category"))
    counted = (
        values.join(candidates.withColumnRenamed("category", "_category"), keys)
        .groupBy("_category", "rows", *[f"_c{i}" for i in range(len(QUANTILES))])
        .agg(*stats)
    )
    picks = []
    for i, (name, p) in enumerate(QUANTILES):
        target = F.col("rows") * F.lit(p)
        above = F.abs(F.col(f"_le{i}") - target)
        below = F.abs(F.col(f"_lt{i}") - target)
        pick = F.when(F.col(f"_prev{i}").isNotNull() & (below < above), F.col(f"_prev{i}")).otherwise(
            F.col(f"_c{i}")
        )
        picks.append(pick.cast("decimal(18,2)").alias(name))
    return counted.select(F.col("_category").alias("category"), *picks, "rows")


def heavy_products(cleaned: DataFrame, share: float = 0.05) -> DataFrame:
    """Products holding at least ``share`` of all rows, with their counts.

    Per-product counts combine map-side, so the shuffle carries one row per
    product and partition; the counts are exact, which is within any error
    bound.  The total row count is the sum of the per-product counts, taken
    within the same query.
    """
    counts = cleaned.groupBy("product").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.where(F.col("count_estimate") >= F.lit(share) * total)
