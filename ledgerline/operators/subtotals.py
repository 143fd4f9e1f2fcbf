"""Sales totals and subtotals by place, goods and time in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame

LEVELS = ("place_level", "goods_level", "time_level")

# Sums of the finest groups come first, so that the 27 groupings multiply those and not the sales.
SUBTOTALS = """
WITH finest AS (
  SELECT region, city, category, product, trunc(date, 'YEAR') AS year, trunc(date, 'MONTH') AS month,
         sum(totalprice) AS total, sum(qty) AS qty, count(*) AS rows
  FROM {sales} GROUP BY ALL)
SELECT CASE WHEN grouping(region) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'region' ELSE 'city' END AS place_level,
       region, city,
       CASE WHEN grouping(category) = 1 THEN 'all' WHEN grouping(product) = 1 THEN 'category' ELSE 'product' END AS goods_level,
       category, product,
       CASE WHEN grouping(year) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'year' ELSE 'month' END AS time_level,
       CASE WHEN grouping(month) = 1 THEN year ELSE month END AS period,
       CAST(sum(total) AS decimal(28, 2)) AS total, sum(qty) AS qty, sum(rows) AS rows
FROM finest
GROUP BY ROLLUP (region, city), ROLLUP (category, product), ROLLUP (year, month)
"""


def sales_subtotals(sales: DataFrame) -> DataFrame:
    """Totals for every combination of place (all, region, city), goods (all, category, product) and time (all, year, month).

    The level columns tell the total over all values (null) from the group of sales that have none.
    """
    return sales.sparkSession.sql(SUBTOTALS, sales=sales)


def write_subtotals(report: DataFrame, path: str) -> None:
    """Store the report by level, so that reading one level opens only its files.

    The finest levels hold most rows; they are spread over as many tasks as they need.
    """
    report.hint("rebalance", *LEVELS).write.partitionBy(*LEVELS).parquet(path)
