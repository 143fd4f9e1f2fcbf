"""Places of regular-expression matches in whole texts, with the text around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _matches(kind: str, pattern: str, around: int) -> tuple[Column, Column, Column]:
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.when(F.size(f"found_{kind}") > 0, F.split("text", pattern, -1))

    def describe(match: Column, place: Column) -> Column:
        before, after = F.get(f"between_{kind}", place), F.get(f"between_{kind}", place + 1)
        return F.struct(
            F.lit(kind).alias("kind"),
            place.alias("place"),
            match.alias("match"),
            F.length(before).alias("gap"),
            F.right(before, F.lit(around)).alias("before"),
            F.left(after, F.lit(around)).alias("after"),
        )

    return found, between, F.transform(f"found_{kind}", describe)


def find_spans(docs: DataFrame, patterns: dict[str, str], around: int = 40) -> DataFrame:
    """All leftmost, non-overlapping matches of each pattern in ``docs`` (doc_id, text).

    Columns: row (a number for the row of ``docs``), doc_id, kind (the pattern's
    name), start and end (in characters, end exclusive), match, and before and
    after: up to ``around`` characters next to it, back to the match before.  A row
    without matches, and one with a null or empty text, gives one row whose kind is
    null.  Rows that repeat a doc_id stay apart.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    lists = []
    for kind, pattern in patterns.items():
        found, between, described = _matches(kind, pattern, around)
        rows = rows.withColumn(f"found_{kind}", found).withColumn(f"between_{kind}", between)
        lists.append(described)
    spans = rows.select("row", "doc_id", F.explode_outer(F.concat(*lists)).alias("span")).select("row", "doc_id", "span.*")
    earlier = Window.partitionBy("row", "kind").orderBy("place")
    gaps = F.sum("gap").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    matched = F.sum(F.length("match")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    start = (gaps + F.coalesce(matched, F.lit(0))).cast("long")
    spans = spans.repartition("row").withColumn("start", start)
    return spans.select("row", "doc_id", "kind", "start", (F.col("start") + F.length("match")).alias("end"), "match", "before", "after")
