"""One spelling for each name: values that differ only in case, outer spaces or Unicode form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip
from ledgerline.operators.profiling import nfc


def name_key(value: Column) -> Column:
    """What all spellings of one name share; values of only white space are one name."""
    return F.lower(strip(nfc(value)))


def common_spellings(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column, value, spelling): every value of the text ``columns`` and its name's most frequent spelling.

    Of equally frequent spellings the first in code point order counts.  Rows are
    counted per value before anything moves or reaches Python, so a value that a
    third of all rows hold costs no more than a rare one.
    """
    values = [df.groupBy(F.col(c).alias("value")).count().select(F.lit(c).alias("column"), "*") for c in columns]
    values = reduce(DataFrame.unionByName, values).where("value IS NOT NULL").withColumn("name", name_key(F.col("value")))
    best = values.groupBy("column", "name").agg(F.min(F.struct(-F.col("count"), "value"))["value"].alias("spelling"))
    return values.join(best, ["column", "name"]).select("column", "value", "spelling")


def respell(df: DataFrame, changes: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` with each value that ``changes`` (column, value, spelling) lists replaced; the rest stays.

    ``changes`` should be a stored table: Spark then knows its size, and sends it to
    every task only where it is small.
    """
    order = df.columns
    for name in columns:
        to = changes.where(F.col("column") == name).select(F.col("value").alias(name), F.col("spelling").alias("_to"))
        df = df.join(to, name, "left").withColumn(name, F.coalesce("_to", name)).drop("_to")
    return df.select(*order)
