"""Writes that keep a table's key and checks, which Parquet tables do not enforce by themselves.

A write is taken whole or refused whole.  Its rows are checked before any of them can
be seen in the table, and a refusal names every constraint that they would break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.contract import SALES, LoadError, TableContract
from ledgerline.session import fresh_folder
from ledgerline.sources.tables import append_rows, quote

COLUMN_TYPE = "column_type"
PRIMARY_KEY = "primary_key"


class ConstraintError(LoadError):
    """A write was refused; ``violated`` names the constraints in the order of the table's contract."""

    def __init__(self, table: str, violated: list[str]):
        super().__init__(f"{table}: {', '.join(violated)} violated, nothing written")
        self.violated = violated


def _names_of(flags: dict[str, Column]) -> Column:
    """The names whose flag is true, in order."""
    marked = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    return F.filter(marked, lambda name: name.isNotNull()).cast("array<string>")


def _broken(contract: TableContract) -> dict[str, Column]:
    """Per named check, whether a row breaks it; null passes."""
    return {name: F.coalesce(F.col(column) < 0, F.lit(False)) for name, column in contract.non_negative}


def violations_by_write(rows: DataFrame, write: str, contract: TableContract = SALES) -> DataFrame:
    """(write, violated) for each value of the column ``write``, whose rows make up one write.

    ``rows`` are typed and have ``misfit``, true where a value does not fit its column;
    such a write is refused for that alone, since its other values cannot be stored to
    be checked.  Rows are counted per write and key first, so a write that holds most
    of all rows is spread over all tasks.
    """
    broken = _broken(contract)
    per_key = rows.groupBy(write, contract.key).agg(
        (F.count("*") > 1).alias(PRIMARY_KEY), F.max("misfit").alias("misfit"), *[F.max(b).alias(n) for n, b in broken.items()]
    )
    repeated = F.max(F.col(PRIMARY_KEY) | F.col(contract.key).isNull()).alias(PRIMARY_KEY)
    flags = per_key.groupBy(write).agg(F.max("misfit").alias("misfit"), repeated, *[F.max(n).alias(n) for n in broken])
    names = _names_of({name: F.col(name) for name in (PRIMARY_KEY, *broken)})
    return flags.select(write, F.when(F.col("misfit"), F.array(F.lit(COLUMN_TYPE))).otherwise(names).alias("violated"))


def write_each(rows: DataFrame, path: str, write: str, contract: TableContract = SALES) -> DataFrame:
    """Many writes at once, each to an empty table of its own: the folder ``<write>=<value>`` below ``path``.

    ``rows`` is as for :func:`violations_by_write`.  Returns (write, violated,
    rows_written), where refused writes have 0 rows and no folder.
    """
    spark = rows.sparkSession
    outcome = fresh_folder(spark, "write_outcome")
    violations_by_write(rows, write, contract).write.parquet(outcome)
    decided = spark.read.parquet(outcome)
    accepted = rows.join(decided.where(F.size("violated") == 0), write, "left_semi")
    stored = [F.col(c).cast(contract.types[c]).alias(c) for c in contract.columns]
    # small writes are gathered into a file each, and large ones are cut into several
    accepted.select(write, *stored).hint("rebalance", write).write.partitionBy(write).parquet(path)
    kept = T.StructType([*contract.schema().fields, rows.schema[write]])
    written = spark.read.schema(kept).parquet(path).groupBy(write).agg(F.count("*").alias("rows_written"))
    return decided.join(written, write, "left").select(
        write, "violated", F.coalesce("rows_written", F.lit(0)).alias("rows_written")
    )


def append_checked(df: DataFrame, target: str, contract: TableContract = SALES) -> int:
    """Append typed rows to the table ``target``, or raise :class:`ConstraintError` and append none.

    The key must be there, and neither repeat among the rows nor exist in the table.
    What was checked is what is written: the rows are computed once and stored first.
    Two writers at a time are not kept apart.  Returns the number of rows.
    """
    spark = df.sparkSession
    table = spark.table(quote(target))
    staged = fresh_folder(spark, "checked_rows")
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema]).write.parquet(staged)
    rows = spark.read.parquet(staged)
    key = contract.key
    per_key = rows.groupBy(key).agg(F.count("*").alias("n"), *[F.max(b).alias(name) for name, b in _broken(contract).items()])
    known = table.select(F.col(key).alias("_known"))
    found = per_key.join(known, F.col(key) == F.col("_known"), "left").agg(
        F.coalesce(F.max((F.col("n") > 1) | F.col(key).isNull() | F.col("_known").isNotNull()), F.lit(False)).alias(PRIMARY_KEY),
        *[F.coalesce(F.max(name), F.lit(False)).alias(name) for name, _ in contract.non_negative],
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
    ).first()
    violated = [name for name in (PRIMARY_KEY, *[n for n, _ in contract.non_negative]) if found[name]]
    if violated:
        raise ConstraintError(target, violated)
    append_rows(rows, target)
    return int(found["rows"])
