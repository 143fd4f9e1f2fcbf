"""What every accepted batch delivered, kept beside a fact table that knows the file of each row.

The fact table holds one row per id.  The table ``<target>_deliveries`` holds all
rows that accepted batches offered for it, one partition per load, so the rows of a
file can be taken back and the next file's row put in their place.  Withdrawn files
are listed in ``<target>_withdrawn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.contract import SALES, TableContract
from ledgerline.sources.tables import quote


def record(staged: DataFrame, target: str, load_id: str, folder: str, contract: TableContract = SALES) -> None:
    """Add one load's accepted rows, written to the new folder ``folder``, as a partition.

    A load that is resumed finds its partition there and leaves it as it is.
    """
    spark = staged.sparkSession
    name = quote(f"{target}_deliveries")
    extra = "`file_id` bigint, `sheet_row` int, `received_at` timestamp, `load_id` string"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({contract.ddl()}, {extra}) USING parquet PARTITIONED BY (load_id)")
    if spark.sql(f"SHOW PARTITIONS {name} PARTITION (load_id = '{load_id}')").take(1):
        return
    staged.select(*contract.columns, "file_id", "sheet_row", "received_at").write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (load_id = '{load_id}') LOCATION '{folder}'")


def withdrawn_files(spark: SparkSession, target: str) -> DataFrame:
    """(file_id) of every file withdrawn from ``target`` so far."""
    name = quote(f"{target}_withdrawn")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (file_id bigint) USING parquet")
    return spark.table(name).distinct()


def standing(spark: SparkSession, target: str) -> DataFrame:
    """All delivered rows but those of withdrawn files."""
    delivered = spark.table(quote(f"{target}_deliveries"))
    return delivered.join(withdrawn_files(spark, target), "file_id", "left_anti")
