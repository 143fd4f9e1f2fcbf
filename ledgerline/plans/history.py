"""Every version of each sale, with the time it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.contract import SALES, TableContract
from ledgerline.plans.loading import order_struct


def sale_versions(accepted: DataFrame, stored: DataFrame, contract: TableContract = SALES) -> DataFrame:
    """The versions of each key: its ``stored`` row, then its row of each accepted file in load order.

    ``accepted`` is that of :func:`ledgerline.plans.loading.plan_load`.  A version that
    repeats the one before it is left out.  ``valid_from`` is when the version's file
    arrived, null for stored rows and unregistered files; ``valid_to`` is that of the
    next version.  A key has one row per file at most, so all rows of one key fit a task.
    """
    values = [c for c in contract.columns if c != contract.key]
    first = stored.select(
        *contract.columns, F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("timestamp").alias("received_at")
    )
    rows = first.withColumn("loaded", F.lit(False)).unionByName(
        accepted.select(*contract.columns, "file_id", "received_at").withColumn("loaded", F.lit(True))
    )
    in_order = Window.partitionBy(contract.key).orderBy("loaded", order_struct([]))
    row = F.struct(*values)
    changed = rows.withColumn("same", row.eqNullSafe(F.lag(row).over(in_order))).where("NOT same")
    following = F.lead(F.struct("received_at")).over(in_order)
    return changed.select(
        contract.key,
        F.row_number().over(in_order).alias("version"),
        *values,
        "file_id",
        F.col("received_at").alias("valid_from"),
        following["received_at"].alias("valid_to"),
        following.isNull().alias("current"),
    )


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The versions that held at ``time``: one row per key that was known by then.

    Stored rows held from the start.  When an unregistered file arrived is not known, so
    its versions never hold and those before them stay.
    """
    began = (F.col("valid_from") <= F.lit(time)) | F.col("file_id").isNull()
    return history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))
