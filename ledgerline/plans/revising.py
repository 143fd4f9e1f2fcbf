"""Changing what earlier loads stored: corrected sales, withdrawn files, unified spellings.

A fact table made for this is stored in buckets of its key and knows the file of each
row (``ensure_table(..., buckets=n)``).  A revision works out the rows that differ,
which is where data moves, and then publishes the whole new content in one step, so
readers see the table before or after, and a stop part way leaves it as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.contract import SALES, TableContract
from ledgerline.operators.spelling import common_spellings, respell
from ledgerline.plans.loading import LoadPlan, one_batch_per_id, plan_load
from ledgerline.session import fresh_folder
from ledgerline.sources import deliveries
from ledgerline.sources.tables import append_rows, bucket_layout, publish_rows, quote

# Columns of the sales table that hold names.
NAME_COLUMNS = ("region", "city", "category", "product")


@dataclass
class Revision:
    """``changed``: the rows that a revision replaced or added, as they are now."""

    changed: DataFrame
    plan: LoadPlan


def apply_corrections(
    raw: DataFrame, manifest: DataFrame | None, target: str, contract: TableContract = SALES
) -> Revision:
    """Load sheet batches so that the last accepted batch holding an id decides its row.

    Batches are ordered, cleaned and refused as in :func:`ledgerline.plans.loading.load`.
    A row replaces the stored one whole, its nulls included; new ids are added; no id
    ever leaves.  Where nothing differs, as in a second run, the table is not written.
    """
    spark = raw.sparkSession
    plan = plan_load(raw, manifest, contract, materialize=fresh_folder(spark, "typed_rows"))
    layout = bucket_layout(spark, target)
    latest = one_batch_per_id(plan.accepted, contract, last=True, buckets=layout and layout[0])
    stored = spark.table(quote(target))
    columns = stored.columns
    whole = lambda alias: F.struct(*[F.col(f"{alias}.{c}") for c in columns])
    differs = F.col(f"old.{contract.key}").isNull() | ~whole("new").eqNullSafe(whole("old"))
    folder = fresh_folder(spark, "corrections")
    latest.alias("new").join(stored.alias("old"), F.col(f"new.{contract.key}") == F.col(f"old.{contract.key}"), "left").where(
        differs
    ).select(*[f"new.{c}" for c in columns]).write.parquet(folder)
    changed = spark.read.schema(stored.schema).parquet(folder)
    if changed.take(1):
        publish_rows(stored.join(changed.select(contract.key), contract.key, "left_anti").unionByName(changed), target)
    return Revision(changed, plan)


def withdraw_files(files: DataFrame, target: str, contract: TableContract = SALES) -> None:
    """Make ``target`` what it would be if the ``files`` (file_id) had never been loaded.

    A row that one of them wrote gives way to that of the next accepted file holding
    its id, or leaves.  The files are listed as withdrawn first, so a withdrawal that
    was stopped is finished by the next one, and none of them comes back later.
    """
    spark = files.sparkSession
    listed = deliveries.withdrawn_files(spark, target)
    files = files.select("file_id").where("file_id IS NOT NULL").distinct()
    append_rows(files.join(listed, "file_id", "left_anti"), f"{target}_withdrawn")
    gone = deliveries.withdrawn_files(spark, target)
    stored = spark.table(quote(target))
    lost = stored.join(gone, "file_id", "left_semi").select(contract.key)
    heirs = one_batch_per_id(deliveries.standing(spark, target).join(lost, contract.key, "left_semi"), contract)
    kept = stored.join(gone, "file_id", "left_anti")
    publish_rows(kept.select(*stored.columns).unionByName(heirs.select(*stored.columns)), target)


def unify_spellings(spark: SparkSession, target: str, columns: tuple[str, ...] = NAME_COLUMNS) -> None:
    """Give each name in the text ``columns`` of ``target`` its most frequent spelling.

    The number of rows and all other columns stay, and a second run changes nothing.
    """
    stored = spark.table(quote(target))
    folder = fresh_folder(spark, "spellings")
    common_spellings(stored, columns).where("value <> spelling").write.parquet(folder)
    changes = spark.read.parquet(folder)
    if changes.take(1):
        publish_rows(respell(stored, changes, columns), target)
