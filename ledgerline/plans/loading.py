"""Idempotent, all-or-nothing loading of sheet batches into the keyed fact table.

Each landed file is one batch.  Batches apply in arrival order (``received_at``
of the manifest, ties by ``file_id``, unregistered files last), a batch is
refused whole when it holds a fractional quantity, a repeated id or an
out-of-range value, and an accepted batch inserts the rows whose id is not yet
in the target, so the first write of an id wins and existing rows never change.

Applying the batches one by one would take one Spark job per file.  The same
result comes from one set-based plan: every accepted batch's cleaned rows are
staged once, each id keeps the row of its earliest batch (a ``min`` over an
ordering struct, combined map-side), and ids already in the target are removed
with an anti join that reads only the target's key column.  Within one batch an
id is unique, so this is exactly the sequential outcome.

Commits are grouped by arrival interval (``commit_interval``; by default one
commit for the whole load).  A small ledger table records, per group, a
*prepared* attempt (its insert set written) and its *commit*, and for the whole load
that its rows are *typed*.  A restarted load with the same ``load_id`` reads the typed
rows back, skips committed groups, finishes a prepared group from its written insert
set (re-checking ids, so nothing doubles) and stages and inserts only the rest, so the
final table and the audit equal one uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.contract import SALES, TableContract
from ledgerline.operators.cleaning import ROW_KEY, dedupe_rows, stored_columns, typed_rows
from ledgerline.operators.quality import batch_decisions
from ledgerline.sources import deliveries
from ledgerline.sources.tables import (
    append_rows,
    bucket_layout,
    check_stage_name,
    create_stage,
    drop_stage,
    load_stage,
    quote,
)

AUDIT_COLUMNS = (
    "file_id",
    "rows_read",
    "rows_incomplete",
    "rows_negative",
    "rows_in",
    "rows_inserted",
    "status",
    "reason",
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("commit_group", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("phase", T.StringType()),
    ]
)


def arrival_order(manifest: DataFrame | None) -> DataFrame | None:
    """One row per registered file with its arrival time (repeated registrations count once)."""
    if manifest is None:
        return None
    return manifest.groupBy("file_id").agg(F.min("received_at").alias("received_at"))


def with_arrival(batches: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Attach ``received_at`` (null for unregistered files) to rows keyed by file_id."""
    order = arrival_order(manifest)
    if order is None:
        return batches.withColumn("received_at", F.lit(None).cast(T.TimestampType()))
    return batches.join(order, "file_id", "left")


def order_struct(extra: list[Column]) -> Column:
    """Sort key of a batch: registered files first, by arrival then file_id."""
    return F.struct(
        F.col("received_at").isNull().alias("_unregistered"),
        F.col("received_at").alias("_received_at"),
        F.col("file_id").alias("_file_id"),
        *extra,
    )


def one_batch_per_id(
    staged: DataFrame, contract: TableContract = SALES, last: bool = False, buckets: int | None = None
) -> DataFrame:
    """Per id the row of its earliest batch, or of its last one.

    ``staged`` holds file_id, sheet_row, received_at and the stored columns.
    The ``min`` over the ordering struct aggregates partially before the
    shuffle on the key, so an id repeated across many files costs one row per
    partition.  With ``buckets``, the number of buckets of a table that the result
    is to be joined with, the rows move to those of the table.
    """
    key = contract.key
    values = [c for c in contract.columns if c != key]
    packed = order_struct([F.col("sheet_row").alias("sheet_row"), *[F.col(c) for c in values]])
    pick = F.max if last else F.min
    picked = staged.groupBy(key).agg(pick(packed).alias("_w"))
    if buckets:
        picked = picked.repartition(buckets, key)
    return picked.select(
        F.col("_w._file_id").alias("file_id"),
        "_w.sheet_row",
        *[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in contract.columns],
    )


def first_write_wins(
    staged: DataFrame,
    existing_keys: DataFrame,
    contract: TableContract = SALES,
    buckets: int | None = None,
) -> DataFrame:
    """Rows to insert: per id the row of the earliest batch, unless the id already exists.

    Aggregating first leaves the result hash-partitioned on the key, so the
    anti join shuffles only the target's key column, or nothing of a target
    stored in ``buckets`` of the key.
    """
    key = contract.key
    first = one_batch_per_id(staged, contract, buckets=buckets)
    if buckets:
        # Spark would move an anti join before the rows' move to the buckets, and then shuffle the table
        stored = existing_keys.select(F.col(key).alias("_stored"))
        first = first.join(stored, F.col(key) == F.col("_stored"), "left").where("_stored IS NULL")
    else:
        first = first.join(existing_keys.select(key), key, "left_anti")
    return first.select("file_id", "sheet_row", *contract.columns)


@dataclass
class LoadPlan:
    """The lazily evaluated parts of a load."""

    prepared: DataFrame
    decisions: DataFrame
    accepted: DataFrame

    def inserts(self, existing_keys: DataFrame, contract: TableContract = SALES) -> DataFrame:
        return first_write_wins(self.accepted, existing_keys, contract)


def plan_load(
    raw: DataFrame,
    manifest: DataFrame | None,
    contract: TableContract = SALES,
    materialize: str | None = None,
    written: bool = False,
) -> LoadPlan:
    """Clean every batch, decide which are accepted and attach the arrival order.

    With ``materialize`` (a new folder in shared storage) the typed rows and the
    decisions are written there once and read back, so the load's later steps
    neither repeat the work nor carry its lineage; a lost executor then recomputes
    from that folder, not from the landed files.  ``written`` says that an earlier
    call for the same rows has filled the folder.
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        if materialize is None:
            return df
        if not written:
            df.write.parquet(f"{materialize}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{materialize}/{name}")

    prepared = stored(typed_rows(raw, contract), "rows")
    decisions = stored(batch_decisions(prepared, contract), "decisions")
    loaded = decisions.where("status = 'loaded'").select("file_id")
    cleaned = (
        prepared.where("kept")
        .join(loaded, "file_id", "left_semi")
        .select(*[F.col(k) for k in ROW_KEY], *stored_columns(prepared, contract))
    )
    return LoadPlan(prepared, decisions, with_arrival(cleaned, manifest))


def with_scanned_files(decisions: DataFrame, scanned: DataFrame) -> DataFrame:
    """Batch decisions completed by files of which no row came out.

    ``scanned`` has file_id and error for every file that was opened.  One with an
    error is a rejected batch, reason ``scan_failed``; one without rows is a loaded
    batch of none.
    """
    files = scanned.select("file_id", F.col("error").isNotNull().alias("failed"), F.lit(0).cast("long").alias("none"))
    joined = decisions.join(files, "file_id", "full").withColumn("empty", F.col("status").isNull())
    counts = [
        F.when(F.col("empty") & ~F.col("failed"), F.col("none")).otherwise(F.col(name)).alias(name)
        for name in ("rows_incomplete", "rows_negative", "rows_in")
    ]
    return joined.select(
        "file_id",
        F.coalesce("rows_read", "none").alias("rows_read"),
        *counts,
        F.when(F.col("failed"), "rejected").otherwise(F.coalesce("status", F.lit("loaded"))).alias("status"),
        F.when(F.col("failed"), "scan_failed").otherwise(F.col("reason")).alias("reason"),
        "offending",
    )


def audit_table(decisions: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per-file audit: the batch decision plus the rows each batch inserted."""
    counts = inserted.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_inserted"))
    return decisions.join(counts, "file_id", "left").select(
        "file_id",
        "rows_read",
        "rows_incomplete",
        "rows_negative",
        "rows_in",
        F.when(F.col("status") == "loaded", F.coalesce("n_inserted", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("rows_inserted"),
        "status",
        "reason",
    )


def quarantine(plan: LoadPlan, inserted: DataFrame, raw: DataFrame) -> DataFrame:
    """Every distinct sheet row that did not reach the target, with the reason."""
    status = plan.decisions.select("file_id", "status")
    landed = inserted.select(*ROW_KEY).withColumn("_inserted", F.lit(True))
    reasons = (
        plan.prepared.select(*ROW_KEY, "incomplete", "negative")
        .join(status, "file_id", "left")
        .join(landed, list(ROW_KEY), "left")
        .where(F.col("_inserted").isNull())
        .select(
            *ROW_KEY,
            F.when(F.col("status") == "rejected", F.lit("batch_rejected"))
            .when(F.col("incomplete"), F.lit("incomplete"))
            .when(F.col("negative"), F.lit("negative"))
            .otherwise(F.lit("id_exists"))
            .alias("reason"),
        )
    )
    texts = dedupe_rows(raw).select(*ROW_KEY, *[F.col(f"`{h}`") for h in SALES.sheet_headers])
    return reasons.join(texts, list(ROW_KEY), "left")


@dataclass
class LoadHooks:
    """Callbacks between the steps of a load, e.g. to stop it part way in a test."""

    after_prepare: Callable[[int], None] | None = None
    after_append: Callable[[int], None] | None = None
    after_commit: Callable[[int], None] | None = None


@dataclass
class LoadResult:
    load_id: str
    audit: DataFrame
    inserted: DataFrame
    rows_inserted: int
    plan: LoadPlan


class LoadLedger:
    """A small append-only table of prepared and committed commit groups of one load.

    What concerns all groups is recorded under the group None.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = f"{folder}/ledger"
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(self.log)

    def entries(self) -> dict[int | None, dict[str, str]]:
        rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.log).collect()
        state: dict[int | None, dict[str, str]] = {}
        for r in rows:
            state.setdefault(r.commit_group, {})[r.phase] = r.attempt
        return state

    def record(self, group: int | None, attempt: str, phase: str) -> None:
        self.spark.createDataFrame([(group, attempt, phase)], LEDGER_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.log)

    def inserts_path(self, attempt: str) -> str:
        return f"{self.folder}/inserts/{attempt}"


def _group_column(interval_seconds: int | None) -> Column:
    if interval_seconds is None:
        return F.lit(0).cast("bigint")
    epoch = F.unix_seconds(F.col("received_at"))
    return F.coalesce(
        F.floor(epoch / F.lit(interval_seconds)).cast("bigint"), F.lit(2**62).cast("bigint")
    )


def load(
    raw: DataFrame,
    manifest: DataFrame | None,
    target: str,
    work_folder: str,
    contract: TableContract = SALES,
    load_id: str | None = None,
    stage: str | None = None,
    commit_interval_seconds: int | None = None,
    audit_table_name: str | None = None,
    hooks: LoadHooks | None = None,
    stage_copy: str | None = None,
    scanned: DataFrame | None = None,
) -> LoadResult:
    """Load sheet batches into ``target`` (a catalog table) and return the per-file audit.

    ``work_folder`` is a shared folder for this load's ledger and insert sets;
    pass the same ``load_id`` and rows to resume a stopped load.  The accepted batches
    are staged in a table cloned from the target (plus file_id, sheet_row and
    arrival columns), which is dropped afterwards, also on failure.  The audit
    is appended to ``audit_table_name`` (default ``<target>_load_audit``).
    ``stage_copy``, when given, is a folder that receives a copy of what was
    staged, for inspection after the stage is gone.  ``scanned`` (file_id, error)
    lists the files that ``raw`` was decoded from; those that failed appear in the
    audit, and with the reason in the table ``<target>_scan_failures``.

    A target with a ``file_id`` column gets the file of each row, and every accepted
    row is recorded in ``<target>_deliveries``, so that files can be withdrawn later.
    """
    spark = raw.sparkSession
    hooks = hooks or LoadHooks()
    load_id = load_id or uuid.uuid4().hex[:12]
    if stage is not None:
        check_stage_name(spark, target, stage)
    ledger = LoadLedger(spark, f"{work_folder}/{load_id}")
    done = ledger.entries()
    typed = done.pop(None, {}).get("typed")
    typed_attempt = typed or uuid.uuid4().hex[:12]
    plan = plan_load(raw, manifest, contract, f"{ledger.folder}/typed-{typed_attempt}", written=typed is not None)
    if typed is None:
        ledger.record(None, typed_attempt, "typed")
    decisions_path = f"{ledger.folder}/decisions-{uuid.uuid4().hex[:8]}"
    decisions = plan.decisions if scanned is None else with_scanned_files(plan.decisions, scanned)
    decisions.write.parquet(decisions_path)
    decisions = plan.decisions = spark.read.parquet(decisions_path)

    stage = create_stage(
        spark,
        target,
        stage,
        extra_columns=[
            ("file_id", "bigint"),
            ("sheet_row", "int"),
            ("received_at", "timestamp"),
            ("commit_group", "bigint"),
        ],
    )
    try:
        staged_rows = plan.accepted.withColumn("commit_group", _group_column(commit_interval_seconds))
        if done and not stage_copy:
            # the insert sets of these groups are written
            staged_rows = staged_rows.where(~F.col("commit_group").isin(*done))
        load_stage(staged_rows, stage)
        staged = spark.table(quote(stage))
        if stage_copy:
            staged.write.parquet(stage_copy)
        if "file_id" in spark.table(quote(target)).columns:
            deliveries.record(staged, target, load_id, f"{ledger.folder}/delivered-{uuid.uuid4().hex[:8]}", contract)
        groups = sorted({r.commit_group for r in staged.select("commit_group").distinct().collect()} | set(done))
        layout = bucket_layout(spark, target)
        for group in groups:
            phases = done.get(group, {})
            if "committed" in phases:
                continue
            attempt = phases.get("prepared")
            existing = spark.table(quote(target)).select(contract.key)
            if attempt is None:
                attempt = uuid.uuid4().hex[:12]
                batch = staged.where(F.col("commit_group") == group)
                first_write_wins(batch, existing, contract, layout and layout[0]).write.parquet(
                    ledger.inserts_path(attempt)
                )
                ledger.record(group, attempt, "prepared")
                if hooks.after_prepare:
                    hooks.after_prepare(group)
                pending = spark.read.parquet(ledger.inserts_path(attempt))
            else:
                pending = spark.read.parquet(ledger.inserts_path(attempt)).join(
                    existing, contract.key, "left_anti"
                )
            append_rows(pending, target)
            if hooks.after_append:
                hooks.after_append(group)
            ledger.record(group, attempt, "committed")
            if hooks.after_commit:
                hooks.after_commit(group)
    finally:
        drop_stage(spark, stage)

    committed = [p["committed"] for p in ledger.entries().values() if "committed" in p]
    inserted = _union_inserts(spark, ledger, committed, contract)
    audit = audit_table(decisions, inserted)
    audit_name = audit_table_name or f"{target}_load_audit"
    audit_path = f"{ledger.folder}/audit-{uuid.uuid4().hex[:8]}"
    audit.write.parquet(audit_path)
    audit = spark.read.parquet(audit_path)
    _append_audit(spark, audit, audit_name, load_id)
    if scanned is not None:
        _append_failures(spark, scanned.where("error IS NOT NULL"), f"{target}_scan_failures", load_id)
    rows = audit.agg(F.sum("rows_inserted")).first()[0] or 0
    return LoadResult(load_id, audit, inserted, int(rows), plan)


def _union_inserts(
    spark: SparkSession, ledger: LoadLedger, attempts: list[str], contract: TableContract
) -> DataFrame:
    schema = T.StructType(
        [T.StructField("file_id", T.LongType()), T.StructField("sheet_row", T.IntegerType())]
        + list(contract.schema().fields)
    )
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[ledger.inserts_path(a) for a in attempts])


def _append_audit(spark: SparkSession, audit: DataFrame, name: str, load_id: str) -> None:
    cols = ", ".join(
        ["`load_id` string", "`file_id` bigint", "`rows_read` bigint", "`rows_incomplete` bigint",
         "`rows_negative` bigint", "`rows_in` bigint", "`rows_inserted` bigint",
         "`status` string", "`reason` string"]
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({cols}) USING parquet")
    if spark.table(quote(name)).where(F.col("load_id") == load_id).take(1):
        return
    audit.select(F.lit(load_id).alias("load_id"), *AUDIT_COLUMNS).write.insertInto(quote(name))


def _append_failures(spark: SparkSession, failures: DataFrame, name: str, load_id: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} (load_id string, file_id bigint, error string) USING parquet")
    if not spark.table(quote(name)).where(F.col("load_id") == load_id).take(1):
        failures.select(F.lit(load_id).alias("load_id"), "file_id", "error").write.insertInto(quote(name))


def run_totals(audit: DataFrame) -> DataFrame:
    """One-row summary of a load's per-file audit."""
    return audit.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "rejected").alias("files_rejected"),
        F.sum("rows_read").cast("bigint").alias("rows_read"),
        F.sum("rows_incomplete").cast("bigint").alias("rows_incomplete"),
        F.sum("rows_negative").cast("bigint").alias("rows_negative"),
        F.sum("rows_in").cast("bigint").alias("rows_in"),
        F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
    )
