"""Structured Streaming: loading sheet rows as files land, with running summaries.

The stream reads the landing folder of sheet rows (Parquet files, a landed
file's rows arriving together, files in arrival order).  Each micro-batch is
handed to ``foreachBatch`` and loaded with the same per-file rules as the batch
load (:func:`ledgerline.plans.loading.load`), under a load id derived from the
micro-batch id; the load's own ledger makes a replayed micro-batch finish or
skip its work instead of inserting twice.

Running summaries are kept as one small table per micro-batch: the summary after
it, built from the one before and the micro-batch's own aggregate.  Readers take
the latest.  A micro-batch that is replayed after a restart writes its summary
again from the same predecessor, so nothing is counted twice, and the cost of a
micro-batch does not grow with their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.contract import SALES
from ledgerline.operators.cleaning import clean
from ledgerline.operators.profiling import days_late
from ledgerline.plans import loading

SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("sheet_row", T.IntegerType()),
        *[T.StructField(h, T.StringType()) for h in SALES.sheet_headers],
        T.StructField("Notes", T.StringType()),
    ]
)

class RunningSummary:
    """Sums per key over all micro-batches so far, stored below ``folder`` by micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]):
        self.spark, self.folder, self.schema, self.keys = spark, folder, schema, keys
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/batch_id=-1")

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The summary before ``batch_id``, or the latest."""
        last = max(n for n in self.finished() if batch_id is None or n < batch_id)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/batch_id={last}")

    def finished(self) -> list[int]:
        """The micro-batches whose summary was written to its end, known from file names alone."""
        context = self.spark.sparkContext
        pattern = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/batch_id=*/_SUCCESS")
        marks = pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern)
        return [int(mark.getPath().getParent().getName().split("=")[1]) for mark in marks]

    def add(self, batch_id: int, delta: DataFrame) -> None:
        sums = [
            F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in self.keys
        ]
        merged = self.before(batch_id).unionByName(delta).groupBy(*self.keys).agg(*sums)
        merged.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")


def read_landing(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream.

    A sheet's rows must reach the load together, so set ``files_per_trigger`` only
    where every landing file holds whole sheets; by default a micro-batch takes all
    files that have arrived.
    """
    reader = spark.readStream.schema(SHEET_ROW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("rows", T.LongType()),
    ]
)


def running_totals(spark: SparkSession, folder: str) -> RunningSummary:
    return RunningSummary(spark, f"{folder}/totals", TOTALS_SCHEMA, ["category", "region"])


def stream_load(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    target: str,
    folder: str,
    files_per_trigger: int | None = None,
    keep_totals: bool = False,
) -> None:
    """Load every landing file that has arrived (then stop), resuming from ``folder``'s checkpoint.

    With ``keep_totals`` the sums of the inserted rows per (category, region)
    are kept too, read back with :func:`category_region_totals`.
    """
    totals = running_totals(spark, folder) if keep_totals else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = loading.load(
            batch, manifest, target, f"{folder}/loads", load_id=f"batch-{batch_id}"
        )
        if totals is not None:
            delta = result.inserted.groupBy("category", "region").agg(
                F.sum("totalprice").cast("decimal(28,2)").alias("total"),
                F.count(F.lit(1)).alias("rows"),
            )
            totals.add(batch_id, delta)

    _run(read_landing(spark, landing, files_per_trigger), handle, f"{folder}/checkpoint")


def category_region_totals(spark: SparkSession, initial: DataFrame, folder: str) -> DataFrame:
    """Running totals: the initial fact rows plus every micro-batch's inserts."""
    base = initial.groupBy("category", "region").agg(
        F.sum("totalprice").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("rows")
    )
    return base.unionByName(running_totals(spark, folder).before()).groupBy("category", "region").agg(
        F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("rows").cast("bigint").alias("rows")
    )


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def running_days(spark: SparkSession, folder: str) -> RunningSummary:
    return RunningSummary(spark, f"{folder}/daily", DAILY_SCHEMA, ["date"])


def stream_daily_sales(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    folder: str,
    late_after_days: int = 60,
    files_per_trigger: int | None = None,
) -> None:
    """Keep daily sales of every arrived file; rows later than the cutoff count as late."""
    days = running_days(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = days_late(clean(batch), manifest)
        late = F.col("days_late") > late_after_days
        partial = rows.groupBy("date").agg(
            F.coalesce(F.sum(F.when(~late, F.col("totalprice"))), F.lit(0)).cast("decimal(28,2)").alias("total"),
            F.count_if(~late).alias("rows"),
            F.count_if(late).alias("late_rows"),
        )
        days.add(batch_id, partial)

    _run(read_landing(spark, landing, files_per_trigger), handle, f"{folder}/checkpoint")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The daily totals so far."""
    return running_days(spark, folder).before()
