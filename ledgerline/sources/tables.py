"""Stored tables: reading, creating, staging, replacing and laying out for lookups.

Tables are Parquet data-source tables in the session catalog.  Spark 4 has no
``MERGE``, ``PRIMARY KEY``, ``CHECK`` or ``CREATE OR REPLACE TABLE AS SELECT``
for them, so the pieces here give the same guarantees with ordinary statements:
a table is created only when absent, a replacement is written under a new name
before readers are switched to it, and a staging table is dropped in a
``finally`` block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.contract import SALES, LoadError, TableContract
from ledgerline.session import unique_name


def quote(name: str) -> str:
    """Back-quote each part of a possibly qualified table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table by name, or a Parquet folder by path (anything with a slash)."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(quote(name_or_path))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")


def ensure_table(
    spark: SparkSession,
    name: str,
    contract: TableContract = SALES,
    namespace_location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Create the namespace and the typed table if absent; never alter an existing one.

    With ``buckets`` the rows are stored in that many hash buckets of the key, each
    sorted, along with the ``file_id`` that wrote them.  A merge into such a table
    moves the new rows to the stored ones and never shuffles the table itself.
    """
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0], namespace_location)
    columns, layout = contract.ddl(), ""
    if buckets:
        columns += ", `file_id` bigint"
        layout = f" CLUSTERED BY (`{contract.key}`) SORTED BY (`{contract.key}`) INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({columns}) USING parquet{layout}")
    return spark.table(quote(name))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files at ``path``; lists them and reads none."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def buckets_for(spark: SparkSession, path: str) -> int:
    """As many buckets as give the rows stored at ``path`` files of about 256 MB, one per core at least."""
    return max(spark.sparkContext.defaultParallelism, -(-stored_bytes(spark, path) // FILE_BYTES))


def describe(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog knows of a table, such as its Location and Num Buckets."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    start = next(i for i, row in enumerate(rows) if row[0].startswith("# Detailed"))
    return {row[0]: row[1] for row in rows[start + 1 :]}


def bucket_layout(spark: SparkSession, name: str) -> tuple[int, str] | None:
    """Number of buckets and key of a table stored in buckets, else None."""
    known = describe(spark, name)
    buckets = int(known.get("Num Buckets") or 0)
    return (buckets, known["Bucket Columns"].strip("[]`")) if buckets > 0 else None


def publish_rows(df: DataFrame, name: str) -> None:
    """Make ``df`` the whole content of the existing table ``name``, in one step.

    The rows, which may derive from the table itself, are written beside it first;
    then one statement points the table at them.  Whatever stops before that leaves
    the old rows in place.  The old files stay for readers that are still at work,
    and for going back, until an operator deletes them.
    """
    spark = df.sparkSession
    fields = spark.table(quote(name)).schema.fields
    written = f"{name}_{unique_name('version')}"
    location = f"{describe(spark, name)['Location'].rsplit('/', 1)[0]}/{written.rsplit('.', 1)[-1]}"
    layout = bucket_layout(spark, name)
    rows = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields])
    if layout:
        rows = rows.repartition(layout[0], layout[1])
    writer = rows.write.format("parquet").option("path", location)
    if layout:
        writer = writer.bucketBy(*layout).sortBy(layout[1])
    writer.saveAsTable(quote(written))
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{location}'")
    # the table of the new files had a location of its own, so they stay when it goes
    spark.sql(f"DROP TABLE {quote(written)}")


def full_name(spark: SparkSession, name: str) -> tuple[str, ...]:
    """Catalog, namespace and table that ``name`` means in this session, in lower case."""
    parts = name.replace("`", "").lower().split(".")
    current = [spark.catalog.currentCatalog().lower(), spark.catalog.currentDatabase().lower()]
    return (*current[: max(0, 3 - len(parts))], *parts)


def check_stage_name(spark: SparkSession, target: str, stage: str) -> None:
    """Refuse a staging table that is the target itself, however it is spelled, or any table that exists."""
    if full_name(spark, target) == full_name(spark, stage):
        raise LoadError(f"staging table {stage!r} must differ from the target {target!r}")
    if spark.catalog.tableExists(quote(stage)):
        raise LoadError(f"staging table {stage!r} already exists; name a new one")


def create_stage(
    spark: SparkSession,
    target: str,
    stage: str | None = None,
    extra_columns: Sequence[tuple[str, str]] = (),
) -> str:
    """Create a new staging table with the target's columns and types (plus ``extra_columns``).

    The default name is unique per call.
    """
    namespace = target.rsplit(".", 1)[0] + "." if "." in target else ""
    stage = stage or namespace + unique_name(target.split(".")[-1] + "_stage")
    check_stage_name(spark, target, stage)
    fields = spark.table(quote(target)).schema.fields
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    cols += [f"`{n}` {t}" for n, t in extra_columns if n not in {f.name for f in fields}]
    spark.sql(f"CREATE TABLE {quote(stage)} ({', '.join(cols)}) USING parquet")
    return stage


def load_stage(df: DataFrame, stage: str) -> None:
    """Append a batch to the staging table, columns matched by name."""
    spark = df.sparkSession
    order = spark.table(quote(stage)).columns
    df.select(*[F.col(f"`{c}`") for c in order]).write.insertInto(quote(stage))


def drop_stage(spark: SparkSession, stage: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(stage)}")


def append_rows(df: DataFrame, target: str) -> None:
    """Append rows to the target in its column order; one job, so a failure leaves it unchanged."""
    spark = df.sparkSession
    layout = bucket_layout(spark, target)
    if layout:
        # one task per bucket, so that each gains one file
        df = df.repartition(layout[0], layout[1])
    df.select(*[F.col(f"`{c}`") for c in spark.table(quote(target)).columns]).write.insertInto(quote(target))


def exact_session(spark: SparkSession) -> SparkSession:
    """A session over the same catalog that tells column names apart by case."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact


def replace_table(df: DataFrame, name: str) -> str:
    """Replace what ``name`` shows with ``df``, whose columns may differ from the old ones.

    The result is written to a new versioned table first; only once that write
    has succeeded is the view ``name`` pointed at it, so a failed rebuild keeps
    the old summary.  Returns the name of the versioned table.
    """
    spark = df.sparkSession
    version = unique_name(name.split(".")[-1] + "_v")
    if "." in name:
        version = name.rsplit(".", 1)[0] + "." + version
    old = _view_target(spark, name)
    df.write.format("parquet").saveAsTable(quote(version))
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS SELECT * FROM {quote(version)}")
    if old:
        spark.sql(f"DROP TABLE IF EXISTS {quote(old)}")
    return version


def _view_target(spark: SparkSession, name: str) -> str | None:
    """The versioned table a summary view currently reads, if the view exists."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"SHOW CREATE TABLE {quote(name)}").collect()
    text = rows[0][0] if rows else ""
    marker = " FROM "
    if marker not in text:
        return None
    return text.rsplit(marker, 1)[1].strip().replace("`", "").split()[0]


# Folders of a clustered table: each quarter is split by region and by category.
REGION_SLICES = 8
CATEGORY_SLICES = 4
FILE_BYTES = 256 << 20
BLOOM_COLUMNS = ("region", "city", "category", "product")


def _slice(value: Column, slices: int) -> Column:
    """The slice of a text; spellings that differ by case or outer spaces share one."""
    return F.pmod(F.xxhash64(F.lower(F.trim(value))), F.lit(slices)).cast("int")


def write_clustered(df: DataFrame, path: str, stored_bytes: int = 0) -> None:
    """Write fact rows to the new folder ``path``, laid out so that lookups read little of it.

    Folders hold one quarter's rows of one slice of the regions and one of the
    categories, which :func:`lookup` prunes by name.  Within them, dictionaries, and
    Bloom filters where values are many, let a reader skip row groups without the
    region, city, category or product it looks for.  Tasks take ranges of (folder, city, product, id), so a folder with
    very many rows is spread over several; ``stored_bytes``, the size of the table
    where known, sets their number for files of about 256 MB.
    """
    folders = ["sale_quarter", "region_slice", "category_slice"]
    laid = df.withColumns(
        {
            "sale_quarter": F.trunc("date", "quarter"),
            "region_slice": _slice(F.col("region"), REGION_SLICES),
            "category_slice": _slice(F.col("category"), CATEGORY_SLICES),
        }
    )
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-stored_bytes // FILE_BYTES))
    writer = laid.repartitionByRange(tasks, *folders, "city", "product", "id").sortWithinPartitions(
        *folders, "city", "product", "date"
    ).write.partitionBy(*folders)
    for column in BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer = writer.option(f"parquet.bloom.filter.expected.ndv#{column}", "10000")
    writer.parquet(path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`write_clustered`, with its folder columns for :func:`lookup`."""
    layout = T.StructType(
        [
            *[T.StructField(c, SALES.types[c]) for c in SALES.columns],
            T.StructField("sale_quarter", T.DateType()),
            T.StructField("region_slice", T.IntegerType()),
            T.StructField("category_slice", T.IntegerType()),
        ]
    )
    return spark.read.schema(layout).parquet(path)


def lookup(df: DataFrame, dates: tuple[str, str] | None = None, **equal: str) -> DataFrame:
    """Fact rows with ``dates[0] <= date <= dates[1]`` and columns equal to the given values.

    On a clustered table only folders that can hold such rows are read.
    """
    if dates:
        first, last = (F.lit(day).cast("date") for day in dates)
        df = df.where(F.col("date").between(first, last))
        if "sale_quarter" in df.columns:
            df = df.where(F.col("sale_quarter").between(F.trunc(first, "quarter"), last))
    for column, value in equal.items():
        df = df.where(F.col(column) == value)
        slices = {"region": REGION_SLICES, "category": CATEGORY_SLICES}.get(column)
        if slices and f"{column}_slice" in df.columns:
            df = df.where(F.col(f"{column}_slice") == _slice(F.lit(value), slices))
    return df.select(*SALES.columns)
