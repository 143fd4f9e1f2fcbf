"""Reading a corpus folder and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import fresh_folder

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage and survives lost executors, so later steps never
    repeat the work, and every use sees the same rows.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    if _passing.get() is not None:
        _passing.get().append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`keep` writes inside, and nothing else, once the block has ended well.

    What is to last must be written by then, and no result still be read from a copy.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in made:
        path = hadoop(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
