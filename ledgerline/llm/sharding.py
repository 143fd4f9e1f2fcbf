"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a hash of the key.  It starts as
one shard of zero bits; a shard over the byte limit splits on one more bit, and
only that one, until every shard fits.  Sizes are summed once per hash prefix
and rolled up to all shorter prefixes, so a round of splitting costs one pass
over (key, size) and the directory comes out as the tree of splits would leave it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import keep

DEEPEST = 63
SPARE_BITS = 5


def prefix(hashed: Column, bits: int | Column) -> Column:
    """The leading ``bits`` bits (0 to 63) of a 64-bit hash, as a number."""
    rest = F.lit(DEEPEST) - bits
    return F.call_function("shiftrightunsigned", F.shiftrightunsigned(hashed, 1), rest.cast("int"))


def _directory(rows: DataFrame, limit: int, start: int, depth: int) -> DataFrame:
    """(cell, bits, shard_bytes, open) for each ``depth``-bit prefix of ``rows``, whose first ``start`` bits are split.

    ``bits`` is the length of the prefix that names the cell's shard; ``open``
    marks cells that are still too large and hold more than one key.
    """
    cells = rows.groupBy(prefix(F.col("hashed"), F.lit(depth)).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.min("hashed").alias("low"), F.max("hashed").alias("high")
    )
    up = cells.select("*", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("bits")).withColumn(
        "node", F.expr(f"shiftrightunsigned(cell, cast({depth} - bits as int))")
    )
    nodes = up.groupBy("bits", "node").agg(
        F.sum("bytes").alias("shard_bytes"),
        ((F.sum("bytes") > limit) & (F.min("low") < F.max("high"))).alias("splits"),
    )
    placed = up.select("cell", "bits", "node").join(nodes, ["bits", "node"])
    # a prefix splits only if all shorter ones do, so a cell's shard is its shortest prefix that does not
    return placed.groupBy("cell").agg(
        F.coalesce(F.min(F.when(~F.col("splits"), F.col("bits"))), F.lit(depth)).alias("bits"),
        F.coalesce(
            F.min_by("shard_bytes", F.when(~F.col("splits"), F.col("bits"))), F.max_by("shard_bytes", "bits")
        ).alias("shard_bytes"),
        F.every("splits").alias("open"),
    )


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every row of ``docs``: ``key``, ``bytes``, ``shard``, ``shard_bytes``.

    ``shard`` is the hash prefix as a string of bits, empty if one shard holds
    everything; no shard's texts exceed ``limit`` bytes of UTF-8, save a shard of
    one key that is larger by itself.  Rows with equal keys, null included, share
    a shard; null and empty texts have 0 bytes; an empty table gives no rows.
    Other columns of ``docs`` are ignored.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1 byte")
    rows = docs.select(
        F.col(key),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(F.col(key)).alias("hashed"),
    )
    rows = keep(rows, "shard-sizes")
    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    start, done, todo = 0, None, rows
    depth = min(DEEPEST, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    while True:
        directory = keep(_directory(todo, limit, start, depth), "shard-directory")
        placed = todo.withColumn("cell", prefix(F.col("hashed"), F.lit(depth))).join(directory, "cell")
        ready = placed if depth == DEEPEST else placed.where(~F.col("open"))
        ready = ready.select(
            F.col(key),
            "bytes",
            F.when(F.col("bits") == 0, "")
            .otherwise(
                F.expr("lpad(bin(shiftrightunsigned(shiftrightunsigned(hashed, 1), cast(63 - bits as int))), bits, '0')")
            )
            .alias("shard"),
            "shard_bytes",
        )
        done = ready if done is None else done.unionByName(ready)
        if depth == DEEPEST or not directory.where("open").take(1):
            return done
        todo = placed.where("open").select(*rows.columns)
        start, depth = depth, min(DEEPEST, depth + SPARE_BITS)


def write_shards(docs: DataFrame, shards: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Write ``docs`` as one Parquet folder per shard below the new folder ``folder``.

    ``shards`` comes from ``assign_shards`` on the same rows.  Rows that repeat a key,
    or have none, stay as they are.
    """
    places = shards.select(F.col(key).alias("_key"), F.concat(F.lit("s"), "shard").alias("shard")).distinct()
    placed = docs.drop("shard").join(places, docs[key].eqNullSafe(F.col("_key"))).drop("_key")
    placed.repartition("shard").write.partitionBy("shard").parquet(folder)
