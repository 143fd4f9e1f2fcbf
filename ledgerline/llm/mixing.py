"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target of words.  Each of its documents starts with the same
expected number of copies, target over source size; the whole part is taken
outright and the fraction is an inclusion probability.  The cube method then
moves the fractions to 0 or 1 along directions that change neither the number of
documents nor the number of words, until too few fractions are left to move
(the landing problem), which are rounded to come nearest to the target.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import keep

WORDS = r"[^\x20\x09-\x0D]+"
DECIDED = "doc_id long, digest long, source string, size long, block long, copies long, part double"


def row_digest(docs: DataFrame) -> Column:
    """Tells rows apart that share a doc_id or have none; only rows that are equal throughout have one digest."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size, ...), one row per source.

    Sources in code point order, null last, take the weights in turn.  The
    targets add up to ``share`` times all sizes; none exceeds ``most`` times its
    source, and what a source can't take is shared again by weight.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(turn) - 1) % len(weights) + 1))
    ranked = keep(ranked.withColumn("most", most * F.col("source_size")), "source-weights")
    # sources fill up in the order of most / weight; the level is right once the next source is not full at it
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    onwards = before.rowsBetween(0, Window.unboundedFollowing)
    total = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    levels = ranked.select(
        ((share * total - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)).alias(
            "level"
        ),
        (F.col("most") / F.col("weight")).alias("full"),
    )
    level = levels.where("level <= full").agg(F.min_by("level", "full")).first()[0]
    target = F.col("most") if level is None else F.least(F.col("most"), F.col("weight") * level)
    return ranked.withColumn("target", target).drop("weight", "most")


def flight(part: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay strictly between 0 and 1, unless three or more sizes tie
    with no other left, in which case at most one does.
    """
    part, held, used = part.copy(), [], 0
    near = 1e-9
    for new in range(len(part)):
        if not near < part[new] < 1 - near:
            continue
        held.append(new)
        while len(held) == 3 or len(held) == 2 and new == len(part) - 1 and size[held[0]] == size[held[1]]:
            if len(held) == 2:
                step = (1.0, -1.0)
            else:
                a, b, c = (float(size[k]) for k in held)
                step = (c - b, a - c, b - a)
                if a == b == c:
                    step = (1.0, -1.0, 0.0)
            up = min((1 - part[k]) / s if s > 0 else part[k] / -s for k, s in zip(held, step) if s)
            down = min(part[k] / s if s > 0 else (1 - part[k]) / -s for k, s in zip(held, step) if s)
            move = up if draws[used] * (up + down) < down else -down
            used += 1
            for k, s in zip(held, step):
                part[k] += move * s
            held = [k for k in held if near < part[k] < 1 - near]
    return part


def land(start: np.ndarray, part: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the few fractions left so that the words taken come nearest to those that ``start`` expected.

    One large document may be among them.  What its rounding is off by is made
    good with a few smaller documents, in falling size.
    """
    part = np.where(part > 0.5, 1.0, 0.0)
    off = float((part - start) @ size)
    for k in np.flatnonzero((start > 0) & (start < 1)):
        if part[k] == (off > 0) and 0 < size[k] <= abs(off):
            part[k] = 1 - part[k]
            off -= size[k] if off > 0 else -size[k]
    return part


def _decide(last: bool):
    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # the largest documents settle first, so that small ones are left for the landing
        rows = rows.sort_values(["size", "doc_id", "digest"], ascending=[False, True, True], ignore_index=True)
        size = rows["size"].to_numpy(np.float64)
        draws = np.random.default_rng(zlib.crc32(repr(tuple(map(str, key))).encode())).random(2 * len(rows) + 2)
        start = rows["part"].to_numpy(np.float64)
        part = flight(start, size, draws)
        part = land(start, part, size) if last else part
        whole = np.where(part > 1 - 1e-9, 1, 0)
        open_ = (part > 1e-9) & (part < 1 - 1e-9)
        return rows.assign(copies=rows["copies"] + whole, part=np.where(open_, part, 0.0))

    return block


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_rows: int = 2_000,
) -> DataFrame:
    """How often a mix takes each document: doc_id, digest, source, size, source_size, target, copies, taken.

    ``docs`` has doc_id, source and text.  ``size`` counts the words between ASCII
    white space, 0 for null and empty texts, which are never taken; ``taken`` is
    copies times size.  A source, even one with most of the rows, is balanced in
    blocks of about ``block_rows`` documents; what they leave open is balanced
    again together.  The same rows give the same mix in any partitioning.  Rows
    that repeat a doc_id, or have none, are documents of their own, which ``digest``
    tells apart; an empty table gives no rows.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_digest(docs).alias("digest"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
    )
    sized = keep(sized, "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = keep(source_targets(sources, weights, share, most), "mix-targets")
    same = sized["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    started = sized.join(targets, same).select(
        "doc_id",
        "digest",
        sized["source"],
        "size",
        F.pmod(F.xxhash64(F.coalesce("doc_id", "digest")), F.ceil(F.col("docs") / block_rows)).alias("block"),
        F.floor(rate + 1e-12).alias("copies"),
        F.greatest(rate - F.floor(rate + 1e-12), F.lit(0.0)).alias("part"),
    )
    most_blocks = -(-(targets.agg(F.max("docs")).first()[0] or 0) // block_rows)
    done = None
    while True:
        last = most_blocks <= 1
        level = keep(started.groupBy("source", "block").applyInPandas(_decide(last), DECIDED), "mix-level")
        settled = level if last else level.where("part = 0")
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        # a block leaves two documents at most, so a thousand blocks or more can meet in one
        together = max(2, block_rows // 2)
        started = level.where("part > 0").withColumn("block", F.floor(F.col("block") / together))
        most_blocks = -(-most_blocks // together)
    return done.join(targets, done["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "digest", done["source"], "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it, with the same columns.

    ``mix`` comes from :func:`mix_sources` on the same rows.  Rows that are equal
    throughout count as one with the copies of all.
    """
    row = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"), "_digest"]
    copies = mix.withColumnRenamed("digest", "_digest").select(*row, "copies").groupBy("_id", "_digest")
    copies = copies.agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    marked = docs.withColumn("_digest", row_digest(docs)).select(*row, *[F.col(f"`{c}`") for c in docs.columns])
    taken = marked.dropDuplicates(["_id", "_digest"]).join(copies, ["_id", "_digest"])
    return taken.withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
