"""Nearest neighbours by inner product with a vantage-point tree per shard.

Rows are spread over shards of bounded size.  In each, a tree splits the vectors
by their distance to a vantage point, near half and far half, down to small
leaves.  The triangle inequality bounds how close any vector of a half can be to
a query, and halves that can't beat the query's neighbours so far are skipped.
``factor`` stretches that bound: at 1 the search is exact, above it more halves
are skipped and some neighbours may be missed.

Distances stand in for inner products: each vector gets one more component that
gives all of a shard the same length, after which the nearest vector is the one
with the largest inner product.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
FOUND = "query_id long, vec_id long, score double"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows; adding 0 makes -0 and 0 the same bytes."""
    flat = vectors.combine_chunks().flatten()
    return np.asarray(flat).astype(np.float64).reshape(len(vectors), -1) + 0.0


class VantageTree:
    """A tree over distinct vectors; ``nodes`` holds (vantage row, first row, last row, left, right, bounds of both halves)."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.einsum("nd,nd->n", vectors, vectors)
        self.square = float(lengths.max(initial=0.0))
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.square - lengths, 0))])
        order, nodes = np.arange(len(vectors)), []
        draw = np.random.default_rng(0)
        todo = [(0, len(vectors), -1, 0)]
        while todo:
            first, last, parent, side = todo.pop()
            number = len(nodes)
            if parent >= 0:
                nodes[parent][3 + side] = number
            if last - first <= LEAF:
                nodes.append([-1, first, last, -1, -1, 0.0, 0.0, 0.0, 0.0])
                continue
            rows = order[first:last]
            vantage = int(draw.choice(rows))
            far = np.linalg.norm(points[rows] - points[vantage], axis=1)
            by = np.argsort(far, kind="stable")
            order[first:last], far = rows[by], far[by]
            half = len(rows) // 2
            nodes.append([vantage, first, last, -1, -1, far[0], far[half - 1], far[half], far[-1]])
            todo += [(first, first + half, number, 0), (first + half, last, number, 1)]
        self.points, self.order, self.nodes = points, order, np.array(nodes, np.float64).reshape(-1, 9)

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` nearest vectors of each query, ties to the smaller row; -1 where there are fewer."""
        widened = np.column_stack([queries, np.zeros(len(queries))])
        length = np.einsum("nd,nd->n", queries, queries)
        rows, best = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
        home = np.full(len(queries), -1)

        def look(node: int, which: np.ndarray) -> None:
            leaf = self.order[int(self.nodes[node, 1]) : int(self.nodes[node, 2])]
            scores = np.concatenate([best[which], queries[which] @ self.points[leaf, :-1].T], axis=1)
            known = np.concatenate([rows[which], np.broadcast_to(leaf, (len(which), len(leaf)))], axis=1)
            top = np.lexsort((known, -scores), axis=1)[:, :k]
            best[which], rows[which] = np.take_along_axis(scores, top, 1), np.take_along_axis(known, top, 1)

        # first the leaf that each query falls into, so that most of the tree can be skipped afterwards
        for settle in (True, False):
            todo = [(0, np.arange(len(queries)))]
            while todo:
                node, which = todo.pop()
                vantage, _, _, left, right, *bounds = self.nodes[node]
                if vantage < 0:
                    which = which if settle else which[home[which] != node]
                    if len(which):
                        look(node, which)
                        home[which] = node if settle else home[which]
                    continue
                far = np.sqrt(np.maximum(length[which] + self.square - 2 * widened[which] @ self.points[int(vantage)], 0))
                if settle:
                    near = far <= (bounds[1] + bounds[2]) / 2
                    halves = [(left, which[near]), (right, which[~near])]
                else:
                    reach = np.sqrt(np.maximum(length[which] + self.square - 2 * best[which].min(axis=1), 0))
                    gaps = [np.maximum(far - bounds[2 * h + 1], bounds[2 * h] - far) for h in (0, 1)]
                    halves = [(n, which[factor * gap <= reach * (1 + 1e-9) + 1e-9]) for n, gap in zip((left, right), gaps)]
                todo += [(int(n), w) for n, w in halves if len(w)]
        return rows, best


def _save(**arrays: np.ndarray) -> pa.Array:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return pa.array([file.getvalue()])


def _grow(shard: pa.Table) -> pa.Table:
    """The shard as one row: its distinct vectors in a tree, and the ids of each in order."""
    ids, vectors = shard["vec_id"].to_numpy(), _matrix(shard["vector"])
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, first, same = np.unique(whole, return_index=True, return_inverse=True)
    # number the distinct vectors by their smallest id, so that ties between them go to that
    smallest = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, ids)
    rank = np.argsort(smallest)
    first, same = first[rank], np.argsort(rank)[same]
    by = np.lexsort((ids, same))
    tree = VantageTree(vectors[first])
    starts = np.searchsorted(same[by], np.arange(len(first) + 1))
    shape = {"points": tree.points, "order": tree.order, "nodes": tree.nodes, "square": np.array(tree.square)}
    saved = _save(**shape, ids=ids[by], starts=starts)
    return pa.table({"shard": shard["shard"][:1], "tree": saved})


def _pack(block: pa.Table) -> pa.Table:
    return pa.table({"block": block["block"][:1], "queries": _save(ids=block["vec_id"].to_numpy(), vectors=_matrix(block["vector"]))})


def _search(k: int, factor: float):
    def search(trees: pa.Table, blocks: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if trees.num_rows and blocks.num_rows:
            saved = np.load(io.BytesIO(trees["tree"][0].as_py()))
            asked = np.load(io.BytesIO(blocks["queries"][0].as_py()))
            tree = VantageTree.__new__(VantageTree)
            tree.points, tree.order, tree.nodes, tree.square = saved["points"], saved["order"], saved["nodes"], float(saved["square"])
            # one more than asked for, as a query finds itself
            rows, _ = tree.search(asked["vectors"], k + 1, factor)
            query, place = np.nonzero(rows >= 0)
            row = rows[query, place]
            score = np.einsum("nd,nd->n", asked["vectors"][query], saved["points"][row, :-1])
            copies = np.minimum(np.diff(saved["starts"])[row], k + 1)
            within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            ids = saved["ids"][np.repeat(saved["starts"][row], copies) + within]
            query, score = np.repeat(query, copies), np.repeat(score, copies)
            other = ids != asked["ids"][query]
            query, ids, score = query[other], ids[other], score[other]
            by = np.lexsort((ids, -score, query))
            count = np.bincount(query, minlength=len(rows))
            by = by[np.arange(len(by)) - np.repeat(np.cumsum(count) - count, count) < k]
            found = [asked["ids"][query[by]], ids[by], score[by]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    return search


def nearest(vectors: DataFrame, queries: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``queries`` holds.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1), vec_id
    and score, in double precision; ties go to the smaller vec_id, and a query never
    finds rows of its own vec_id.  Vectors of different lengths have no inner product,
    so each length is searched by itself.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without vec_id.  Fewer than ``k`` other rows are all returned;
    an empty table gives no rows.

    Every block of queries meets every shard in a task of its own, so memory does
    not grow with the table.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asks")
    ).where(F.col("vec_id").isNotNull() & usable & F.exists("vector", lambda x: x != 0))
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = count // SHARD_ROWS + 1, asked // QUERY_ROWS + 1
    # each length has its own numbers, from length * parts on
    part = lambda parts: (F.size("vector") * parts + F.pmod(F.xxhash64("vec_id"), F.lit(parts))).cast("int")
    first = lambda number, parts, others: (F.floor(F.col(number) / parts) * others).cast("int")
    # both sides need numbers of one type: equal numbers of different types go to different partitions
    same_length = lambda number, parts, others: F.sequence(first(number, parts, others), first(number, parts, others) + others - 1)
    trees = rows.withColumn("shard", part(shards)).groupBy("shard")
    trees = trees.applyInArrow(_grow, "shard int, tree binary")
    packed = rows.where("asks").withColumn("block", part(blocks)).groupBy("block")
    packed = packed.applyInArrow(_pack, "block int, queries binary")
    trees = trees.withColumn("block", F.explode(same_length("shard", shards, blocks)))
    packed = packed.withColumn("shard", F.explode(same_length("block", blocks, shards)))
    found = trees.groupBy("shard", "block").cogroup(packed.groupBy("shard", "block")).applyInArrow(_search(k, factor), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
