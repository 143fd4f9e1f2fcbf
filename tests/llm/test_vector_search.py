"""Nearest embeddings against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.vector_search import nearest


def table(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    vectors[40:60] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [float("inf")] * 8)]
    odd.append((None, vectors[0].tolist()))
    return vectors, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_exact_search_matches_brute_force(spark):
    vectors, rows = table(spark)
    found: dict[int, list[int]] = {}
    for r in nearest(rows, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    scores = np.round(vectors @ vectors.T, 9)
    for query in range(0, 300, 20):
        order = np.lexsort((np.arange(300), -scores[query]))
        assert found.pop(query) == [k for k in order.tolist() if k != query][:10]
    assert not found


def test_relaxed_pruning_still_finds_most(spark):
    _, rows = table(spark)
    pairs = lambda factor: {(r.query_id, r.vec_id) for r in nearest(rows, F.col("vec_id") % 5 == 0, k=10, factor=factor).collect()}
    exact = pairs(1.0)
    assert len(exact & pairs(1.5)) >= 0.9 * len(exact)


def test_each_length_is_searched_by_itself(spark):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0, 5.0]), (4, [2.0, 0.0, 1.0]), (5, [1.0] * 4)]
    found = nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.lit(True)).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in found} == {(1, 2, 1.0), (2, 1, 1.0), (3, 4, 7.0), (4, 3, 7.0)}


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest(rows, F.lit(True)).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert nearest(rows.where("false"), F.lit(True)).count() == 0


def test_ties_between_different_vectors(spark):
    vectors = np.random.default_rng(4).integers(-1, 2, size=(600, 5)).astype(float)
    vectors[(vectors == 0).all(axis=1)] = 1.0
    rows = spark.createDataFrame([(599 - k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(rows, F.col("vec_id") == 7, k=20).orderBy("rank").collect()
    scores = {599 - k: float(v @ vectors[592]) for k, v in enumerate(vectors)}
    assert [r.vec_id for r in found] == sorted((k for k in scores if k != 7), key=lambda k: (-scores[k], k))[:20]


def test_all_neighbours_are_found_over_many_partitions(spark):
    vectors, rows = table(spark)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = {(r.query_id, r.vec_id) for r in nearest(rows, F.col("vec_id") % 20 == 0, k=10).collect()}
    finally:
        spark.conf.unset(setting)
    scores = np.round(vectors @ vectors.T, 9)
    order = {query: np.lexsort((np.arange(300), -scores[query])).tolist() for query in range(0, 300, 20)}
    assert found == {(query, k) for query, near in order.items() for k in [k for k in near if k != query][:10]}
