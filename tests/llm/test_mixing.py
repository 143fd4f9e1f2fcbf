"""Mixing: targets by hand, totals near them, and the same mix in any partitioning."""

import random

from pyspark.sql import functions as F

from ledgerline.llm.mixing import apply_mix, mix_sources


def corpus(spark):
    draw = random.Random(6)
    rows = [(k, draw.choice(["a", "a", "a", "b", None]), "w " * draw.choice([1, 10, 30, 100, 400])) for k in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_targets_are_shared_by_weight_up_to_twice_the_source(spark):
    rows = [(1, "a", "w " * 100), (2, "b", "w " * 1000), (3, None, "w " * 1000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    # 3,150 words are due: source a stops at 200, the others share the rest 2 to 1
    assert {r.doc_id: round(r.target, 6) for r in mix.collect()} == {1: 200, 2: 1966.666667, 3: 983.333333}


def test_totals_come_near_their_targets(spark):
    mix = mix_sources(corpus(spark), block_rows=100)
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 400
    assert mix.where("taken > 2 * size").count() == 0
    assert mix.count() == 3000


def test_same_mix_in_any_partitioning(spark):
    docs = corpus(spark)
    taken = lambda df: sorted((r.doc_id, r.copies) for r in mix_sources(df).collect())
    assert taken(docs) == taken(docs.repartition(7))


def test_odd_rows(odd_docs, no_docs):
    mix = mix_sources(odd_docs)
    assert mix.count() == odd_docs.count()
    assert {r.doc_id for r in mix.where("size = 0 and taken = 0").collect()} == {1, 2, 3}
    mixed = apply_mix(odd_docs, mix)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == mix.agg(F.sum("copies")).first()[0]
    assert mix_sources(no_docs).count() == 0


def test_rows_that_no_id_tells_apart(keyless_docs):
    mix = mix_sources(keyless_docs)
    assert mix.count() == keyless_docs.count()
    assert apply_mix(keyless_docs, mix).count() == mix.agg(F.sum("copies")).first()[0]


def test_no_text_is_lost_without_an_id_of_its_own(spark):
    rows = [(None, "a", "one text"), (None, "a", "two texts"), (5, "a", "three texts"), (5, "a", "four texts"), (6, "a", "five"), (6, "a", "five")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    # each text is taken once at least, as the mix has one and a half times all words
    mixed = apply_mix(docs, mix_sources(docs))
    assert {r["text"] for r in mixed.collect()} == {text for *_, text in rows}
