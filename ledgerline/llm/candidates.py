"""Choosing among candidate spans with tree models of Spark's own library."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
SURE = 0.99


def add_chance(rows: DataFrame, features: dict[str, Column], known: DataFrame, model: GBTClassifier | RandomForestClassifier) -> DataFrame:
    """Add ``chance``, the model's probability that a row is real, to ``rows``.

    ``known`` has the same columns and ``label`` (0 or 1); the model learns from
    TRAINING_ROWS of its rows at most, the same in every run.  Without rows of both
    labels there is nothing to tell apart, and every chance is the label that all
    known rows have, or 0.
    """
    names = list(features)
    gather = VectorAssembler(inputCols=names, outputCol="features")
    with_features = lambda df: df.withColumns({n: F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in features.items()})
    order = F.xxhash64("doc_id", "start", "match")
    chosen = with_features(known).select("label", *names, order.alias("place")).orderBy("place", "label", *names).limit(TRAINING_ROWS)
    chosen = gather.transform(chosen.select(F.col("label").cast("double").alias("label"), *names)).select("label", "features").cache()
    low, high = chosen.agg(F.min("label"), F.max("label")).first()
    if low is None or low == high:
        chosen.unpersist()
        return rows.withColumn("chance", F.lit(low or 0.0))
    fitted = model.setFeaturesCol("features").setLabelCol("label").fit(chosen)
    chosen.unpersist()
    scored = fitted.transform(gather.transform(with_features(rows)))
    return scored.withColumn("chance", vector_to_array("probability")[1]).select(*rows.columns, "chance")


def calibrated_threshold(checked: DataFrame, sure: float = SURE) -> float:
    """The lowest chance from which ``sure`` of the ``checked`` rows (chance, label) are real; above 1 if there is none.

    At most 100 steps are told apart, so little reaches the driver at any size.
    """
    steps = checked.groupBy(F.floor(F.col("chance") * 100).alias("step")).agg(F.sum("label").alias("real"), F.count("*").alias("rows"))
    best, real, rows = 1.01, 0, 0
    for step in steps.orderBy(F.col("step").desc()).collect():
        real, rows = real + step["real"], rows + step["rows"]
        if real >= sure * rows:
            best = step["step"] / 100
    return best
