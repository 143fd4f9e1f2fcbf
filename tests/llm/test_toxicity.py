"""Toxicity on held-out texts. Texts and labels are made up for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm.toxicity import score_documents, score_texts, train, training_rows

CALM = "the garden was quiet and we read about rivers boats winter bread music stones and old maps".split()
RUDE = ["disgusting", "pathetic", "worthless"]


def examples(count: int, rude: list[str], seed: int) -> tuple[list[str], list[int]]:
    draw = random.Random(seed)
    texts, labels = [], []
    for k in range(count):
        words = draw.choices(CALM, k=draw.randrange(5, 60))
        if k % 4 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(rude))
        texts.append(" ".join(words))
        labels.append(int(k % 4 == 0))
    return texts, labels


def test_held_out_texts_and_misspellings(spark):
    texts, labels = examples(1500, RUDE, 1)
    rows = spark.createDataFrame([(k, *r) for k, r in enumerate(zip(texts, labels))], "doc_id long, text string, toxic int")
    table = training_rows(rows.drop("toxic"), rows.drop("text"), F.lit(True))
    model = train(table["text"], table["toxic"].to_numpy())
    for words in (RUDE, ["disgustingg", "patheticc", "wortthless"]):
        unseen, truth = examples(400, words, 2)
        found = score_texts(model, pa.array(unseen)) >= 0.3
        assert sum(f == t for f, t in zip(found.tolist(), truth)) >= 0.95 * len(truth)


def test_odd_rows(odd_docs, no_docs):
    texts, labels = examples(200, RUDE, 3)
    model = train(pa.array(texts), pa.array(labels).to_numpy())
    scored = score_documents(odd_docs, model)
    assert scored.columns == [*odd_docs.columns, "toxicity"]
    scores = {r.doc_id: r.toxicity for r in scored.collect()}
    assert len(scores) == 8 and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2] == scores[3]
    assert score_documents(no_docs, model).count() == 0


def test_nothing_to_learn_from(odd_docs):
    model = train(pa.array([], pa.string()), pa.array([], pa.int64()).to_numpy())
    assert all(r.toxicity < 0.3 for r in score_documents(odd_docs, model).collect())
