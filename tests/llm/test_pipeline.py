"""The pipeline on a small corpus. Texts and labels are made up for the test."""

import random

import corpus_pipeline
from ledgerline.llm.queries import TOKENIZER


def write(spark, folder, words: list[str]) -> None:
    draw = random.Random(9)
    passage = " ".join((words * 15)[:15])
    texts = [" ".join(draw.choices(words, k=40)) for _ in range(400)]
    for k in range(0, 200, 4):
        texts[k] = texts[k].replace(" ", " disgusting ", 1)
    texts[301] = texts[303] = texts[305]
    texts[307] += " " + passage
    texts += ["", None]
    docs = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in enumerate(texts)]
    labels = [(k, 1, int(k % 4 == 0)) for k in range(200)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    tokenizer.save(str(tmp_path / TOKENIZER))
    folder = str(tmp_path / "corpus")
    write(spark, folder, [f"word{k}" for k in range(200)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = {r.doc_id for r in docs.collect()}
        assert name == "tokens" or docs.columns == columns
    everything = set(range(402))
    assert kept["toxicity"] == everything - set(range(0, 200, 4))
    assert kept["near_duplicates"] == kept["toxicity"] - {303, 305}
    assert kept["decontamination"] == kept["near_duplicates"] - {307}
    assert kept["tokens"] == kept["mixing"] <= kept["decontamination"] - {400, 401}


def test_runs_on_empty_tables(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    tokenizer.save(str(tmp_path / TOKENIZER))
    source, folder = str(tmp_path / "corpus"), str(tmp_path / "empty")
    write(spark, source, ["word"])
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{source}/{table}.parquet").where("false").write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
