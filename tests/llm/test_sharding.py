"""Shards: within the limit, one for each key, and cut only where needed."""

import pytest

from ledgerline.llm.sharding import assign_shards, write_shards


def test_shards_fit_and_split_only_when_full(spark):
    docs = spark.createDataFrame([(k, "x" * (k % 50)) for k in range(2000)], "doc_id long, text string")
    shards: dict[str, int] = {}
    for r in assign_shards(docs, 2000).collect():
        shards[r.shard] = shards.get(r.shard, 0) + r.bytes
        assert r.bytes == r.doc_id % 50
    assert max(shards.values()) <= 2000
    for name in shards:
        # a shard is never the start of another, and with its sibling it would be too large
        parent = [n for n in shards if n.startswith(name[:-1])]
        assert not [n for n in shards if n != name and n.startswith(name)]
        assert sum(shards[n] for n in parent) > 2000


def test_odd_rows(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 100).collect()
    assert len(rows) == odd_docs.count()
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    assert {r.shard for r in assign_shards(odd_docs, 1 << 30).collect()} == {""}
    assert assign_shards(no_docs, 100).count() == 0
    with pytest.raises(ValueError):
        assign_shards(odd_docs, 0)


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.createDataFrame([(k, "x" * 10) for k in range(100)], "doc_id long, text string")
    folder = str(tmp_path / "shards")
    write_shards(docs, assign_shards(docs, 200), folder)
    assert spark.read.parquet(folder).select("doc_id", "text").exceptAll(docs).count() == 0
    assert spark.read.parquet(folder).count() == 100


def test_written_shards_keep_repeated_and_missing_keys(keyless_docs, tmp_path):
    folder = str(tmp_path / "odd")
    write_shards(keyless_docs, assign_shards(keyless_docs, 100), folder)
    columns = ["doc_id", "text", "source"]
    read = keyless_docs.sparkSession.read.parquet(folder).select(*columns)
    assert read.exceptAll(keyless_docs.select(*columns)).count() == 0 and read.count() == keyless_docs.count()
