"""Near duplicates against a comparison of all pairs."""

import random
import re

from ledgerline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text: str | None) -> frozenset:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def groups(rows: list[tuple]) -> dict[int, int]:
    sets = {doc: shingles(text) for doc, text in rows}
    smallest = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and smallest[b] < smallest[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    smallest[a], changed = smallest[b], True
    return smallest


def test_groups_match_all_pairs(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(40):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.choice([1, 3, 5, 8, 20, 60, 500]))]
        for _ in range(draw.choice([1, 2, 4])):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(draw.randrange(1 + len(words) // 30 + 1)):
                words[draw.randrange(len(words))] = f"W{draw.randrange(300)}"
    rows += [(len(rows), None), (len(rows) + 1, " ")]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {doc: len(shingles(text)) for doc, text in rows}


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r.component_id for r in find_near_duplicates(odd_docs).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7}
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert find_near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_blocks_of_very_short_texts(spark):
    """Each text alone in its partition, so that no block holds five words."""
    texts = ["a", "a b", "a b c", "a b c d", "a b c d e", "A  b", "a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(len(texts), "doc_id")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in find_near_duplicates(docs).collect()}
    assert found == {0: (1, 0), 1: (1, 1), 2: (1, 2), 3: (1, 3), 4: (1, 4), 5: (1, 1), 6: (1, 2)}


def test_dropping_duplicates_moves_no_other_texts(spark):
    # made-up texts, two of them the same
    rows = [(k, " ".join(f"w{max(k, 1)}x{n}" for n in range(30))) for k in range(20)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == [0, *range(2, 20)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
