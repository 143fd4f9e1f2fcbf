"""Benchmark passages against a search of every window in every document."""

import random
import re

from ledgerline.llm.decontamination import drop_contaminated, find_passages


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def search(text: str | None, items: list[tuple], window: int) -> tuple:
    have, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        for k in range(max(1, len(parts) - window + 1)) if parts else ():
            part = parts[k : k + window]
            for place in range(len(have) - len(part) + 1):
                if have[place : place + len(part)] == part:
                    hit.update(range(place, place + len(part)))
                    found.add(item)
    return len(have), len(hit), sorted(found)


def test_matches_search_of_all_windows(spark):
    draw = random.Random(5)
    text = lambda longest: " ".join(draw.choices(["a", "B", "c,", "é-d", "a.a"], k=draw.randrange(longest)))
    items = [(f"i{k}", text(9)) for k in range(12)] + [("none", None), ("dots", "...")]
    docs = [(k, text(60)) for k in range(150)] + [(150, None)]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), window=4)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {doc: search(text, items, 4) for doc, text in docs}


def test_documents_with_passages_go(spark, odd_docs, no_docs):
    passage = "Jack: a dull boy all work and no play makes jack a dull boy"
    items = spark.createDataFrame([("x", passage[6:]), ("y", None)], "item_id string, text string")
    left = drop_contaminated(odd_docs, items)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 6, 7, 7, 8]
    assert drop_contaminated(odd_docs, items.where("false")).count() == odd_docs.count()
    assert drop_contaminated(no_docs, items).count() == 0
