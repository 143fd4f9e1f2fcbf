"""Merkle trees against one that is built in memory, with small blocks so that several levels are distributed."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.merkle import check_rows

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and the joined siblings of each node's path."""
    paths, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for n, place in enumerate(places):
            paths[n] += "".join(nodes[place ^ 1 : (place ^ 1) + 1])
            places[n] = place // 2
        nodes = [digest("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([node for *_, node in sorted(groups[lang])]) for lang in order}
    root, outer = climb([trees[lang][0] for lang in order])
    out = []
    for lang, above in zip(order, outer):
        subroot, paths = trees[lang]
        for (known, key, node), path in zip(sorted(groups[lang]), paths):
            out.append((key if known else None, node, subroot, root, digest(path + above)))
    return out


def check(df, levels: int):
    found = [F.col(c) for c in FIELDS]
    changed = [F.col(c) + F.when(F.col("doc_id") % 7 == 0, 1).otherwise(0) if c == "n_chars" else F.col(c) for c in FIELDS]
    return check_rows(df, "doc_id", "lang", found, changed, levels)


def ordered(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))


@pytest.mark.parametrize("levels", [1, 2, 12])
@pytest.mark.parametrize("count", [1, 2, 5, 70])
def test_against_a_tree_in_memory(spark, levels, count):
    langs = ["en", "en", "é", "de", None, "en", "z"]
    rows = [(n, "web", langs[n % 7] if n < 60 else "en", None if n % 14 == 0 else n, "tëxt " * n) for n in range(count)]
    rows += [(3, "web", "en", 3, "again"), (3, "web", "en", 3, "again"), (None, None, "en", None, None), (4, "", "", 0, "")][: count // 5]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    got = check(df.repartition(5), levels).collect()
    assert ordered(tuple(r)[:5] for r in got) == ordered(expected(rows))
    for r in got:
        altered = r["doc_id"] is not None and r["doc_id"] % 7 == 0 and r["doc_id"] % 14 != 0
        assert r["verified"] == (not altered) == (r["folded_root"] == r["root"])


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    fields = [F.col(c) for c in ("doc_id", "text", "source")]
    got = check_rows(odd_docs, "doc_id", "kind", fields, fields).collect()
    assert len(got) == odd_docs.count() and all(r["verified"] for r in got)
    assert check_rows(no_docs, "doc_id", "kind", fields, fields).collect() == []
