"""Counts against a plain reading of the rules, and outliers that the test plants."""

from __future__ import annotations

import random
import re

from ledgerline.llm.quality import judge_documents

SCHEMA = "doc_id long, text string, lang string, source string"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + n for k, w in enumerate(windows) if windows.count(w) > 1 for n in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d e", "é ü x\x0by\x0cz", "a\n a\na \na\n\n\na", "#* $%&|<> ~", "a b c d e a b c d e f", "a " * 30]
    texts += ["".join(rng.choice("ab#é \n") for _ in range(rng.randrange(200))) for _ in range(60)]
    df = spark.createDataFrame([(n, text, "en", "web") for n, text in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in judge_documents(df.repartition(3)).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        r, expected = got[n], plain_counts(text)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected, text
        assert r["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r["kept"] and r["base_failed"])


def test_outliers_of_their_kind(spark):
    """A tenth of the texts of one source, made up, have a symbol after each word; another source always has them."""
    rng = random.Random(3)

    def text(mark: str = "") -> str:
        return " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 9))) + mark for _ in range(rng.randint(15, 400)))

    rows = [(n, text("*" if n % 10 == 0 else ""), "en", "books") for n in range(600)]
    rows += [(n, text("*"), "en", "notes") for n in range(600, 900)]
    rows += [(n, text("*" if n % 2 else ""), None, None) for n in range(900, 910)]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(kept[n] for n in range(0, 600, 10))
    assert sum(kept[n] for n in range(600) if n % 10) >= 535
    assert sum(kept[n] for n in range(600, 900)) >= 290
    # too few of their kind to tell
    assert all(kept[n] for n in range(900, 910))


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("kind", "lang")
    got = judge_documents(docs).collect()
    assert len(got) == docs.count() and not any(r["kept"] for r in got if r["n_words"] < 10)
    assert judge_documents(no_docs.withColumnRenamed("kind", "lang")).collect() == []
