"""Personal data against Python's own patterns. All addresses and numbers are made up for the test."""

import random
import re

from ledgerline.llm.personal_data import find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_match_plain_patterns(spark):
    draw = random.Random(1)
    parts = ["a@b.co", "@", "x.y+z@mail-1.example.com", ".", "1.2.3.4", "255.256.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (212) 555-0100", "+", "-", " ", " ", "é𝒳", "7", "12", "(", "007.1.1.1.9"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.kind, r.start, r.end) for r in find_personal_data(docs).where("base").collect()}
    want = {
        (doc, kind, m.start(), m.end())
        for doc, text in enumerate(texts)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if passes(kind, m.group())
    }
    assert got == want


def test_forms_that_the_patterns_miss_are_added(spark):
    draw = random.Random(2)
    figures = lambda size: "".join(draw.choices("23456789", k=size))
    letters = lambda: "".join(draw.choices("abcdefghij", k=draw.randrange(3, 8)))
    texts = []
    for k in range(100):
        texts += [f"call +1 ({figures(3)}) {figures(3)}-{figures(4)} today", f"write to {letters()}@{letters()}.com today", f"the host 10.{k}.7.{k + 9} is up"]
        texts += [f"order {figures(10)} was sent", f"on 2024-03-{10 + k % 20} 11 the shop closed", f"look [at] {letters()} now", f"version 1.2.{k}.999 is out"]
    missed = {"call (212) 555-0100 today": ("phone", 5, 19), "write to name [at] host.com today": ("email", 9, 27), "the host 10[.]20[.]7[.]9 is up": ("ip", 9, 24)}
    docs = spark.createDataFrame([*enumerate([*missed, "order 2345678923 was sent", "look [at] this one"]), *enumerate(texts, 10)], "doc_id long, text string")
    added = {(r.doc_id, r.kind, r.start, r.end) for r in find_personal_data(docs).where("not base").collect()}
    assert added == {(doc, *span) for doc, span in enumerate(missed.values())}
    texts = [r.text for r in redact(docs).where("doc_id < 4").orderBy("doc_id").collect()]
    assert texts == ["call [phone] today", "write to [email] today", "the host [ip] is up", "order 2345678923 was sent"]


def test_odd_rows_keep_a_row_each(odd_docs, no_docs):
    found = find_personal_data(odd_docs)
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 3, 4, 5, 6, 7, 7, 8]
    assert found.where("kind is not null").count() == 0
    assert find_personal_data(no_docs).count() == 0


def test_redact_replaces_only_valid_spans(spark):
    docs = spark.createDataFrame([(1, "call +1 212 555 0100 or 1.2.3.999 or me@example.com"), (2, None)], "doc_id long, text string")
    texts = [r.text for r in redact(docs).orderBy("doc_id").collect()]
    assert texts == ["call [phone] or 1.2.3.999 or [email]", None]
