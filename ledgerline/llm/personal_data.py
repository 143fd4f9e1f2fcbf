"""Finding personal data: exact patterns, and boosted trees for what they miss.

Emails, network addresses, card and phone numbers in their usual form are found
by pattern and checked by their own rules.  Broad generators propose every run of
digits, every word around an at sign and every four numbers with dots between.
The patterns can't say which of the forms that they miss are real, so checked
spans are rewritten into such forms: a phone number without its plus sign, an
email with "[at]".  Boosted trees learn from these and from proposals of no such
form how personal data look and what stands around them.  A threshold set on
documents kept from learning then adds the proposals that are as good as certain.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.candidates import add_chance, calibrated_threshold
from ledgerline.llm.spans import find_spans
from ledgerline.llm.storage import keep

# Possessive repeats and fixed starts keep the search linear in long runs; they match the same spans as
#   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+      [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   [0-9]([ -]?[0-9])+                                      \+[0-9][ ().0-9-]+[0-9]
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
AT = r"\s?[\[(]at[\])]\s?"
DOT = r"\s?[\[(](?:\.|dot)[\])]\s?"
BROAD = {
    "digits": r"[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,}+",
    "at": rf"(?<![^\s<>(),;:\"])[^\s<>(),;:\"@]{{1,64}}+(?:@|{AT})[^\s<>(),;:\"@]{{3,}}+",
    "dotted": rf"(?<![0-9.])[0-9]{{1,3}}+(?:(?:\.|{DOT})[0-9]{{1,3}}+){{3}}(?![0-9])",
}
HINTS = {"mail": "mail|contact|write", "phone": "phone|tel|call|fax|mobil", "card": "card|visa|pay|iban", "host": "ip|host|server|address"}
# a phone number as written within its country: an area code in brackets, or groups of three, three and four
LOCAL = r"^\([0-9]{1,5}\)[ ./-]{0,3}[0-9]|^1?[ .-]?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _passes_luhn(match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.length(digits)
    return size.between(12, 19) & F.call_function("luhn_check", F.when(size <= 19, digits).otherwise("1"))


def _valid(kind: str, match: Column) -> Column:
    """Whether a match passes the rule of its kind."""
    rules = {
        "email": match != "",
        "ip": match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": _passes_luhn(match),
        "phone": F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15),
    }
    return rules[kind]


def _by_kind(value: Callable[[str], Column], otherwise: Column) -> Column:
    """``value(kind)`` for the kind in each row."""
    for kind in KINDS:
        otherwise = F.when(F.col("kind") == kind, value(kind)).otherwise(otherwise)
    return otherwise


def _holds_valid(match: Column) -> Column:
    """Whether a proposal holds a span that a pattern finds and its rule accepts."""
    email, *rest = (_valid(kind, F.regexp_extract(match, pattern, 0)) for kind, pattern in KINDS.items())
    return reduce(Column.__or__, rest, email)


def _plain(match: Column) -> Column:
    """A proposal with the signs that "[at]" and "[.]" stand for."""
    return F.regexp_replace(F.regexp_replace(match, AT, "@"), DOT, ".")


def _missed_form() -> Column:
    """Whether a proposal has a form of personal data that the patterns miss."""
    match, kind = F.col("match"), F.col("kind")
    written_out = (kind != "digits") & (_plain(match) != match) & _holds_valid(_plain(match))
    return written_out | (kind == "digits") & match.rlike(LOCAL) & _valid("phone", match)


def _rewritten() -> Column:
    """A proposal that holds a checked span, in a form that the patterns miss; null if there is none."""
    match, kind = F.col("match"), F.col("kind")
    brackets = F.pmod(F.xxhash64("doc_id", "start"), F.lit(2)) == 0
    return (
        F.when(kind == "at", F.when(brackets, F.replace(match, F.lit("@"), F.lit(" [at] "))).otherwise(F.replace(match, F.lit("@"), F.lit("(at)"))))
        .when(kind == "dotted", F.replace(match, F.lit("."), F.lit("[.]")))
        .when(F.startswith(match, F.lit("+")), F.regexp_replace(match, r"^\+(?:[0-9]{1,3}[ .-]*(?=\()|[0-9]{1,3}[ .-]+)?", ""))
        .when(_passes_luhn(match), F.regexp_replace(F.regexp_replace(match, "[^0-9]", ""), "([0-9]{4})(?=[0-9])", "$1."))
    )


def _features() -> dict[str, Column]:
    match = F.col("match")
    count = lambda characters: F.length(match) - F.length(F.translate(match, characters, ""))
    shape = {
        "length": F.length(match),
        "figures": count("0123456789"),
        "dots": count("."),
        "dashes": count("-"),
        "spaces": count(" "),
        "brackets": count("()"),
        "plus": F.startswith(match, F.lit("+")),
        "at": F.contains(match, F.lit("@")),
        "written_out": _plain(match) != match,
        "plain_form": _holds_valid(_plain(match)),
        "local_form": match.rlike(LOCAL),
        "passes_luhn": _passes_luhn(match),
        "runs": F.size(F.split(match, "[^0-9]+")),
        "touches_before": F.col("before").rlike(r"[\p{L}\p{N}_=#/-]$"),
        "touches_after": F.col("after").rlike(r"^[\p{L}\p{N}_=#/%-]"),
    }
    return shape | {f"near_{name}": F.lower("before").rlike(words) for name, words in HINTS.items()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every span of personal data in ``docs`` (doc_id, text): row, doc_id, kind, start, end, base.

    ``base`` spans match a pattern and its rule; the others come from the model and
    never overlap one.  Kinds are email, ip, card and phone.  A row of ``docs``
    without any, or with a null or empty text, gives one row whose kind is null.  An
    empty table gives no rows.
    """
    spans = find_spans(docs.select("doc_id", "text"), KINDS | BROAD)
    match = F.col("match")
    spans = keep(spans.withColumn("valid", _by_kind(lambda kind: _valid(kind, match), _holds_valid(match))), "personal-data")

    broad = F.col("kind").isin(*BROAD)
    proposals = spans.where(broad).withColumn("label", F.when(~F.col("valid") & ~_missed_form(), 0))
    examples = proposals.where("valid").withColumn("match", _rewritten()).where("match is not null").withColumn("label", F.lit(1))
    proposals = proposals.unionByName(examples)
    known, checking = F.col("label").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=0)
    scored = keep(add_chance(proposals, _features(), proposals.where(known & ~checking), model), "personal-data-chances")
    threshold = calibrated_threshold(scored.where(known & checking))
    # what has a card's form and length but fails its rule is no phone number either
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    card = match.rlike(f"^(?:{KINDS['card']})$") & (digits >= 12)
    shaped = (
        F.when(F.col("kind") == "at", "email")
        .when(F.col("kind") == "dotted", F.when(_valid("ip", _plain(match)), "ip"))
        .when(match.rlike(BROAD["dotted"]), None)
        .when(~card & _passes_luhn(match), "card")
        .when(~card & _valid("phone", match), "phone")
    )
    columns = ["row", "doc_id", "kind", "start", "end"]
    added = scored.where(~F.col("valid") & (F.col("chance") >= threshold)).withColumn("kind", shaped).where("kind is not null")
    found = spans.where(F.col("valid") & ~broad).select(*columns, F.lit(True).alias("base"))
    found = found.unionByName(added.select(*columns, F.lit(False).alias("base")))
    return spans.select("row", "doc_id").distinct().join(found.drop("doc_id"), "row", "left").select(*columns, "base")


def redact(docs: DataFrame, mark: str = "[{}]") -> DataFrame:
    """``docs`` with every span that ``find_personal_data`` finds replaced by its kind.

    Overlapping spans are replaced together, by the kind of the first.  Null texts
    stay null; other columns are kept.
    """
    kept = keep(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "personal-data-texts")
    found = find_personal_data(kept.select(F.col("key").alias("doc_id"), F.col("doc")["text"].alias("text"))).where("kind is not null")
    earlier = Window.partitionBy("doc_id").orderBy("start", F.col("end").desc(), "kind").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    spans = F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("reached"), F.struct("start", "reached", "kind"))))
    found = found.groupBy(F.col("doc_id").alias("key")).agg(spans.alias("spans"), F.max("end").alias("last"))

    text = F.col("doc")["text"]
    between = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    marks = F.create_map(*[F.lit(part) for kind in KINDS for part in (kind, mark.format(kind))])
    pieces = F.transform("spans", lambda span: F.concat(between(span["reached"], span["start"]), marks[span["kind"]]))
    whole = F.concat(F.array_join(pieces, ""), between(F.col("last"), F.length(text)))
    redacted = F.when(F.col("spans").isNull(), text).otherwise(whole)
    return kept.join(found, "key", "left").select(*[(redacted if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
