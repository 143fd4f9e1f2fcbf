"""Finding secrets such as keys, tokens and passwords, with a random forest to drop false findings.

Broad patterns propose long strings with figures, values given to names such as
``password``, and private key blocks.  Some proposals are good examples: an
issuer's own format and a mixed value of a credential are findings; plain
numbers, checksums, placeholders and paths are false ones.  A random forest
learns from these examples and from reviewed findings, by length, changes between
kinds of characters, dictionary words, path marks and the words around.  It then
decides on every proposal, examples included; only reviewed findings and issuers'
own formats stand by themselves.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.candidates import add_chance
from ledgerline.llm.spans import find_spans
from ledgerline.llm.storage import keep

CREDENTIAL = r"(?:passw(?:or)?d|pwd|secret|token|credential|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!or(?!i[sz])))"
NAMED = rf"(?i){CREDENTIAL}[A-Za-z_]{{0,20}}+[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?"
# formats in which issuers publish their keys
ISSUED = (
    r"(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+"
    r"|AIza[A-Za-z0-9_-]{35}|[sr]k_live_[A-Za-z0-9]{24,}+)(?![A-Za-z0-9])"
)
PATTERNS = {
    "issued": rf"(?<![A-Za-z0-9]){ISSUED}",
    "long": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}",
    "named": NAMED + r"[^\s\"',;<>]{6,}+",
    "block": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
}
PLACEHOLDER = r"(?i)example|sample|placeholder|changeme|dummy|your[_-]|x{4,}|\*{3,}|\$\{|<"
UUID = r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
CHECKSUM = r"(?i)(?:sha-?[0-9]*|md5|crc|checksum|digest|commit|revision|etag|integrity)\W{0,4}$"
# words that names, paths and identifiers are made of
DICTIONARY = (
    "access account address admin article asset backup based build cache class client code common config content "
    "count data date default design detail document download error event field file final first form from group "
    "header home html http image index info input item json label last layout level library line link list local "
    "login main manager media menu message method model module name number object order page park path phone photo "
    "post price product profile project public query release report request result route sales script search section "
    "server service session setting shop site size source start state static status store style summary system table "
    "task template test text time title total type update upload user value version video view week with year"
).split()
LIKELY = 0.5


def _features() -> dict[str, Column]:
    match, size = F.col("match"), F.greatest(F.length("match"), F.lit(1))
    share = lambda pattern: F.regexp_count(match, F.lit(pattern)) / size
    return {
        "length": F.length(match),
        "figures": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "symbols": share("[^A-Za-z0-9]"),
        "beyond_hex": share("[G-Zg-z]"),
        "figure_changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeats": share(r"(.)(?=\1)"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(match), "|".join(DICTIONARY), "")) / size,
        "slashes": F.regexp_count(match, F.lit("/")),
        "in_path": F.col("before").rlike(r"[/\\.?&#]$") | F.col("after").rlike(r"^(?:[/\\?&#]|\.[A-Za-z])"),
        "near_credential": F.col("before").rlike(f"(?i){CREDENTIAL}"),
        "given": F.col("before").rlike(r"[:=]\s{0,3}[\"']?$"),
        "near_checksum": F.col("before").rlike(CHECKSUM),
    }


def _issued() -> Column:
    """Whether a proposal has a format that only secrets have, and is no placeholder."""
    match = F.col("match")
    return ((F.col("kind") == "block") | match.rlike(f"^{ISSUED}$")) & ~match.rlike(PLACEHOLDER)


def example_label() -> Column:
    """1 for proposals that are good examples of a finding, 0 for those of a false one, null for all others."""
    match, named = F.col("match"), F.col("before").rlike(NAMED + "$")
    return (
        F.when(match.rlike(PLACEHOLDER), 0)
        .when(_issued(), 1)
        .when(F.col("before").rlike(CHECKSUM), 0)
        .when(named & match.rlike("[0-9]") & match.rlike("[A-Za-z]"), 1)
        .when(~named & (match.rlike(UUID) | match.rlike("^[0-9]+$")), 0)
        .when(F.col("before").rlike(r"://\S*$") | match.rlike("^(?:/?[a-z]+){3,}/?$"), 0)
    )


def find_secrets(docs: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """Every secret in ``docs`` (doc_id, text): row, doc_id, start, end, in characters.

    ``reviewed`` may give checked findings (doc_id, start, end, label: 1 real, 0
    false), which are learned from and stand as they are.  Overlapping
    findings are merged.  ``row`` numbers the rows of ``docs``; one without secrets,
    or with a null or empty text, gives one row without start and end.  An empty
    table gives no rows.
    """
    spans = find_spans(docs.select("doc_id", "text"), PATTERNS)
    value = F.when(F.col("kind") == "named", F.regexp_replace("match", "^" + NAMED, "")).otherwise(F.col("match"))
    name = F.left("match", F.length("match") - F.length("value"))
    spans = spans.withColumn("value", value).withColumn("before", F.right(F.concat("before", name), F.lit(40)))
    spans = spans.withColumn("start", F.col("end") - F.length("value")).withColumn("match", F.col("value")).drop("value")
    spans = spans.withColumn("label", example_label()).withColumn("settled", F.when(_issued(), 1))
    if reviewed is not None:
        checked = reviewed.groupBy("doc_id", "start", "end").agg(F.max("label").cast("int").alias("checked"))
        spans = spans.join(checked, ["doc_id", "start", "end"], "left")
        spans = spans.withColumns({name: F.coalesce("checked", name) for name in ("label", "settled")}).drop("checked")
    spans = keep(spans, "secrets")

    model = RandomForestClassifier(numTrees=20, maxDepth=6, seed=0)
    proposals = spans.where("kind is not null")
    judged = add_chance(proposals, _features(), proposals.where("label is not null"), model)
    found = judged.where(F.coalesce(F.col("settled").cast("double"), F.col("chance")) >= LIKELY)

    earlier = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    found = found.select("row", "start", "end", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int").alias("new"))
    found = found.withColumn("number", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.groupBy("row", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.select("row", "doc_id").distinct().join(found, "row", "left").select("row", "doc_id", "start", "end")
