"""Near-duplicate documents by a parity-sketch join on word shingles.

A document is its set of distinct five-word shingles.  Every shingle flips one
bit of a sketch, so two sketches differ in at most as many bits as the sets
differ in shingles.  Two sets of a and b shingles with a Jaccard similarity of
0.75 differ in at most (a + b) / 7.  Sketches of one size band are therefore cut
into more chunks than that, and two such documents must agree on whole chunks.

* The join sketch is wide enough for every shingle to have its own bit; a chunk
  is held as the XOR of its shingles' hashes, which names its set of bits.
* Of its chunks a document offers only as many as could differ, plus one, rarest
  first; similar documents still meet in one of them.
* Documents that meet are compared with the smallest of those that share the
  chunk.  Where that leaves the sharers in several groups, pairs across the groups
  are tried too, each once, unless sizes or sketches rule them out.
* What remains is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import keep
from ledgerline.llm.words import SPACED, chunks, hash_words, mix, split_words

SHINGLE = 5
#: Two sets link when their intersection is at least 3/4 of their union.
NUMERATOR, DENOMINATOR = 3, 4
CHUNK_BYTES = 2 << 20
#: Chunks of a sketch, for each shingle of the smallest set in a size band.
PARTS = 2
SLOTS = 1 << 18
SLOT_BLOCKS = 64
BUCKET_ENTRIES = 1 << 17
BROADCAST_ROWS = 500_000
SKETCH = [f"w{k}" for k in range(8)]
#: Larger sets also have a sketch of 4096 bits, since they fill 512 with either parity.
WIDE_FROM, WIDE_BITS = 400, 4096
ENTRY = np.dtype([("key", np.uint64), ("node", np.uint64)])


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, each text's in order, and where each text's begin.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    codes, ends, vocabulary = split_words(texts, SPACED)
    hashed = hash_words(vocabulary)[codes]
    counts = np.diff(ends)
    rolled = np.zeros(len(hashed), np.uint64)
    for k in range(min(SHINGLE, len(hashed))):
        rolled[: len(hashed) - k] = rolled[: len(hashed) - k] * np.uint64(0x9E3779B97F4A7C15) + hashed[k:]
    rolled = mix(rolled)
    sets = []
    for first, stop, count in zip(ends[:-1].tolist(), ends[1:].tolist(), counts.tolist()):
        if count >= SHINGLE:
            sets.append(np.unique(rolled[first : stop - SHINGLE + 1]))
        elif count:
            whole = np.array([count], np.uint64)
            for place in range(first, stop):
                whole = mix(whole ^ hashed[place : place + 1]) * np.uint64(0x9E3779B97F4A7C15)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), starts


def _node(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64))


def _sketch(shingles: np.ndarray, doc: np.ndarray, docs: int, bits: int) -> np.ndarray:
    """The parity of how many shingles fall on each of ``bits`` places, packed into numbers of 64 bits."""
    count = np.bincount(doc * bits + (shingles & np.uint64(bits - 1)).astype(np.int64), minlength=docs * bits)
    return np.packbits((count & 1).astype(bool).reshape(docs, bits), axis=1).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document; after them, how often each slot of shingle hashes occurred, in blocks."""
    seen = np.zeros(SLOTS, np.int64)
    names = ["doc_id", "n", "node", *SKETCH, "wide", "block", "seen"]
    for table in chunks(batches, "text", CHUNK_BYTES):
        shingles, starts = shingle_sets(table["text"])
        seen += np.bincount((shingles >> np.uint64(46)).astype(np.int64), minlength=SLOTS)
        rows = table.num_rows
        doc = np.repeat(np.arange(rows), np.diff(starts))
        sketch = _sketch(shingles, doc, rows, 512)
        large = np.diff(starts) >= WIDE_FROM
        number = np.cumsum(large) - 1
        wide = _sketch(shingles[large[doc]], number[doc[large[doc]]], int(large.sum()), WIDE_BITS)
        places = np.concatenate([[0], np.cumsum(large)]).astype(np.int32) * (WIDE_BITS // 64)
        columns = [table["doc_id"].combine_chunks(), pa.array(np.diff(starts)), pa.array(_node(shingles, starts).view(np.int64))]
        columns += [pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(8)]
        columns += [pa.ListArray.from_arrays(places, wide.ravel()), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)
    if not seen.any():
        return
    blocks = [b.tobytes() for b in seen.reshape(SLOT_BLOCKS, -1)]
    columns = [pa.nulls(SLOT_BLOCKS, pa.int64())] * 11 + [pa.nulls(SLOT_BLOCKS, pa.list_(pa.int64()))]
    columns += [pa.array(range(SLOT_BLOCKS), pa.int32()), pa.array(blocks)]
    yield pa.RecordBatch.from_arrays(columns, names)


def _add_up(block: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b, np.int64) for b in block["seen"].to_pylist())
    return pa.table({"block": block["block"][:1], "seen": pa.array([total.tobytes()])})


def _offers(shingles: np.ndarray, starts: np.ndarray, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(key, document, rarity) of the chunks that each set offers."""
    size = np.diff(starts)
    band = np.maximum(np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1, 0) // 2
    floor = 4**band
    own = (size + size * DENOMINATOR // NUMERATOR) // 7
    lower = (size + floor - 1) // 7
    short = np.zeros(len(size), bool)
    everyone = size > 0
    # a set meets smaller ones of the next lower band among that band's chunks
    for which, level, most in ((everyone, band, own), (everyone & (floor > 1) & (size * NUMERATOR <= (floor - 1) * DENOMINATOR), band - 1, lower)):
        key, doc, rare, found = _choose(shingles, starts, rarity, which, PARTS * 4 ** np.maximum(level, 0), level, most)
        short |= which & (found <= most)
        yield key, doc, rare
    # with too few filled chunks agreement isn't certain; such sets also offer single shingles
    yield _choose(shingles, starts, rarity, short, np.zeros_like(size), np.full_like(size, 99), own)[:3]


def _choose(shingles, starts, rarity, which, parts, level, most):
    """Cut the sets in ``which`` into ``parts`` chunks (0: single shingles); keep the ``most + 1`` rarest of each."""
    doc = np.repeat(np.arange(len(which)), np.diff(starts) * which)
    held = shingles[np.repeat(which, np.diff(starts))]
    salt = mix(level.astype(np.uint64) + np.uint64(77))[doc]
    part = np.where(parts[doc] > 0, mix(held ^ salt) % np.maximum(parts[doc], 1).astype(np.uint64), np.arange(len(held), dtype=np.uint64))
    by = np.argsort((doc.astype(np.uint64) << np.uint64(40)) | part)
    doc, part, held = doc[by], part[by], held[by]
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])])) if len(doc) else doc
    content = np.bitwise_xor.reduceat(mix(held), first) if len(doc) else held
    rare = np.minimum.reduceat(rarity[(held >> np.uint64(46)).astype(np.int64)], first) if len(doc) else doc
    doc = doc[first]
    single = parts[doc] == 0
    key = mix(content ^ salt[by][first] ^ np.where(single, np.uint64(0), part[first])) if len(doc) else content
    found = np.bincount(doc, minlength=len(which))
    by = np.argsort((doc.astype(np.uint64) << np.uint64(44)) | (rare.astype(np.uint64) << np.uint64(32)) | (key >> np.uint64(32)))
    place = np.arange(len(doc)) - (np.cumsum(found) - found)[doc]
    by = by[place <= most[doc]]
    return key[by], doc[by], rare[by], found


def _level(count: np.ndarray) -> np.ndarray:
    """A count on a logarithmic scale of 12 bits."""
    return np.minimum(np.log2(count + 1) * 64, 4095).astype(np.int64)


def _emit(rarity: np.ndarray, hot: int, buckets: int):
    """Offered chunks, packed by bucket; those of very common shingles are spread over several buckets."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", CHUNK_BYTES):
            shingles, starts = shingle_sets(table["text"])
            node = _node(shingles, starts)
            offers = [np.concatenate(c) for c in zip(*_offers(shingles, starts, rarity))]
            common = offers[2] >= hot
            entries = np.empty(len(common), ENTRY)
            entries["key"], entries["node"] = offers[0], node[offers[1]]
            spread = np.where(common, entries["node"] % np.uint64(64), np.uint64(0))
            bucket = (mix(entries["key"] + spread) % np.uint64(buckets)).astype(np.int64) * 2 + common
            by = np.argsort(bucket, kind="stable")
            bucket, entries = bucket[by], entries[by]
            first = np.flatnonzero(np.diff(bucket, prepend=-1))
            packed = [e.tobytes() for e in np.split(entries, first[1:])] if len(first) else []
            yield pa.RecordBatch.from_arrays([pa.array(bucket[first]), pa.array(packed, pa.binary())], ["bucket", "entries"])

    return emit


def _shared(bucket: pa.Table) -> pa.Table:
    """The entries whose key occurs with several nodes; all entries of a bucket of common ones."""
    entries = np.unique(np.concatenate([np.frombuffer(b, ENTRY) for b in bucket["entries"].to_pylist()]))
    key = entries["key"]
    same = np.concatenate([[False], key[1:] == key[:-1], [False]])
    if bucket["bucket"][0].as_py() % 2 == 0:
        entries = entries[same[1:] | same[:-1]]
    return pa.table({c: np.ascontiguousarray(entries[c]).view(np.int64) for c in ("key", "node")})


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches, "text", CHUNK_BYTES):
        shingles, starts = shingle_sets(table["text"])
        packed = [s.tobytes() for s in np.split(shingles, starts[1:-1])]
        yield pa.RecordBatch.from_arrays([table["vertex"].combine_chunks(), pa.array(packed, pa.binary())], ["vertex", "shingles"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch["a"], batch["b"]):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(a) + len(b) - len(np.union1d(a, b))
            linked.append(DENOMINATOR * both >= NUMERATOR * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch["u"], batch["v"]], ["u", "v"]).filter(pa.array(linked, pa.bool_()))


def _possible(a: str, b: str) -> Column:
    """Whether sizes and folded sketches allow the vertices of two rows to link."""
    x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum(F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in SKETCH)
    return (DENOMINATOR * F.least(x, y) >= NUMERATOR * F.greatest(x, y)) & (7 * differ <= x + y)


def _differ_little(a: str, b: str) -> Column:
    """The same test on the wide sketches of two rows, where both have one."""
    differ = F.zip_with(f"{a}.wide", f"{b}.wide", lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0)))
    return 7 * F.aggregate(differ, F.lit(0), lambda total, x: total + x) <= F.col(f"{a}.n") + F.col(f"{b}.n")


def _with_bound(small: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcasting if it has at most ``rows`` rows; else Spark shuffles it."""
    return F.broadcast(small) if small.limit(rows + 1).count() <= rows else small


def _across(open_: DataFrame, traits: DataFrame) -> DataFrame:
    """(u, v) of different groups that share a chunk and that sizes and sketches allow to link.

    Two sets that belong to no group are compared where they share a chunk.  Members of
    a group share many chunks with a set that is almost near enough, so there the chunks
    only tell which groups meet, and then each pair of members is compared once.
    """
    alone = open_.where("not grouped").select("key", "vertex").join(traits.drop("wide"), "vertex")
    meet = (F.col("a.key") == F.col("b.key")) & (F.col("a.vertex") < F.col("b.vertex")) & _possible("a", "b")
    apart = alone.alias("a").join(alone.alias("b"), meet).select(F.col("a.vertex").alias("u"), F.col("b.vertex").alias("v"))

    sharers = open_.select("key", "component", "grouped").distinct()
    group, other = sharers.where("grouped").alias("a"), sharers.alias("b")
    # two groups meet once, not once from either side
    meet = (F.col("a.component") < F.col("b.component")) | (~F.col("b.grouped") & (F.col("a.component") != F.col("b.component")))
    groups = group.join(other, (F.col("a.key") == F.col("b.key")) & meet)
    groups = keep(groups.select(F.col("a.component").alias("group"), F.col("b.component").alias("other")).distinct(), "groups-that-meet")
    members = keep(open_.select("vertex", "component").distinct().join(traits, "vertex"), "members")
    sides = groups.join(members.select("component", F.struct(*traits.columns).alias("b")), F.col("other") == F.col("component")).drop("component")
    near = (F.col("group") == F.col("a.component")) & _possible("a", "b") & _differ_little("a", "b")
    pairs = sides.join(members.alias("a"), near).select(F.least("a.vertex", "b.vertex").alias("u"), F.greatest("a.vertex", "b.vertex").alias("v"))
    return apart.unionByName(pairs).distinct()


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles and the component of similar documents it is in.

    Returns doc_id, n_shingles and component_id, one row for each row of ``docs``
    (doc_id, text).  Words stand between ASCII white space, A-Z in lower case.  Two
    documents link when their sets' intersection is at least 0.75 of their union;
    component_id is the smallest doc_id that links lead to, the document's own
    included.  Documents with equal sets are one vertex, and so are rows that repeat
    a doc_id.  Texts that are null or
    have no words have no shingles and link with nothing, nor do rows without
    doc_id.  An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n long, node long, " + ", ".join(f"{w} long" for w in SKETCH) + ", wide array<long>, block int, seen binary"
    described = keep(docs.mapInArrow(_describe, schema), "shingle-sets")
    sets = described.where("block is null")
    counted = described.where("block is not null").select("block", "seen").groupBy("block")
    slots = counted.applyInArrow(_add_up, "block int, seen binary").orderBy("block").collect()
    rows, entries = sets.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    seen = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(s.seen, np.int64) for s in slots)])
    seen = seen if len(seen) else np.zeros(SLOTS, np.int64)
    # a shingle in over a hundredth of the documents stands out from what a slot holds anyway
    rarity = _level(seen)
    hot = int(_level(np.array(entries / SLOTS + rows / 100))) + 1
    buckets = entries // 2 // BUCKET_ENTRIES + 1
    packed = docs.mapInArrow(_emit(rarity, hot, buckets), "bucket long, entries binary")
    shared = keep(packed.groupBy("bucket").applyInArrow(_shared, "key long, node long"), "shared-chunks")

    traits = ["n", *SKETCH, "wide"]
    smallest = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("vertex"), *[F.first(c).alias(c) for c in traits])
    smallest = keep(smallest, "vertices")
    # from here on only documents that share a chunk with another one take part
    vertices = smallest.where("vertex is not null").join(shared.select("node").distinct(), "node", "left_semi")
    vertices = keep(vertices, "vertices")
    shared = keep(shared.join(vertices.select("node", "vertex"), "node").select("key", "vertex"), "shared-chunks")
    wide = vertices.select("vertex", "n", "wide")

    def verified(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(wide.alias("a"), F.col("u") == F.col("a.vertex")).join(wide.alias("b"), F.col("v") == F.col("b.vertex"))
        pairs = keep(sides.where(_differ_little("a", "b")).select("u", "v"), "candidates")
        ends = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
        texts = docs.join(_with_bound(ends), "doc_id", "left_semi").withColumnRenamed("doc_id", "vertex")
        full = keep(texts.mapInArrow(_pack_sets, "vertex long, shingles binary"), "full-sets")
        a = full.select(F.col("vertex").alias("u"), F.col("shingles").alias("a"))
        b = full.select(F.col("vertex").alias("v"), F.col("shingles").alias("b"))
        return keep(pairs.join(a, "u").join(b, "v").select("u", "v", "a", "b").mapInArrow(_verify, "u long, v long"), "links")

    traits = vertices.select("vertex", "n", *SKETCH)
    leaders = shared.groupBy("key").agg(F.min("vertex").alias("u"))
    pairs = shared.join(leaders, "key").where("u < vertex").select("u", F.col("vertex").alias("v")).distinct()
    pairs = pairs.join(traits.alias("a"), F.col("u") == F.col("a.vertex")).join(traits.alias("b"), F.col("v") == F.col("b.vertex"))
    links = verified(pairs.where(_possible("a", "b")).select("u", "v"))
    groups = keep(connected_components(links), "components")

    grouped = shared.join(groups, "vertex", "left").withColumn("grouped", F.col("component").isNotNull())
    grouped = grouped.withColumn("component", F.coalesce("component", "vertex"))
    split = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sharers"))
    split = split.where("low < high and sharers > 2").select("key")
    open_ = keep(grouped.join(split, "key"), "open-chunks")
    more = verified(keep(_across(open_, traits.join(wide.select("vertex", "wide"), "vertex")), "pairs-across"))
    if more.take(1):
        groups = keep(connected_components(links.unionByName(more)), "components")

    found = smallest.select("node", "vertex").join(groups, "vertex", "left")
    found = found.select(F.col("node"), F.coalesce("component", "vertex").alias("component"))
    return sets.join(found, "node", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest doc_id; all columns stay.

    Rows without words are no duplicates of each other, and rows without doc_id
    always stay.  Of rows that repeat a doc_id one stays.
    """
    groups = keep(find_near_duplicates(docs), "groups")
    first = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count_if(F.col("doc_id") == F.col("component_id")).alias("rows"))
    # most documents stay as they are; with only the others to look up, texts need no shuffle
    others = keep(first.where("rows <> 1"), "duplicates")
    once = docs.join(_with_bound(others.select("doc_id")), "doc_id", "left_anti")
    repeated = docs.join(_with_bound(others.where("rows > 1").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).select(*docs.columns)
