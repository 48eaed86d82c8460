"""Similarity join: documents whose sets of word shingles largely agree.

Two sets that agree to four fifths share a shingle among the first fifth of
either, whatever the order, provided that all sets use the same one.  Rare
shingles come first, so that passages which many documents quote make no
candidates; ties are broken in several ways, and a pair must share such a
shingle under every order before its sets are compared.

Equal sets count as one node.  Of a group of near copies, each is first
compared with the copy that has the fewest rare shingles.  After that, only
pairs between different groups are left to look at.

A set takes several times the room of its compressed text.  So packed texts are
kept and sent, and tasks make the sets anew wherever they need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.common import discard, read, slices, stored
from usagelens.llm.graph import components

SHINGLE = 5
SLOTS = 1 << 22
CHUNK = 1 << 16
BASE = 0x9E3779B97F4A7C15
MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xCA5A826395121157, 0xA0761D6478BD642F)


@dataclass(frozen=True)
class JoinRule:
    """Sets are linked when ``den`` times the shared shingles reach ``num`` times those of both."""

    num: int = 4
    den: int = 5
    #: Number of token orders whose candidates are intersected.
    orders: int = 2


@cache
def _bytes() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, the same for both cases of A to Z, and which bytes are white space."""
    numbers = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64)
    numbers[65:91] = numbers[97:123]
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return numbers, space


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""
    found = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


def mix(values: np.ndarray, factor: int) -> np.ndarray:
    """Scramble 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of the distinct five-word shingles of each text.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case.  Fewer words make one shingle; no words, or a null, make none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    numbers, space = _bytes()
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    stops = np.flatnonzero(inside[:-1] & ~inside[1:])
    cuts = ends[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that touch without white space
    starts, stops = np.sort(np.append(starts, cuts)), np.sort(np.append(stops, cuts))
    powers, inverse = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(numbers[data] * powers[:len(data)], out=sums[1:])
    words = mix((sums[stops] - sums[starts]) * inverse[starts], MIXERS[0])
    first = np.searchsorted(starts, ends)
    rolled = [words]
    for k in range(1, SHINGLE):
        rolled.append(mix(rolled[-1][:max(0, len(words) - k)] + np.uint64(k), MIXERS[k]) ^ words[k:])
    full = mix(rolled[-1], MIXERS[1])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            found = np.sort(full[a:b - SHINGLE + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            yield mix(rolled[b - a - 1][a:a + 1] + np.uint64(b - a), MIXERS[2]) if b > a else full[:0]


def packed(texts: pa.Array) -> pa.Array:
    """Each text compressed, after four bytes that tell its length; a null counts as empty."""
    codec = pa.Codec("zstd")
    plain = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array([len(t).to_bytes(4, "little") + codec.compress(t, asbytes=True) for t in plain], pa.binary())


def sets_in(column: pa.Array) -> Iterator[np.ndarray]:
    """The ``shingle_sets`` of a column of ``packed`` texts, made a few texts at a time."""
    codec = pa.Codec("zstd")
    held: list[bytes] = []
    size = 0
    for item in column:
        data = item.as_buffer()
        length = int.from_bytes(data[:4], "little")
        if held and size + length > 1 << 20:
            yield from shingle_sets(pa.array(held, pa.large_binary()))
            held, size = [], 0
        held.append(codec.decompress(data[4:], length, asbytes=True) if length else b"")
        size += length
    if held:
        yield from shingle_sets(pa.array(held, pa.large_binary()))


def with_sets(docs: DataFrame) -> DataFrame:
    """Id, set size, a hash of the set (``node``) and the ``packed`` text of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = list(shingle_sets(batch.column(1)))
            nodes = [int.from_bytes(blake2b(s, digest_size=8).digest(), "little", signed=True) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                 packed(batch.column(1))], names=["doc_id", "size", "node", "text"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
            .mapInArrow(run, "doc_id long, size long, node long, text binary"))


def slot(values: np.ndarray) -> np.ndarray:
    return (mix(values, MIXERS[4]) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def numbers_in(column: pa.Array) -> Iterator[np.ndarray]:
    """The 64-bit numbers of a column without nulls, or the shingles of each of its ``packed`` texts."""
    if column.type == pa.int64():
        yield column.to_numpy().view(np.uint64)
    else:
        yield from sets_in(column)


def commonness(counts: np.ndarray) -> np.ndarray:
    """Steps of the square root of a count.

    In a large corpus each slot counts many rare shingles.  How much that
    varies grows with the square root, so a step means as much at any size.
    """
    return np.minimum(4 * np.sqrt(counts, dtype=np.float32), 65535).astype(np.uint16)


def hashed_counts(values: DataFrame) -> np.ndarray:
    """The ``commonness`` of the 64-bit numbers in each of SLOTS hashed slots, 0 in an empty one.

    ``values`` has one column, of numbers or of ``packed`` texts, whose shingles count.
    Tasks count their own rows and Spark adds the counts, whose size is fixed.
    Most counts of a task are small, so they are sent compressed, low bytes first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for found in numbers_in(batch.column(0)) if len(batch) else ():
                np.add.at(total, slot(found), np.uint32(1))
        for part, counts in enumerate(total.reshape(-1, CHUNK)):
            if counts.any():
                packed = pa.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed])], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.frombuffer(pa.decompress(counts, 4 * CHUNK, codec="zstd"), np.uint8)
                sums[part] = sums.get(part, 0) + np.ascontiguousarray(counts.reshape(4, -1).T).view(np.uint32).ravel()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                              pa.array([commonness(s).tobytes() for s in sums.values()])], names=["part", "counts"])

    kind = "part int, counts binary"
    total = np.zeros((SLOTS // CHUNK, CHUNK), np.uint16)
    for row in values.mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect():
        total[row.part] = np.frombuffer(row.counts, np.uint16)
    return total.ravel()


def first_shingles(sets: DataFrame, classes: np.ndarray, order: int, rule: JoinRule,
                   among: np.ndarray | None = None) -> DataFrame:
    """The first shingles of every set under one order: rows (token, node, size, place).

    ``classes`` tells how common a shingle is, by slot.  A set is listed once
    per task.  With ``among``, only the sets whose slot is marked there are.
    """
    sent = sets.sparkSession.sparkContext.broadcast((classes, among))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, among = sent.value
        seen: set[int] = set()
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            wanted = among[slot(nodes.view(np.uint64))] if among is not None else np.ones(len(nodes), bool)
            new = [i for i in np.flatnonzero(wanted).tolist() if nodes[i] not in seen and not seen.add(nodes[i])]
            found: list[tuple] = []
            for i, tokens in zip(new, sets_in(batch.column(1).take(pa.array(new, pa.int64()))), strict=True):
                most = len(tokens) - -(-len(tokens) * rule.num // rule.den) + 1
                rank = classes[slot(tokens)].astype(np.uint64) << np.uint64(48) | mix(tokens, MIXERS[order % 4] + 2 * order) >> np.uint64(16)
                first = np.argpartition(rank, most - 1)[:most] if most < len(tokens) else np.arange(len(tokens))
                first = first[np.argsort(rank[first])]
                found.append((tokens[first], nodes[i], len(tokens)))
            if found:
                lengths = [len(t) for t, _, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([t for t, _, _ in found]).view(np.int64)),
                     pa.array(np.repeat([n for _, n, _ in found], lengths)),
                     pa.array(np.repeat([s for _, _, s in found], lengths).astype(np.int32)),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))],
                    names=["token", "node", "size", "place"])

    return (sets.where("size > 0").select("node", "text")
            .mapInArrow(run, "token long, node long, size int, place int"))


def verified(pairs: DataFrame, sets: DataFrame, rule: JoinRule) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets agree enough."""
    pairs = stored(pairs, "candidates")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    marked = pairs.sparkSession.sparkContext.broadcast(hashed_counts(nodes) > 0)

    def present(nodes: pa.Array) -> pa.Array:
        return pa.array(marked.value[slot(nodes.to_numpy(zero_copy_only=False).view(np.uint64))])

    def agree(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(sets_in(left), sets_in(right), strict=True):
            both = np.sort(np.concatenate([a, b]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(rule.den * shared >= rule.num * (len(both) - shared))
        return pa.array(found, pa.bool_())

    # Both joins need the texts by node, so Spark shuffles them once for the two.
    known = sets.where(F.arrow_udf(present, "boolean")("node")).groupBy("node").agg(F.first("text").alias("text"))
    found = stored(pairs.join(known.toDF("a", "left"), "a").join(known.toDF("b", "right"), "b")
                   .where(F.arrow_udf(agree, "boolean")("left", "right")).select("a", "b"), "links")
    discard(pairs)
    return found


def shared_shingles(sets: DataFrame, rule: JoinRule) -> list[DataFrame]:
    """For each order, the first shingles that several sets of fitting sizes have: rows (token, node, size, place).

    A set without any is not looked at under the next order.  If not even the
    sets next in size fit, no other set with that shingle does.  Most shingles
    shared by chance are in two sets only, whose places mostly rule a link out.
    """
    classes = hashed_counts(sets.where("size > 0").select("text"))
    by_size = Window.partitionBy("token").orderBy("size")
    same = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    size, smaller, larger = F.col("size"), F.lag("size").over(by_size), F.lead("size").over(by_size)
    fits = ((smaller * rule.den >= size * rule.num)
            | ((size - F.col("place")) * (rule.num + rule.den) >= (size + larger) * rule.num))
    other = F.coalesce(smaller, larger)
    left = F.least(size - F.col("place"), other - F.coalesce(F.lag("place").over(by_size), F.lead("place").over(by_size)))
    fits &= (F.count("*").over(same) > 2) | (left * (rule.num + rule.den) >= (size + other) * rule.num)
    among, found = None, []
    for order in range(rule.orders):
        rows = first_shingles(sets, classes, order, rule, among)
        several = rows.withColumn("several", (F.min("node").over(same) != F.max("node").over(same)) & fits)
        found.append(stored(several.where("several").drop("several").distinct(), "shared"))
        among = hashed_counts(found[-1].select("node").distinct()) > 0
    return found


def reachable(rule: JoinRule) -> Column:
    """Whether sets a and b can agree enough if the shingle at these places is the first that they share."""
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return left * (rule.num + rule.den) >= rule.num * (F.col("a.size") + F.col("b.size"))


def central_pairs(shared: DataFrame, rule: JoinRule) -> DataFrame:
    """Each set with those that have the fewest rarer shingles before one that both have."""
    centres = shared.groupBy("token").agg(
        F.min_by(F.struct("node", "size", "place"), F.struct(F.col("place") / F.col("size"), "node")).alias("centre"))
    return (shared.alias("a").join(centres.select("token", "centre.*").alias("b"), "token")
            .where(F.col("a.node") != F.col("b.node")).where(reachable(rule))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def outer_pairs(shared: list[DataFrame], groups: DataFrame, rule: JoinRule) -> DataFrame:
    """Pairs of sets from different groups (node, root) that share a first shingle under every order.

    The largest group at a shingle is paired with the rest, never with itself.
    """
    rows = shared[0].withColumn("order", F.lit(1))
    for order, more in enumerate(shared[1:], 1):
        rows = rows.unionByName(more.withColumn("order", F.lit(1 << order)))
    rows = rows.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = (rows.groupBy("order", "token", "root").count().groupBy("order", "token")
             .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
             .where("roots > 1").drop("roots"))
    rows = stored(rows.join(mixed, ["order", "token"]), "mixed")
    pairs = (rows.where("root != main").alias("a").join(rows.alias("b"), ["order", "token"])
             .where(F.col("a.root") != F.col("b.root")).where(reachable(rule)))
    return (pairs.groupBy(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
            .agg(F.bit_or("order").alias("orders"))
            .where(F.col("orders") == (1 << rule.orders) - 1).select("a", "b"))


def similar_groups(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by links between their shingle sets.

    Returns doc_id, ``n_shingles`` (the size of the set) and ``component_id``:
    the smallest doc_id that links lead to, the row's own included.  A null or
    blank text has no shingles and no links.  Repeated rows all return; rows
    with a null id take part, and have a null component if no other id is in
    reach.  Other columns are ignored; an empty table gives no rows.
    """
    sets = stored(with_sets(docs), "sets")
    shared = shared_shingles(sets, rule)
    close = components(verified(central_pairs(shared[-1], rule), sets, rule))
    links = verified(outer_pairs(shared, close, rule), sets, rule)
    groups = components(links.union(close.select("node", "root")))
    ids = stored(sets.select("doc_id", "size", "node"), "ids")
    discard(sets, links, *shared)
    rows = ids.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rows.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return (rows.join(first, "root", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document of a folder belongs to."""
    return similar_groups(read(spark, folder, "documents"))
