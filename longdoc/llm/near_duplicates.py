"""Near-duplicate documents by MinHash with combined half keys.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. Candidates come from hash tables: documents that
agree on all MinHash values of a table's key share a bucket. Instead of drawing
fresh values for every table, two small collections of half keys are computed
and every pair of a left and a right half makes one table, so 8 + 8 halves of
three values (48 in all) serve 64 tables that would need 384.

With the defaults a pair at similarity 0.85 shares a bucket with probability
0.999, more similar pairs with higher ones.

Documents that share buckets, directly or through others, form a candidate
group. Within it, links are confirmed on the full shingle sets. Only links that
join two parts of a group are reported, so a group of copies yields fewer links
than it has members, however many pairs of them are alike.

Passages that many documents share can chain a corpus into one huge group of
texts that are mostly not alike. A group too large for one task is therefore
first split by the rarest shingles of its members, which similar sets must have
in common. What is still large is compared in blocks, each with the group's
first member; only members that this leaves unconnected meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.llm.components import connected_components
from longdoc.llm.tables import keep, numbered, read, unused
from longdoc.llm.words import (
    BETWEEN_SPACES,
    distinct_per_text,
    mix,
    seeds,
    shingle_hashes,
    text_slices,
    word_hashes,
)
from longdoc.operators.fetching import marked
from longdoc.operators.ordering import exclude_ids

SHINGLE_WORDS = 5
HALVES = 8
VALUES_PER_HALF = 3
# A candidate group with more shingles than this is compared in several tasks.
BLOCK_SHINGLES = 1 << 20
# Shingles are counted by this many bits of their hash, so the counts take 8 MB for any corpus.
COUNTED_BITS = 20

_SKETCH = "doc_id long, n_shingles long, print_a long, print_b long, lefts array<long>, rights array<long>"


def _shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_slices(column):
        hashes, _, first = word_hashes(data, offsets, BETWEEN_SPACES)
        yield row, *distinct_per_text(*shingle_hashes(hashes, first, SHINGLE_WORDS))


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = pa.array(values.reshape(-1), type=kind)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = 2 * HALVES * VALUES_PER_HALF
    factors = seeds(n, 11) | np.uint64(1)
    for batch in batches:
        for row, values, bounds in _shingle_sets(batch.column("text")):
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            starts = bounds[:-1][filled]
            least = np.zeros((len(sizes), n), dtype=np.uint64)
            prints = np.zeros((len(sizes), 2), dtype=np.uint64)
            if len(filled):
                for k, factor in enumerate(factors):
                    least[filled, k] = np.minimum.reduceat(values * factor, starts)
                prints[filled, 0] = np.add.reduceat(mix(values), starts)
                prints[filled, 1] = np.add.reduceat(mix(values ^ factors[0]), starts)
            halves = np.zeros((len(sizes), 2 * HALVES), dtype=np.uint64)
            for k in range(VALUES_PER_HALF):
                halves = mix(halves + least[:, k :: VALUES_PER_HALF])
            halves = halves.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(sizes)).cast(pa.int64()),
                    pa.array(sizes, type=pa.int64()),
                    pa.array(prints[:, 0].view(np.int64)),
                    pa.array(prints[:, 1].view(np.int64)),
                    _lists(halves[:, :HALVES], pa.int64()),
                    _lists(halves[:, HALVES:], pa.int64()),
                ],
                names=["doc_id", "n_shingles", "print_a", "print_b", "lefts", "rights"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of each row by its set of shingles."""
    for batch in batches:
        for row, values, bounds in _shingle_sets(batch.column("text")):
            rest = batch.slice(row, len(bounds) - 1).drop_columns("text")
            sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
            yield rest.append_column("shingles", sets)


def _buckets(classes: DataFrame) -> DataFrame:
    """The buckets that a document class may share with others: (bucket, doc_id).

    Classes can only agree on a key where they agree on its left half, so the
    halves are compared first, and only those that several classes have are
    combined with the right ones.
    """
    halves = classes.select("doc_id", F.posexplode("lefts").alias("i", "left")).select(
        F.xxhash64("i", "left").alias("half"), "doc_id"
    )
    common = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    shared = halves.join(common, "half", "left_semi").join(classes.select("doc_id", "rights"), "doc_id")
    keys = keep(shared, "halves").select("doc_id", "half", F.posexplode("rights").alias("j", "right"))
    return keys.select(F.xxhash64("half", "j", "right").alias("bucket"), "doc_id")


def _sharing(rows: DataFrame) -> DataFrame:
    """Classes that share buckets, directly or through others: (doc_id, component), in groups of two or more."""
    filled = rows.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("b"), F.max("doc_id").alias("a")
    )
    filled = keep(filled.where("members > 1"), "buckets")
    larger = rows.join(filled.where("members > 2").select("bucket", "b"), "bucket").select(F.col("doc_id").alias("a"), "b")
    groups = connected_components(filled.where("members = 2").select("a", "b").unionByName(larger))
    # The smallest member isn't among the nodes; its group is its own id.
    heads = groups.select(F.col("component").alias("doc_id"), "component").distinct()
    return groups.select(F.col("node").alias("doc_id"), "component").unionByName(heads)


def _sized(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each member's ``n_shingles`` and the number of ``blocks`` that its group fills."""
    sizes = classes.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    members = keep(groups.join(sizes, "doc_id"), "members")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return members.join(blocks, "component")


def _shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many texts have a shingle whose hash ends in given bits."""
    slots = 1 << COUNTED_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(slots, dtype=np.int64)
        for batch in batches:
            for _, values, _ in _shingle_sets(batch.column("text")):
                totals += np.bincount((values % np.uint64(slots)).astype(np.int64), minlength=slots)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["slot", "n"])

    table = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(slots, dtype=np.int64)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return counts


def _rare_shingles(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of every member, as buckets within its group: (bucket, doc_id).

    A set of n shingles shares at least ``percent`` % of them with any similar
    set. With all shingles in one order, the first of both sets, one more than
    each may have to itself, thus have one in common. Any order will do; rare
    ones first keeps passages that many texts share out of it.
    """
    docs = marked(docs, members, ["doc_id"], "candidate").where("candidate")
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds in _shingle_sets(batch.column("text")):
                sizes = np.diff(bounds)
                text = np.repeat(np.arange(len(sizes)), sizes)
                common = counts.value[(values % np.uint64(len(counts.value))).astype(np.int64)]
                order = np.lexsort((values, common, text))
                first = np.arange(len(values)) - bounds[text] <= (sizes - -(-percent * sizes // 100))[text]
                ids = batch.column("doc_id").slice(row, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text[first])), pa.array(values[order][first].view(np.int64))],
                    names=["doc_id", "shingle"],
                )

    rare = docs.select("doc_id", "text").mapInArrow(rarest, "doc_id long, shingle long")
    rows = rare.join(members.select("doc_id", "component"), "doc_id")
    return keep(rows.select(F.xxhash64("component", "shingle").alias("bucket"), "doc_id"), "rare")


def candidate_groups(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Groups within which all links lie: (doc_id, component, n_shingles, blocks)."""
    members = _sized(_sharing(_buckets(classes)), classes)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return members
    return members.where("blocks = 1").unionByName(_sized(_sharing(_rare_shingles(docs, large, percent)), classes))


def joining_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are alike, directly or through others.

    With two sides, only sets of different sides are compared. A link between
    sets that earlier links already connect is left out.
    """
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    ends = np.cumsum(sizes)
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(names), dtype=bool)
    part = np.arange(len(sets))
    halves = bool((side != side[0]).any())
    links = []
    for x in range(len(sets) - 1):
        # Sides are in order, so the other side follows the last set of this one.
        first = int(np.searchsorted(side, side[x], side="right")) if halves else x + 1
        if first == len(sets):
            break
        if (part[first:] == part[x]).all():
            continue
        own = codes[ends[x] - sizes[x] : ends[x]]
        marked[own] = True
        start = ends[first] - sizes[first]
        shared = np.add.reduceat(marked[codes[start:]], ends[first:] - sizes[first:] - start, dtype=np.int64)
        marked[own] = False
        alike = first + np.flatnonzero(100 * shared >= percent * (sizes[x] + sizes[first:] - shared))
        for other in np.unique(part[alike]):
            if other != part[x]:
                links.append((x, int(alike[part[alike] == other][0])))
                part[part == other] = part[x]
    return links


def _compare(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) within each meeting of ``members(doc_id, component, side, meetings)``."""
    met = (
        marked(docs, members, ["doc_id"], "candidate")
        .where("candidate")
        .join(members, "doc_id")
        .select("doc_id", "component", "side", "meetings", "text")
        .mapInArrow(_sets, "doc_id long, component long, side long, meetings array<long>, shingles array<long>")
        .select("doc_id", "component", "side", F.explode("meetings").alias("meeting"), "shingles")
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("side", "ascending"), ("doc_id", "ascending")])
        shingles = group.column("shingles").combine_chunks()
        values, bounds = shingles.flatten().to_numpy(), np.concatenate(([0], np.cumsum(shingles.value_lengths())))
        sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        ids = group.column("doc_id").to_numpy()
        links = np.array(joining_links(sets, group.column("side").to_numpy(), percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return met.groupBy("component", "meeting").applyInArrow(compare, "a long, b long")


def _unconnected(members: DataFrame, links: DataFrame) -> DataFrame:
    """Who still has to meet, in groups of several blocks that ``links`` don't connect wholly.

    Members that are connected with the first of their group need no more links
    among themselves. The others, dealt into blocks of their own, meet each
    other and every block of the connected ones.
    """
    reached = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("reached"))
    members = members.join(reached, "doc_id", "left").withColumn("apart", F.coalesce("reached", "doc_id") != F.col("component"))
    members = keep(members, "reached")

    def blocks(which: str) -> Column:
        size = F.sum(F.when(F.expr(which), F.col("n_shingles")).otherwise(0))
        return F.ceil(size / BLOCK_SHINGLES)

    dealt = members.groupBy("component").agg(blocks("apart").alias("others"), blocks("not apart").alias("connected"))
    members = members.join(dealt.where("others > 0"), "component").withColumn("all", F.col("others") + F.col("connected"))
    hashed = F.xxhash64("doc_id")
    side = F.when(F.col("apart"), F.pmod(hashed, "others")).otherwise(F.col("others") + F.pmod(hashed, "connected"))
    met = F.sequence(F.lit(0).cast("long"), F.when(F.col("apart"), F.col("all")).otherwise(F.col("others")) - 1)
    return members.withColumn("side", side).select(
        "doc_id",
        "component",
        "side",
        F.transform(met, lambda other: F.least(other, "side") * F.col("all") + F.greatest(other, "side")).alias("meetings"),
    )


def _links(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar classes of each candidate group.

    A group is dealt into blocks of bounded size, so neither memory nor the
    work of a task grows with the group.
    """
    members = keep(candidate_groups(classes, docs, percent), "candidates")
    own = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    first = members.select(
        "doc_id",
        "component",
        F.lit(0).cast("long").alias("side"),
        F.when(F.col("doc_id") == F.col("component"), every).otherwise(own).alias("meetings"),
    )
    links = keep(_compare(docs, first, percent), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    return links.unionByName(_compare(docs, _unconnected(large, links), percent))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id it is linked to, directly or through
    others, or its own) and ``kept`` (true for the one document of each group
    that stays). Words lie between ASCII white space, with A-Z lower-cased. A
    document of one to four words has one shingle, its whole text. A null or
    blank text has none and is linked with nothing. A row without an id forms
    no group: its component is null and it is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = keep(docs.mapInArrow(_sketch, _SKETCH), "sketches")
    prints = ["n_shingles", "print_a", "print_b"]
    # Equal sets are one class from here on, however many documents share them.
    classes = keep(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*prints)
        .agg(*(F.min_by(c, "doc_id").alias(c) for c in ("lefts", "rights")), F.min("doc_id").alias("class_id"))
        .withColumnRenamed("class_id", "doc_id"),
        "classes",
    )
    groups = connected_components(_links(classes, docs, percent))
    named = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        *prints, F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        sketches.select("doc_id", *prints)
        .join(named, prints, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that stay when each near-duplicate group keeps one.

    All columns pass through. Every row is judged by its own text, so rows that
    share an id stay if their texts differ; of similar rows the first in the
    table stays. Rows without an id always stay.
    """
    row = unused(docs, "_row")
    rows = numbered(docs, row)
    own = F.when(F.col("doc_id").isNotNull(), F.col(row))
    groups = near_duplicates(rows.select(own.alias("doc_id"), "text"), percent)
    gone = keep(groups.where("not kept").select(F.col("doc_id").alias(row)), "gone")
    return exclude_ids(rows, gone, row).select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at 85 % similarity."""
    return near_duplicates(read(spark, root, "documents"), percent=85)
