"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

Two sets that overlap enough share one of their first few shingles, once all
sets are in the same order (rare shingles first): their prefixes. Documents with
the same shingles are one class from the start, and classes with the same size
and prefix enter the join as one group. Where groups share a prefix shingle they
gather around one of them, the hub. Groups that share many shingles nearly
always have the same hub, so a cluster of any size is gathered about once and
never written out as pairs.

Within a cluster members are compared by what sets them apart from one of them,
on all their shingles, so every link is verified and none is lost. Clusters are
cut into blocks, and pairs of blocks compared apart from each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.known_ids import mark_possible
from tillroll.llm.components import components
from tillroll.llm.shingles import shingle_sets
from tillroll.llm.stored import stored
from tillroll.session import checkpoint_root

COUNTER_BITS, PARTS = 22, 16   # counters of shingle frequencies, and parts in which they are added up
BLOCK = 1024                   # members of a cluster that are compared at a time
TEXTS = 2000                   # texts turned into shingles at a time


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for at in range(0, len(texts), TEXTS):
        yield from shingle_sets(texts.slice(at, TEXTS), words)


def shingle_ranks(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent shingles are over all documents, as a rank from 0 to 255 for each of 2 ** COUNTER_BITS hash values.

    The ranks only order shingles; any order gives the same links. Their size
    doesn't depend on the input, so every task can have them.
    """
    size = (1 << COUNTER_BITS) // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                own = shingle_sets(batch.column(0).slice(at, TEXTS), words)
                counts += np.bincount((np.concatenate(own) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                      minlength=len(counts))
        if counts.any():
            yield from pack(enumerate(counts.reshape(PARTS, size)))

    def pack(parts) -> Iterator[pa.RecordBatch]:
        for part, counts in parts:
            body = zlib.compress(np.minimum(counts, 2**32 - 1).astype(np.uint32).tobytes(), 1)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([body], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(zlib.decompress(body), np.uint32)
                sums[part] = sums.get(part, 0) + counts.astype(np.int64)
        yield from pack(sums.items())

    schema = "part long, counts binary"
    found = docs.select("text").mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema)
    ranks = np.zeros((PARTS, size), np.uint8)
    for part, body in found.collect():  # one row for each part
        ranks[part] = np.minimum(8 * np.log2(1.0 + np.frombuffer(zlib.decompress(body), np.uint32)), 255)
    return ranks.ravel()


def _prefixes(words: int, percent: int, ranks: np.ndarray):
    """For each text: size and digest of its shingle set, and its prefix."""

    def run(texts: pa.Array) -> pa.Array:
        sizes, digests, prefixes = [], [], []
        for own in _sets(texts, words):
            order = (ranks[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (own >> np.uint64(8))
            length = len(own) + (-percent * len(own) // 100) + 1 if len(own) else 0
            order.sort()
            sizes.append(len(own))
            # two sums over mixed hashes tell sets apart as well as a digest of the sorted set would
            digests.append([int(own.sum().view(np.int64)), int((own * (own >> np.uint64(7) | np.uint64(1))).sum().view(np.int64))])
            prefixes.append(order[:length].view(np.int64))
        ends = np.cumsum([0] + [len(p) for p in prefixes])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.list_(pa.int64())),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes) if prefixes else [], pa.int64()))],
            ["size", "digest", "prefix"])

    return F.arrow_udf(run, "size long, digest array<long>, prefix array<long>")


def _can_link(entries: DataFrame, percent: int) -> DataFrame:
    """The prefix entries that may be the first shingle which two linked sets have in common.

    All that stands before it sets the two apart, and linked sets differ in at
    most (100 - percent) / percent of the shingles of either. Their sizes differ
    as little, so the next size in order must be near enough.
    """
    by_place, by_size = (Window.partitionBy("shingle").orderBy(c, "group") for c in ("place", "size"))
    least = F.first("place").over(by_place)
    other = F.when(F.row_number().over(by_place) == 1, F.lead("place").over(by_place)).otherwise(least)
    inside = F.when(F.col("members") > 1, F.col("place"))  # sets of one group share everything in the prefix
    near = entries.withColumn("other", F.least(other, inside)).where(
        (F.col("place") + F.col("other")) * percent <= F.col("size") * (100 - percent))
    below, above = F.lag("size").over(by_size), F.lead("size").over(by_size)
    close = (below * 100 >= F.col("size") * percent) | (F.col("size") * 100 >= above * percent) | (F.col("members") > 1)
    return near.withColumn("close", close).where("close")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from the differences of each set to the first one."""
    apart = [np.setxor1d(own, sets[0], assume_unique=True) for own in sets]
    sizes, differ = np.array([len(s) for s in sets]), np.array([len(a) for a in apart])
    _, column, shared = np.unique(np.concatenate(apart), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), differ)
    often = shared[column] > 1
    row, column = row[often], (np.cumsum(shared > 1) - 1)[column[often]]
    both = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        marks = np.zeros((len(sets), 4096), np.float32)
        marks[row[part], column[part] - low] = 1
        both += marks @ marks.T
    unlike = differ[:, None] + differ - 2 * both
    return ((sizes[:, None] + sizes - unlike) / 2).astype(np.int64)


def _link(words: int, percent: int):
    """Within one pair of blocks of a cluster: a forest over the linked classes, and how many documents each links to."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        hub, low, high = (k.as_py() for k in key)
        table = table.combine_chunks()
        ids, weights, blocks = (table[c].to_numpy() for c in ("class", "copies", "block"))
        sets = list(_sets(table["text"].combine_chunks(), words))
        sizes, common = np.array([len(s) for s in sets]), _overlaps(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        linked &= (np.minimum(blocks[:, None], blocks) == low) & (np.maximum(blocks[:, None], blocks) == high)
        np.fill_diagonal(linked, False)
        root, todo = np.full(len(ids), -1), []
        for start in np.argsort(ids):
            if root[start] < 0:
                root[start], todo = start, [start]
            while todo:
                new = np.flatnonzero(linked[todo.pop()] & (root < 0))
                root[new] = start
                todo.extend(new)
        # a pair that also meets at a smaller hub is counted there
        hubs = table["hubs"].to_pylist()
        for other in {h for own in hubs for h in own if h < hub}:
            there = np.flatnonzero([other in own for own in hubs])
            linked[np.ix_(there, there)] = False
        return pa.table({"class": ids, "root": ids[root], "links": linked @ weights})

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, n_shingles, component_id, n_links``.

    A document's set holds its distinct shingles of ``words`` words, with A to Z
    lower-cased; with fewer words it is the whole sequence, and without words or
    text it is empty and linked with nothing. Two documents link when their
    intersection is at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest id reachable over links, and ``n_links``
    the number of documents linked directly. Equal texts link whatever their
    ids; rows that repeat an id share its component. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(docs["doc_id"], docs["text"])
    ranks = shingle_ranks(docs, words)
    found = _prefixes(words, percent, ranks)(F.col("text")).alias("found")
    sets = docs.select("doc_id", found).select("doc_id", "found.*")
    # two hashes stand for a prefix, so that only one document of each group has to send its own
    sets = sets.withColumns({"prefix_a": F.xxhash64("prefix"), "prefix_b": F.xxhash64(F.lit(1), "prefix")}).checkpoint()
    keys, prefix = ["size", "digest"], ["size", "prefix_a", "prefix_b"]
    classes = sets.where("size > 0").groupBy(*prefix, "digest").agg(
        F.min("doc_id").alias("class"), F.count("*").alias("copies")).checkpoint()
    # one group for classes with the same size and prefix
    groups = classes.groupBy(*prefix).agg(F.min("class").alias("group"), F.count("*").alias("members"))
    first = sets.select(F.col("doc_id").alias("group"), *prefix, "prefix").join(groups, ["group", *prefix])
    entries = first.select("size", "group", "members", F.posexplode("prefix").alias("place", "shingle"))
    hub = F.min(F.struct(F.xxhash64("group"), "group")).over(Window.partitionBy("shingle"))["group"]
    met = _can_link(entries, percent).select("group", hub.alias("hub")).distinct()
    hubs = met.groupBy("group").agg(F.collect_set("hub").alias("hubs"))
    members = classes.join(groups.drop("members"), prefix).join(hubs, "group").select(
        "class", "copies", "hubs", F.explode("hubs").alias("hub")).checkpoint()

    parts = members.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").select(
        "hub", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(parts, "hub").withColumn("block", F.pmod(F.xxhash64("class"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("class", "copies", "hubs", "hub", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
    # only texts that have others to be compared with are moved
    texts = mark_possible(docs, "doc_id", dealt.select("class")).where("possible").select(F.col("doc_id").alias("class"), "text")
    compared = dealt.join(texts, "class").groupBy("hub", "low", "high").applyInArrow(
        _link(words, percent), "class long, root long, links long").checkpoint()

    top = components(compared.select("class", "root"))
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    named = classes.join(top.withColumnRenamed("id", "class"), "class", "left").join(links, "class", "left").select(
        *keys, F.coalesce("component", "class").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sets.select("doc_id", *keys).join(named, keys, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that link, directly or not, to a document with a smaller id."""
    gone = stored(near_duplicates(docs, words, percent).where("doc_id <> component_id").select(
        F.col("doc_id").alias("gone")), "near-duplicates")
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    rows = mark_possible(docs.select(docs["doc_id"].alias("id"), row), "id", gone)
    checked = rows.where("possible").join(gone, F.col("id") == F.col("gone"), "left_anti")
    return rows.where("NOT possible").union(checked).select("row.*")
