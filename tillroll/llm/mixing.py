"""Mixing sources to target weights: how often each document goes into a training mix.

Every source gets a target number of words. Whole copies that all its documents
are sure of come first; the rest is a Pareto order sample: documents are ranked
by the odds of a random number over the odds of their inclusion, and taken in
that order until the words are used up. A document too long for the words still
missing is passed over, and shorter ones after it fill the gap. The random
number is a hash of the document's id, so a rerun gives the same mix.

A source is never gathered in one task. Its documents are cut into ``BINS``
ranges of the ranking value, the range in which the words run out is found from
the ranges' sums, and only within a range are documents put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, weight``: the weights dealt to the sources in code point order, NULL last, again and again.

    One row per source passes through a single task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.element_at(F.array(*map(F.lit, weights)),
                         (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    return sizes.select("source").distinct().select("source", dealt.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """``source, source_size, target``: ``share`` times all words, split by weight.

    No target exceeds ``most`` times its source's words; what is cut there goes
    to the other sources by weight, until none is above. With sources in order
    of words per weight those that are cut come first, so the level that the
    rest shares is the largest one found along that order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = totals.join(weights.select(F.col("source").alias("weighted"), "weight"),
                       F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted")
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = rows.withColumn("level", left / rest)
    target = F.least(most * F.col("source_size"), F.col("weight") * F.max("level").over(every))
    return levels.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def mix(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """One row per row of ``sizes``: ``doc_id, source, size, source_size, target, copies, taken``.

    ``sizes`` has ``doc_id, source, size`` (words), ``weights`` has ``source,
    weight`` with positive weights. ``copies`` says how often the document is
    in the mix, at most ``most`` times, and ``taken`` how many words that is. A
    source's taken words miss its target by less than one document. NULL is a
    source of its own. Documents without words are never sampled, and a table
    without words has targets of 0. An empty table gives no rows.
    """
    checkpoint_root(sizes.sparkSession)
    sizes = sizes.select("doc_id", "source", "size").checkpoint()
    plan = source_targets(sizes, weights, share, most).where("source_size > 0").select(
        F.col("source").alias("planned"), "source_size", "target",
        F.floor(F.col("target") / F.col("source_size") + 1e-9).alias("whole"))
    plan = plan.withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = F.least(F.greatest(F.col("rest") / F.col("source_size"), F.lit(1e-12)), F.lit(1 - 1e-12))
    odds = (chance / (1 - chance)) / (part / (1 - part))
    rows = sizes.join(plan, F.col("source").eqNullSafe(F.col("planned")), "left").withColumn("odds", odds)
    # documents of a source have the same inclusion odds, so the random number alone gives their order; it fills
    # the bins evenly, however much of the source is taken
    rows = rows.withColumn("bin", F.floor(chance * BINS))

    inside = Window.partitionBy("source", "bin").orderBy("odds", "doc_id", "size")
    ranked = rows.withColumn("place", F.row_number().over(inside)).select(
        "doc_id", "source", "size", "source_size", "target", "whole", "rest", "bin", "place").checkpoint()
    ends = _sample(ranked, plan.select(F.col("planned").alias("of"), F.col("rest").alias("gap")))
    copies = F.coalesce("whole", F.lit(0)) + F.coalesce(_taken(), F.lit(False)).cast("long")
    return ranked.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def _taken() -> Column:
    """Whether a ranked document is in its source's sample: before a cut that it is short enough for, or picked."""
    at = F.struct("bin", "place")
    return (F.col("size") > 0) & (F.exists("cuts", lambda c: (F.col("size") <= c["most"]) & (at < c["end"]))
                                  | F.array_contains("picks", at))


def _sample(ranked: DataFrame, gaps: DataFrame) -> DataFrame:
    """``of, gap, cuts, picks`` by source: what ``_taken`` needs, and the words still missing.

    The first pass along the ranking takes documents until one does not fit.
    Each later pass takes those of at most half the gap, which leaves less than
    half of it or none of them, so few passes are needed. Then only longer ones
    are left, and at most two of them, chosen by size, come nearer to the target.
    """
    place = "struct<bin: bigint, place: int>"
    state = gaps.select("of", "gap", F.col("gap").alias("most"),
                        F.array().cast(f"array<struct<most: double, end: {place}>>").alias("cuts"),
                        F.array().cast(f"array<{place}>").alias("picks")).checkpoint()
    of = F.col("source").eqNullSafe(F.col("of"))
    along = Window.partitionBy("source").orderBy("bin")
    while True:
        left = ranked.select("source", "size", "bin", "place").join(state, of).where(
            (F.col("size") > 0) & (F.col("size") <= F.col("most")) & ~_taken()).select("source", "size", "bin", "place", "gap")
        bins = left.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("gap").alias("gap")).withColumn(
            "upto", F.sum("words").over(along))
        full = F.col("upto") > F.col("gap")
        # the bin in which the words run out, and the words before it
        bins = bins.groupBy("source").agg(
            F.sum("words").alias("words"),
            F.min(F.when(full, F.struct("bin", (F.col("upto") - F.col("words")).alias("before")))).alias("last")).select(
            F.col("source").alias("in_source"), "words", "last").checkpoint()
        if bins.isEmpty():
            break
        cut = left.join(bins.where("last IS NOT NULL"), F.col("source").eqNullSafe(F.col("in_source"))
                        & (F.col("bin") == F.col("last.bin"))).withColumn(
            "upto", F.col("last.before") + F.sum("size").over(Window.partitionBy("source").orderBy("place")))
        cut = cut.where("upto > gap").groupBy("source").agg(
            F.min(F.struct("place", "bin", (F.col("upto") - F.col("size")).alias("used"))).alias("cut")).select(
            F.col("source").alias("cut_source"), "cut")
        end = F.struct(F.coalesce("cut.bin", F.lit(BINS + 1)).cast("long").alias("bin"),
                       F.coalesce("cut.place", F.lit(0)).alias("place"))
        gap = F.col("gap") - F.coalesce("cut.used", "words", F.lit(0))
        state = state.join(bins, F.col("of").eqNullSafe(F.col("in_source")), "left").join(
            cut, F.col("of").eqNullSafe(F.col("cut_source")), "left").select(
            "of", gap.alias("gap"), (gap / 2).alias("most"),
            F.when(F.col("words").isNull(), F.col("cuts")).otherwise(
                F.array_append("cuts", F.struct(F.col("most"), end.alias("end")))).alias("cuts"), "picks").checkpoint()
    for _ in range(2):
        miss = F.abs(F.col("size") - F.col("gap"))
        near = ranked.select("source", "size", "bin", "place").join(state, of).where(
            (F.col("size") > 0) & (miss < F.col("gap")) & ~_taken()).groupBy("source").agg(
            F.min(F.struct(miss.alias("miss"), "bin", "place", "size")).alias("pick")).select(
            F.col("source").alias("in_source"), "pick")
        state = state.join(near, F.col("of").eqNullSafe(F.col("in_source")), "left").select(
            "of", (F.col("gap") - F.coalesce("pick.size", F.lit(0))).alias("gap"), "cuts",
            F.when(F.col("pick").isNull(), F.col("picks")).otherwise(
                F.array_append("picks", F.struct("pick.bin", "pick.place"))).alias("picks")).checkpoint()
    return state


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of a table of documents, read in one pass."""
    return docs.select(docs["doc_id"], docs["source"], word_count(docs["text"]).alias("size"))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mixed`` takes its id, with its own columns.

    Rows that share an id go in alike, as often as the most taken of them.
    """
    times = mixed.where("copies > 0").groupBy(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")).agg(
        F.max("copies").cast("int").alias("times"))
    rows = docs.select(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).alias("key"),
                       F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return rows.join(times, "key").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
