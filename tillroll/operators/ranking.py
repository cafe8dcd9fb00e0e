"""Exact global ranks without sorting everything in one task.

count_below gives, for every distinct value of a column, how many rows hold a
strictly smaller value. Ties are pre-aggregated, values are cut into ranges
by approximate quantiles (a bounded list of cut points), and each range is
ranked in its own task; a per-range offset (one row per range) completes the
count. The answer is exact: the cut points only decide how work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_cuts(df: DataFrame, values: list[str], ranges: int = 64) -> dict[str, list[float]]:
    """Approximate quantile cut points (ranges - 1 per column) of several columns in one pass."""
    probs = [i / ranges for i in range(1, ranges)]
    row = df.agg(*[F.percentile_approx(F.col(v).cast("double"), probs, 1000).alias(v) for v in values]).first()
    return {v: sorted(set(x for x in (row[v] or []) if x is not None)) for v in values}


def count_below(df: DataFrame, value: str, ranges: int = 64, cuts: list[float] | None = None) -> DataFrame:
    """Distinct values of ``value`` with ``n`` (rows holding it) and ``below`` (rows strictly smaller).

    ``cuts`` (from range_cuts) only decide how the work is split; they are
    computed here when not given.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    if cuts is None:
        cuts = range_cuts(counts, [value], ranges)[value]
    v = F.col(value).cast("double")
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(v > F.lit(c), 1).otherwise(0)
    bucketed = counts.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_local", F.coalesce(F.sum("n").over(within), F.lit(0)))
    sizes = bucketed.groupBy("_bucket").agg(F.sum("n").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    return ranked.join(F.broadcast(offsets), "_bucket").select(
        value, "n", (F.col("_local") + F.col("_offset")).cast("long").alias("below"))


def score_cuts(below: DataFrame, value: str, total, parts: int = 5):
    """Cut values t_1..t_{parts-1}, as one scalar subquery of a struct (fields c1, c2, ...).

    ``total`` is the row count (a Column). A value v scores
    1 + floor(parts * below(v) / total), which equals 1 + #(s : v > t_s)
    where t_s is the value at sorted position ceil(s * total / parts) - 1.
    """
    fields = []
    for s in range(1, parts):
        k = F.ceil(F.lit(s) * total / F.lit(parts)) - 1
        hit = (F.col("below") <= k) & (F.col("below") + F.col("n") > k)
        fields.append(F.min(F.when(hit, F.col(value))).alias(f"c{s}"))
    return below.agg(F.struct(*fields).alias("cuts")).scalar()


def score(value, cuts, parts: int = 5):
    """1 plus the number of cut values (fields of ``cuts``) that ``value`` exceeds."""
    out = F.lit(1)
    for s in range(1, parts):
        out = out + F.when(value > cuts.getField(f"c{s}"), 1).otherwise(0)
    return out
