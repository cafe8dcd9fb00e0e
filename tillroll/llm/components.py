"""Connected components of links between ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every id to the smallest id among them and itself.

    ``large`` moves the neighbours above the id, the other step the id itself and those below it.
    """
    both = links.union(links.select("b", "a")).toDF("a", "b") if large else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(least, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if large else (
        moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(moved.select("a", "low")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable over ``links`` (two columns of ids), for every linked id but that one.

    Each round about halves how far an id is from its smallest one; rounds are
    written to the checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.toDF("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("id", "component")
        state = now
