"""Product analytics: per-category leaders, shared names, baskets and frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import round_money
from tillroll.operators.fact import over_fact
from tillroll.operators.dashboard import rank_within


def top_products_per_category(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n best-selling product names of each (fact) category, each line counted once."""
    totals = (
        fact.where(F.col("product_name").isNotNull())
        .groupBy("category", "product_name").agg(F.sum("sales").alias("_s"))
    )
    ranked = rank_within(totals, ["category"], [F.desc("_s"), F.asc("product_name")], n)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_name",
                         round_money("_s").alias("total_sales"))


def product_names_shared_by_ids(products: DataFrame) -> DataFrame:
    """Names carried by several product dimension rows, with their sorted distinct ids."""
    return (
        products.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("dim_rows"), F.array_sort(F.collect_set("product_id")).alias("product_ids"))
        .where(F.col("dim_rows") > 1)
    )


def product_pair_counts(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` distinct orders.

    Lines are first reduced to distinct (order, product) pairs, and products
    in fewer than min_orders orders are dropped (no pair with them can
    qualify). Pairs are then formed by an equi-join on order_id; adaptive
    execution splits an order key that is much larger than the rest.
    """
    baskets = (
        fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id").distinct()
    )
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")) \
        .where(F.col("_orders") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
    return (
        pairs.groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def frequent_products(raw_or_fact: DataFrame, support: float = 0.01) -> DataFrame:
    """Product ids on at least ``support`` of all lines, with their line counts.

    One grouped count with map-side combining (a product's count is merged
    per task before the shuffle) and the total line count as a scalar
    subquery; the counts are exact, so the share test is exact too.
    """
    n = raw_or_fact.select(F.count(F.lit(1))).scalar()
    counts = raw_or_fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"))
    return counts.where(F.col("_lines") >= F.lit(support) * n).select(
        "product_id", F.col("_lines").cast("double").alias("approx_lines"))


# DuckDB SQL for the analyses above, over a view named order_lines.

TOP_PRODUCTS_PER_CATEGORY_SQL = over_fact("""
, t AS (SELECT category, product_name, SUM(sales) AS s FROM fact_orders WHERE product_name IS NOT NULL
        GROUP BY category, product_name),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY s DESC, product_name) AS rk FROM t)
SELECT category, CAST(rk AS INTEGER) AS rank, product_name, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales FROM r WHERE rk <= 5""")

PRODUCT_NAMES_SHARED_BY_IDS_SQL = over_fact("""
, d AS (SELECT DISTINCT product_id, product_name, category, sub_category FROM fact_orders)
SELECT product_name, COUNT(*) AS dim_rows, list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)) AS product_ids
FROM d WHERE product_name IS NOT NULL GROUP BY product_name HAVING COUNT(*) > 1""")

PRODUCT_PAIR_COUNTS_SQL = over_fact("""
, b AS (SELECT DISTINCT order_id, product_id FROM fact_orders WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY x.product_id, y.product_id HAVING COUNT(*) >= 3""")

FREQUENT_PRODUCTS_SQL = """
SELECT product_id, CAST(COUNT(*) AS DOUBLE) AS approx_lines FROM order_lines WHERE product_id IS NOT NULL
GROUP BY product_id HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM order_lines)"""
