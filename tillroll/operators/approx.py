"""Approximate aggregates for reports where an exact distinct count or quantile is costly.

HyperLogLog++ sketches and Greenwald-Khanna summaries are merged map-side,
so each group costs a fixed-size sketch instead of a shuffle of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import round_money

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error bound holds with a wide margin.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_orders_by_region(fact: DataFrame) -> DataFrame:
    return fact.groupBy("region").agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("approx_orders"),
        round_money(F.sum("sales")).alias("total_sales"))


def approx_distinct_customers_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("year_month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_sales_quantiles_by_category(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("sales").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return fact.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
