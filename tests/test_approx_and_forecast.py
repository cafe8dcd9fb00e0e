"""Approximate reports stay within their stated error; the forecast follows a linear trend."""

import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx, products, timeseries
from tillroll.operators.fact import build_fact

from tests.conftest import ODD


@pytest.fixture(scope="module")
def fact(spark):
    return build_fact(spark.read.parquet(f"{ODD}/order_lines.parquet"))


def test_distinct_orders_within_five_percent(fact):
    exact = {r[0]: r[1] for r in fact.groupBy("region").agg(F.countDistinct("order_id")).collect()}
    for r in approx.approx_distinct_orders_by_region(fact).collect():
        assert abs(r["approx_orders"] - exact[r["region"]]) <= 0.05 * exact[r["region"]]


def test_distinct_customers_within_five_percent(fact):
    exact = {r[0]: (r[1], r[2]) for r in
             fact.groupBy("year_month").agg(F.countDistinct("customer_id"), F.count(F.lit(1))).collect()}
    for r in approx.approx_distinct_customers_by_month(fact).collect():
        customers, lines = exact[r["year_month"]]
        assert abs(r["approx_customers"] - customers) <= 0.05 * customers and r["lines"] == lines


def test_quantile_rank_error(fact):
    values = {}
    for r in fact.select("category", F.col("sales").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_sales_quantiles_by_category(fact).collect():
        xs = sorted(values[r["category"]])
        n = len(xs)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_frequent_products_bounds(spark):
    raw = spark.read.parquet(f"{ODD}/order_lines.parquet")
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    got = {r[0]: r[1] for r in products.frequent_products(raw).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.01 * n)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_forecast_extends_a_linear_trend(spark):
    # Made-up history: sales grow by exactly 10 a month in one region.
    rows = [(datetime.date(2023, m, 1), "West", 100 + 10 * (m - 1)) for m in range(1, 13)]
    fact = spark.createDataFrame(rows, "order_date date, region string, s int").select(
        "order_date", "region", F.col("s").cast("decimal(18,4)").alias("sales"),
        F.year("order_date").cast("long").alias("year"), F.month("order_date").cast("long").alias("month"))
    out = timeseries.sales_forecast(fact, horizon=3).orderBy("months_ahead").collect()
    assert [r["year_month"] for r in out] == ["2024-01", "2024-02", "2024-03"]
    assert [r["forecast_sales"] for r in out] == [220.0, 230.0, 240.0]
    assert all(r["lower_sales"] == r["forecast_sales"] == r["upper_sales"] for r in out)


def test_trend_line_of_one_month(spark):
    monthly = spark.createDataFrame([("2024-01", 5.0), ("NaT", 9.0)], "year_month string, monthly_sales double")
    row = timeseries.trend_line(monthly).first()
    assert (row["months"], row["slope"], row["intercept"], row["r2"]) == (1, None, 5.0, None)
