"""Customer analytics: cohorts, first-time buyers, RFM scores and concentration.

Lines are reduced to one row per (customer, month) or per customer before any
join, so a wholesale account holding a large share of lines is a single row
by the time it meets another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import round_money, round_ratio
from tillroll.operators.fact import over_fact, sql_cents_div
from tillroll.operators.dashboard import rank_within
from tillroll.operators.ranking import count_below, range_cuts, score, score_cuts
from tillroll.operators.timeseries import month_index
from tillroll.session import checkpoint_root


def _active_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs with each customer's first month.

    The first month is a window over a customer's distinct months, so even
    the largest account is at most one row per calendar month in its task.
    """
    active = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "year_month", month_index().alias("idx")).distinct()
    )
    first = F.min(F.struct("idx", "year_month")).over(Window.partitionBy("customer_id"))
    return active.withColumn("_first", first).select(
        "customer_id", "year_month", "idx",
        F.col("_first.idx").alias("first_idx"), F.col("_first.year_month").alias("cohort_month"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers active per months since their first order, per first-order-month cohort."""
    active = _active_months(fact)
    cohorts = active.where(F.col("idx") == F.col("first_idx")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.groupBy("cohort_month", (F.col("idx") - F.col("first_idx")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(cohorts, "cohort_month")
        .select("cohort_month", "months_since", "active_customers", "cohort_size")
    )


def new_vs_returning(fact: DataFrame) -> DataFrame:
    """Per order month: customers buying for the first time and returning customers."""
    active = _active_months(fact)
    return active.groupBy("year_month").agg(
        F.count_if(F.col("idx") == F.col("first_idx")).alias("new_customers"),
        F.count_if(F.col("idx") > F.col("first_idx")).alias("returning_customers"),
    )


def rfm_scores(fact: DataFrame, parts: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to ``parts`` for every customer.

    A score is 1 + floor(parts * c / n), c counting customers with a strictly
    worse value and n all customers. Ranks are exact and computed range by
    range (see ranking.count_below); only a few cut values per score are
    carried into the final projection, as scalar subqueries.
    """
    lines = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    latest = lines.select(F.max("order_date")).scalar()
    per_customer = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.countDistinct("order_id").alias("frequency"),
        F.sum("sales").alias("_sales"))
    per_customer = per_customer.withColumn("recency_days", F.datediff(latest, F.col("_last")))
    per_customer = per_customer.withColumn("_neg_recency", -F.col("recency_days"))
    # The per-customer table feeds several rank passes: materialise it once in
    # the checkpoint folder instead of recomputing it from the lines each time.
    checkpoint_root(fact.sparkSession)
    per_customer = per_customer.checkpoint()
    n = per_customer.select(F.count(F.lit(1))).scalar()
    metrics = ("_neg_recency", "frequency", "_sales")
    splits = range_cuts(per_customer, list(metrics))
    cuts = {c: score_cuts(count_below(per_customer, c, cuts=splits[c]), c, n, parts) for c in metrics}
    return per_customer.select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
        round_money("_sales").alias("monetary"),
        score(F.col("_neg_recency"), cuts["_neg_recency"], parts).cast("int").alias("r_score"),
        score(F.col("frequency"), cuts["frequency"], parts).cast("int").alias("f_score"),
        score(F.col("_sales"), cuts["_sales"], parts).cast("int").alias("m_score"),
    )


def lifetime_value(fact: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Per customer with dated lines: orders, sales, mean order value, tenure and a projection.

    tenure_months counts calendar months from the first to the last order
    month, both included; the projection is sales per tenure month times
    ``horizon_months`` (mean order value times orders per month).
    """
    per_customer = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("sales").alias("_s"),
             F.min(month_index()).alias("_first"), F.max(month_index()).alias("_last"))
        .withColumn("tenure_months", (F.col("_last") - F.col("_first") + 1).cast("long"))
    )
    return per_customer.select(
        "customer_id", "orders", round_money("_s").alias("total_sales"),
        round_ratio(F.col("_s"), F.col("orders")).alias("avg_order_value"),
        "tenure_months",
        F.round(F.col("orders") / F.col("tenure_months"), 4).cast("double").alias("orders_per_month"),
        round_money(F.col("_s") * horizon_months / F.col("tenure_months")).alias(f"projected_{horizon_months}m_value"),
    )


def sales_concentration(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n largest customers by sales and their share of all sales (NULL customers in the total)."""
    total = fact.select(F.sum("sales")).scalar()
    top = (
        fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("sales").alias("_s"))
        .orderBy(F.desc("_s"), "customer_id").limit(n)
    )
    w = Window.orderBy(F.desc("_s"), "customer_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id",
        round_money("_s").alias("total_sales"),
        round_ratio(F.col("_s") * 100, total).alias("share_pct"))


def customers_in_many_segments(fact: DataFrame) -> DataFrame:
    """Customers recorded in more than one segment, with those segments sorted."""
    pairs = fact.where(F.col("customer_id").isNotNull() & F.col("segment").isNotNull()) \
        .select("customer_id", "segment").distinct()
    return (
        pairs.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("segment_count"), F.array_sort(F.collect_list("segment")).alias("segments"))
        .where(F.col("segment_count") > 1)
    )


def top_customers_per_segment(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest sales in each segment."""
    totals = (
        fact.where(F.col("segment").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("segment", "customer_id")
        .agg(F.sum("sales").alias("_s"), F.countDistinct("order_id").alias("orders"))
    )
    ranked = rank_within(totals, ["segment"], [F.desc("_s"), F.asc("customer_id")], n)
    return ranked.select("segment", F.col("rank").cast("int").alias("rank"), "customer_id",
                         round_money("_s").alias("total_sales"), "orders")


# DuckDB SQL for the analyses above, over a view named order_lines.

_ACTIVE_SQL = """
, a AS (SELECT DISTINCT customer_id, year_month, year * 12 + month - 1 AS idx FROM fact_orders
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
fm AS (SELECT customer_id, MIN(idx) AS first_idx FROM a GROUP BY customer_id),
act AS (SELECT a.*, fm.first_idx, printf('%04d-%02d', fm.first_idx // 12, fm.first_idx % 12 + 1) AS cohort_month
        FROM a JOIN fm USING (customer_id))"""

CUSTOMER_COHORT_RETENTION_SQL = over_fact(_ACTIVE_SQL + """
, sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM act WHERE idx = first_idx GROUP BY cohort_month)
SELECT cohort_month, CAST(idx - first_idx AS INTEGER) AS months_since, COUNT(*) AS active_customers, MAX(cohort_size) AS cohort_size
FROM act JOIN sizes USING (cohort_month) GROUP BY cohort_month, idx - first_idx""")

NEW_VS_RETURNING_CUSTOMERS_SQL = over_fact(_ACTIVE_SQL + """
SELECT year_month, CAST(COUNT(*) FILTER (WHERE idx = first_idx) AS BIGINT) AS new_customers,
       CAST(COUNT(*) FILTER (WHERE idx > first_idx) AS BIGINT) AS returning_customers
FROM act GROUP BY year_month""")

CUSTOMER_RFM_SCORES_SQL = over_fact("""
, l AS (SELECT * FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, CAST(date_diff('day', MAX(order_date), (SELECT MAX(order_date) FROM l)) AS INTEGER) AS recency_days,
             COUNT(DISTINCT order_id) AS frequency, SUM(sales) AS s FROM l GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, CAST(ROUND(s, 2) AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY s) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM c""")

CUSTOMER_SALES_CONCENTRATION_SQL = over_fact("""
, c AS (SELECT customer_id, SUM(sales) AS s FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY s DESC, customer_id) AS INTEGER) AS rank, customer_id, s FROM c)
SELECT rank, customer_id, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(CASE WHEN (SELECT SUM(sales) FROM fact_orders) = 0 THEN NULL
                       ELSE s * 100 / (SELECT SUM(sales) FROM fact_orders) END, 2) AS DOUBLE) AS share_pct
FROM r WHERE rank <= 10""")

CUSTOMERS_IN_MANY_SEGMENTS_SQL = over_fact("""
SELECT customer_id, COUNT(DISTINCT segment) AS segment_count, list_sort(list(DISTINCT segment)) AS segments
FROM fact_orders WHERE customer_id IS NOT NULL AND segment IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT segment) > 1""")

TOP_CUSTOMERS_PER_SEGMENT_SQL = over_fact("""
, t AS (SELECT segment, customer_id, SUM(sales) AS s, COUNT(DISTINCT order_id) AS orders FROM fact_orders
        WHERE segment IS NOT NULL AND customer_id IS NOT NULL GROUP BY segment, customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY s DESC, customer_id) AS rk FROM t)
SELECT segment, CAST(rk AS INTEGER) AS rank, customer_id, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales, orders
FROM r WHERE rk <= 10""")

CUSTOMER_LIFETIME_VALUE_SQL = over_fact(f"""
, c AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders, SUM(sales) AS s,
               MAX(year * 12 + month - 1) - MIN(year * 12 + month - 1) + 1 AS tenure
        FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
SELECT customer_id, orders, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales,
       CASE WHEN orders = 0 THEN NULL ELSE {sql_cents_div("s", "orders")} END AS avg_order_value,
       CAST(tenure AS BIGINT) AS tenure_months, CAST(ROUND(orders / tenure, 4) AS DOUBLE) AS orders_per_month,
       {sql_cents_div("s * 12", "tenure")} AS projected_12m_value
FROM c""")
