"""Report views and the grouped reports around them.

All money is summed as exact decimals and rounded half-up to cents at the
end, so results do not depend on partitioning. Every report is a grouped
aggregate: Spark computes partial aggregates before the shuffle, so skewed
keys (one region or customer holding a large share of lines) are combined
map-side. A distinct count adds one shuffle keyed by (group, value), which
spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import round_money, round_ratio
from tillroll.operators.fact import dim_products, over_fact, sql_cents_div

REPORT_VIEWS = ("vw_revenue_by_region", "vw_mom_growth", "vw_top_products", "vw_customer_segments")


def _money(*names: str) -> dict:
    return {n: round_money(n) for n in names}


def revenue_by_region(fact: DataFrame) -> DataFrame:
    """Sales, profit and distinct orders per region, by sales descending."""
    return (
        fact.groupBy("region")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
             F.countDistinct("order_id").alias("order_count"))
        .withColumns(_money("total_sales", "total_profit"))
        .orderBy(F.desc("total_sales"), F.asc_nulls_first("region"))
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Sales, profit and distinct orders per order month (NaT last); no growth rate."""
    return (
        fact.groupBy("year_month")
        .agg(F.sum("sales").alias("monthly_sales"), F.sum("profit").alias("monthly_profit"),
             F.countDistinct("order_id").alias("orders"))
        .withColumns(_money("monthly_sales", "monthly_profit"))
        .orderBy("year_month")
    )


def _name_matches(products: DataFrame) -> DataFrame:
    """Per non-null product name: the number of dimension rows and their smallest category pair."""
    return (
        products.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("dim_rows"),
             F.min(F.struct("category", "sub_category")).alias("_pair"))
    )


def product_totals(fact: DataFrame, products: DataFrame | None = None, fanout: bool = True) -> DataFrame:
    """Per product name: dimension category pair, sales, profit and units.

    With fanout, every line counts once per dimension row sharing its name,
    as the literal name join does. Both sides are aggregated by name before
    they meet, so the join handles one row per name instead of lines times
    matches.
    """
    if products is None:
        products = dim_products(fact)
    lines = fact.groupBy("product_name").agg(
        F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit"), F.sum("quantity").alias("_units"))
    joined = lines.join(_name_matches(products), "product_name", "left")
    k = F.coalesce(F.col("dim_rows"), F.lit(1)) if fanout else F.lit(1)
    return joined.select(
        "product_name",
        F.col("_pair.category").alias("category"),
        F.col("_pair.sub_category").alias("sub_category"),
        round_money(F.col("_sales") * k).alias("total_sales"),
        round_money(F.col("_profit") * k).alias("total_profit"),
        (F.col("_units") * k).cast("double").alias("units_sold"),
    )


def top_products(fact: DataFrame, products: DataFrame | None = None, n: int = 50,
                 fanout: bool = True) -> DataFrame:
    """The n product names with the highest sales, ties by name (NULL first)."""
    return (
        product_totals(fact, products, fanout)
        .orderBy(F.desc("total_sales"), F.asc_nulls_first("product_name"))
        .limit(n)
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Per segment: distinct customers, sales, mean sales per line and profit."""
    return (
        fact.groupBy("segment")
        .agg(F.countDistinct("customer_id").alias("customer_count"),
             F.sum("sales").alias("total_sales"), round_ratio(F.sum("sales"), F.count("sales")).alias("avg_order_value"),
             F.sum("profit").alias("total_profit"))
        .withColumns(_money("total_sales", "total_profit"))
    )


def region_month_revenue(fact: DataFrame) -> DataFrame:
    """Sales, profit and distinct orders per region and order month."""
    return (
        fact.groupBy("region", "year_month")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
             F.countDistinct("order_id").alias("order_count"))
        .withColumns(_money("total_sales", "total_profit"))
    )


def category_region_revenue(fact: DataFrame) -> DataFrame:
    """Sales, profit and lines per the fact's own category and region."""
    return (
        fact.groupBy("category", "region")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
             F.count(F.lit(1)).alias("lines"))
        .withColumns(_money("total_sales", "total_profit"))
    )


def geography_rollup(fact: DataFrame) -> DataFrame:
    """Sales and lines by region, state and city, with subtotals and a grand total.

    The level column tells a subtotal from a NULL value in the data.
    """
    gid = F.col("_gid")
    level = (F.when(gid == 0, "city").when(gid == 1, "state").when(gid == 3, "region").otherwise("total"))
    return (
        fact.rollup("region", "state", "city")
        .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("lines"),
             F.grouping_id().alias("_gid"))
        .select(level.alias("level"), "region", "state", "city",
                round_money("total_sales").alias("total_sales"), "lines")
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: first and last order date, orders, lines, sales and profit."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
             F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
             F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
        .withColumns(_money("total_sales", "total_profit"))
    )


def customer_segment_spans(fact: DataFrame) -> DataFrame:
    """Per customer and segment: first and last order date and lines."""
    return (
        fact.where(F.col("customer_id").isNotNull() & F.col("segment").isNotNull())
        .groupBy("customer_id", "segment")
        .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
             F.count(F.lit(1)).alias("lines"))
    )


def sales_by_postal_code(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and lines per country and postal code (codes stay text)."""
    return (
        fact.groupBy("country", "postal_code")
        .agg(F.sum("sales").alias("total_sales"), F.countDistinct("customer_id").alias("customers"),
             F.count(F.lit(1)).alias("lines"))
        .withColumns(_money("total_sales"))
    )


def discount_band_profit(fact: DataFrame) -> DataFrame:
    """Sales, profit and margin per discount value."""
    return (
        fact.groupBy("discount")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("_s"), F.sum("profit").alias("_p"))
        .select("discount", "lines", round_money("_s").alias("total_sales"), round_money("_p").alias("total_profit"),
                round_ratio(F.col("_p") * 100, F.col("_s")).alias("margin_pct"))
    )


def shipping_delay_by_mode(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode, for lines with both dates."""
    delay = F.datediff("ship_date", "order_date")
    return (
        fact.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .select("ship_mode", delay.alias("delay"))
        .groupBy("ship_mode")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("delay").cast("double").alias("avg_delay_days"),
             F.min("delay").alias("min_delay_days"), F.max("delay").alias("max_delay_days"),
             F.count_if(F.col("delay") < 0).alias("negative_lines"))
    )


def orders_over_time(fact: DataFrame) -> DataFrame:
    """Lines with an order id per order year and month (not distinct orders)."""
    return fact.groupBy("year", "month").agg(F.count("order_id").alias("line_count"))


def loss_making_products(fact: DataFrame) -> DataFrame:
    """Products whose total profit is negative, worst first."""
    return (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"), F.sum("sales").alias("_s"),
             F.sum("profit").alias("_p"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("_p") < 0)
        .orderBy("_p", "product_id")
        .select("product_id", "product_name", round_money("_s").alias("total_sales"),
                round_money("_p").alias("total_profit"), "lines")
    )


def order_value_by_segment(fact: DataFrame) -> DataFrame:
    """Per segment: distinct orders, their sales and the mean sales per order."""
    return (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("segment")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("sales").alias("_s"))
        .select("segment", "orders", round_money("_s").alias("order_sales"),
                round_ratio("_s", "orders").alias("avg_order_value"))
    )


def returns_by_category(fact: DataFrame) -> DataFrame:
    """Per category: lines, returned lines (negative sales), their value and the return rate."""
    returned = F.col("sales") < 0
    return (
        fact.groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(returned).alias("return_lines"),
             F.sum(F.when(returned, -F.col("sales")).otherwise(F.lit(0).cast("decimal(18,4)"))).alias("_returned"))
        .select("category", "lines", "return_lines", round_money("_returned").alias("returned_sales"),
                round_ratio(F.col("return_lines") * 100, "lines").alias("return_rate_pct"))
    )


def discount_band(max_discount: Column) -> Column:
    """Band of an order's deepest discount: none, up to 20%, 21-50%, over 50%."""
    return (F.when(max_discount <= 0, "none").when(max_discount <= 0.2, "up to 20%")
            .when(max_discount <= 0.5, "21-50%").otherwise("over 50%"))


def order_margin_by_segment(fact: DataFrame) -> DataFrame:
    """Whole-order profit margin per segment and band of the order's deepest discount.

    Lines are first summed per (order, segment), so an order is judged by
    its total profit, not line by line.
    """
    orders = (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "segment")
        .agg(F.sum("sales").alias("_s"), F.sum("profit").alias("_p"), F.max("discount").alias("_d"))
    )
    return (
        orders.groupBy("segment", discount_band(F.col("_d")).alias("discount_band"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_p") < 0).alias("loss_orders"),
             F.sum("_s").alias("_s"), F.sum("_p").alias("_p"))
        .select("segment", "discount_band", "orders", "loss_orders", round_money("_s").alias("total_sales"),
                round_money("_p").alias("total_profit"),
                round_ratio(F.col("_p") * 100, F.col("_s")).alias("margin_pct"))
    )


# DuckDB SQL for the reports above, over a view named order_lines.
_over_fact = over_fact

REVENUE_BY_REGION_SQL = _over_fact("""
SELECT region, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit, COUNT(DISTINCT order_id) AS order_count
FROM fact_orders GROUP BY region ORDER BY total_sales DESC, region ASC NULLS FIRST""")

MONTHLY_SALES_SQL = _over_fact("""
SELECT year_month, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS monthly_sales,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS monthly_profit, COUNT(DISTINCT order_id) AS orders
FROM fact_orders GROUP BY year_month ORDER BY year_month""")


def _top_products_sql(fanout: bool) -> str:
    k = "COALESCE(p.dim_rows, 1)" if fanout else "1"
    return _over_fact(f"""
, p AS (
  SELECT product_name, COUNT(*) AS dim_rows,
         first(category ORDER BY category NULLS FIRST, sub_category NULLS FIRST) AS category,
         first(sub_category ORDER BY category NULLS FIRST, sub_category NULLS FIRST) AS sub_category
  FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM fact_orders) d
  WHERE product_name IS NOT NULL GROUP BY product_name),
f AS (SELECT product_name, SUM(sales) AS s, SUM(profit) AS pr, SUM(quantity) AS q FROM fact_orders GROUP BY product_name)
SELECT f.product_name, p.category, p.sub_category,
       CAST(ROUND(f.s * {k}, 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(f.pr * {k}, 2) AS DOUBLE) AS total_profit,
       CAST(f.q * {k} AS DOUBLE) AS units_sold
FROM f LEFT JOIN p ON f.product_name = p.product_name
ORDER BY total_sales DESC, f.product_name ASC NULLS FIRST LIMIT 50""")


TOP_PRODUCTS_SQL = _top_products_sql(True)
TOP_PRODUCTS_TRUE_REVENUE_SQL = _top_products_sql(False)

CUSTOMER_SEGMENTS_SQL = _over_fact(f"""
SELECT segment, COUNT(DISTINCT customer_id) AS customer_count,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       {sql_cents_div("SUM(sales)", "COUNT(*)")} AS avg_order_value,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit
FROM fact_orders GROUP BY segment""")

REGION_MONTH_REVENUE_SQL = _over_fact("""
SELECT region, year_month, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit, COUNT(DISTINCT order_id) AS order_count
FROM fact_orders GROUP BY region, year_month""")

CATEGORY_REGION_REVENUE_SQL = _over_fact("""
SELECT category, region, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit, COUNT(*) AS lines
FROM fact_orders GROUP BY category, region""")

GEOGRAPHY_ROLLUP_SQL = _over_fact("""
SELECT CASE GROUPING(region, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region, state, city, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales, COUNT(*) AS lines
FROM fact_orders GROUP BY ROLLUP (region, state, city)""")

CUSTOMER_ORDER_SUMMARY_SQL = _over_fact("""
SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit
FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id""")

CUSTOMER_SEGMENT_SPANS_SQL = _over_fact("""
SELECT customer_id, segment, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date, COUNT(*) AS lines
FROM fact_orders WHERE customer_id IS NOT NULL AND segment IS NOT NULL GROUP BY customer_id, segment""")

SALES_BY_POSTAL_CODE_SQL = _over_fact("""
SELECT country, postal_code, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines
FROM fact_orders GROUP BY country, postal_code""")

DISCOUNT_BAND_PROFIT_SQL = _over_fact("""
SELECT discount, COUNT(*) AS lines, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit,
       CAST(ROUND(CASE WHEN SUM(sales) = 0 THEN NULL ELSE 100 * SUM(profit) / SUM(sales) END, 2) AS DOUBLE) AS margin_pct
FROM fact_orders GROUP BY discount""")

SHIPPING_DELAY_BY_MODE_SQL = _over_fact("""
SELECT ship_mode, COUNT(*) AS lines, AVG(d) AS avg_delay_days, CAST(MIN(d) AS INTEGER) AS min_delay_days,
       CAST(MAX(d) AS INTEGER) AS max_delay_days, CAST(COUNT(*) FILTER (WHERE d < 0) AS BIGINT) AS negative_lines
FROM (SELECT ship_mode, date_diff('day', order_date, ship_date) AS d FROM fact_orders
      WHERE order_date IS NOT NULL AND ship_date IS NOT NULL) GROUP BY ship_mode""")

BI_ORDERS_OVER_TIME_SQL = _over_fact("""
SELECT year, month, COUNT(order_id) AS line_count FROM fact_orders GROUP BY year, month""")

LOSS_MAKING_PRODUCTS_SQL = _over_fact("""
SELECT product_id, MIN(product_name) AS product_name, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit, COUNT(*) AS lines
FROM fact_orders WHERE product_id IS NOT NULL GROUP BY product_id HAVING SUM(profit) < 0
ORDER BY SUM(profit), product_id""")

ORDER_VALUE_BY_SEGMENT_SQL = _over_fact(f"""
SELECT segment, COUNT(DISTINCT order_id) AS orders, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS order_sales,
       {sql_cents_div("SUM(sales)", "COUNT(DISTINCT order_id)")} AS avg_order_value
FROM fact_orders WHERE order_id IS NOT NULL GROUP BY segment""")

RETURNS_BY_CATEGORY_SQL = _over_fact("""
SELECT category, COUNT(*) AS lines, CAST(COUNT(*) FILTER (WHERE sales < 0) AS BIGINT) AS return_lines,
       CAST(ROUND(SUM(CASE WHEN sales < 0 THEN -sales ELSE 0 END), 2) AS DOUBLE) AS returned_sales,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE sales < 0) AS DECIMAL(20,0)) * 100 / COUNT(*), 2) AS DOUBLE) AS return_rate_pct
FROM fact_orders GROUP BY category""")

ORDER_MARGIN_BY_SEGMENT_SQL = _over_fact("""
, o AS (SELECT order_id, segment, SUM(sales) AS s, SUM(profit) AS p, MAX(discount) AS d
        FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id, segment)
SELECT segment, CASE WHEN d <= 0 THEN 'none' WHEN d <= 0.2 THEN 'up to 20%' WHEN d <= 0.5 THEN '21-50%' ELSE 'over 50%' END AS discount_band,
       COUNT(*) AS orders, CAST(COUNT(*) FILTER (WHERE p < 0) AS BIGINT) AS loss_orders,
       CAST(ROUND(SUM(s), 2) AS DOUBLE) AS total_sales, CAST(ROUND(SUM(p), 2) AS DOUBLE) AS total_profit,
       CAST(ROUND(CASE WHEN SUM(s) = 0 THEN NULL ELSE 100 * SUM(p) / SUM(s) END, 2) AS DOUBLE) AS margin_pct
FROM o GROUP BY 1, 2""")
