"""Monthly and yearly series: growth, running totals, trend line and forecast.

Series are first aggregated to one row per period, so the steps after that
handle a calendar's worth of rows whatever the number of lines. Month
neighbours are found by an equi-join on a month index rather than lag(), so a
gap month is a gap, not the previous row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import round_money, round_ratio
from tillroll.operators.fact import over_fact

CENTS = "decimal(20,2)"


def month_index(year_col: str = "year", month_col: str = "month"):
    """Months since year 0: consecutive calendar months differ by 1."""
    return F.col(year_col) * 12 + F.col(month_col) - 1


def _dated_months(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("year_month", month_index().alias("idx"))
        .agg(F.sum("sales").alias("_sales"))
    )


def monthly_sales_growth(fact: DataFrame) -> DataFrame:
    """Sales per month with the calendar month before and the percentage change."""
    months = _dated_months(fact).withColumn("_r", F.round("_sales", 2).cast(CENTS))
    prev = months.select((F.col("idx") + 1).alias("idx"), F.col("_r").alias("_prev"))
    return months.join(prev, "idx", "left").select(
        "year_month",
        F.col("_r").cast("double").alias("monthly_sales"),
        F.col("_prev").cast("double").alias("prev_month_sales"),
        round_ratio((F.col("_r") - F.col("_prev")) * 100, F.col("_prev")).alias("growth_pct"),
    )


def running_sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly sales and the exact cumulative sales through each month.

    The running sum is a window over the per-month rows (one per calendar
    month), not over lines.
    """
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _dated_months(fact).select(
        "year_month", round_money("_sales").alias("monthly_sales"),
        round_money(F.sum("_sales").over(w)).alias("cumulative_sales"))


def year_over_year_by_category(fact: DataFrame) -> DataFrame:
    """Yearly sales per category with the year before and the percentage change."""
    years = (
        fact.where(F.col("year").isNotNull()).groupBy("category", "year")
        .agg(F.round(F.sum("sales"), 2).cast(CENTS).alias("_r"))
    )
    cur, prev = years.alias("c"), years.alias("p")
    joined = cur.join(prev, F.col("c.category").eqNullSafe(F.col("p.category"))
                      & (F.col("p.year") == F.col("c.year") - 1), "left")
    return joined.select(
        F.col("c.category").alias("category"), F.col("c.year").alias("year"),
        F.col("c._r").cast("double").alias("total_sales"),
        F.col("p._r").cast("double").alias("prev_year_sales"),
        round_ratio((F.col("c._r") - F.col("p._r")) * 100, F.col("p._r")).alias("yoy_pct"),
    )


def trend_line(monthly: DataFrame) -> DataFrame:
    """Least-squares line through monthly sales (NaT excluded), x in months since the first month.

    One aggregate pass with Spark's numerically stable moment aggregates.
    r2 follows the SQL regression convention: 1 when every month has the
    same sales, NULL with fewer than two months.
    """
    pts = (
        monthly.where(F.col("year_month") != "NaT")
        .select((F.substring("year_month", 1, 4).cast("int") * 12
                 + F.substring("year_month", 6, 2).cast("int") - 1).alias("x"),
                F.col("monthly_sales").cast("double").alias("y"))
    )
    agg = pts.agg(F.count(F.lit(1)).alias("months"), F.min("x").alias("x0"), F.avg("x").alias("mx"),
                  F.avg("y").alias("my"), F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
                  F.var_pop("y").alias("vy"))
    enough = F.col("months") >= 2
    slope = F.when(enough, F.try_divide(F.col("cxy"), F.col("vx")))
    return agg.select(
        F.col("months").cast("long").alias("months"),
        slope.alias("slope"),
        F.coalesce(F.col("my") - slope * (F.col("mx") - F.col("x0")), F.col("my")).alias("intercept"),
        F.when(enough & (F.col("vx") > 0),
               F.when(F.col("vy") == 0, F.lit(1.0))
               .otherwise(F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))).alias("r2"),
    )


def sales_forecast(fact: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast monthly sales per region for the next ``horizon`` months.

    Per region, a least-squares trend through its monthly sales history
    (calendar months with no lines count as 0) is extended past the last
    month of the whole history, with a band of two residual standard errors.
    Fitting uses per-region moment aggregates, so each region is one row of
    state however many lines it has.
    """
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("region", month_index().alias("x")).agg(F.sum("sales").cast("double").alias("y"))
    )
    # The calendar span is two numbers, read once; every later step uses them as literals.
    span = monthly.agg(F.min("x").alias("x0"), F.max("x").alias("x1")).first()
    if span["x0"] is None:
        return fact.sparkSession.createDataFrame(
            [], "region string, year_month string, months_ahead int, forecast_sales double, "
                "lower_sales double, upper_sales double, history_months bigint")
    x0, x1 = F.lit(span["x0"]), F.lit(span["x1"])
    n_months = x1 - x0 + 1
    # Gap months contribute y = 0, so the fit uses closed-form sums over the
    # whole calendar span; x is shifted to start at 0 after aggregating.
    raw = monthly.groupBy("region").agg(F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("x")).alias("_sxy"),
                                        F.sum(F.col("y") * F.col("y")).alias("syy"))
    stats = raw.withColumn("sxy", F.col("_sxy") - x0 * F.col("sy"))
    n = n_months.cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    slope = F.try_divide(n * F.col("sxy") - sx * F.col("sy"), n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * sx) / n
    sse = (F.col("syy") - intercept * F.col("sy") - slope * F.col("sxy"))
    se = F.sqrt(F.greatest(F.try_divide(sse, n - 2), F.lit(0.0)))
    fitted = stats.select("region", F.coalesce(slope, F.lit(0.0)).alias("slope"), intercept.alias("intercept"),
                          se.alias("se"), n.cast("long").alias("history_months"))
    ahead = fitted.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = x1 + F.col("months_ahead")
    point = F.col("intercept") + F.col("slope") * (target - x0)
    return ahead.select(
        "region",
        F.format_string("%04d-%02d", F.floor(target / 12).cast("int"), (target % 12 + 1).cast("int")).alias("year_month"),
        "months_ahead",
        F.round(point, 2).alias("forecast_sales"),
        F.round(point - 2 * F.col("se"), 2).alias("lower_sales"),
        F.round(point + 2 * F.col("se"), 2).alias("upper_sales"),
        "history_months",
    )


# DuckDB SQL for the series above, over a view named order_lines.

MONTHLY_SALES_GROWTH_SQL = over_fact("""
, m AS (SELECT year_month, year * 12 + month - 1 AS idx, ROUND(SUM(sales), 2) AS s
        FROM fact_orders WHERE order_date IS NOT NULL GROUP BY year_month, year, month)
SELECT a.year_month, CAST(a.s AS DOUBLE) AS monthly_sales, CAST(b.s AS DOUBLE) AS prev_month_sales,
       CAST(ROUND(CASE WHEN b.s = 0 THEN NULL ELSE (a.s - b.s) * 100 / b.s END, 2) AS DOUBLE) AS growth_pct
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1""")

RUNNING_SALES_BY_MONTH_SQL = over_fact("""
, m AS (SELECT year_month, SUM(sales) AS s FROM fact_orders WHERE order_date IS NOT NULL GROUP BY year_month)
SELECT year_month, CAST(ROUND(s, 2) AS DOUBLE) AS monthly_sales,
       CAST(ROUND(SUM(s) OVER (ORDER BY year_month ROWS UNBOUNDED PRECEDING), 2) AS DOUBLE) AS cumulative_sales
FROM m""")

YEAR_OVER_YEAR_BY_CATEGORY_SQL = over_fact("""
, y AS (SELECT category, year, ROUND(SUM(sales), 2) AS s FROM fact_orders WHERE year IS NOT NULL GROUP BY category, year)
SELECT a.category, a.year, CAST(a.s AS DOUBLE) AS total_sales, CAST(b.s AS DOUBLE) AS prev_year_sales,
       CAST(ROUND(CASE WHEN b.s = 0 THEN NULL ELSE (a.s - b.s) * 100 / b.s END, 2) AS DOUBLE) AS yoy_pct
FROM y a LEFT JOIN y b ON b.category IS NOT DISTINCT FROM a.category AND b.year = a.year - 1""")

MONTHLY_SALES_TREND_LINE_SQL = over_fact("""
, m AS (SELECT year_month, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS y FROM fact_orders
        WHERE year_month <> 'NaT' GROUP BY year_month),
p AS (SELECT CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1 AS x, y FROM m)
SELECT COUNT(*) AS months,
       CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, x - (SELECT MIN(x) FROM p)) END AS slope,
       CASE WHEN COUNT(*) >= 2 THEN regr_intercept(y, x - (SELECT MIN(x) FROM p)) ELSE AVG(y) END AS intercept,
       CASE WHEN COUNT(*) >= 2 THEN regr_r2(y, x) END AS r2
FROM p""")

MONTHLY_SALES_FORECAST_SQL = over_fact("""
, m AS (SELECT region, year * 12 + month - 1 AS x, CAST(SUM(sales) AS DOUBLE) AS y
        FROM fact_orders WHERE order_date IS NOT NULL GROUP BY region, year, month),
span AS (SELECT MIN(x) AS x0, MAX(x) AS x1 FROM m),
grid AS (SELECT r.region, g.x FROM (SELECT DISTINCT region FROM m) r,
         (SELECT unnest(generate_series((SELECT x0 FROM span), (SELECT x1 FROM span))) AS x) g),
pts AS (SELECT grid.region, grid.x - (SELECT x0 FROM span) AS x, COALESCE(m.y, 0) AS y
        FROM grid LEFT JOIN m ON m.region IS NOT DISTINCT FROM grid.region AND m.x = grid.x),
fit AS (SELECT region, COALESCE(regr_slope(y, x), 0) AS b, COUNT(*) AS n,
               AVG(y) - COALESCE(regr_slope(y, x), 0) * AVG(x) AS a FROM pts GROUP BY region),
err AS (SELECT p.region, SQRT(GREATEST(CASE WHEN f.n > 2 THEN SUM((p.y - f.a - f.b * p.x) ^ 2) / (f.n - 2) END, 0)) AS se
        FROM pts p JOIN fit f ON f.region IS NOT DISTINCT FROM p.region GROUP BY p.region, f.n),
ahead AS (SELECT f.region, h AS months_ahead, f.a + f.b * ((SELECT x1 - x0 FROM span) + h) AS point, e.se, f.n
          FROM fit f JOIN err e ON e.region IS NOT DISTINCT FROM f.region, range(1, 7) t(h))
SELECT region, printf('%04d-%02d', ((SELECT x1 FROM span) + months_ahead) // 12, ((SELECT x1 FROM span) + months_ahead) % 12 + 1) AS year_month,
       CAST(months_ahead AS INTEGER) AS months_ahead, ROUND(point, 2) AS forecast_sales,
       ROUND(point - 2 * se, 2) AS lower_sales, ROUND(point + 2 * se, 2) AS upper_sales, CAST(n AS BIGINT) AS history_months
FROM ahead""")
