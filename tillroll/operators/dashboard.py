"""Dashboard datasets: headline numbers, chart series, slicers and saved filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import round_money, round_ratio
from tillroll.functions.labels import count_label, money_label
from tillroll.operators.fact import over_fact
from tillroll.operators.reports import CUSTOMER_SEGMENTS_SQL, REVENUE_BY_REGION_SQL, TOP_PRODUCTS_SQL

CENTS = "decimal(20,2)"


def dashboard_kpis(by_region: DataFrame) -> DataFrame:
    """Headline numbers rolled up from the region report's rows, with labels.

    Money is the sum of the rows' rounded values, an order in two regions
    counts twice and a NULL region counts as a region; no rows give zeros.
    """
    totals = by_region.agg(
        F.coalesce(F.sum(F.col("total_sales").cast(CENTS)), F.lit(0).cast(CENTS)).cast("double").alias("total_sales"),
        F.coalesce(F.sum(F.col("total_profit").cast(CENTS)), F.lit(0).cast(CENTS)).cast("double").alias("total_profit"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("total_orders"),
        F.count(F.lit(1)).alias("regions"),
    )
    return totals.withColumns({
        "sales_label": money_label("total_sales"),
        "profit_label": money_label("total_profit"),
        "orders_label": count_label("total_orders"),
        "regions_label": count_label("regions"),
    })


def segment_share(segments: DataFrame) -> DataFrame:
    """Each segment's percentage of the summed (rounded) segment sales; NULL when that sum is 0."""
    total = segments.select(F.sum(F.col("total_sales").cast(CENTS))).scalar()
    return segments.select(
        "segment", "total_sales",
        round_ratio(F.col("total_sales").cast(CENTS) * 100, total).alias("share_pct"),
    )


def region_bars(by_region: DataFrame) -> DataFrame:
    """Region sales and profit in ascending sales order, for a bar chart."""
    return by_region.select("region", "total_sales", "total_profit").orderBy(
        F.asc("total_sales"), F.asc_nulls_first("region"))


def top_ten_products(top: DataFrame) -> DataFrame:
    """The first ten of the top product report, re-sorted ascending for a horizontal bar chart."""
    first_ten = top.orderBy(F.desc("total_sales"), F.asc_nulls_first("product_name")).limit(10)
    return first_ten.select("product_name", "category", "total_sales").orderBy(
        F.asc("total_sales"), F.asc_nulls_first("product_name"))


def dashboard_page(views: dict[str, DataFrame]) -> DataFrame:
    """Everything the dashboard page shows, one row per item, from the four report views.

    ``position`` is an item's place in its panel; segments have no order.
    """
    totals = dashboard_kpis(views["vw_revenue_by_region"])
    numbers = (("Total Sales", "total_sales", "sales_label"), ("Total Profit", "total_profit", "profit_label"),
               ("Total Orders", "total_orders", "orders_label"), ("Regions", "regions", "regions_label"))
    kpis = totals.select(F.posexplode(F.array(*(
        F.struct(F.lit(title).alias("label"), F.col(value).cast("double").alias("value"), F.col(text).alias("display"))
        for title, value, text in numbers))).alias("at", "kpi")).select(
        F.lit("kpi").alias("panel"), (F.col("at") + 1).cast("int").alias("position"), "kpi.*")

    def panel(name: str, rows: DataFrame, label: str, value: str, order: list | None = None, **more: str) -> DataFrame:
        position = F.row_number().over(Window.orderBy(*order)) if order else F.lit(None).cast("int")
        return rows.select(F.lit(name).alias("panel"), position.alias("position"), F.col(label).alias("label"),
                           F.col(value).alias("value"), *(F.col(c).alias(n) for n, c in more.items()))

    sales = F.asc("total_sales")
    parts = [panel("regions", region_bars(views["vw_revenue_by_region"]), "region", "total_sales",
                   [sales, F.asc_nulls_first("region")], profit="total_profit"),
             panel("segments", views["vw_customer_segments"], "segment", "total_sales"),
             panel("months", views["vw_mom_growth"], "year_month", "monthly_sales", [F.asc("year_month")]),
             panel("products", top_ten_products(views["vw_top_products"]), "product_name", "total_sales",
                   [sales, F.asc_nulls_first("product_name")], category="category")]
    page = kpis
    for part in parts:
        page = page.unionByName(part, allowMissingColumns=True)
    return page.select("panel", "position", "label", "value", "display", "profit", "category")


def slicer_values(fact: DataFrame) -> DataFrame:
    """The values each slicer offers (region, category, year) with their line counts.

    One scan: each line emits its three (slicer, value) pairs, which are
    counted with a map-side combine.
    """
    pairs = F.explode(F.array(
        F.struct(F.lit("region").alias("slicer"), F.col("region").alias("value")),
        F.struct(F.lit("category").alias("slicer"), F.col("category").alias("value")),
        F.struct(F.lit("year").alias("slicer"), F.col("year").cast("string").alias("value")),
    ))
    return (
        fact.select(pairs.alias("p")).select("p.slicer", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("slicer", "value").agg(F.count(F.lit(1)).alias("line_count"))
    )


def slice_sales(fact: DataFrame, regions: Sequence[str] | None = None,
                categories: Sequence[str] | None = None, years: Sequence[int] | None = None) -> DataFrame:
    """Fact lines passing the region, category and year slicers.

    Values within a slicer are ORed, slicers are ANDed, an empty or absent
    slicer keeps every line, and a NULL value never passes a set slicer.
    On a fact table partitioned by year the year slicer prunes partitions.
    """
    out = fact
    for column, values in (("region", regions), ("category", categories), ("year", years)):
        if values:
            out = out.where(F.col(column).isin(list(dict.fromkeys(values))))
    return out


# Saved filters are evaluated without pairing every filter with every line, or
# with every order. Lines are summed by cell (region, category, year), and orders
# are counted by the set of cells that they touch. The slicers are then applied
# one after another, each to the different selections that filters make in it:
# what a selection keeps no longer needs the sliced column, so sets that now look
# alike are added up before the next slicer. Filters with equal selections share
# one result.
_CELL = ("region", "category", "year")
_SLICERS = (("years", "year"), ("categories", "category"), ("regions", "region"))
_SUMS = ("line_count", "_sales", "_profit", "order_count")


def _selections(filters: DataFrame) -> DataFrame:
    """``filter_id`` and its slicers as sorted lists of different values, empty where the slicer is unset."""
    empty = F.array()
    return filters.select("filter_id", *(
        F.array_sort(F.array_distinct(F.coalesce(slicer, empty.cast(filters.schema[slicer].dataType)))).alias(slicer)
        for slicer, _ in _SLICERS))


def _cell_sums(fact: DataFrame) -> DataFrame:
    """``_cells`` and the sums: lines and money for each single cell, orders for each set of cells an order touches."""
    lines = fact.groupBy(*_CELL).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit"))
    orders = (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct(*_CELL))).alias("_cells"))
        .groupBy("_cells").agg(F.count(F.lit(1)).alias("order_count"))
    )
    none = F.lit(0)
    return lines.select(F.array(F.struct(*_CELL)).alias("_cells"), "line_count", "_sales", "_profit",
                        none.cast("long").alias("order_count")).union(
        orders.select("_cells", none.cast("long"), none.cast("decimal(28,4)"), none.cast("decimal(28,4)"), "order_count"))


def _kept_by_filters(fact: DataFrame, filters: DataFrame, by_region: bool) -> DataFrame:
    selections, kept = _selections(filters), _cell_sums(fact)
    sums = [F.sum(c).alias(c) for c in _SUMS]
    done: list[str] = []
    columns = list(_CELL)
    for slicer, column in _SLICERS:
        chosen = selections.select(*done, slicer).distinct()
        kept = kept.join(chosen, done) if done else kept.crossJoin(chosen)
        done.append(slicer)
        columns = [c for c in columns if c != column] or [column]
        passing = F.filter("_cells", lambda c: (F.size(slicer) == 0) | F.array_contains(slicer, c[column]))
        rest = F.transform(passing, lambda c: F.struct(*(c[n].alias(n) for n in columns)))
        kept = (kept.select(*done, F.array_sort(F.array_distinct(rest)).alias("_cells"), *_SUMS)
                .where(F.size("_cells") > 0).groupBy(*done, "_cells").agg(*sums))
    if by_region:
        kept = kept.select(*done, F.explode("_cells").alias("c"), *_SUMS).select(*done, "c.region", *_SUMS)
    group = ["region"] if by_region else []
    return selections.join(kept.groupBy(*done, *group).agg(*sums), done).select("filter_id", *group, *_SUMS)


def saved_filter_kpis(fact: DataFrame, filters: DataFrame) -> DataFrame:
    """Lines, distinct orders, sales and profit for every saved filter (zeros when it keeps nothing)."""
    kept = _kept_by_filters(fact, filters, by_region=False)
    zero = F.lit(0).cast("decimal(28,4)")
    return (
        filters.select("filter_id").join(kept, "filter_id", "left")
        .select("filter_id",
                F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                round_money(F.coalesce("_sales", zero)).alias("total_sales"),
                round_money(F.coalesce("_profit", zero)).alias("total_profit"))
    )


def saved_filter_region_revenue(fact: DataFrame, filters: DataFrame) -> DataFrame:
    """The region report for every saved filter, over the lines that filter keeps."""
    kept = _kept_by_filters(fact, filters, by_region=True)
    return kept.select("filter_id", "region", round_money("_sales").alias("total_sales"),
                       round_money("_profit").alias("total_profit"), "order_count")


def rank_within(df: DataFrame, group: list[str], order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first n rows of each group by the given order, numbered from 1.

    A row_number filter lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most n rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


# DuckDB SQL for the datasets above, over views named order_lines and report_filters.
def _rows_of(report_sql: str) -> str:
    return f"({report_sql})"


SEGMENT_SHARE_SQL = f"""
WITH s AS {_rows_of(CUSTOMER_SEGMENTS_SQL)}
SELECT segment, total_sales,
       CAST(ROUND(CASE WHEN (SELECT SUM(CAST(total_sales AS DECIMAL(20,2))) FROM s) = 0 THEN NULL
                       ELSE CAST(total_sales AS DECIMAL(20,2)) * 100 / (SELECT SUM(CAST(total_sales AS DECIMAL(20,2))) FROM s) END, 2)
            AS DOUBLE) AS share_pct
FROM s"""

REGION_BARS_SQL = f"""
SELECT region, total_sales, total_profit FROM {_rows_of(REVENUE_BY_REGION_SQL)} r
ORDER BY total_sales ASC, region ASC NULLS FIRST"""

TOP_TEN_PRODUCTS_SQL = f"""
SELECT product_name, category, total_sales FROM
  (SELECT * FROM {_rows_of(TOP_PRODUCTS_SQL)} t ORDER BY total_sales DESC, product_name ASC NULLS FIRST LIMIT 10)
ORDER BY total_sales ASC, product_name ASC NULLS FIRST"""

DASHBOARD_KPIS_SQL = f"""
WITH k AS (SELECT CAST(COALESCE(SUM(CAST(total_sales AS DECIMAL(20,2))), 0) AS DOUBLE) AS total_sales,
                  CAST(COALESCE(SUM(CAST(total_profit AS DECIMAL(20,2))), 0) AS DOUBLE) AS total_profit,
                  CAST(COALESCE(SUM(order_count), 0) AS BIGINT) AS total_orders, COUNT(*) AS regions
           FROM {_rows_of(REVENUE_BY_REGION_SQL)} r)
SELECT *, '$' || format('{{:,}}', CAST(round_even(total_sales, 0) AS BIGINT)) AS sales_label,
       '$' || format('{{:,}}', CAST(round_even(total_profit, 0) AS BIGINT)) AS profit_label,
       format('{{:,}}', total_orders) AS orders_label, format('{{:,}}', regions) AS regions_label
FROM k"""

SLICER_VALUES_SQL = over_fact("""
SELECT 'region' AS slicer, region AS value, COUNT(*) AS line_count FROM fact_orders WHERE region IS NOT NULL GROUP BY region
UNION ALL SELECT 'category', category, COUNT(*) FROM fact_orders WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'year', CAST(year AS VARCHAR), COUNT(*) FROM fact_orders WHERE year IS NOT NULL GROUP BY year""")

SLICED_FACT_SQL = over_fact("""
SELECT row_id, order_id, order_date, region, category, year, sales, profit, quantity FROM fact_orders""")

_FILTER_MATCH = """
  (f.regions IS NULL OR len(f.regions) = 0 OR list_contains(f.regions, l.region))
  AND (f.categories IS NULL OR len(f.categories) = 0 OR list_contains(f.categories, l.category))
  AND (f.years IS NULL OR len(f.years) = 0 OR list_contains(f.years, l.year))"""

SAVED_FILTER_KPIS_SQL = over_fact(f"""
SELECT f.filter_id, COUNT(l.year_month) AS line_count, COUNT(DISTINCT l.order_id) AS order_count,
       CAST(ROUND(COALESCE(SUM(l.sales), 0), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(COALESCE(SUM(l.profit), 0), 2) AS DOUBLE) AS total_profit
FROM report_filters f LEFT JOIN fact_orders l ON {_FILTER_MATCH}
GROUP BY f.filter_id""")

SAVED_FILTER_REGION_REVENUE_SQL = over_fact(f"""
SELECT f.filter_id, l.region, CAST(ROUND(SUM(l.sales), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(l.profit), 2) AS DOUBLE) AS total_profit, COUNT(DISTINCT l.order_id) AS order_count
FROM report_filters f JOIN fact_orders l ON {_FILTER_MATCH}
GROUP BY f.filter_id, l.region""")
