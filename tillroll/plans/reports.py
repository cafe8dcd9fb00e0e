"""Report jobs over a folder of landed tables: each reads order_lines (and, where
needed, other tables) from ``folder``, cleans it into the fact and returns the
report as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, customers, dashboard, products, quality, reports, timeseries
from tillroll.operators.fact import build_fact, clean_text_columns, dim_customers, dim_geography, dim_products, join_products
from tillroll.plans.star import star_full_refresh
from tillroll.plans.warehouse import SalesWarehouse, register_session_views
from tillroll.sources.tables import read_table


def load_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    return build_fact(load_raw(spark, folder))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_region(load_fact(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales(load_fact(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(load_fact(spark, folder))


def top_products_true_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(load_fact(spark, folder), fanout=False)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segments(load_fact(spark, folder))


def region_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_month_revenue(load_fact(spark, folder))


def category_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_region_revenue(load_fact(spark, folder))


def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geography_rollup(load_fact(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_summary(load_fact(spark, folder))


def customer_segment_spans(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segment_spans(load_fact(spark, folder))


def sales_by_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_postal_code(load_fact(spark, folder))


def discount_band_profit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_band_profit(load_fact(spark, folder))


def shipping_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shipping_delay_by_mode(load_fact(spark, folder))


def bi_orders_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_over_time(load_fact(spark, folder))


def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loss_making_products(load_fact(spark, folder))


def returns_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_by_category(load_fact(spark, folder))


def order_margin_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_margin_by_segment(load_fact(spark, folder))


def order_value_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_value_by_segment(load_fact(spark, folder))


def dim_customers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dimension as a table and return it."""
    return SalesWarehouse.for_run(spark, "dimensions").publish(dim_customers(load_fact(spark, folder)), "dim_customers")


def dim_products_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dimension as a table and return it."""
    return SalesWarehouse.for_run(spark, "dimensions").publish(dim_products(load_fact(spark, folder)), "dim_products")


def dim_geography_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dimension as a table and return it."""
    return SalesWarehouse.for_run(spark, "dimensions").publish(dim_geography(load_fact(spark, folder)), "dim_geography")


def fact_product_name_join(spark: SparkSession, folder: str) -> DataFrame:
    fact = load_fact(spark, folder)
    return join_products(fact, dim_products(fact)).select(
        "row_id", "product_name", "product_id", "category", "sub_category", "sales", "quantity", "profit")


def product_names_shared_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_names_shared_by_ids(dim_products(load_fact(spark, folder)))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_per_category(load_fact(spark, folder))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_pair_counts(load_fact(spark, folder))


def frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.frequent_products(load_raw(spark, folder))


def segment_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.segment_share(reports.customer_segments(load_fact(spark, folder)))


def region_bars(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.region_bars(reports.revenue_by_region(load_fact(spark, folder)))


def top_ten_products(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_ten_products(reports.top_products(load_fact(spark, folder)))


def slicer_values(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.slicer_values(load_fact(spark, folder))


def sliced_fact(spark: SparkSession, folder: str, regions=None, categories=None, years=None) -> DataFrame:
    fact = dashboard.slice_sales(load_fact(spark, folder), regions, categories, years)
    return fact.select("row_id", "order_id", "order_date", "region", "category", "year", "sales", "profit", "quantity")


def saved_filter_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.saved_filter_kpis(load_fact(spark, folder), read_table(spark, folder, "report_filters"))


def saved_filter_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.saved_filter_region_revenue(load_fact(spark, folder), read_table(spark, folder, "report_filters"))


def report_views(spark: SparkSession, folder: str, warehouse: SalesWarehouse | None = None) -> dict[str, DataFrame]:
    """The four report views, read by name: those that ``warehouse`` publishes, or
    session views over the cleaned lines when none is given."""
    if warehouse is None:
        fact = load_fact(spark, folder)
        register_session_views(spark, fact, dim_products(fact))
    return {name: warehouse.table(name) if warehouse else spark.table(name) for name in reports.REPORT_VIEWS}


def dashboard_kpis(spark: SparkSession, folder: str, warehouse: SalesWarehouse | None = None) -> DataFrame:
    """Headline numbers, rolled up from the region report."""
    return dashboard.dashboard_kpis(report_views(spark, folder, warehouse)["vw_revenue_by_region"])


def dashboard_page(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star, then read all that the dashboard page shows from its four views."""
    warehouse = SalesWarehouse.for_run(spark, "dashboard")
    star_full_refresh(spark, folder, warehouse)
    return dashboard.dashboard_page(report_views(spark, folder, warehouse))


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.monthly_sales_growth(load_fact(spark, folder))


def running_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.running_sales_by_month(load_fact(spark, folder))


def year_over_year_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.year_over_year_by_category(load_fact(spark, folder))


def monthly_sales_trend_line(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.trend_line(reports.monthly_sales(load_fact(spark, folder)))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.sales_forecast(load_fact(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(load_fact(spark, folder))


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning(load_fact(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_scores(load_fact(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.lifetime_value(load_fact(spark, folder))


def customer_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.sales_concentration(load_fact(spark, folder))


def customers_in_many_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_in_many_segments(load_fact(spark, folder))


def top_customers_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_per_segment(load_fact(spark, folder))


def approx_distinct_orders_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_orders_by_region(load_fact(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(load_fact(spark, folder))


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_sales_quantiles_by_category(load_fact(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_lines(load_raw(spark, folder))


def daily_landing_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_landing_quality(load_raw(spark, folder))


def unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparseable_values(load_raw(spark, folder))


def ship_before_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ship_before_order(load_fact(spark, folder))


def late_line_report(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    return quality.late_line_report(load_fact(spark, folder), late_days)


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_size_distribution(load_raw(spark, folder))


def orders_with_conflicting_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_with_conflicting_attributes(load_fact(spark, folder))
