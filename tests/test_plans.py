"""Physical plans: no Python evaluation, pruning and pushdown reach the scan,
and results do not depend on the number of shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions.known_ids import mark_possible_sql, possible_rows
from tillroll.operators import dashboard
from tillroll.operators.ranking import count_below
from tillroll.plans import reports as jobs
from tillroll.plans.star import refresh_star
from tillroll.plans.warehouse import SalesWarehouse
from tillroll.sources.tables import read_table

from tests.conftest import SMALL
from tests.helpers import bag

JOBS = [jobs.revenue_by_region, jobs.monthly_sales, jobs.top_products, jobs.customer_segments,
        jobs.geography_rollup, jobs.saved_filter_kpis, jobs.customer_cohort_retention, jobs.product_pair_counts,
        jobs.top_customers_per_segment, jobs.duplicate_lines, jobs.unparseable_values, jobs.slicer_values,
        jobs.order_margin_by_segment, jobs.customer_lifetime_value, jobs.orders_with_conflicting_attributes,
        jobs.monthly_sales_forecast, jobs.fact_product_name_join]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, job):
    text = plan_text(job(spark, SMALL))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark):
    df = jobs.revenue_by_region(spark, SMALL)
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<order_id:string,region:string,sales:string,profit:string>" in scan


def test_repeats_are_found_by_id_alone(spark):
    text = plan_text(jobs.duplicate_lines(spark, SMALL))
    assert "ReadSchema: struct<row_id:bigint>" in text


def test_lines_that_do_not_repeat_are_not_moved(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with too many repeats to send to every task
    try:
        assert "SortMergeJoin" not in plan_text(jobs.duplicate_lines(spark, SMALL))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_possible_rows_miss_no_listed_id(spark):
    ids = spark.createDataFrame([(i if i else None,) for i in range(0, 2000, 50)], "i bigint")
    rows = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("row_id"), F.lit("x").alias("text"))
    found = [r["row_id"] for r in possible_rows(rows, "row_id", ids).collect()]
    assert {r["i"] for r in ids.collect()} <= set(found) and len(found) < 60


def test_rows_that_are_not_restated_need_no_join(spark):
    spark.range(2000).selectExpr("id AS row_id", "if(id % 100 = 1, NULL, id % 3) AS year").createOrReplaceTempView("all_rows")
    spark.range(0, 2000, 50).selectExpr("id AS row_id", "id % 3 AS year").createOrReplaceTempView("restated_rows")
    marked = spark.sql(mark_possible_sql("all_rows", "restated_rows", "row_id", "year"))
    found = {r["row_id"]: r["possible"] for r in marked.collect()}
    assert len(found) == 1980 and all(found[i] for i in range(0, 2000, 50)) and sum(found.values()) < 60


def test_only_orders_with_several_attribute_tuples_are_multiplied(spark):
    text = plan_text(jobs.orders_with_conflicting_attributes(spark, SMALL))
    assert text.index("Expand") < text.index("_tuples#") < text.index("Window")  # the last step comes first


def test_year_slicer_prunes_partitions(spark, tmp_path):
    warehouse = SalesWarehouse(spark, str(tmp_path / "w"), database="pruning")
    refresh_star(spark, read_table(spark, SMALL, "order_lines"), warehouse)
    sliced = dashboard.slice_sales(warehouse.fact(), years=[2021])
    text = plan_text(sliced)
    assert "PartitionFilters: [isnotnull(year" in text and "year" in text and "= 2021" in text
    assert sliced.select(F.min("year"), F.max("year")).first() == (2021, 2021)


def test_top_k_keeps_sort_and_limit_together(spark):
    text = plan_text(jobs.top_products(spark, SMALL))
    assert "TakeOrderedAndProject" in text


def test_top_per_group_limits_before_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.top_customers_per_segment(spark, SMALL))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [jobs.revenue_by_region, jobs.customer_rfm_scores, jobs.saved_filter_region_revenue,
                                 jobs.monthly_sales_growth])
def test_partition_count_does_not_change_results(spark, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = bag(job(spark, SMALL).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = bag(job(spark, SMALL).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_count_below_is_exact(spark):
    # Made-up values with heavy ties, a hot value and negatives.
    values = [5] * 40 + [1, 2, 2, 3, -7, -7, 100] + list(range(10, 60))
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r["v"]: (r["n"], r["below"]) for r in count_below(df, "v", ranges=8).collect()}
    want = {v: (values.count(v), sum(1 for x in values if x < v)) for v in set(values)}
    assert got == want


def test_fact_keeps_every_row(spark):
    raw = read_table(spark, SMALL, "order_lines")
    assert jobs.load_fact(spark, SMALL).count() == raw.count()


def test_scale_settings_grow_with_input():
    from tillroll.session import scale_settings
    small = scale_settings(10 * 1024 ** 2)
    huge = scale_settings(100 * 1024 ** 4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(huge["spark.sql.shuffle.partitions"]) == 3 * 100 * 1024 ** 4 // (512 * 1024 ** 2)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_commands_tell_by_exit_code(spark, tmp_path):
    from tillroll.plans import star as star_jobs
    # made-up CSV lines: clean ones, as many as the standard checks ask for, and a file with too few
    head = "Order ID,Order Date,Customer ID,Customer Name,Product ID,Product Name,Category,Sub-Category,Region,Segment,Sales,Profit,Quantity\n"
    line = "O{0},1/5/2023,C{0},Ann,P1,Pen,Office,Pens,West,Consumer,2.5,1,1\n"
    (tmp_path / "clean.csv").write_text(head + "".join(line.format(i) for i in range(1200)))
    (tmp_path / "short.csv").write_text(head + line.format(1) + line.format(2))
    place = ["--warehouse", str(tmp_path / "w"), "--database"]
    kept = {k: spark.conf.get(k, None) for k in star_jobs.scale_settings(1)}
    try:
        assert star_jobs.main(["validate", *place, "never_loaded"]) == 1
        assert star_jobs.main(["daily", SMALL, *place, "from_lines"]) == 1  # one stored rule names a relation that is never built
        assert star_jobs.main(["csv", str(tmp_path / "clean.csv"), *place, "from_csv"]) == 0
        assert star_jobs.main(["validate", *place, "from_csv"]) == 0
        assert star_jobs.main(["csv", str(tmp_path / "short.csv"), *place, "from_csv"]) == 1
        assert spark.table("from_csv.fact_orders").count() == 2
    finally:
        for k, v in kept.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

def test_top_products_equals_the_literal_join(spark):
    from tillroll.functions.cleaning import round_money
    from tillroll.operators.fact import dim_products, join_products
    from tillroll.operators.reports import product_totals
    fact = jobs.load_fact(spark, SMALL)
    joined = join_products(fact, dim_products(fact))
    literal = joined.groupBy("product_name").agg(
        F.min(F.struct("category", "sub_category")).alias("pair"),
        round_money(F.sum("sales")).alias("total_sales"), round_money(F.sum("profit")).alias("total_profit"),
        F.sum("quantity").cast("double").alias("units_sold"),
    ).select("product_name", "pair.category", "pair.sub_category", "total_sales", "total_profit", "units_sold")
    assert bag(product_totals(fact).collect()) == bag(literal.collect())


def test_saved_filter_values_cannot_pass_for_unset(spark):
    # Made-up lines and filters: a region literally named "*" and a filter choosing "*".
    from tillroll.operators.dashboard import saved_filter_kpis
    fact = spark.createDataFrame(
        [("O1", "*", "Tech", 2024, 10), ("O2", "West", "Tech", 2024, 5), ("O3", None, "Tech", 2024, 1)],
        "order_id string, region string, category string, year bigint, s int",
    ).select("order_id", "region", "category", "year", F.col("s").cast("decimal(18,4)").alias("sales"),
             F.col("s").cast("decimal(18,4)").alias("profit"))
    filters = spark.createDataFrame(
        [(1, None, None, None), (2, ["*"], None, None), (3, ["West", "West"], [], [2024]), (4, [None], None, None)],
        "filter_id bigint, regions array<string>, categories array<string>, years array<bigint>")
    got = {r["filter_id"]: (r["line_count"], r["order_count"], r["total_sales"]) for r in saved_filter_kpis(fact, filters).collect()}
    assert got == {1: (3, 3, 16.0), 2: (1, 1, 10.0), 3: (1, 1, 5.0), 4: (0, 0, 0.0)}


def test_partitioned_load_is_written_unsorted(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from tillroll.plans.warehouse import SalesWarehouse
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(key))), write(self, path))[1])
    before = spark.conf.get(key)
    warehouse = SalesWarehouse(spark, str(tmp_path), database="unsorted_load")
    loaded = warehouse.publish(spark.range(100).selectExpr("id", "id % 3 AS year"), "fact_orders", partition_by="year")
    assert loaded.groupBy("year").count().count() == 3 and loaded.count() == 100
    assert seen[0] >= 3 and spark.conf.get(key) == before
