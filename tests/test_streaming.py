"""Streaming jobs on files landed by the test, stopped and restarted midway."""

from pyspark.sql import functions as F

from tillroll.operators.fact import build_fact, dim_customers
from tillroll.operators.reports import monthly_sales, revenue_by_region
from tillroll.streaming import lines as line_stream

from tests.conftest import SMALL
from tests.helpers import bag


def land_halves(spark, table, order_col, landing):
    """Write the table as landed files in two halves; yield after each half."""
    df = spark.read.parquet(f"{SMALL}/{table}.parquet")
    cut = df.select(F.percentile_approx(order_col, 0.5)).first()[0]
    for half in (df.where(F.col(order_col) <= cut), df.where(F.col(order_col) > cut)):
        for piece in half.randomSplit([1.0, 1.0, 1.0], seed=7):
            piece.coalesce(1).write.mode("append").parquet(landing)
        yield


def run_until_done(queries):
    for q in queries:
        q.awaitTermination()


def test_fact_and_dimensions_survive_restart(spark, tmp_path):
    root = str(tmp_path)
    for _ in land_halves(spark, "order_lines", "loaded_at", f"{root}/landing"):
        lines = line_stream.order_lines_stream(spark, f"{root}/landing", files_per_batch=1)
        run_until_done([line_stream.start_fact_load(lines, f"{root}/fact", f"{root}/cp/fact")]
                       + line_stream.start_dimension_loads(lines, root, f"{root}/cp"))
    fact = build_fact(spark.read.parquet(f"{SMALL}/order_lines.parquet"))
    assert bag(line_stream.read_fact(spark, f"{root}/fact").collect()) == bag(fact.collect())
    assert bag(line_stream.read_dimension(spark, root, "dim_customers").collect()) == bag(dim_customers(fact).collect())


def test_live_reports_equal_batch_reports(spark, tmp_path):
    root = str(tmp_path)
    region = line_stream.region_revenue_report(spark, f"{root}/region")
    month = line_stream.monthly_sales_report(spark, f"{root}/month")
    for _ in land_halves(spark, "order_lines", "loaded_at", f"{root}/landing"):
        lines = line_stream.order_lines_stream(spark, f"{root}/landing", files_per_batch=2)
        run_until_done(region.start(lines, f"{root}/cp/region") + month.start(lines, f"{root}/cp/month"))
    fact = build_fact(spark.read.parquet(f"{SMALL}/order_lines.parquet"))
    assert bag(region.report().collect()) == bag(revenue_by_region(fact).collect())
    assert bag(month.report().collect()) == bag(monthly_sales(fact).collect())
    assert bag(region.published().collect()) == bag(region.report().collect())
    assert bag(month.published().collect()) == bag(month.report().collect())


def test_replayed_batch_adds_nothing(spark, tmp_path):
    root = str(tmp_path)
    report = line_stream.region_revenue_report(spark, f"{root}/region")
    batch = spark.read.parquet(f"{SMALL}/order_lines.parquet")
    report.apply_sums(batch, 0)
    report.apply_sums(batch, 0)
    pairs = build_fact(batch).where("order_id IS NOT NULL").select("region", "order_id").distinct()
    report.apply_orders(pairs, 0)
    report.apply_orders(pairs, 0)
    assert bag(report.published().collect()) == bag(revenue_by_region(build_fact(batch)).collect())


def test_live_report_reads_only_the_columns_it_sums(spark, tmp_path):
    report = line_stream.monthly_sales_report(spark, f"{tmp_path}/month")
    seen, apply = [], report.apply_sums
    report.apply_sums = lambda batch, batch_id: (seen.append(batch.columns), apply(batch, batch_id))
    spark.read.parquet(f"{SMALL}/order_lines.parquet").write.parquet(f"{tmp_path}/landing")
    run_until_done(report.start(line_stream.order_lines_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/cp"))
    assert seen == [["order_date", "sales", "profit"]]


def test_small_files_share_a_batch(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    spark.read.parquet(f"{SMALL}/order_lines.parquet").repartition(6).write.parquet(landing)
    batches = {}
    for size in (1, 10**9):
        lines = line_stream.order_lines_stream(spark, landing, bytes_per_batch=size)
        run_until_done([line_stream.start_fact_load(lines, f"{tmp_path}/fact{size}", f"{tmp_path}/cp{size}")])
        batches[size] = len([f for f in (tmp_path / f"cp{size}" / "commits").iterdir() if f.name.isdigit()])
    assert batches == {1: 6, 10**9: 1}
