"""The whole star built from a seven-line sales CSV with every kind of defect.

The CSV is made up for the test: an order spanning two regions, two products
sharing a name, a repeated line, a customer in two segments, an impossible
date, junk numbers, NA tokens, a NULL join key, a negative sale and a month
with no sales. Expected values are worked out by hand from the rules.
"""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import dashboard, reports
from tillroll.operators.fact import join_products
from tillroll.operators.quality import QualityGateError, evaluate_rules, quality_gate
from tillroll.plans import star as star_jobs
from tillroll.plans.warehouse import SalesWarehouse
from tillroll.sources.sales_csv import read_sales_csv

from tests.helpers import bag

CSV = """Order ID,Order Date,Ship Date,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit
O1,1/5/2021,1/8/2021,C1,Zoé Roy,Consumer,US,Holyoke,MA,01040,East,P1,Office,Fasteners,Clips,10.00,2,0,4.00
O1,1/5/2021,1/9/2021,C1,Zoé Roy,Consumer,US,Holyoke,MA,01040,East,P3,Furniture,Shelves,"Shelf 12"" wide, oak",200.50,1,0.2,-20.25
O1,1/5/2021,1/9/2021,C1,Zoé Roy,Consumer,US,Reno,NV,89501,West,P2,Office,Binders,Clips,30.00,3,0,9.00
O2,2/10/2021,,C2,Sam Lee,Corporate,US,Reno,NV,89501,West,P4,Technology,Phones,Handset,30.00,1,0.1,7.50
O2,2/10/2021,,C2,Sam Lee,Corporate,US,Reno,NV,89501,West,P4,Technology,Phones,Handset,30.00,1,0.1,7.50
O3,2/30/2021,3/2/2021,C2,Sam Lee,Consumer,US,Reno,NV,89501,West,P4,Technology,Phones,Handset,oops,x,,N/A
O4,4/1/2021,4/3/2021,C3,Kim Oh,Corporate,US,Sparks,NV,89501,NA,P5,Office,Paper,,-5.00,1,0,-1.00
"""

POST_LOAD_RULES = [
    (1, "fact_orders", "row_count", None, ">", 0.0),
    (2, "fact_orders", "null_count", "sales", "==", 0.0),
    (3, "fact_orders", "null_count", "order_date", "==", 0.0),
    (4, "dim_customers", "row_count", None, ">", 0.0),
    (5, "dim_products", "row_count", None, ">", 0.0),
    (6, "vw_revenue_by_region", "row_count", None, ">", 0.0),
    (7, "vw_mom_growth", "row_count", None, ">", 0.0),
    (8, "vw_top_products", "row_count", None, ">", 0.0),
    (9, "vw_customer_segments", "row_count", None, ">", 0.0),
    (10, "fact_orders", "sum", "sales", ">", 0.0),
    (11, "fact_orders", "row_count", None, ">=", 1000.0),
]
RAW_RULES = [
    (1, "order_lines", "row_count", None, ">", 0.0),
    (2, "order_lines", "has_column", "Sales", "==", 1.0),
    (3, "order_lines", "null_count", "sales", "==", 0.0),
    (4, "order_lines", "negative_or_bad_count", "sales", "==", 0.0),
]


def rules_frame(spark, rules, stage):
    rows = [(i, stage, rel, metric, col, cmp, thr, f"check {i}", True) for i, rel, metric, col, cmp, thr in rules]
    return spark.createDataFrame(rows, "rule_id bigint, stage string, relation string, metric string, "
                                       "column_name string, comparator string, threshold double, "
                                       "description string, enabled boolean")


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    path = os.path.join(folder, "sales.csv")
    with open(path, "wb") as f:
        f.write(CSV.encode("iso-8859-1"))
    warehouse = SalesWarehouse(spark, str(folder / "warehouse"), database="golden")
    built, audit = star_jobs.csv_refresh(spark, path, warehouse)
    return warehouse, built, audit, path


def test_row_counts(star):
    _, built, audit, _ = star
    counts = {r["item"]: r["value"] for r in audit.collect()}
    assert counts["raw_rows"] == 7 and counts["fact_rows"] == 7
    assert (counts["customer_rows"], counts["product_rows"], counts["geography_rows"]) == (4, 5, 3)
    assert counts["raw_columns"] == 19


def test_text_survives_latin1_and_quotes(star):
    _, built, _, _ = star
    names = {r[0] for r in built.fact.select("customer_name").collect()}
    assert "Zoé Roy" in names
    assert 'Shelf 12" wide, oak' in {r[0] for r in built.fact.select("product_name").collect()}
    assert {r[0] for r in built.fact.select("postal_code").collect()} == {"01040", "89501"}


def test_region_view(star):
    warehouse, _, _, _ = star
    rows = warehouse.table("vw_revenue_by_region").collect()
    assert [tuple(r) for r in rows] == [("East", 210.5, -16.25, 1), ("West", 90.0, 24.0, 3), (None, -5.0, -1.0, 1)]


def test_monthly_view(star):
    warehouse, _, _, _ = star
    rows = [tuple(r) for r in warehouse.table("vw_mom_growth").collect()]
    assert rows == [("2021-01", 240.5, -7.25, 1), ("2021-02", 60.0, 15.0, 1), ("2021-04", -5.0, -1.0, 1),
                    ("NaT", 0.0, 0.0, 1)]


def test_product_join_and_top_products(star):
    warehouse, built, _, _ = star
    assert join_products(built.fact, built.products).count() == 9
    top = [tuple(r) for r in warehouse.table("vw_top_products").collect()]
    assert top == [("Shelf 12\" wide, oak", "Furniture", "Shelves", 200.5, -20.25, 1.0),
                   ("Clips", "Office", "Binders", 80.0, 26.0, 10.0),
                   ("Handset", "Technology", "Phones", 60.0, 15.0, 2.0),
                   (None, None, None, -5.0, -1.0, 1.0)]
    true = [tuple(r) for r in reports.top_products(built.fact, built.products, fanout=False).collect()]
    assert true[1] == ("Handset", "Technology", "Phones", 60.0, 15.0, 2.0)
    assert true[2] == ("Clips", "Office", "Binders", 40.0, 13.0, 5.0)


def test_views_equal_dataframe_functions(star):
    warehouse, built, _, _ = star
    pairs = [("vw_revenue_by_region", reports.revenue_by_region(built.fact)),
             ("vw_mom_growth", reports.monthly_sales(built.fact)),
             ("vw_top_products", reports.top_products(built.fact, built.products)),
             ("vw_customer_segments", reports.customer_segments(built.fact))]
    for view, df in pairs:
        assert bag(warehouse.table(view).collect()) == bag(df.collect()), view


def test_segments_share_and_kpis(star):
    warehouse, built, _, _ = star
    seg = {r["segment"]: tuple(r) for r in warehouse.table("vw_customer_segments").collect()}
    assert seg["Consumer"] == ("Consumer", 2, 240.5, 60.13, -7.25)
    assert seg["Corporate"] == ("Corporate", 2, 55.0, 18.33, 14.0)
    share = {r["segment"]: r["share_pct"] for r in dashboard.segment_share(warehouse.table("vw_customer_segments")).collect()}
    assert share == {"Consumer": 81.39, "Corporate": 18.61}
    kpi = dashboard.dashboard_kpis(warehouse.table("vw_revenue_by_region")).first()
    assert (kpi["total_sales"], kpi["total_profit"], kpi["total_orders"], kpi["regions"]) == (295.5, 6.75, 5, 3)
    assert (kpi["sales_label"], kpi["profit_label"], kpi["orders_label"], kpi["regions_label"]) == ("$296", "$7", "5", "3")


def test_lines_by_month(star):
    _, built, _, _ = star
    got = bag(reports.orders_over_time(built.fact).collect())
    assert got == bag([(2021, 1, 3), (2021, 2, 2), (2021, 4, 1), (None, None, 1)])


def test_post_load_checks(spark, star):
    warehouse, _, _, _ = star
    report = star_jobs.validate_star(spark, rules_frame(spark, POST_LOAD_RULES, "post_load"), warehouse)
    status = {r["rule_id"]: (r["status"], r["value"]) for r in report.collect()}
    assert [k for k, (s, _) in status.items() if s != "PASS"] == [3, 11]
    assert status[3] == ("FAIL", 1.0) and status[11] == ("FAIL", 7.0)
    with pytest.raises(QualityGateError):
        quality_gate(report)


def test_raw_checks(spark, star):
    _, _, _, path = star
    raw = read_sales_csv(spark, path)
    report = star_jobs.raw_checks(spark, raw, rules_frame(spark, RAW_RULES, "raw"))
    status = {r["rule_id"]: (r["status"], r["value"]) for r in report.collect()}
    assert status == {1: ("PASS", 7.0), 2: ("PASS", 1.0), 3: ("PASS", 0.0), 4: ("FAIL", 2.0)}


def test_slicers(star):
    _, built, _, _ = star
    assert dashboard.slice_sales(built.fact).count() == 7
    assert dashboard.slice_sales(built.fact, regions=["West", "West"]).count() == 4
    assert dashboard.slice_sales(built.fact, regions=["West"], years=[2021]).count() == 3
    assert dashboard.slice_sales(built.fact, categories=["Office"], regions=["East"]).count() == 1
    assert dashboard.slice_sales(built.fact, regions=["west"]).count() == 0


def test_refresh_replaces_tables(spark, star, tmp_path):
    warehouse, _, _, path = star
    shorter = os.path.join(tmp_path, "short.csv")
    with open(shorter, "wb") as f:
        f.write("\n".join(CSV.splitlines()[:3]).encode("iso-8859-1") + b"\n")
    star_jobs.csv_refresh(spark, shorter, warehouse)
    assert warehouse.fact().count() == 2
    star_jobs.csv_refresh(spark, path, warehouse)
    assert warehouse.fact().count() == 7
    assert warehouse.table("vw_revenue_by_region").count() == 3


def test_missing_source_is_an_error(spark, tmp_path):
    warehouse = SalesWarehouse(spark, str(tmp_path / "w"), database="missing_src")
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        star_jobs.csv_refresh(spark, str(tmp_path / "nope.csv"), warehouse)


def test_validation_needs_the_star(spark, tmp_path):
    warehouse = SalesWarehouse(spark, str(tmp_path / "w"), database="never_built")
    with pytest.raises(QualityGateError, match="missing"):
        star_jobs.validate_star(spark, rules_frame(spark, POST_LOAD_RULES, "post_load"), warehouse)


def test_errors_do_not_stop_other_checks(spark, star):
    warehouse, _, _, _ = star
    rules = rules_frame(spark, POST_LOAD_RULES + [(12, "fact_returns", "row_count", None, ">", 0.0),
                                                  (13, "fact_orders", "null_count", "no_such", "==", 0.0),
                                                  (14, "fact_orders", "null_count", "ORDER_DATE", "==", 0.0)],
                        "post_load")
    status = {r["rule_id"]: r["status"] for r in star_jobs.validate_star(spark, rules, warehouse).collect()}
    assert status[12] == "ERROR" and status[13] == "ERROR" and status[14] == "FAIL" and status[1] == "PASS"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "sales decimal(18,4), order_date date")
    rules = [{"rule_id": i, "relation": rel, "metric": m, "column_name": c, "comparator": cmp, "threshold": t,
              "description": f"check {i}"} for i, rel, m, c, cmp, t in POST_LOAD_RULES]
    relations = {name: empty for name in ("fact_orders", "dim_customers", "dim_products", "vw_revenue_by_region",
                                          "vw_mom_growth", "vw_top_products", "vw_customer_segments")}
    report = {r["rule_id"]: (r["status"], r["value"]) for r in evaluate_rules(spark, rules, relations).collect()}
    assert report[2][0] == "PASS" and report[3][0] == "PASS"
    assert [k for k, (s, _) in report.items() if s == "FAIL"] == [1, 4, 5, 6, 7, 8, 9, 10, 11]
    assert report[10] == ("FAIL", None)


def test_checks_one_short_of_threshold(spark):
    rows = spark.range(999).select(F.lit(1).cast("decimal(18,4)").alias("sales"))
    rule = [{"rule_id": 1, "relation": "fact_orders", "metric": "row_count", "column_name": None,
             "comparator": ">=", "threshold": 1000.0, "description": "enough rows"}]
    assert evaluate_rules(spark, rule, {"fact_orders": rows}).first()["status"] == "FAIL"
    more = rows.unionByName(spark.range(1).select(F.lit(1).cast("decimal(18,4)").alias("sales")))
    assert evaluate_rules(spark, rule, {"fact_orders": more}).first()["status"] == "PASS"


def test_default_rules(spark, star):
    from tillroll.operators.quality import default_rules
    warehouse, _, _, path = star
    report = star_jobs.validate_star(spark, default_rules(spark), warehouse)
    assert {r["rule_id"]: r["status"] for r in report.collect() if r["status"] != "PASS"} == {13: "FAIL", 21: "FAIL"}
    raw = star_jobs.raw_checks(spark, read_sales_csv(spark, path), default_rules(spark))
    assert {r["rule_id"]: r["status"] for r in raw.collect()} == {1: "PASS", 2: "PASS", 3: "PASS", 4: "FAIL"}


def test_reports_read_by_name(spark, star):
    from tillroll.plans.warehouse import read_report, register_session_views
    warehouse, built, _, _ = star
    published = read_report(spark, "vw_revenue_by_region", "golden").collect()
    register_session_views(spark, built.fact, built.products)
    assert bag(read_report(spark, "vw_revenue_by_region").collect()) == bag(published)


def test_csv_modes(spark, tmp_path):
    # Made-up CSV: one long record, and a quoted field holding a newline.
    path = os.path.join(tmp_path, "modes.csv")
    with open(path, "wb") as f:
        f.write(b'Order ID,Sales\nO1,1\nO2,2,extra\n"O3",3\n')
    assert read_sales_csv(spark, path).count() == 3
    with pytest.raises(Exception):
        read_sales_csv(spark, path, mode="FAILFAST").collect()
    multi = os.path.join(tmp_path, "multi.csv")
    with open(multi, "wb") as f:
        f.write(b'Order ID,Product Name\nO1,"two\nlines"\n')
    rows = read_sales_csv(spark, multi, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("O1", "two\nlines")]
