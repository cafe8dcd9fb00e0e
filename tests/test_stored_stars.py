"""Refreshes from CSV with every kind of text, exports for outside tools, and stars judged as stored."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import conformed
from tillroll.operators.quality import default_rules
from tillroll.plans import bi_export, star
from tillroll.plans.warehouse import SalesWarehouse

from tests.conftest import SMALL
from tests.helpers import bag

# Made-up order lines whose texts hold all that an export can break on.
TEXTS = ['two\nlines', 'cr\r\nlf', ' edge ', 'a,b', 'say "hi"', '"', 'é', '007', '\\', '\\N', "#x", "'", "a\tb", "N/A"]


def test_csv_refresh_keeps_quoted_text_exactly(spark, scratch):
    path = os.path.join(scratch, "sales")
    os.mkdir(path)
    for part in (0, 1):
        with open(os.path.join(path, f"{part}.csv"), "w", encoding="iso-8859-1", newline="") as f:
            f.write("Row ID,Order Date,Product Name,Sales,Ship Mode,Order ID,Customer ID,Segment,Region,Product ID,Category,"
                    "Sub-Category,Quantity,Profit\n")
            for i, text in enumerate(TEXTS):
                quoted = text.replace('"', '""')
                f.write(f'{i},1/5/2024,"{quoted}",{i}.5,NA,O1,C1,Consumer,West,P1,Office,Paper,1,0\n')
    warehouse = SalesWarehouse(spark, f"{scratch}/warehouse", database="csv_texts")
    built, audit = star.csv_refresh(spark, path, warehouse)
    rows = built.fact.collect()
    assert bag((r.row_id, r.product_name, r.ship_mode) for r in rows) == bag(
        2 * [(i, None if text == "N/A" else text, None) for i, text in enumerate(TEXTS)])
    assert {r["item"]: r["value"] for r in audit.collect()}["raw_rows"] == 2 * len(TEXTS)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        star.csv_refresh(spark, f"{scratch}/nothing", warehouse)


def test_an_export_keeps_null_apart_from_empty_text_and_replaces_the_last(spark, scratch):
    warehouse = SalesWarehouse(spark, f"{scratch}/warehouse", database="exported")
    rows = [(i, text, None, "1/5/2024") for i, text in enumerate([*TEXTS, " \U0001F600\0", None])]
    raw = spark.createDataFrame(rows, "row_id long, product_name string, ship_mode string, order_date string").selectExpr(
        "*", "'' AS order_id", "'C1' AS customer_id", "'P1' AS product_id", "'' AS category", "'' AS sub_category",
        "'' AS region", "'' AS segment", "'1.25' AS sales", "'1' AS profit", "'1' AS quantity",
        "TIMESTAMP_NTZ'2024-01-05 10:11:12.123456' AS loaded_at").withColumn("ship_mode", F.when(F.col("row_id") > 3, ""))
    star.refresh_star(spark, raw, warehouse)
    bi_export.export_tables(warehouse, f"{scratch}/files")
    fact = warehouse.fact().withColumn("order_date", F.lit("2024-01-05"))
    read = bi_export.read_export(spark, f"{scratch}/files", "fact_orders")
    assert read.columns == fact.columns and bag(read.collect()) == bag(fact.collect())
    for name in bi_export.RELATIONS:
        assert bi_export.read_export(spark, f"{scratch}/files", name).count() == warehouse.table(name).count()
    star.refresh_star(spark, raw.limit(2), warehouse)
    bi_export.export_tables(warehouse, f"{scratch}/files")
    assert bi_export.read_export(spark, f"{scratch}/files", "fact_orders").count() == 2
    assert read.count() == len(rows)  # who reads the previous export is not disturbed


def test_exported_files_are_compressed_and_of_limited_length(spark, scratch, monkeypatch):
    monkeypatch.setattr(bi_export, "ROWS_PER_FILE", 400)
    warehouse = SalesWarehouse(spark, f"{scratch}/warehouse", database="compressed")
    star.star_full_refresh(spark, SMALL, warehouse)
    bi_export.export_tables(warehouse, f"{scratch}/files")
    files = glob.glob(f"{scratch}/files/*/fact_orders/part-*")
    lengths = [len(gzip.open(file).readlines()) for file in files]
    assert max(lengths) <= 400 and sum(lengths) == warehouse.fact().count()


def test_stored_stars_are_judged_as_they_are(spark, scratch):
    warehouse = SalesWarehouse(spark, f"{scratch}/warehouse", database="judged")
    star.star_full_refresh(spark, SMALL, warehouse)
    rules = default_rules(spark).where("rule_id <> 13")
    warehouse.publish(warehouse.fact(), "fact_orders")
    assert [tuple(r) for r in star.validate_stored(spark, ["judged", "never-built"], rules).collect()] == [
        ("judged", 10, 0, [], 0), ("never-built", 0, 0, [], 1)]
    warehouse.publish(warehouse.fact().limit(0), "fact_orders")
    found = star.validate_stored(spark, ["judged"], rules).first()
    assert found.failed_rules == [11, 16, 17, 18, 19, 20, 21] and found.exit_code == 1
    assert not spark.catalog.databaseExists("`never-built`")


def test_attributes_are_settled_one_by_one(spark):
    lines = [(1, "C1", "Ann", None, 1), (2, "C1", None, "Consumer", 2), (3, "C1", "Anne", None, 2), (3, "C1", "Anne", None, 2),
             (4, "C2", None, None, 9), (5, None, "Bo", "Consumer", 9)]
    fact = spark.createDataFrame(lines, "row_id long, customer_id string, customer_name string, segment string, loaded_at long")
    found = conformed.current_attributes(fact, ("customer_id", "customer_name", "segment"))
    assert bag(found.collect()) == bag([("C1", "Anne", "Consumer"), ("C2", None, None)])
