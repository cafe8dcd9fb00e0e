"""Restatements: the merge against a direct Python reading of the rules, and the
partition-level merge into a published fact."""

import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tillroll.functions.cleaning import NA_TOKENS
from tillroll.operators.fact import build_fact
from tillroll.plans.star import refresh_star
from tillroll.plans.warehouse import SalesWarehouse
from tests.helpers import bag

LINES = "row_id bigint, order_id string, order_date string, region string, sales string, quantity string, " \
        "discount string, profit string, loaded_at timestamp_ntz"
CHANGES = "change_id bigint, row_id bigint, changed_at timestamp_ntz, action string, sales string, " \
          "quantity string, discount string, profit string, region string"


def ts(day, hour=0):
    return datetime.datetime(2024, 1, day, hour)


def made_up(spark):
    # Made-up lines and restatements for the test.
    lines = spark.createDataFrame([
        (1, "O1", "1/5/2023", "West", "10", "1", "0", "2", ts(1)),
        (1, "O1", "1/5/2023", "West", "10", "1", "0", "2", ts(1)),
        (2, "O2", "2/5/2023", "East", "20", "2", "0.1", "4", ts(1)),
        (3, "O3", "3/5/2024", "South", "30", "3", "0", "6", ts(1)),
        (4, "O4", None, "NA", "40", "4", "0", "8", ts(1)),
        (5, "O5", "3/5/2024", "West", "50", "5", "0", "10", ts(1)),
    ], LINES)
    changes = spark.createDataFrame([
        (10, 1, ts(3), "update", "11", None, None, None, None),
        (11, 1, ts(2), "update", "99", None, None, "3", None),
        (12, 2, ts(2), "DELETE", None, None, None, None, None),
        (13, 2, ts(4), "update", None, None, None, "5", None),
        (14, 3, ts(2), "update", "N/A", None, None, None, "NA"),
        (15, 3, ts(2), "delete", None, None, None, None, None),
        (16, 4, ts(2), "update", None, "7", None, None, "Central"),
        (16, 4, ts(2), "update", None, "7", None, None, "Central"),
        (17, 99, ts(2), "update", "1", None, None, None, None),
    ], CHANGES)
    return build_fact(lines), changes


def brute_force(lines, changes):
    """The restatement rules read directly, over collected rows."""
    base = {}
    for r in lines:
        base.setdefault(r["row_id"], r.asDict())
    seen = {}
    for c in changes:
        seen.setdefault(c["change_id"], c.asDict())
    by_row = {}
    for c in seen.values():
        by_row.setdefault(c["row_id"], []).append(c)
    out = {}
    for row_id, row in base.items():
        cs = sorted(by_row.get(row_id, []), key=lambda c: (c["changed_at"], c["change_id"]))
        if cs and cs[-1]["action"].strip().lower() == "delete":
            continue
        row = dict(row)
        for c in cs:
            if c["action"].strip().lower() != "update":
                continue
            for f in ("sales", "quantity", "discount", "profit", "region"):
                if c[f] is not None:
                    row[f] = ("new", c[f])
        out[row_id] = row
    return out


def restated_value(field, text):
    if field == "region":
        return None if text in NA_TOKENS else text
    try:
        number = Decimal(text.strip())
        return number.quantize(Decimal("0.0001"), ROUND_HALF_UP) if number.is_finite() else Decimal(0)
    except InvalidOperation:
        return Decimal(0)


def published(spark, root, database, **more):
    """A star over the made-up lines (with ``more`` columns), and its changes."""
    fact, changes = made_up(spark)
    warehouse = SalesWarehouse(spark, str(root), database=database)
    names = ("customer_id", "customer_name", "segment", "product_id", "product_name", "category", "sub_category")
    lines = fact.select("row_id", "order_id", "order_date", "region", "sales", "quantity", "discount",
                        "profit", "loaded_at", *[F.lit("x").alias(n) for n in names])
    refresh_star(spark, lines.withColumns(more), warehouse)
    return warehouse, changes


def test_a_refresh_that_stops_leaves_the_previous_star(spark, tmp_path, monkeypatch):
    warehouse, _ = published(spark, tmp_path / "w", "half_refreshed")
    before = {t: bag(warehouse.table(t).collect()) for t in ("fact_orders", "dim_customers", "vw_revenue_by_region")}
    write = SalesWarehouse.write

    def stop(self, df, table, partition_by=None):
        if table == "dim_products":
            raise RuntimeError("stopped")
        return write(self, df, table, partition_by)

    monkeypatch.setattr(SalesWarehouse, "write", stop)
    with pytest.raises(RuntimeError):
        refresh_star(spark, warehouse.fact().limit(1).drop("year", "month", "year_month"), warehouse)
    assert {t: bag(warehouse.table(t).collect()) for t in before} == before
