"""Refreshes of the sales star, its validation, and the run's verdict.

    python -m tillroll.plans.star daily LANDED_FOLDER --warehouse FOLDER     refresh from landed lines, then validate
    python -m tillroll.plans.star csv FILE_OR_FOLDER --warehouse FOLDER      refresh from sales CSV, then validate
    python -m tillroll.plans.star validate --database NAME                   validate the star as it is

Each exits with status 1 when any post-load check does not pass or the star is missing.
"""

from __future__ import annotations

import argparse
import logging
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.fact import (
    build_fact,
    clean_text_columns,
    dim_customers,
    dim_geography,
    dim_products,
)
from tillroll.operators.quality import QualityGateError, default_rules, enabled_rules, evaluate_rules
from tillroll.operators.reports import REPORT_VIEWS
from tillroll.plans.warehouse import STAR_TABLES, SalesWarehouse, read_report
from tillroll.session import apply_settings, input_bytes, scale_settings
from tillroll.sources.sales_csv import read_sales_csv
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class Star:
    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    geography: DataFrame


def refreshed_audit(raw: DataFrame, warehouse: SalesWarehouse) -> DataFrame:
    """The row-count audit of a refresh that just ran: table counts observed while
    writing, view counts queried (the views are small)."""
    counts = warehouse.written_rows
    views = {v: warehouse.table(v).count() for v in ("vw_revenue_by_region", "vw_top_products")}
    rows = [("raw_rows", counts["raw_rows"]), ("raw_columns", len(raw.columns)),
            ("fact_rows", counts["fact_orders"]), ("customer_rows", counts.get("dim_customers", 0)),
            ("product_rows", counts.get("dim_products", 0)), ("geography_rows", counts.get("dim_geography", 0)),
            ("region_view_rows", views["vw_revenue_by_region"]),
            ("top_products_view_rows", views["vw_top_products"])]
    return warehouse.spark.createDataFrame(rows, "item string, value bigint")


def refresh_star(spark: SparkSession, raw: DataFrame, warehouse: SalesWarehouse) -> Star:
    """Clean ``raw`` into the fact and publish the star over it."""
    extracted = Observation("raw_rows")
    star = publish_star(build_fact(raw.observe(extracted, F.count(F.lit(1)).alias("rows"))), warehouse)
    warehouse.written_rows["raw_rows"] = extracted.get["rows"]
    return star


def publish_star(built: DataFrame, warehouse: SalesWarehouse) -> Star:
    """Write the fact ``built`` (partitioned by year), derive the dimensions from what was
    written, and publish them with the four report views. All tables are written before
    readers see any of them."""
    loads = {"fact_orders": (warehouse.write(built, "fact_orders", partition_by="year"), built.columns)}
    fact = warehouse.table(loads["fact_orders"][0], built.columns)
    dims = {"dim_customers": dim_customers(fact), "dim_products": dim_products(fact), "dim_geography": dim_geography(fact)}
    for name, dim in dims.items():
        if dim.columns:
            loads[name] = warehouse.write(dim, name), dim.columns
        else:
            log.warning("source has none of the %s columns; table not published", name)
    for name, (load, columns) in loads.items():
        warehouse.switch(name, load, columns)
    warehouse.publish_views()
    log.info("published %s and views %s in %s", ", ".join(STAR_TABLES), ", ".join(REPORT_VIEWS), warehouse.database)
    return Star(warehouse.fact(), *(warehouse.table(n) if n in loads else dims[n] for n in dims))


def _refresh(spark: SparkSession, raw: DataFrame, warehouse: SalesWarehouse) -> tuple[Star, DataFrame]:
    star = refresh_star(spark, raw, warehouse)
    audit = refreshed_audit(raw, warehouse)
    for row in audit.collect():
        log.info("  %s: %s", row["item"], row["value"])
    return star, audit


def star_full_refresh(spark: SparkSession, source: str, warehouse: SalesWarehouse) -> tuple[Star, DataFrame]:
    """Full refresh from the landed order lines in ``source``; logs and returns the row-count audit."""
    return _refresh(spark, read_table(spark, source, "order_lines"), warehouse)


def csv_refresh(spark: SparkSession, path: str, warehouse: SalesWarehouse) -> tuple[Star, DataFrame]:
    """Full refresh from sales CSV file(s) at ``path``; logs and returns the row-count audit.

    In a file an NA token means a missing value in every column. A column
    ``row_id`` becomes a number.
    """
    raw = clean_text_columns(read_sales_csv(spark, path))
    if "row_id" in raw.columns:
        raw = raw.withColumn("row_id", F.col("row_id").try_cast("bigint"))
    return _refresh(spark, raw, warehouse)


def post_load_relations(warehouse: SalesWarehouse) -> dict:
    names = STAR_TABLES + REPORT_VIEWS
    return {n: (lambda n=n: warehouse.table(n)) for n in names}


def validate_star(spark: SparkSession, rules: DataFrame, warehouse: SalesWarehouse) -> DataFrame:
    """Post-load checks, one verdict per enabled post_load rule. Raises when the star is missing."""
    missing = [t for t in STAR_TABLES if not warehouse.exists(t)]
    if missing:
        raise QualityGateError(f"star tables missing: {', '.join(missing)}")
    return evaluate_rules(spark, enabled_rules(rules, "post_load"), post_load_relations(warehouse))


def validate_stored(spark: SparkSession, databases: list[str], rules: DataFrame) -> DataFrame:
    """Judge stored stars as they are: ``database, passed, failed, failed_rules, exit_code``, one row each.

    Nothing is loaded, repaired or created. A check that fails or can't run
    gives exit code 1, and so does a database that doesn't exist, for which no
    check runs. Every verdict and each tally is logged.
    """
    checks, rows = enabled_rules(rules, "post_load"), []
    for database in databases:
        if not spark.catalog.databaseExists(f"`{database}`"):
            log.error("%s: no such database", database)
            rows.append((database, 0, 0, [], 1))
            continue
        relations = {name: (lambda name=name: read_report(spark, name, database)) for name in STAR_TABLES + REPORT_VIEWS}
        results = evaluate_rules(spark, checks, relations).collect()  # one row per rule
        failed = sorted(r["rule_id"] for r in results if r["status"] != "PASS")
        log.info("%s: %d checks hold, %d do not %s", database, len(results) - len(failed), len(failed), failed or "")
        rows.append((database, len(results) - len(failed), len(failed), failed, int(bool(failed))))
    return spark.createDataFrame(
        rows, "database string, passed bigint, failed bigint, failed_rules array<bigint>, exit_code int")


def raw_checks(spark: SparkSession, raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Pre-load checks on the landed lines, NA tokens read as NULL, before zero filling."""
    return evaluate_rules(spark, enabled_rules(rules, "raw"), {"order_lines": clean_text_columns(raw)})


def verdict(spark: SparkSession, fact_rows: int, report: DataFrame, warehouse: SalesWarehouse) -> DataFrame:
    """One row ``fact_rows, checks_passed, checks_failed, status`` for a check report, which is logged."""
    results = report.collect()  # one row per rule
    failed = [r["rule_id"] for r in results if r["status"] != "PASS"]
    log.info("%s: %d checks hold, %d do not %s", warehouse.database, len(results) - len(failed), len(failed), failed or "")
    return spark.createDataFrame(
        [(fact_rows, len(results) - len(failed), len(failed), "FAILED" if failed else "SUCCESS")],
        "fact_rows bigint, checks_passed bigint, checks_failed bigint, status string")


def daily_run(spark: SparkSession, source: str, warehouse: SalesWarehouse) -> DataFrame:
    """Full refresh, then validation, then one verdict row (fact_rows, passed, failed, status)."""
    star_full_refresh(spark, source, warehouse)
    report = validate_star(spark, read_table(spark, source, "check_rules"), warehouse)
    return verdict(spark, warehouse.written_rows["fact_orders"], report, warehouse)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=("daily", "csv", "validate"))
    parser.add_argument("source", nargs="?", help="daily: folder holding order_lines.parquet and check_rules.parquet; csv: CSV file or folder")
    parser.add_argument("--warehouse", help="shared folder for the star's tables; validate needs none")
    parser.add_argument("--database", default="sales")
    args = parser.parse_args(argv)
    if args.job != "validate" and not (args.source and args.warehouse):
        parser.error(f"{args.job} needs a source and --warehouse")
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"sales-star-{args.job}").getOrCreate()
    if args.job == "validate":
        return validate_stored(spark, [args.database], default_rules(spark)).first()["exit_code"]
    warehouse = SalesWarehouse(spark, args.warehouse, args.database)
    apply_settings(spark, scale_settings(input_bytes(spark, args.source), spark.sparkContext.defaultParallelism))
    if args.job == "daily":
        outcome = daily_run(spark, args.source, warehouse)
    else:
        csv_refresh(spark, args.source, warehouse)
        report = validate_star(spark, default_rules(spark), warehouse)
        outcome = verdict(spark, warehouse.written_rows["fact_orders"], report, warehouse)
    return 0 if outcome.first()["status"] == "SUCCESS" else 1


if __name__ == "__main__":
    sys.exit(main())


# DuckDB SQL over a view named order_lines giving the load audit.
def _row_count_audit_sql() -> str:
    from tillroll.operators.fact import DIM_CUSTOMERS_SQL, DIM_GEOGRAPHY_SQL, DIM_PRODUCTS_SQL, FACT_ORDERS_SQL
    from tillroll.operators.reports import REVENUE_BY_REGION_SQL, TOP_PRODUCTS_SQL

    counted = [("raw_rows", "SELECT * FROM order_lines"), ("fact_rows", FACT_ORDERS_SQL),
               ("customer_rows", DIM_CUSTOMERS_SQL), ("product_rows", DIM_PRODUCTS_SQL),
               ("geography_rows", DIM_GEOGRAPHY_SQL), ("region_view_rows", REVENUE_BY_REGION_SQL),
               ("top_products_view_rows", TOP_PRODUCTS_SQL)]
    parts = [f"SELECT '{item}' AS item, COUNT(*) AS value FROM ({sql})" for item, sql in counted]
    parts.insert(1, "SELECT 'raw_columns' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM (DESCRIBE order_lines)")
    return " UNION ALL ".join(parts)


ROW_COUNT_AUDIT_SQL = _row_count_audit_sql()


# DuckDB SQL for the rule-driven checks, over views named order_lines and check_rules.
def _checks_sql(stage: str) -> str:
    from tillroll.operators.fact import (
        BUSINESS_COLUMNS, CUSTOMER_COLUMNS, DIM_CUSTOMERS_SQL, DIM_GEOGRAPHY_SQL, DIM_PRODUCTS_SQL,
        FACT_ORDERS_SQL, GEOGRAPHY_COLUMNS, PRODUCT_COLUMNS, _sql_measure_or_null, _sql_null_tokens,
    )
    from tillroll.operators.reports import (
        CUSTOMER_SEGMENTS_SQL, MONTHLY_SALES_SQL, REVENUE_BY_REGION_SQL, TOP_PRODUCTS_SQL,
    )

    landed = ("row_id",) + BUSINESS_COLUMNS + ("loaded_at",)
    if stage == "raw":
        text = [c for c in landed if c not in ("row_id", "loaded_at")]
        raw_sql = "SELECT " + ", ".join(
            _sql_null_tokens(c) + f" AS {c}" if c in text else c for c in landed) + " FROM order_lines"
        relations = {"order_lines": (raw_sql, landed, ("row_id",))}
    else:
        fact_cols = landed + ("year", "month", "year_month")
        relations = {
            "fact_orders": (FACT_ORDERS_SQL, fact_cols, ("row_id", "sales", "quantity", "discount", "profit", "year", "month")),
            "dim_customers": (DIM_CUSTOMERS_SQL, CUSTOMER_COLUMNS, ()),
            "dim_products": (DIM_PRODUCTS_SQL, PRODUCT_COLUMNS, ()),
            "dim_geography": (DIM_GEOGRAPHY_SQL, GEOGRAPHY_COLUMNS, ()),
            "vw_revenue_by_region": (REVENUE_BY_REGION_SQL, ("region", "total_sales", "total_profit", "order_count"),
                                     ("total_sales", "total_profit", "order_count")),
            "vw_mom_growth": (MONTHLY_SALES_SQL, ("year_month", "monthly_sales", "monthly_profit", "orders"),
                              ("monthly_sales", "monthly_profit", "orders")),
            "vw_top_products": (TOP_PRODUCTS_SQL, ("product_name", "category", "sub_category", "total_sales",
                                                   "total_profit", "units_sold"),
                                ("total_sales", "total_profit", "units_sold")),
            "vw_customer_segments": (CUSTOMER_SEGMENTS_SQL, ("segment", "customer_count", "total_sales",
                                                             "avg_order_value", "total_profit"),
                                     ("customer_count", "total_sales", "avg_order_value", "total_profit")),
        }
    ctes, metrics = [], []
    for i, (rel, (sql, cols, numeric)) in enumerate(relations.items()):
        ctes.append(f"rel{i} AS ({sql})")
        metrics.append(f"SELECT '{rel}' AS relation, 'row_count' AS metric, NULL AS lc, CAST(COUNT(*) AS DOUBLE) AS v FROM rel{i}")
        for c in cols:
            text = f"CAST({c} AS VARCHAR)"
            usable = f"({_sql_measure_or_null(text)}) IS NOT NULL AND TRY_CAST(trim({text}) AS DECIMAL(38,10)) >= 0"
            metrics.append(f"SELECT '{rel}', 'null_count', '{c}', CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) FROM rel{i}")
            metrics.append(f"SELECT '{rel}', 'negative_or_bad_count', '{c}', "
                           f"CAST(COUNT(*) FILTER (WHERE NOT COALESCE({usable}, false)) AS DOUBLE) FROM rel{i}")
            metrics.append(f"SELECT '{rel}', 'has_column', '{c}', 1.0")
        for c in numeric:
            metrics.append(f"SELECT '{rel}', 'sum', '{c}', CAST(SUM({c}) AS DOUBLE) FROM rel{i}")
    names = ", ".join(f"('{r}')" for r in relations)
    return f"""
WITH {", ".join(ctes)},
metrics AS ({" UNION ALL ".join(metrics)}),
known AS (SELECT * FROM (VALUES {names}) t(relation)),
r AS (SELECT * FROM check_rules WHERE enabled AND stage = '{stage}'),
j AS (SELECT r.*,
             r.relation IN (SELECT relation FROM known) AS rel_ok,
             r.column_name IS NULL OR EXISTS (SELECT 1 FROM metrics k WHERE k.metric = 'has_column'
                 AND k.relation = r.relation AND k.lc = lower(r.column_name)) AS col_ok,
             (SELECT MAX(m.v) FROM metrics m WHERE m.relation = r.relation AND m.metric = r.metric
                 AND m.lc IS NOT DISTINCT FROM lower(r.column_name)) AS mv
      FROM r),
v AS (SELECT rule_id, description, comparator, threshold, metric, rel_ok, col_ok,
             CASE WHEN NOT rel_ok THEN NULL WHEN metric = 'has_column' THEN CASE WHEN col_ok THEN 1.0 ELSE 0.0 END
                  WHEN NOT col_ok THEN NULL ELSE mv END AS value
      FROM j)
SELECT rule_id, description, value,
       CASE WHEN NOT rel_ok OR (metric <> 'has_column' AND NOT col_ok) THEN 'ERROR'
            WHEN value IS NULL THEN 'FAIL'
            WHEN comparator NOT IN ('>', '>=', '==', '<=', '<', '!=') THEN 'ERROR'
            WHEN CASE comparator WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
                      WHEN '==' THEN value = threshold WHEN '<=' THEN value <= threshold
                      WHEN '<' THEN value < threshold ELSE value <> threshold END THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM v"""


RAW_SALES_CHECKS_SQL = _checks_sql("raw")
STAR_VALIDATION_RUN_SQL = _checks_sql("post_load")
DAILY_REFRESH_AND_GATE_SQL = f"""
WITH c AS ({STAR_VALIDATION_RUN_SQL})
SELECT (SELECT COUNT(*) FROM order_lines) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS checks_passed,
       CAST(COUNT(*) FILTER (WHERE status <> 'PASS') AS BIGINT) AS checks_failed,
       CASE WHEN COUNT(*) FILTER (WHERE status <> 'PASS') = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM c"""
