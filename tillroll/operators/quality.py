"""Data-quality reports and rule-driven checks.

Checks are data: each rule names a relation, a metric, a column, a
comparator and a threshold. All rules on one relation are evaluated in one
aggregate (one scan); if that aggregate fails, its rules are retried one by
one so a single bad rule is reported as ERROR without hiding the others.
Only the small report (one row per rule) reaches the driver.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillroll.operators.fact import _sql_date, _sql_measure_or_null, _sql_null_tokens, over_fact
from tillroll.functions.cleaning import (
    DATE_COLUMNS,
    MEASURE_COLUMNS,
    NA_TOKENS,
    is_usable_date_text,
    is_usable_measure_text,
    null_tokens,
    parse_date,
)
from tillroll.functions.known_ids import possible_rows

log = logging.getLogger(__name__)

COMPARATORS: dict[str, Callable[[float, float], bool]] = {
    ">": operator.gt, ">=": operator.ge, "==": operator.eq, "<=": operator.le, "<": operator.lt, "!=": operator.ne,
}

REPORT_SCHEMA = StructType([
    StructField("rule_id", LongType()), StructField("description", StringType()),
    StructField("value", DoubleType()), StructField("status", StringType()),
])


class QualityGateError(RuntimeError):
    """Raised when a check run has any check that did not pass."""


def _metric(metric: str, column: str | None) -> Column:
    if metric == "row_count":
        return F.count(F.lit(1))
    if metric == "null_count":
        return F.count_if(F.col(column).isNull())
    if metric == "sum":
        return F.sum(column)
    if metric == "negative_or_bad_count":
        t = F.trim(F.col(column))
        number = F.when(is_usable_measure_text(t), t.try_cast("decimal(38,10)"))
        return F.count_if(~F.coalesce(number >= 0, F.lit(False)))
    raise ValueError(f"unknown metric {metric!r}")


def _resolve(df: DataFrame, column: str | None) -> str | None:
    if column is None:
        return None
    by_lower = {c.lower(): c for c in df.columns}
    return by_lower.get(column.lower())


_ERROR = object()


def evaluate_rules(spark: SparkSession, rules: list[Mapping], relations: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> DataFrame:
    """Run every rule against its relation and report value and verdict.

    ``relations`` maps a relation name to a DataFrame or to a function
    returning one (a missing relation may raise). A rule on a missing
    relation or column is ERROR with a NULL value; a NULL value fails.
    """
    results: dict[int, tuple] = {}
    by_relation: dict[str, list[Mapping]] = {}
    for r in rules:
        by_relation.setdefault(r["relation"], []).append(r)
    for name, group in by_relation.items():
        df = None
        source = relations.get(name)
        try:
            df = source() if callable(source) else source
        except Exception as exc:
            log.error("relation %s unavailable: %s", name, exc)
        if df is None:
            for r in group:
                results[r["rule_id"]] = (r["rule_id"], r["description"], None, "ERROR")
            continue
        runnable = []
        for r in group:
            metric = r["metric"]
            if metric == "has_column":
                value = 1.0 if _resolve(df, r["column_name"]) is not None else 0.0
                results[r["rule_id"]] = (r["rule_id"], r["description"], value, _verdict(value, r))
                continue
            column = _resolve(df, r["column_name"])
            if r["column_name"] is not None and column is None:
                results[r["rule_id"]] = (r["rule_id"], r["description"], None, "ERROR")
                continue
            runnable.append((r, column))
        if not runnable:
            continue
        try:
            row = df.agg(*[_metric(r["metric"], c).cast("double").alias(f"m{i}")
                           for i, (r, c) in enumerate(runnable)]).first()
            values = [row[f"m{i}"] for i in range(len(runnable))]
        except Exception:
            values = []
            for r, c in runnable:
                try:
                    values.append(df.agg(_metric(r["metric"], c).cast("double")).first()[0])
                except Exception as exc:
                    log.error("check %s failed to run: %s", r["rule_id"], exc)
                    values.append(_ERROR)
        for (r, _), value in zip(runnable, values):
            if value is _ERROR:
                results[r["rule_id"]] = (r["rule_id"], r["description"], None, "ERROR")
            else:
                results[r["rule_id"]] = (r["rule_id"], r["description"], value, _verdict(value, r))
    rows = [results[r["rule_id"]] for r in rules]
    for rule_id, description, value, status in rows:
        log.info("%s  %s  (=%s)", status, description.strip(), value)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _verdict(value: float | None, rule: Mapping) -> str:
    if value is None:
        return "FAIL"
    cmp = COMPARATORS.get(rule["comparator"])
    if cmp is None:
        return "ERROR"
    return "PASS" if cmp(value, float(rule["threshold"])) else "FAIL"


# The standard checks: four on the raw lines before a load and eleven on the
# published star after it, as (rule_id, stage, relation, metric, column,
# comparator, threshold, description).
DEFAULT_RULES = [
    (1, "raw", "order_lines", "row_count", None, ">", 0.0, "Source has rows"),
    (2, "raw", "order_lines", "has_column", "sales", "==", 1.0, "Source has a sales column"),
    (3, "raw", "order_lines", "null_count", "sales", "==", 0.0, "No missing raw sales"),
    (4, "raw", "order_lines", "negative_or_bad_count", "sales", "==", 0.0, "Raw sales at least zero"),
    (11, "post_load", "fact_orders", "row_count", None, ">", 0.0, "fact_orders has rows"),
    (12, "post_load", "fact_orders", "null_count", "sales", "==", 0.0, "No null sales"),
    (13, "post_load", "fact_orders", "null_count", "order_date", "==", 0.0, "No null order_date"),
    (14, "post_load", "dim_customers", "row_count", None, ">", 0.0, "dim_customers has rows"),
    (15, "post_load", "dim_products", "row_count", None, ">", 0.0, "dim_products has rows"),
    (16, "post_load", "vw_revenue_by_region", "row_count", None, ">", 0.0, "vw_revenue_by_region has rows"),
    (17, "post_load", "vw_mom_growth", "row_count", None, ">", 0.0, "vw_mom_growth has rows"),
    (18, "post_load", "vw_top_products", "row_count", None, ">", 0.0, "vw_top_products has rows"),
    (19, "post_load", "vw_customer_segments", "row_count", None, ">", 0.0, "vw_customer_segments has rows"),
    (20, "post_load", "fact_orders", "sum", "sales", ">", 0.0, "Total sales positive"),
    (21, "post_load", "fact_orders", "row_count", None, ">=", 1000.0, "Row count >= 1000"),
]
RULE_SCHEMA = ("rule_id bigint, stage string, relation string, metric string, column_name string, "
               "comparator string, threshold double, description string, enabled boolean")


def default_rules(spark: SparkSession) -> DataFrame:
    """DEFAULT_RULES as a rule table, all enabled."""
    return spark.createDataFrame([r + (True,) for r in DEFAULT_RULES], RULE_SCHEMA)


def enabled_rules(rules: DataFrame, stage: str) -> list[dict]:
    """The enabled rules of one stage, in rule order (a short control list)."""
    rows = rules.where(F.col("enabled") & (F.col("stage") == stage)).orderBy("rule_id").collect()
    return [r.asDict() for r in rows]


def gate_summary(report: DataFrame) -> DataFrame:
    """Passed and failed (FAIL or ERROR) counts of a check report."""
    return report.agg(F.count_if(F.col("status") == "PASS").alias("checks_passed"),
                      F.count_if(F.col("status") != "PASS").alias("checks_failed"))


def quality_gate(report: DataFrame) -> tuple[int, int]:
    """Log and return (passed, failed); raise QualityGateError when any check did not pass."""
    row = gate_summary(report).first()
    passed, failed = row["checks_passed"], row["checks_failed"]
    log.info("%d of %d data-quality checks passed", passed, passed + failed)
    if failed:
        raise QualityGateError(f"{failed} data-quality checks did not pass")
    return passed, failed


# Line-level reports over the raw (all-text) order lines.

def duplicate_lines(raw: DataFrame) -> DataFrame:
    """row_ids landing more than once, with copies and whether all copies are equal.

    The ids alone tell which ones repeat; only the rows of those are then
    compared. Equal copies collapse map-side, so a row_id's distinct variants
    are counted without comparing rows pairwise.
    """
    repeated = raw.groupBy("row_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("row_id")
    rows = possible_rows(raw, "row_id", repeated)
    variants = rows.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy("row_id")
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("_variants"))
        .where("copies > 1")
        .select("row_id", "copies", (F.col("_variants") == 1).alias("all_equal"))
    )


def daily_landing_quality(raw: DataFrame) -> DataFrame:
    """Per landing day: lines, unusable order dates and sales, missing regions, repeated rows."""
    return (
        raw.groupBy(F.to_date("loaded_at").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_if(parse_date(null_tokens("order_date")).isNull()).alias("bad_order_dates"),
             F.count_if(~is_usable_measure_text(null_tokens("sales"))).alias("bad_sales"),
             F.count_if(null_tokens("region").isNull()).alias("null_regions"),
             F.countDistinct("row_id").alias("_ids"))
        .select("load_date", "lines", "bad_order_dates", "bad_sales", "null_regions",
                (F.col("lines") - F.col("_ids")).alias("repeated_rows"))
    )


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Per date and measure column: values missing, unparseable, or parsed."""
    aggs = []
    for c in DATE_COLUMNS + MEASURE_COLUMNS:
        missing = F.col(c).isNull() | F.col(c).isin(*NA_TOKENS)
        usable = is_usable_date_text(c) if c in DATE_COLUMNS else is_usable_measure_text(c)
        aggs += [F.count_if(missing).alias(f"{c}__missing"),
                 F.count_if(~missing & ~usable).alias(f"{c}__unparseable"),
                 F.count_if(~missing & usable).alias(f"{c}__parsed")]
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__missing").alias("missing"),
                 F.col(f"{c}__unparseable").alias("unparseable"), F.col(f"{c}__parsed").alias("parsed"))
        for c in DATE_COLUMNS + MEASURE_COLUMNS
    ]))
    return wide.select(rows.alias("r")).select("r.*")


QUARANTINE_FIELDS = ("order_id", "order_date", "sales", "quantity", "discount", "profit")


def line_problems(raw: DataFrame) -> Column:
    """The reasons a raw line cannot be used as it stands, in field order (empty when none)."""
    checks = [F.when(null_tokens("order_id").isNull(), F.lit("order_id")),
              F.when(parse_date(null_tokens("order_date")).isNull(), F.lit("order_date"))]
    checks += [F.when(~is_usable_measure_text(null_tokens(m)), F.lit(m)) for m in MEASURE_COLUMNS]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def quarantine_bad_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (quarantined with a reasons column, clean)."""
    tagged = raw.withColumn("reasons", line_problems(raw))
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def ship_before_order(fact: DataFrame) -> DataFrame:
    """Lines shipped before their order date, with how many days early."""
    return (
        fact.where(F.col("ship_date") < F.col("order_date"))
        .select("row_id", "order_id", "order_date", "ship_date",
                F.datediff("order_date", "ship_date").cast("int").alias("days_early"))
    )


def late_line_report(fact: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landing month: lines, undated lines, lines landing more than late_days after their order date."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    return (
        fact.groupBy(F.date_format("loaded_at", "yyyy-MM").alias("load_month"))
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_if(F.col("order_date").isNull()).alias("undated_lines"),
             F.count_if(delay > late_days).alias("late_lines"),
             F.max(delay).cast("long").alias("max_delay_days"))
    )


def order_size_distribution(raw: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... distinct lines (row_ids)."""
    return (
        raw.where(null_tokens("order_id").isNotNull())
        .groupBy(null_tokens("order_id").alias("order_id"))
        .agg(F.countDistinct("row_id").alias("line_count"))
        .groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"))
    )


def orders_with_conflicting_attributes(fact: DataFrame) -> DataFrame:
    """Orders whose lines disagree on order date, customer, segment or region (NULL is a value)."""
    def values(c: str) -> Column:
        return F.countDistinct(F.struct(F.col(c).alias("v")))
    # Lines are first reduced to distinct attribute tuples per order (combined
    # map-side). An order with a single tuple agrees with itself, so the distinct
    # counts, which multiply rows, run over the few others.
    tuples = (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "order_date", "customer_id", "segment", "region")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .withColumn("_tuples", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
        .where("_tuples > 1")
    )
    return (
        tuples.groupBy("order_id")
        .agg(F.sum("_lines").alias("lines"), values("order_date").alias("dates"),
             values("customer_id").alias("customers"), values("segment").alias("segments"),
             values("region").alias("regions"))
        .where((F.col("dates") > 1) | (F.col("customers") > 1) | (F.col("segments") > 1) | (F.col("regions") > 1))
    )


# DuckDB SQL for the reports above, over a view named order_lines.
def _sql_usable(col: str) -> str:
    if col in DATE_COLUMNS:
        return f"({_sql_date(col)}) IS NOT NULL"
    return f"({_sql_measure_or_null(col)}) IS NOT NULL"


DUPLICATE_LINES_SQL = """
WITH v AS (SELECT row_id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM order_lines) GROUP BY row_id),
c AS (SELECT row_id, COUNT(*) AS copies FROM order_lines GROUP BY row_id HAVING COUNT(*) > 1)
SELECT c.row_id, c.copies, v.variants = 1 AS all_equal FROM c JOIN v USING (row_id)"""

DAILY_LANDING_QUALITY_SQL = f"""
SELECT CAST(loaded_at AS DATE) AS load_date, COUNT(*) AS lines,
       CAST(COUNT(*) FILTER (WHERE NOT {_sql_usable('order_date')}) AS BIGINT) AS bad_order_dates,
       CAST(COUNT(*) FILTER (WHERE NOT {_sql_usable('sales')}) AS BIGINT) AS bad_sales,
       CAST(COUNT(*) FILTER (WHERE ({_sql_null_tokens('region')}) IS NULL) AS BIGINT) AS null_regions,
       COUNT(*) - COUNT(DISTINCT row_id) AS repeated_rows
FROM order_lines GROUP BY CAST(loaded_at AS DATE)"""

_TOKENS = ", ".join("'" + t + "'" for t in NA_TOKENS)
UNPARSEABLE_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       CAST(COUNT(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS})) AS BIGINT) AS missing,
       CAST(COUNT(*) FILTER (WHERE NOT ({c} IS NULL OR {c} IN ({_TOKENS})) AND NOT {_sql_usable(c)}) AS BIGINT) AS unparseable,
       CAST(COUNT(*) FILTER (WHERE NOT ({c} IS NULL OR {c} IN ({_TOKENS})) AND {_sql_usable(c)}) AS BIGINT) AS parsed
FROM order_lines"""
    for c in DATE_COLUMNS + MEASURE_COLUMNS)

SHIP_BEFORE_ORDER_SQL = over_fact("""
SELECT row_id, order_id, order_date, ship_date, CAST(date_diff('day', ship_date, order_date) AS INTEGER) AS days_early
FROM fact_orders WHERE ship_date < order_date""")

LATE_LINE_REPORT_SQL = over_fact("""
SELECT strftime(loaded_at, '%Y-%m') AS load_month, COUNT(*) AS lines,
       CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS undated_lines,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', order_date, CAST(loaded_at AS DATE)) > 7) AS BIGINT) AS late_lines,
       CAST(MAX(date_diff('day', order_date, CAST(loaded_at AS DATE))) AS BIGINT) AS max_delay_days
FROM fact_orders GROUP BY strftime(loaded_at, '%Y-%m')""")

ORDER_SIZE_DISTRIBUTION_SQL = f"""
SELECT line_count, COUNT(*) AS orders FROM (
  SELECT {_sql_null_tokens('order_id')} AS oid, COUNT(DISTINCT row_id) AS line_count FROM order_lines
  WHERE ({_sql_null_tokens('order_id')}) IS NOT NULL GROUP BY oid) GROUP BY line_count"""


def _values_sql(c: str) -> str:
    return f"COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"


ORDERS_WITH_CONFLICTING_ATTRIBUTES_SQL = over_fact(f"""
SELECT * FROM (
  SELECT order_id, COUNT(*) AS lines, CAST({_values_sql('order_date')} AS BIGINT) AS dates,
         CAST({_values_sql('customer_id')} AS BIGINT) AS customers, CAST({_values_sql('segment')} AS BIGINT) AS segments,
         CAST({_values_sql('region')} AS BIGINT) AS regions
  FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE dates > 1 OR customers > 1 OR segments > 1 OR regions > 1""")

QUARANTINE_BAD_LINES_SQL = f"""
SELECT row_id, reasons FROM (
  SELECT row_id, list_filter([
    CASE WHEN ({_sql_null_tokens('order_id')}) IS NULL THEN 'order_id' END,
    CASE WHEN NOT {_sql_usable('order_date')} THEN 'order_date' END,
    {", ".join(f"CASE WHEN NOT {_sql_usable(m)} THEN '{m}' END" for m in MEASURE_COLUMNS)}], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines) WHERE len(reasons) > 0"""
