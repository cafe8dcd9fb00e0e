"""Dimensions that hold each id once, with the attributes it has now.

Customers move between segments and products are renamed, so the distinct
tuples of the fact repeat an id. Here every attribute is settled by itself, from
the latest line that has it; a join by id then never multiplies lines, and past
sales report under today's attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.fact import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, over_fact

LINE_COLUMNS = ("row_id", "order_id", "order_date", *CUSTOMER_COLUMNS, "region", *PRODUCT_COLUMNS,
                "sales", "quantity", "discount", "profit", "year", "month")


def current_attributes(fact: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per non-null id, the first of ``columns``, with its latest known value of each other one.

    Of lines landed at the same time the largest ``row_id`` counts. An attribute
    that no line of the id has is NULL. Every task sends one row per id, however
    many lines an id has.
    """
    key, *attributes = columns
    landed = F.struct("loaded_at", "row_id")
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull(), landed)).alias(c) for c in attributes))


def under_current_attributes(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact line once, described by the two dimensions; a line without an id has no attributes."""
    lines = fact.drop(*CUSTOMER_COLUMNS[1:], *PRODUCT_COLUMNS[1:])
    return lines.join(customers, "customer_id", "left").join(products, "product_id", "left").select(*LINE_COLUMNS)


def _latest_sql(columns: tuple[str, ...]) -> str:
    key, *attributes = columns
    latest = ", ".join(f"arg_max({c}, {{'t': loaded_at, 'r': row_id}}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in attributes)
    return f"SELECT {key}, {latest} FROM fact_orders WHERE {key} IS NOT NULL GROUP BY {key}"


# DuckDB SQL over a view named order_lines.
CONFORMED_STAR_SQL = over_fact(f"""
SELECT f.row_id, f.order_id, f.order_date, f.customer_id, c.customer_name, c.segment, f.region, f.product_id,
       p.product_name, p.category, p.sub_category, f.sales, f.quantity, f.discount, f.profit, f.year, f.month
FROM fact_orders f LEFT JOIN ({_latest_sql(CUSTOMER_COLUMNS)}) c ON f.customer_id = c.customer_id
LEFT JOIN ({_latest_sql(PRODUCT_COLUMNS)}) p ON f.product_id = p.product_id""")
