"""The sales star: one fact row per raw order line, and three dimensions.

The fact keeps every input row and column (repeated rows stay repeated), with
NA tokens read as NULL, dates parsed, measures made exact decimals (0 when
unusable) and calendar columns appended. Cleaning is a single narrow
projection; the dimensions are whole-tuple distincts, which Spark runs as a
partial (map-side) aggregate followed by one shuffle, so a hot customer or
product collapses before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from tillroll.functions.cleaning import (
    DATE_COLUMNS,
    MEASURE_COLUMNS,
    MONEY,
    NA_TOKENS,
    null_tokens,
    parse_date,
    parse_measure,
    year_month,
)

# The business columns of an order line, in export order.
BUSINESS_COLUMNS = (
    "order_id", "order_date", "ship_date", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit", "ship_mode",
)
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category")
GEOGRAPHY_COLUMNS = ("postal_code", "city", "state", "region", "country")
# Text that the fact keeps even where it reads like a missing value.
AS_LANDED = ("ship_mode",)
CALENDAR_COLUMNS = ("year", "month", "year_month")


def select_present(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Project the listed columns that exist, in list order."""
    present = [c for c in columns if c in df.columns]
    return df.select(*present)


def clean_text_columns(raw: DataFrame) -> DataFrame:
    """Every string column with NA tokens as NULL; other columns unchanged."""
    return raw.select(*[
        null_tokens(name).alias(name) if isinstance(raw.schema[name].dataType, StringType) else F.col(name)
        for name in raw.columns
    ])


def _clean_column(raw: DataFrame, name: str):
    dtype = raw.schema[name].dataType
    c = F.col(name)
    if name in DATE_COLUMNS:
        if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
            return c.cast("date").alias(name)
        return parse_date(null_tokens(c)).alias(name)
    if name in MEASURE_COLUMNS:
        if not isinstance(dtype, StringType):
            return F.coalesce(c.try_cast(MONEY), F.lit(0).cast(MONEY)).alias(name)
        return parse_measure(null_tokens(c)).alias(name)
    if isinstance(dtype, StringType) and name not in AS_LANDED:
        return null_tokens(c).alias(name)
    return c


def build_fact(raw: DataFrame) -> DataFrame:
    """Clean raw order lines into fact rows; one output row per input row.

    Columns the input lacks are skipped; any other column passes through.
    Dates and measures that are already typed are cast rather than parsed.
    year, month and year_month (NaT for a missing order date) are appended.
    """
    fact = raw.select(*[_clean_column(raw, name) for name in raw.columns])
    return add_calendar(fact) if "order_date" in fact.columns else fact


def add_calendar(df: DataFrame) -> DataFrame:
    """Append year and month of order_date (NULL when it is NULL) and year_month (NaT then)."""
    return df.withColumns({
        "year": F.year("order_date").cast("long"),
        "month": F.month("order_date").cast("long"),
        "year_month": year_month("order_date"),
    })


def dim_customers(fact: DataFrame) -> DataFrame:
    """Distinct customer id, name and segment tuples; an id can repeat."""
    return select_present(fact, CUSTOMER_COLUMNS).distinct()


def dim_products(fact: DataFrame) -> DataFrame:
    """Distinct product id, name, category and sub-category tuples."""
    return select_present(fact, PRODUCT_COLUMNS).distinct()


def dim_geography(fact: DataFrame) -> DataFrame:
    """Distinct postal code, city, state, region and country tuples."""
    return select_present(fact, GEOGRAPHY_COLUMNS).distinct()


def join_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines left-joined to the product dimension on exact product name.

    The line's own product_id, category and sub_category are replaced by the
    dimension's. A name shared by k dimension rows yields k rows per line; a
    NULL or unmatched name yields one row with NULL dimension attributes; lines
    without a name bypass the join, which would bring them all to one task.
    Catalyst picks broadcast or sort-merge from the runtime size of the
    dimension (adaptive execution), so no hint is forced here.
    """
    lines = fact.drop("product_id", "category", "sub_category")
    dim = products.where(F.col("product_name").isNotNull()).select(
        "product_name", "product_id", "category", "sub_category")
    nameless = lines.where(F.col("product_name").isNull())
    return lines.where(F.col("product_name").isNotNull()).join(dim, "product_name", "left").unionByName(
        nameless, allowMissingColumns=True)


# DuckDB SQL over a view named order_lines giving the same fact, used to test
# build_fact and every report built on it.
def _sql_null_tokens(col: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in NA_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _sql_date(col: str) -> str:
    t = f"trim({_sql_null_tokens(col)})"
    return (
        f"COALESCE(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def _sql_measure_or_null(col: str) -> str:
    t = f"trim({_sql_null_tokens(col)})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,4)) END"
    )


def _sql_measure(col: str) -> str:
    return f"COALESCE({_sql_measure_or_null(col)}, CAST(0 AS DECIMAL(18,4)))"


def _sql_fact_select(source: str, leading: tuple[str, ...], trailing: tuple[str, ...]) -> str:
    items = list(leading)
    for name in BUSINESS_COLUMNS:
        if name in DATE_COLUMNS:
            items.append(f"{_sql_date(name)} AS {name}")
        elif name in MEASURE_COLUMNS:
            items.append(f"{_sql_measure(name)} AS {name}")
        elif name in AS_LANDED:
            items.append(name)
        else:
            items.append(f"{_sql_null_tokens(name)} AS {name}")
    items.extend(trailing)
    inner = f"SELECT {', '.join(items)} FROM {source}"
    return (
        "SELECT *, CAST(year(order_date) AS BIGINT) AS year, CAST(month(order_date) AS BIGINT) AS month, "
        f"COALESCE(strftime(order_date, '%Y-%m'), 'NaT') AS year_month FROM ({inner})"
    )


FACT_ORDERS_SQL = _sql_fact_select("order_lines", ("row_id",), ("loaded_at",))



def sql_cents_div(num: str, den: str) -> str:
    """DuckDB: ``num`` (at most four decimals) divided by a positive whole ``den``,
    rounded half-up to cents exactly (DuckDB would divide decimals as doubles)."""
    units = f"CAST(({num}) * 10000 AS HUGEINT)"
    return (f"CAST(sign({units}) * ((abs({units}) * 2 + ({den}) * 100) // (({den}) * 200)) AS DOUBLE) / 100")


def over_fact(body: str) -> str:
    """DuckDB SQL ``body`` run over the fact, which it names fact_orders."""
    return f"WITH fact_orders AS ({FACT_ORDERS_SQL}) {body}"


DIM_CUSTOMERS_SQL = f"SELECT DISTINCT customer_id, customer_name, segment FROM ({FACT_ORDERS_SQL})"
DIM_PRODUCTS_SQL = f"SELECT DISTINCT product_id, product_name, category, sub_category FROM ({FACT_ORDERS_SQL})"
DIM_GEOGRAPHY_SQL = f"SELECT DISTINCT postal_code, city, state, region, country FROM ({FACT_ORDERS_SQL})"
FACT_PRODUCT_NAME_JOIN_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
p AS (SELECT DISTINCT product_id, product_name, category, sub_category FROM f WHERE product_name IS NOT NULL)
SELECT f.row_id, f.product_name, p.product_id, p.category, p.sub_category, f.sales, f.quantity, f.profit
FROM f LEFT JOIN p ON f.product_name = p.product_name
"""
# The fact with its dates as text, as it is exported.
FACT_WITH_TEXT_DATES_SQL = over_fact("""
SELECT * REPLACE (strftime(order_date, '%Y-%m-%d') AS order_date, strftime(ship_date, '%Y-%m-%d') AS ship_date) FROM fact_orders""")
