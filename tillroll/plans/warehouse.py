"""Published tables and report views in the session catalog.

Every load of a table is written to a new folder and registered under a name of
its own. The name that readers use is a view of the latest load, so a refresh
writes everything first and then switches the views; a load that fails, at any
point before that, leaves readers with the previous tables. No files of earlier
loads are deleted (retention is left to the operator).

Restated rows of the fact lie in a small table beside its latest load. It is
partitioned by merge and year, and adding a merge is a single catalog step.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.known_ids import mark_possible_sql, possible_rows
from tillroll.operators.fact import PRODUCT_COLUMNS

VIEW_SQL = {
    "vw_revenue_by_region": """
SELECT region, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit, COUNT(DISTINCT order_id) AS order_count
FROM {fact} GROUP BY region ORDER BY total_sales DESC, region ASC NULLS FIRST""",
    "vw_mom_growth": """
SELECT year_month, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS monthly_sales,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS monthly_profit, COUNT(DISTINCT order_id) AS orders
FROM {fact} GROUP BY year_month ORDER BY year_month""",
    "vw_top_products": """
WITH f AS (SELECT product_name, SUM(sales) AS s, SUM(profit) AS p, SUM(quantity) AS q
           FROM {fact} GROUP BY product_name),
     d AS (SELECT product_name, COUNT(*) AS k, MIN(STRUCT(category, sub_category)) AS pair
           FROM {products} WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT f.product_name, d.pair.category AS category, d.pair.sub_category AS sub_category,
       CAST(ROUND(f.s * COALESCE(d.k, 1), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(f.p * COALESCE(d.k, 1), 2) AS DOUBLE) AS total_profit,
       CAST(f.q * COALESCE(d.k, 1) AS DOUBLE) AS units_sold
FROM f LEFT JOIN d ON f.product_name = d.product_name
ORDER BY total_sales DESC, product_name ASC NULLS FIRST LIMIT 50""",
    "vw_customer_segments": """
SELECT segment, COUNT(DISTINCT customer_id) AS customer_count,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(CAST(SUM(sales) AS DECIMAL(28,4)) / COUNT(sales), 2) AS DOUBLE) AS avg_order_value,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit
FROM {fact} GROUP BY segment""",
}

STAR_TABLES = ("fact_orders", "dim_customers", "dim_products", "dim_geography")


# A task keeps so many partitions' files open at once. Up to that number it writes rows
# as they come; only beyond it are they sorted by partition first, which spills whole tables.
FILES_PER_TASK = 16


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write to ``most`` partitions at a time without sorting its rows."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, max(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


class SalesWarehouse:
    """Tables and views of one sales star, stored under ``root`` and named in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "sales"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.written_rows: dict[str, int] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_database'")

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str) -> "SalesWarehouse":
        """A warehouse of its own for one run: a new folder under the session's
        checkpoint root and a database named after it, so concurrent runs never
        replace each other's tables."""
        from tillroll.session import new_work_dir
        root = new_work_dir(spark, purpose)
        return cls(spark, root, database=f"{purpose}_{root.rsplit('-', 1)[-1]}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def new_location(self, table: str) -> str:
        return f"{self.root}/{table}/load-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, table: str, partition_by: str | None = None) -> str:
        """Write ``df`` as a new load of ``table`` that no reader sees yet; returns the load's own table name.

        The row count is observed during the write (no second pass) and kept
        in ``written_rows``.
        """
        location = self.new_location(table)
        observed = Observation(f"rows_{table}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with open_files(self.spark, FILES_PER_TASK):
            writer.parquet(location)
        self.written_rows[table] = observed.get["rows"]
        load = f"{table}_{location.rsplit('-', 1)[-1]}"
        parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.name(load)} ({_ddl(df)}) USING parquet{parts} LOCATION '{location}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {self.name(load)} RECOVER PARTITIONS")
        return load

    def switch(self, table: str, load: str, columns: list[str]) -> None:
        """Let readers of ``table`` see ``load`` from now on."""
        names = ", ".join(f"`{c}`" for c in columns)
        self._replace_view(table, load, f"SELECT {names} FROM {self.name(load)}")

    def _replace_view(self, table: str, load: str, sql: str) -> None:
        if self.exists(table) and self.spark.catalog.getTable(f"{self.database}.{table}").tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {self.name(table)}")  # from before loads had names of their own
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} TBLPROPERTIES ('load' = '{load}') AS {sql}")

    def latest_load(self, table: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('load')").first()["value"]

    def publish(self, df: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as a new load of ``table`` and switch readers to it."""
        self.switch(table, self.write(df, table, partition_by), df.columns)
        return self.table(table)

    def loaded_fact(self) -> DataFrame:
        """The fact as its latest load wrote it, before any restatement."""
        return self.table(self.latest_load("fact_orders"), self.fact().columns)

    def _restated_name(self) -> str:
        return self.latest_load("fact_orders").replace("fact_orders_", "fact_restated_")

    def restated_ids(self) -> DataFrame | None:
        """row_ids that merges into the latest load have settled so far; None before the first merge."""
        return self.table(self._restated_name()).select("row_id") if self.exists(self._restated_name()) else None

    def repeats_settled(self) -> bool:
        """Whether row_ids that the latest load of the fact has several times count once already."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(self.latest_load('fact_orders'))}")
        return not properties.where("key = 'repeats_settled'").isEmpty()

    def note_repeats_settled(self) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(self.latest_load('fact_orders'))} SET TBLPROPERTIES ('repeats_settled' = 'true')")

    def rows_to_restate(self, column: str, ids: DataFrame) -> DataFrame:
        """The fact rows as they stand whose ``column`` is in ``ids``, and a few others.

        The view of a restated fact reads the loaded rows twice, to shuffle few of them. Here few are left at once, so one reading does.
        """
        loaded = possible_rows(self.loaded_fact(), column, ids)
        if not self.exists(self._restated_name()):
            return loaded
        restated = self.table(self._restated_name()).select("row_id", "year")
        as_loaded = loaded.join(restated, (loaded["row_id"] == restated["row_id"]) & loaded["year"].eqNullSafe(restated["year"]), "left_anti")
        last = self.spark.sql(self._last_restated_sql(self.name(self._restated_name()), loaded.columns))
        return as_loaded.union(possible_rows(last, column, ids))

    def merge_rows(self, rows: DataFrame, years_as_loaded: bool = False, years_noted: bool = False) -> DataFrame:
        """Let ``rows`` (fact columns and ``gone``) stand for all fact rows with their row_ids.

        A row that is ``gone`` has no successor. The rows are written first and
        then join the fact in one catalog step: a merge that stops before it
        has no effect and can simply run again.

        Restated rows are stored by year. Where a row moves to another year, the
        merge also notes in each year that held it that it is gone from there, so
        every year can be read by itself. ``years_as_loaded`` says that all rows are in
        the year they were loaded in, so that only earlier merges have to be searched.
        ``years_noted`` says that ``rows`` has those notes already. Returns the rows as written.
        """
        load, restated, columns = self.latest_load("fact_orders"), self._restated_name(), self.fact().columns
        if not self.exists(restated):
            self.spark.sql(f"CREATE TABLE {self.name(restated)} ({_ddl(rows.drop('year'))}, merge bigint, year bigint) "
                           f"USING parquet PARTITIONED BY (merge, year) LOCATION '{self.new_location(restated)}'")
        self._replace_view("fact_orders", load, self._restated_fact_sql(load, restated, columns))
        merges = self.spark.sql(f"SHOW PARTITIONS {self.name(restated)}").select(
            F.max(F.regexp_extract("partition", r"merge=(\d+)", 1).cast("long"))).first()[0]
        location = self.new_location(restated)
        rows.write.mode("errorifexists").partitionBy("year").parquet(location)
        written = self.spark.read.schema(rows.schema).parquet(location)
        if not years_noted:
            self._left_years(written, years_as_loaded).write.mode("append").partitionBy("year").parquet(location)
            written = self.spark.read.schema(rows.schema).parquet(location)
        years = [r["year"] for r in written.select("year").distinct().collect()]
        if years:
            added = " ".join(f"PARTITION (merge = {(merges or 0) + 1}, year = {'NULL' if y is None else y}) LOCATION "
                             f"'{location}/year={'__HIVE_DEFAULT_PARTITION__' if y is None else y}'" for y in years)
            self.spark.sql(f"ALTER TABLE {self.name(restated)} ADD {added}")
        return written

    def _left_years(self, written: DataFrame, years_as_loaded: bool) -> DataFrame:
        """A row that is gone for every year that has held one of the ``written`` row_ids and doesn't any more."""
        held = self.table(self._restated_name()).select("row_id", "year")
        if not years_as_loaded:
            held = held.union(self.loaded_fact().select("row_id", "year"))
        now = written.select(F.col("row_id").alias("id"), F.col("year").alias("now"))
        left = possible_rows(held, "row_id", now.select("id")).join(now, F.col("row_id") == F.col("id"), "left_semi").join(
            now, (F.col("row_id") == F.col("id")) & F.col("year").eqNullSafe(F.col("now")), "left_anti").distinct()
        return left.select("row_id", "year", F.lit(True).alias("gone"))

    def _restated_fact_sql(self, load: str, restated: str, columns: list[str]) -> str:
        """The loaded fact with restated rows in place of its own, in a form that lets a filter on year prune both.

        Only rows that may be restated go into the join, so the others are read but never shuffled.
        """
        names = ", ".join(f"`{c}`" for c in columns)
        loaded, restated = self.name(load), self.name(restated)
        marked = mark_possible_sql(loaded, restated, "row_id", "year")
        return f"""
SELECT {names} FROM ({marked}) WHERE NOT possible
UNION ALL SELECT {names} FROM (SELECT * FROM ({marked}) WHERE possible) l
LEFT ANTI JOIN {restated} r ON l.row_id = r.row_id AND l.year = r.year
UNION ALL SELECT {names} FROM {loaded} l LEFT ANTI JOIN (SELECT row_id FROM {restated} WHERE year IS NULL) r
ON l.row_id = r.row_id WHERE l.year IS NULL
UNION ALL {self._last_restated_sql(restated, columns)}"""

    def _last_restated_sql(self, restated: str, columns: list[str]) -> str:
        """The restated rows that are in the fact, as the last merge of each left them."""
        fields = ", ".join(f"`{c}`" for c in columns if c != "year")
        return f"""SELECT {", ".join("year" if c == "year" else f"last.`{c}`" for c in columns)}
FROM (SELECT year, MAX_BY(STRUCT(gone, {fields}), merge) AS last FROM {restated} GROUP BY year, row_id)
WHERE NOT last.gone"""

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str, columns: list[str] | None = None) -> DataFrame:
        """A table or view by name; ``columns`` restores the written column order."""
        df = self.spark.table(self.name(table))
        return df.select(*columns) if columns else df

    def publish_views(self) -> None:
        """Create or replace the four report views over the published tables."""
        for view, sql in VIEW_SQL.items():
            text = sql.format(fact=self.name("fact_orders"), products=self.name("dim_products"))
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {text}")

    def fact(self) -> DataFrame:
        """The fact with all restatements merged so far."""
        return self.table("fact_orders")

    def products(self) -> DataFrame:
        return self.table("dim_products", list(PRODUCT_COLUMNS))


def register_session_views(spark: SparkSession, fact: DataFrame, products: DataFrame) -> None:
    """The four report views as session (temporary) views over unpublished frames.

    Lets a dashboard read the views by name without writing the star first.
    """
    fact.createOrReplaceTempView("session_fact_orders")
    products.createOrReplaceTempView("session_dim_products")
    for view, sql in VIEW_SQL.items():
        text = sql.format(fact="session_fact_orders", products="session_dim_products")
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {text}")


def read_report(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A published report view or table by name, as a dashboard or BI tool reads it."""
    return spark.table(f"`{database}`.`{name}`" if database else name)
