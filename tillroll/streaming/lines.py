"""Landed order lines as a stream: the incremental fact, dimensions and live reports.

The fact uses Spark's file sink, whose commit log makes each micro-batch's
files visible exactly once, so a restart from the checkpoint neither loses nor
repeats lines. No watermark is set: a line landing 400 days after its order
date is cleaned and appended to its order year like any other. A micro-batch's
dimension tuples are compared with the dimension so far, and only new ones are
added, so no second copy of a dimension is kept as streaming state.

The live region and month reports keep, per batch, the batch's partial sums
and how many new orders it brought, which the state store tells; the report is
their roll-up, published again after every batch.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.cleaning import round_money
from tillroll.operators.fact import CUSTOMER_COLUMNS, GEOGRAPHY_COLUMNS, PRODUCT_COLUMNS, build_fact
from tillroll.streaming.ledger import BatchLedger
from tillroll.streaming.landing import landed_files
from tillroll.streaming.schemas import ORDER_LINES_SCHEMA

DIMENSIONS = {
    "dim_customers": CUSTOMER_COLUMNS,
    "dim_products": PRODUCT_COLUMNS,
    "dim_geography": GEOGRAPHY_COLUMNS,
}


def order_lines_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                       bytes_per_batch: int | None = None) -> DataFrame:
    """Order line files landing in ``landing`` as a stream, oldest files first."""
    return landed_files(spark, landing, ORDER_LINES_SCHEMA, files_per_batch, bytes_per_batch)


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = None,
               available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()


def start_fact_load(lines: DataFrame, fact_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean each landed line and append it to the fact, partitioned by order year."""
    return _file_sink(build_fact(lines), fact_path, checkpoint, "year", available_now)


def start_dimension_loads(lines: DataFrame, root: str, checkpoint_root: str,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Append each dimension tuple the first time it appears (NULLs equal, text exact)."""
    ledger = BatchLedger(lines.sparkSession, root)

    def add_new(batch: DataFrame, batch_id: int) -> None:
        fact = build_fact(batch)
        for name, columns in DIMENSIONS.items():
            found, known = fact.select(*columns).distinct(), ledger.read(name, _text_schema(columns))
            same = [found[c].eqNullSafe(known[c]) for c in columns]
            ledger.write(found.join(known, same, "left_anti"), name, batch_id)

    writer = lines.writeStream.foreachBatch(add_new).option("checkpointLocation", f"{checkpoint_root}/dimensions")
    return [(writer.trigger(availableNow=True) if available_now else writer).start()]


def _text_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{c} string" for c in columns)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The streamed fact (committed files only), columns in fact order."""
    df = spark.read.parquet(fact_path)
    cols = [c for c in df.columns if c != "year"]
    at = cols.index("month")
    return df.select(*cols[:at], "year", *cols[at:])


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    return BatchLedger(spark, root).read(name, _text_schema(DIMENSIONS[name]))


class LiveRevenueReport:
    """Sales, profit and distinct orders per key, kept current batch by batch.

    Two streaming queries share the source. One adds each batch's partial sums
    to a batch ledger. The other keeps the distinct (key, order_id) pairs in the
    streaming state store and adds to the ledger how many of a batch's pairs
    are new. Neither reads earlier lines or pairs again, only the ledger's few
    rows per batch. Both publish the report after each batch, one at a time, so
    whichever ends last publishes the exact report.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, names: tuple[str, str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.names = names
        self.ledger = BatchLedger(spark, f"{self.root}/ledger")
        self._sums_schema = f"{key} string, _sales decimal(38,4), _profit decimal(38,4)"
        self._orders_schema = f"{key} string, _orders long"
        self._published_schema = f"{key} string, {names[0]} double, {names[1]} double, {names[2]} long"
        self._publishing = threading.Lock()

    def apply_sums(self, batch: DataFrame, batch_id: int) -> None:
        fact = build_fact(batch)
        sums = fact.groupBy(self.key).agg(F.sum("sales").cast("decimal(38,4)").alias("_sales"),
                                          F.sum("profit").cast("decimal(38,4)").alias("_profit"))
        self.ledger.write(sums, "sums", batch_id)
        self.publish()

    def apply_orders(self, pairs: DataFrame, batch_id: int) -> None:
        """Count the pairs of a batch, none of which any earlier batch had."""
        self.ledger.write(pairs.groupBy(self.key).agg(F.count(F.lit(1)).alias("_orders")), "orders", batch_id)
        self.publish()

    def publish(self) -> None:
        with self._publishing:
            self.ledger.write(self.report(), "report", len(self.ledger.committed_paths("report")))

    def published(self) -> DataFrame:
        """The report as it was last published."""
        return self.ledger.read("report", self._published_schema, last=True)

    def report(self) -> DataFrame:
        sales, profit, orders = self.names
        sums = self.ledger.read("sums", self._sums_schema).groupBy(self.key).agg(
            F.sum("_sales").alias("_s"), F.sum("_profit").alias("_p"))
        counts = self.ledger.read("orders", self._orders_schema).groupBy(self.key).agg(F.sum("_orders").alias("_n"))
        s, c = sums.alias("s"), counts.alias("c")
        return s.join(c, F.col(f"s.{self.key}").eqNullSafe(F.col(f"c.{self.key}")), "left").select(
            F.col(f"s.{self.key}").alias(self.key), round_money("_s").alias(sales), round_money("_p").alias(profit),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(orders))

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
        pairs = (build_fact(lines).where(F.col("order_id").isNotNull()).select(self.key, "order_id")
                 .dropDuplicates([self.key, "order_id"]))
        # a batch function is handed every column of its stream, needed or not, so the others go before
        money = lines.select(self.key if self.key in lines.columns else "order_date", "sales", "profit")
        queries = []
        for rows, apply, name in ((pairs, self.apply_orders, "pairs"), (money, self.apply_sums, "sums")):
            writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", f"{checkpoint}/{name}")
            queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
        return queries


def region_revenue_report(spark: SparkSession, root: str) -> LiveRevenueReport:
    return LiveRevenueReport(spark, root, "region", ("total_sales", "total_profit", "order_count"))


def monthly_sales_report(spark: SparkSession, root: str) -> LiveRevenueReport:
    return LiveRevenueReport(spark, root, "year_month", ("monthly_sales", "monthly_profit", "orders"))
