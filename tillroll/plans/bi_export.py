"""The star as files for reporting tools outside Spark: one folder of JSON lines per table or view.

JSON keeps what CSV loses: NULL and empty text stay apart, and any character
survives. Dates are ``yyyy-MM-dd`` text and times keep their microseconds. The files
are compressed with gzip, as JSON repeats every column name in every row. Every
export goes to a new folder and counts from the moment it is entered in the
list of exports, so a reader sees the previous export or the new one, whole.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillroll.functions.cleaning import iso_date
from tillroll.operators.reports import REPORT_VIEWS
from tillroll.plans.warehouse import SalesWarehouse

log = logging.getLogger(__name__)

RELATIONS = ("fact_orders", "dim_customers", "dim_products", *REPORT_VIEWS)
FORMATS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
ROWS_PER_FILE = 500_000  # some 30 MB of order lines; a compressed file can't be split, so one task reads it whole
EXPORTS = "export string, relation string, path string, columns string, exported_at timestamp"


def _dates_as_text(rows: DataFrame) -> DataFrame:
    return rows.select(*(iso_date(f.name).alias(f.name) if isinstance(f.dataType, DateType) else F.col(f.name)
                         for f in rows.schema.fields))


def export_tables(warehouse: SalesWarehouse, folder: str) -> None:
    """Write fact, customers, products and the report views as a new export under ``folder``."""
    spark, export, entries = warehouse.spark, uuid.uuid4().hex[:12], []
    for name in RELATIONS:
        rows, path = _dates_as_text(warehouse.table(name)), f"{folder}/{export}/{name}"
        rows.write.options(**FORMATS, ignoreNullFields=False, compression="gzip", maxRecordsPerFile=ROWS_PER_FILE).json(path)
        entries.append((export, name, path, rows.schema.json()))
    # one file, which appears in the list in one step
    spark.createDataFrame(entries, "export string, relation string, path string, columns string").withColumn(
        "exported_at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{folder}/exports")
    log.info("exported %s to %s/%s", ", ".join(RELATIONS), folder, export)


def read_export(spark: SparkSession, folder: str, relation: str) -> DataFrame:
    """A table or view of the latest export under ``folder``, with the columns it was written with."""
    entry = spark.read.schema(EXPORTS).json(f"{folder}/exports").where(F.col("relation") == relation).orderBy(
        F.desc("exported_at"), "export").first()
    schema = StructType.fromJson(json.loads(entry["columns"]))
    return spark.read.schema(schema).options(**FORMATS).json(entry["path"])
