"""Sales CSV files read with Spark's CSV reader, every column as text.

Quoted fields can hold line breaks, so each file is read by one task; deliver a
large export as several files. Where no field has a line break, ``multi_line``
can be turned off and files are split across tasks. Headers are
normalised to column names; two headers that normalise to the same name are
an error rather than a silent rename.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.cleaning import normalize_header_name


class HeaderCollisionError(ValueError):
    """Two source headers normalise to the same column name."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by normalize_header_name; raise on a collision."""
    names = [normalize_header_name(c) for c in df.columns]
    dupes = sorted(n for n, k in Counter(names).items() if k > 1)
    if dupes:
        raise HeaderCollisionError(f"headers normalise to the same column name: {', '.join(dupes)}")
    return df.toDF(*names)


def read_sales_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", mode: str = "PERMISSIVE",
                   multi_line: bool = True) -> DataFrame:
    """Read sales CSV file(s) at ``path``: header row, double-quote quoting and escaping.

    A missing path raises Spark's PATH_NOT_FOUND error. In the default
    permissive mode short records are padded with NULLs and long ones cut;
    pass mode="FAILFAST" to reject them.
    """
    raw = (
        spark.read.option("header", True).option("encoding", encoding).option("quote", '"')
        .option("escape", '"').option("mode", mode).option("multiLine", multi_line)
        .option("inferSchema", False).csv(path)
    )
    return normalize_columns(raw)
