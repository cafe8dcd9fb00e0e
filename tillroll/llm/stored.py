"""Steps that a job writes once and reads again, so that neither a lost executor nor a second reader repeats them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` from a new Parquet table in the shared checkpoint folder."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
