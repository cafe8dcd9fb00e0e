"""Restatements applied to the published fact as they arrive.

The change stream is reduced in the streaming state store to one summary
per row_id (latest action and latest value per field, by changed_at then
change_id); in update mode each micro-batch delivers the summaries of the
row_ids it touched, and those rows alone are merged. Arrival order therefore
does not matter, a re-sent change has no further effect, and a batch that runs
again after a failure merges the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.corrections import change_summary
from tillroll.plans.restatements import merge_summary, settle_repeats
from tillroll.plans.warehouse import SalesWarehouse
from tillroll.streaming.landing import landed_files
from tillroll.streaming.schemas import LINE_CORRECTIONS_SCHEMA


def corrections_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                       bytes_per_batch: int | None = None) -> DataFrame:
    return landed_files(spark, landing, LINE_CORRECTIONS_SCHEMA, files_per_batch, bytes_per_batch)


class CorrectionsMerger:
    def __init__(self, warehouse: SalesWarehouse):
        self.warehouse = warehouse

    def apply_batch(self, summaries: DataFrame, batch_id: int) -> None:
        # the state store must be read once only
        merge_summary(self.warehouse, summaries.checkpoint())

    def start(self, changes: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        settle_repeats(self.warehouse)
        summaries = change_summary(changes, dedupe=False)
        writer = (summaries.writeStream.outputMode("update").foreachBatch(self.apply_batch)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
