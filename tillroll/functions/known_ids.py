"""A small filter in front of a join: which rows can have their id in a list, told without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB however long the list is; with over some 30 million ids it lets most rows pass, and the join does the work
BITS = 1 << 26


def _place(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids), F.lit(BITS)) + 1


def mark_possible(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``possible``: false only where the id in ``column`` is not in the one column of ``ids``."""
    listed = ids.toDF("id").select(_place(F.col("id")).alias("place"))
    bits = listed.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    place = F.bitmap_bit_position(_place(rows[column]))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    marked = rows.join(F.broadcast(bits), F.bitmap_bucket_number(_place(rows[column])) == bits["bucket"], "left")
    return marked.select(*(rows[c] for c in rows.columns),
                         F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)).alias("possible"))


def possible_rows(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id in ``column`` is in ``ids``, and a few others: what a join with ``ids`` has to move."""
    return mark_possible(rows, column, ids).where("possible").drop("possible")


def mark_possible_sql(rows: str, listed: str, column: str, part: str, bits: int = 1 << 23) -> str:
    """SQL for the rows of table ``rows`` that have a ``part``, with ``possible`` as above: false only where
    table ``listed`` doesn't have the row's ``column`` in the same ``part``. The filter has 1 MB for each part."""
    place = f"(pmod(xxhash64({{}}.{column}), {bits}) + 1)"
    own, bit = place.format("l"), f"bitmap_bit_position({place.format('l')})"
    byte = f"CAST(conv(hex(substring(b.bits, CAST(floor({bit} / 8) AS INT) + 1, 1)), 16, 10) AS INT)"
    return f"""
SELECT /*+ BROADCAST(b) */ l.*, coalesce(getbit({byte}, CAST({bit} % 8 AS INT)) = 1, false) AS possible
FROM {rows} l LEFT JOIN (
    SELECT {part}, bitmap_bucket_number({place.format('r')}) AS bucket,
           bitmap_construct_agg(bitmap_bit_position({place.format('r')})) AS bits
    FROM {listed} r WHERE {part} IS NOT NULL GROUP BY 1, 2) b
ON l.{part} = b.{part} AND bitmap_bucket_number({own}) = b.bucket WHERE l.{part} IS NOT NULL"""
