"""Exact duplicates: which documents hold the same text, and which copy of each stays.

Copies are combined in three steps that each compare whole texts, never digests
alone: every task first folds the copies it has read, equal texts then meet in
salted groups (so a text that fills a third of the table is spread over
``SALTS`` tasks), and the winners of those groups, at most ``SALTS`` a text,
settle the group. Documents find their group through (digest, salt), so the way
back is spread just as evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character; NULL becomes the empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # lower() is the quicker of the two and does the same to text that is all ASCII
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A to Z; NULL counts as
    empty. Of equal texts the largest id stays (a NULL id only when there is no
    other). Rows that repeat both id and text count in ``group_size``, and one
    of them is kept. An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), fold_ascii(docs[text]).alias("body")).select(
        "doc_id", "body", F.sha2("body", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    salted = rows.groupBy("text_sha256", "salt", "body").agg(
        F.max("doc_id").alias("top"), F.count(F.lit(1)).alias("n"))
    same_text = Window.partitionBy("text_sha256", "body")
    groups = salted.select("text_sha256", "salt", F.max("top").over(same_text).alias("keep_id"),
                           F.sum("n").over(same_text).alias("group_size"))
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy("salt")
    return rows.drop("body").join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with all their columns."""
    stay = mark_copies(docs, doc_id, text).where("kept").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "text_sha256")
    rows = docs.select(F.coalesce(docs[doc_id].cast("string"), F.lit("")).alias("key"),
                       F.sha2(fold_ascii(docs[text]), 256).alias("text_sha256"),
                       F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return (rows.join(stay, ["key", "text_sha256"], "left_semi")
            .dropDuplicates(["key", "text_sha256"]).select("row.*"))
