"""The operators applied to stored tables: each job takes a session and the folder that holds ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (chat, exact_dedup, filter_audit, html_text, language_id, licences, mixing, neighbours,
                          personal_data, pieces, similar, warc)
from tillroll.session import new_work_dir
from tillroll.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"


def piece_vocabulary(path: str | None = None) -> pieces.Vocabulary:
    """The SentencePiece model at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    return pieces.load_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without the page around it."""
    return html_text.extract(read_table(spark, folder, "pages"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to exactly its text."""
    docs, vocabulary = read_table(spark, folder, "documents"), piece_vocabulary()
    rows = docs.select("doc_id", "text", pieces.encode(F.col("text"), vocabulary).alias("piece_ids"))
    return rows.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                       pieces.decode(F.col("piece_ids"), vocabulary).eqNullSafe(F.col("text")).alias("round_trip"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector id, the 20 nearest other vectors found."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back, and index them in capture order."""
    archive = new_work_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archive)
    return warc.capture_index(warc.read_archives(spark, archive))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and rights notices in every document."""
    return licences.scan(read_table(spark, folder, "documents"))


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as rendered turns, with the training example that each reply makes."""
    return chat.format_turns(read_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix half as large again as the corpus, with sources weighing 5, 2, 1 and so on."""
    sizes = mixing.document_sizes(read_table(spark, folder, "documents"))
    return mixing.mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), share=1.5, most=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    model = language_id.fit(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from every source, in every order the filters can run in."""
    return filter_audit.audit_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, numbers and accounts of people in every document."""
    return personal_data.summary(read_table(spark, folder, "documents"))
