"""From raw documents to training tokens: the text operators one after the other.

Each stage takes what the one before it kept and writes it as Parquet, so a
failed run can go on from its last stage and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, jobs, language_id, mixing, pieces, similar
from tillroll.session import new_work_dir
from tillroll.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that read like none of the corpus's languages, and those without any letter."""
    return language_id.keep_known(docs, language_id.fit(docs))


def one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return similar.drop_near_duplicates(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks for; a document can go in twice."""
    sizes = mixing.document_sizes(docs)
    mixed = mixing.mix(sizes, mixing.cyclic_weights(sizes, jobs.SOURCE_WEIGHTS))
    return mixing.repeat_documents(docs, mixed)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document of the mix."""
    encoded = pieces.encode(F.coalesce("text", F.lit("")), jobs.piece_vocabulary()).alias("piece_ids")
    return docs.select("doc_id", "source", encoded).withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("known_language", known_language),
    ("one_copy", one_copy),
    ("one_version", one_version),
    ("weighted_mix", weighted_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; returns the tokens of the training mix."""
    docs, out = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
