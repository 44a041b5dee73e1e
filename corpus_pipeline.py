"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, secrets
are blanked out, sources are mixed to their target weights in training order,
and the result is encoded as subword pieces.  Each stage is written as Parquet
and read back before the next one, so a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbook.llm import mixing, secrets, simhash, subwords, toxicity
from claimbook.llm.frames import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half; the model learns from the labelled documents of the corpus.

    Null and empty texts score like any text without toxic wording, so they stay.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxic_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id; null and empty texts form one group."""
    return simhash.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret value; a null text stays null."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text"), secrets.learn_words(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The passes over whole documents that the source weights ask for, in training order.

    A null source is a source of its own.  Texts without words take no part.
    """
    return mixing.training_order(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword pieces of every row, segmented with merge-dropout; each pass over a document draws its own segmentation."""
    nth = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    return subwords.encode_documents(docs.withColumn("nth_pass", nth), subwords.default_model(), repetition=F.col("nth_pass"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("subword_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
