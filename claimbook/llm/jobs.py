"""One job per operator: each takes (spark, source_dir), reads its whole table and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimbook.llm import (
    chunks, divergence, mixing, neighbours, prefixes, repeats, secrets, simhash, subwords, suffixes, surrogates, toxicity, warc,
)
from claimbook.llm.frames import read_table


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: credential patterns, and values that are hard to guess."""
    return secrets.scan_documents(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 words that also stand elsewhere are removed."""
    return repeats.removal_report(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and when in training."""
    return mixing.mix_report(read_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, read_table(spark, source_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash within two bits."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return warc.archive_report(read_table(spark, source_dir, "pages"))


def subword_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids with merge-dropout; the model defaults to the one in TOKENIZER_DIR."""
    docs = read_table(spark, source_dir, "documents")
    return subwords.encode_documents(docs, model_file or subwords.default_model())


def chunk_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chunk fingerprints of every document and of its edited text, and how alike they are."""
    return chunks.fingerprint_documents(read_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, source_dir, "embeddings"))


def surrogate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return surrogates.replace_entities(read_table(spark, source_dir, "documents"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once byte strings of 400 that also stand elsewhere are removed."""
    return suffixes.repeated_bytes_report(read_table(spark, source_dir, "documents"))


def conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every beginning that conversations share, and the tokens saved by handling it once."""
    return prefixes.prefix_trie(read_table(spark, source_dir, "conversations"))


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return divergence.divergences(read_table(spark, source_dir, "documents"))
