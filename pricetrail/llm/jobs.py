"""One function per training-data job, each over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm import quality
from pricetrail.llm.decontaminate import contamination_report
from pricetrail.llm.filter_audit import filter_audit
from pricetrail.llm.line_templates import drop_recurring_lines
from pricetrail.llm.near_duplicates import near_duplicates
from pricetrail.llm.passages import repeated_passages
from pricetrail.llm.pieces import encode_pieces
from pricetrail.llm.secrets import secret_report
from pricetrail.llm.spelling import spelling_variants
from pricetrail.llm.token_counts import token_counts
from pricetrail.llm.token_files import store_tokens
from pricetrail.llm.vector_links import vector_links

END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names; it must exist on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to bit-packed files and read back."""
    return store_tokens(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by position."""
    return secret_report(table(spark, folder, "documents"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return drop_recurring_lines(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with merge dropout."""
    return encode_pieces(table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def good_quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are neither junk nor abusive, with their scores."""
    documents = table(spark, folder, "documents")
    return quality.good_documents(documents, quality.fit(documents, table(spark, folder, "labels")), with_scores=True)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links to near copies and its group."""
    return vector_links(table(spark, folder, "embeddings"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that several documents share."""
    return repeated_passages(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the limit."""
    return token_counts(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of the documents with the words that they misspell."""
    return spelling_variants(table(spark, folder, "documents"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes from each source, in every order of the filters."""
    return filter_audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
