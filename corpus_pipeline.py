"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, folder of tables). Its result is written as Parquet
and read again as the next one's documents, so a failed stage is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm import quality
from pricetrail.llm.decontaminate import clean_documents
from pricetrail.llm.jobs import table, tokenizer_path
from pricetrail.llm.line_templates import drop_recurring_lines
from pricetrail.llm.near_duplicates import one_of_each
from pricetrail.llm.pieces import encode_pieces
from pricetrail.workspace import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops junk and abusive documents."""
    return quality.good_documents(docs, quality.fit(docs, table(spark, folder, "labels")))


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines that recur across documents out of the texts."""
    return drop_recurring_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return clean_documents(docs, table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining texts."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_items),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table; returns the last stage's rows."""
    docs = table(spark, folder, "documents")
    out = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
