"""A corpus made ready for training: from raw documents to packed token sequences.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.
It works on everything its predecessor kept, and all but the last return the
columns of the documents table. :func:`run` writes each stage's result as
Parquet and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.exact_dedup import drop_exact_copies
from sensorlake.llm.language_id import UNKNOWN, has_letter, identify_language, train
from sensorlake.llm.mixing import mix_documents
from sensorlake.llm.near_dedup import near_duplicates
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.queries import word_tokenizer
from sensorlake.llm.scratch import stage


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter of any script go.

    The language found replaces a missing one. Where no document has a language
    to learn from, those with a letter stay as they are.
    """
    model = train(docs.select(F.col("doc_id").alias("id"), "lang", "text"))
    if model is None:
        return docs.where(has_letter(F.col("text")))
    found = identify_language(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Rows that share an id stay or go together."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of its source takes it."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and place there."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"corpus-{name}")
    return docs
