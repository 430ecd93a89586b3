"""Named queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.embedding_dedup import near_duplicate_vectors
from sensorlake.llm.exact_dedup import exact_copies
from sensorlake.llm.language_id import identify_language, train
from sensorlake.llm.lm_score import score_texts
from sensorlake.llm.mixing import mix_report
from sensorlake.llm.near_dedup import near_duplicates
from sensorlake.llm.ordered_packing import pack_in_order
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.passage_dedup import remove_repeated_passages
from sensorlake.llm.periodic_runs import periodic_runs
from sensorlake.llm.quality import judge_documents
from sensorlake.llm.secret_scan import scan_secrets


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(_table(spark, data_dir, "documents"))


def mix_sources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources by weight takes from every document."""
    return mix_report(_table(spark, data_dir, "documents"))


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def word_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in token sequences of fixed capacity."""
    return pack_documents(_table(spark, data_dir, "documents"), word_tokenizer(), with_ids=False)


def pack_in_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in token sequences that keep the documents in order."""
    return pack_in_order(_table(spark, data_dir, "documents"), word_tokenizer(), with_ids=False)


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """For every document the number of its periodic runs, the one with the most repeats, and digests of all runs and of the text without repeats.

    Of equally many repeats the first run counts, then that of the smallest
    period. The digest of the runs is over lines ``start,length,period``.
    """
    found = periodic_runs(docs)
    rank = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("repeats"), -r.start, -r.period, r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), (r.period.cast("string"))))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("most", F.array_max(rank)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def _fold(docs: DataFrame, folds: int) -> Column:
    """Stable random fold of a document."""
    return F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit(""))) % folds


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = _table(spark, data_dir, "documents")
    model = train(docs.where(_fold(docs, 3) != 1).select(F.col("doc_id").alias("id"), "lang", "text"))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(found, 3) == 1).alias("held_out"), "lang_pred", "score")


def lm_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four of five folds."""
    docs = _table(spark, data_dir, "documents")
    scored = score_texts(docs, _fold(docs, 5) != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])


def near_duplicate_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links and its group of near duplicates."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, with its source as host and the source's part in its language as path."""
    docs = _table(spark, data_dir, "documents")
    return judge_documents(docs, _table(spark, data_dir, "labels"), docs["source"], docs["lang"])


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat anywhere."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"))
