"""Intermediate tables in the folder that driver and executors share.

A written table cuts lineage: when an executor is lost, later stages read the
files again instead of computing their input anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.tables import shared_scratch_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared scratch folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_scratch_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BATCH_ROWS = "1000"


def small_batches(spark: SparkSession) -> None:
    """Set the session to hand rows to Python a thousand at a time.

    Documents are long: ten thousand of them, Spark's default, take tens of
    megabytes in every buffer between the executor and its Python workers.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
