"""Comparing every block of a table with every other one without copying any of them.

A block is one row that holds many records. The pairs come from a Cartesian
product of partitions: each task reads the two partitions that it compares, so
the table is stored and shuffled once, however many blocks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS_TOGETHER = 2  # about so many share a partition, and a task compares two partitions


def block_pairs(blocks: DataFrame, number: int) -> DataFrame:
    """All unordered pairs of the ``number`` rows of ``blocks`` (block, records), each with itself too.

    The columns are ``low, left, high, right``. ``blocks`` is read twice, so store it first.
    """
    dealt = blocks.select("block", "records").repartitionByRange(max(1, number // BLOCKS_TOGETHER), "block")
    left, right = (dealt.select(F.col("block").alias(b), F.col("records").alias(r)) for b, r in (("low", "left"), ("high", "right")))
    return left.join(right.hint("shuffle_replicate_nl"), F.col("low") <= F.col("high"))
