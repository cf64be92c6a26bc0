"""Intermediate tables written once to the shared checkpoint folder and read back.

Unlike a checkpoint, such a table has a known size, so Spark plans later joins by it: a small
one is sent to all tasks, and a large one is shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trikit.functions.lineage import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a stored table."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number for every row in column ``name``, stored with all its columns.

    Row numbers depend on how the input is split, which may differ between two reads of the
    same files. Stored beside the rows, they name the same row in every later read. The high
    bits of a number are the partition of the input.
    """
    return stored(df.withColumn(name, F.monotonically_increasing_id()))
