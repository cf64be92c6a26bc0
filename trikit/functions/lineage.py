"""Cutting lineage: materialize an intermediate table once in the shared checkpoint folder.

A plan that reads one intermediate table from several branches recomputes it in each,
from the raw input, unless Spark happens to reuse the exchange. For a table built from a
full scan and a shuffle of the raw edges, that repeats the most expensive work of the
query. :func:`materialize` writes such a table once with a reliable checkpoint, so every
branch reads the stored rows and a lost executor never forces a recomputation from the
start.

The checkpoint folder is the session's ``spark.checkpoint.dir``. A local session without
one gets a fresh folder of its own; a cluster session without one is an error, because a
machine-local folder would not survive the loss of the machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for the SparkContext too."""
    sc = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if shared is None and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(shared or tempfile.mkdtemp(prefix="trikit-checkpoints-"))
    return shared or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_round(df: DataFrame) -> DataFrame:
    """:func:`materialize` for tables that are joined anew in every round of a loop.

    A checkpointed table keeps Spark's estimate of its size, which for a join is the product of
    both sides. Over rounds that number grows to millions of digits, and planning takes longer
    than the work. Rows read from Parquet files have the size of these files.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/round-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
