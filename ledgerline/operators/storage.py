"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder below ``spark.checkpoint.dir`` that no other call gets."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the table read back.

    The plan of ``df`` runs once (a checkpoint would run it twice), later steps read the
    files, and a lost executor costs only the tasks it was running.  Every call uses a
    folder of its own.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
