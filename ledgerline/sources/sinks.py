"""Sinks: publish a model as a view, or write it to files or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model without storing it, readable by later SQL as ``name``."""
    df.createOrReplaceTempView(name)
    return df


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                     mode: str = "overwrite", num_partitions: int | None = None) -> None:
    """Replace (or append to) a database table; each task writes its own rows
    over its own connection, at most ``num_partitions`` at a time."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
