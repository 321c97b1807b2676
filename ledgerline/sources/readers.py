"""Readers for the raw source extracts: Parquet files or a relational database.

Every reader applies the declared schema, so a changed extract fails loudly at
read time rather than silently changing types downstream.  Reads are lazy:
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import lit_ts
from ..session import fit_tasks_to_input
from .schemas import FLAG_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES


def source_path(root: str, name: str) -> str:
    """Location of one extract under ``root`` (a file or a folder of Parquet parts)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named source extract with its declared schema."""
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}; expected one of {SOURCE_TABLES}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(root, name))


def flags_as_int(df: DataFrame, name: str) -> DataFrame:
    """Cast a source's boolean flags to 0/1 integers, keeping NULL as NULL."""
    flags = FLAG_COLUMNS.get(name, ())
    if not flags:
        return df
    return df.withColumns({c: F.col(c).cast("int") for c in flags})


@dataclass(frozen=True)
class Sources:
    """The seven raw source tables of one load, as lazy DataFrames."""

    header: DataFrame
    detail: DataFrame
    customer: DataFrame
    person: DataFrame
    product: DataFrame
    subcategory: DataFrame
    category: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(SOURCE_TABLES, (self.header, self.detail, self.customer, self.person,
                                        self.product, self.subcategory, self.category)))

    def orders_loaded_before(self, when: dt.datetime) -> Sources:
        """The same load without the order headers and lines that arrived at ``when`` or later."""
        earlier = F.col("ModifiedDate") < lit_ts(when)
        return replace(self, header=self.header.where(earlier), detail=self.detail.where(earlier))


def load_sources(spark: SparkSession, root: str) -> Sources:
    """All seven source extracts under ``root``, with tasks sized for them."""
    sources = Sources(*(read_source(spark, root, name) for name in SOURCE_TABLES))
    fit_tasks_to_input(spark, [source_path(root, name) for name in SOURCE_TABLES])
    return sources


@dataclass(frozen=True)
class JdbcTable:
    """How to read one source table from a database in parallel key ranges."""

    table: str
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int = 1


def read_jdbc_source(spark: SparkSession, url: str, name: str, spec: JdbcTable,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read one source table over JDBC, split into ``num_partitions`` key ranges.

    The reader issues one range query per partition on ``partition_column``,
    so executors read in parallel instead of one connection pulling the table.
    The result is cast to the declared schema of ``name``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", spec.table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if spec.partition_column and spec.num_partitions > 1:
        reader = (reader.option("partitionColumn", spec.partition_column)
                  .option("lowerBound", str(spec.lower_bound))
                  .option("upperBound", str(spec.upper_bound))
                  .option("numPartitions", str(spec.num_partitions)))
    raw = reader.load()
    lowered = {c.lower(): c for c in raw.columns}
    schema = SOURCE_SCHEMAS[name]
    return raw.select([
        (F.col(lowered[f.name.lower()]).cast(f.dataType) if f.name.lower() in lowered
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
