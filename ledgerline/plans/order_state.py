"""Stored order state: the current header of every order, and the history of its versions.

Both are kept in tables bucketed by order.  A run merges only versions that the table does not know
yet, so one that brings nothing new writes nothing, and a small load rewrites few buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from ..operators.merges import merge_into, read_merged
from ..sources.schemas import SALES_ORDER_HEADER
from .analytics import merge_status_history, order_status_history

#: ModifiedDate of every version seen of an order.
SEEN = "seen"
CURRENT_SCHEMA = StructType([*SALES_ORDER_HEADER.fields]).add(SEEN, ArrayType(TimestampNTZType()))


def _versions(header: DataFrame) -> DataFrame:
    return header.where("SalesOrderID is not null and ModifiedDate is not null")


def _merge_headers(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per order the version with the latest ModifiedDate, and all versions seen."""
    rows = stored.unionByName(new.withColumn(SEEN, F.array("ModifiedDate")))
    columns = [f.name for f in SALES_ORDER_HEADER.fields if f.name != "SalesOrderID"]
    merged = rows.groupBy("SalesOrderID").agg(F.max_by(F.struct(*columns), "ModifiedDate").alias("latest"),
                                              F.array_distinct(F.flatten(F.collect_set(SEEN))).alias(SEEN))
    return merged.select("SalesOrderID", "latest.*", SEEN)


def merge_current_headers(path: str, header: DataFrame) -> DataFrame:
    """Merge header versions into the current-state table at ``path``; return it with the number of versions.

    Older versions than the stored one only count.  Any split into loads, in any order and with
    repeats, leaves the same table.
    """
    known = read_merged(header.sparkSession, path, CURRENT_SCHEMA).select("SalesOrderID", F.explode(SEEN).alias("ModifiedDate"))
    new = _versions(header).join(known, ["SalesOrderID", "ModifiedDate"], "left_anti").select(*SALES_ORDER_HEADER.names)
    table = merge_into(path, CURRENT_SCHEMA, new, "SalesOrderID", "SalesOrderID", _merge_headers)
    return table.select(*SALES_ORDER_HEADER.names, F.size(SEEN).alias("versions"))


def merge_history(path: str, header: DataFrame) -> DataFrame:
    """Merge header versions into the history table at ``path``, closing the row that was current before."""
    versions = _versions(header)
    schema = order_status_history(versions).schema
    known = read_merged(header.sparkSession, path, schema).select(
        F.col("sales_order_id").alias("SalesOrderID"), F.col("valid_from").alias("ModifiedDate"))
    new = versions.join(known, ["SalesOrderID", "ModifiedDate"], "left_anti")
    return merge_into(path, schema, new, "sales_order_id", "SalesOrderID", merge_status_history)
