"""The daily warehouse refresh and source ingestion as Spark jobs.

``warehouse_refresh`` keeps the order of the daily run: freshness gate, bronze,
silver and gold builds (each layer written and read back, so later layers
start from stored tables rather than re-running the whole lineage), the
declared checks and the health checks.  Scheduling, retries and alerting
belong to whatever submits the job.

Tables are written in full with overwrite, so a rerun after a stop rebuilds
every table and a second run with the same inputs writes the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import union_all
from ..operators.locks import RunLock
from ..session import ensure_checkpoint_dir
from ..sources.readers import flags_as_int
from ..sources.schemas import SOURCE_TABLES
from . import customers, daily, products, quality, silver
from .warehouse import Warehouse

LAYER_TABLES = (
    ("bronze", "bronze_sales_orders"), ("bronze", "bronze_customers"),
    ("bronze", "bronze_products"), ("silver", "silver_sales_orders"),
    ("silver", "silver_customers"), ("silver", "silver_products"),
    ("gold", "gold_sales_summary"), ("gold", "gold_customer_metrics"),
    ("gold", "gold_product_performance"))


def default_target(spark: SparkSession, name: str = "warehouse") -> str:
    """A folder under the shared checkpoint folder named by the session."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at ``path`` and return it read back from storage.

    Rows are sorted inside each task by the folder columns, then ``sort_by``:
    every task writes one file per folder value with rows in ``sort_by``
    order, so Parquet row-group statistics prune well.  A global range sort
    would add a sampling pass that recomputes the whole upstream plan, and a
    shuffle by the folder column would send a whole year to one task.
    """
    if sort_by or partition_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(target: str, name: str) -> str:
    """Folder of one of the nine tables below ``target``."""
    return f"{target}/{name.split('_')[0]}/{name}"


#: Columns by which a table is split into folders, and those that order the rows of a file.
FOLDERS = {"silver_sales_orders": ("order_year",)}
ROW_ORDER = {
    "silver_sales_orders": ("order_date", "sales_order_id", "order_detail_id"), "silver_customers": ("customer_id",),
    "silver_products": ("product_id",), "gold_sales_summary": ("order_date",),
    "gold_customer_metrics": ("customer_segment", "lifetime_value"), "gold_product_performance": ("category_name", "total_revenue")}


def write_model(df: DataFrame, target: str, name: str) -> DataFrame:
    """Replace one of the nine tables below ``target`` and return it read back."""
    return write_table(df, table_path(target, name), FOLDERS.get(name, ()), ROW_ORDER.get(name, ()))


def read_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The nine tables that earlier runs stored below ``target``."""
    return {name: spark.read.parquet(table_path(target, name)) for _, name in LAYER_TABLES}


def copy_tables(spark: SparkSession, source: str, target: str) -> None:
    """Replace the nine tables below ``target`` by those below ``source``."""
    for name, df in read_tables(spark, source).items():
        write_model(df, target, name)


def move_table(spark: SparkSession, source: str, target: str, name: str) -> None:
    """Move one of the nine tables from below ``source`` to below ``target``, if it is there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    old, new = path(table_path(source, name)), path(table_path(target, name))
    files = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(old):
        return
    files.mkdirs(new.getParent())
    # a rename onto an existing folder would put the table inside it
    if files.exists(new) or not files.rename(old, new):
        raise OSError(f"cannot move {old.toString()} to {new.toString()}")


def build_bronze(w: Warehouse, target: str) -> dict[str, DataFrame]:
    models = {"bronze_sales_orders": w.bronze_lines, "bronze_customers": w.bronze_customers, "bronze_products": w.bronze_products}
    return {name: write_model(df, target, name) for name, df in models.items()}


def build_silver(w: Warehouse, target: str) -> dict[str, DataFrame]:
    """The silver tables from the stored bronze tables."""
    def bronze(name: str) -> DataFrame:
        return w.spark.read.parquet(table_path(target, f"bronze_{name}"))

    lines = write_model(silver.silver_sales_orders(bronze("sales_orders"), w.as_of), target, "silver_sales_orders")
    models = {"silver_customers": customers.silver_customers(bronze("customers"), lines, w.as_of),
              "silver_products": products.silver_products(bronze("products"), lines, w.as_of)}
    return {"silver_sales_orders": lines} | {name: write_model(df, target, name) for name, df in models.items()}


def build_gold(w: Warehouse, target: str) -> dict[str, DataFrame]:
    """The marts from the stored silver tables."""
    def stored(name: str) -> DataFrame:
        return w.spark.read.parquet(table_path(target, f"silver_{name}"))

    models = {"gold_sales_summary": daily.gold_sales_summary(silver.completed_lines(stored("sales_orders")), w.as_of),
              "gold_customer_metrics": customers.gold_customer_metrics(stored("customers"), w.as_of),
              "gold_product_performance": products.gold_product_performance(stored("products"), w.as_of)}
    return {name: write_model(df, target, name) for name, df in models.items()}


#: Each layer reads the one below from storage, so any of them can be built alone.
LAYER_BUILDERS = {"bronze": build_bronze, "silver": build_silver, "gold": build_gold}


def build_layers(w: Warehouse, target: str) -> dict[str, DataFrame]:
    """Build and write the nine tables."""
    return {name: df for build in LAYER_BUILDERS.values() for name, df in build(w, target).items()}


def check_parents(w: Warehouse, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {"customers": w.sources.customer,
            "products": w.bronze_products.select(F.col("product_id").alias("ProductID")),
            "silver_customers": tables["silver_customers"],
            "silver_products": tables["silver_products"]}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per built table.  The daily mart counts distinct
    order dates (a NULL date counts as one)."""
    parts = []
    for layer, name in LAYER_TABLES:
        df = tables[name]
        if name == "gold_sales_summary":
            cnt = df.select("order_date").distinct().agg(F.count(F.lit(1)).alias("row_count"))
        else:
            cnt = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(cnt.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                F.col("row_count").cast("long")))
    return union_all(parts)


def warehouse_refresh(w: Warehouse, target: str) -> DataFrame:
    """Freshness gate, three layers, declared checks and health checks.

    Returns the row counts of the nine written tables.  Raises before building
    when a source is in error and after the checks when a health check fails.
    """
    spark = w.spark
    with RunLock(spark, ensure_folder(spark, target)):
        sources = w.sources.by_name()
        quality.freshness_gate(quality.source_freshness(sources, w.as_of))
        tables = build_layers(w, target)
        report = quality.quality_check_suite(sources, tables, check_parents(w, tables), w.as_of)
        report.write.mode("overwrite").parquet(f"{target}/checks/quality_check_suite")
        health = quality.warehouse_health(tables)
        health.write.mode("overwrite").parquet(f"{target}/checks/warehouse_health")
        quality.raise_on_failed_health(spark.read.parquet(f"{target}/checks/warehouse_health"))
    return row_counts(tables)


def ensure_folder(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def ingest_sources(spark: SparkSession, sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the seven typed source tables (flags as 0/1 integers, no row dropped)
    and report per-table load counts from the written copies."""
    parts = []
    for name in SOURCE_TABLES:
        df = flags_as_int(sources[name], name)
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        key = stored.columns[0]
        # Dealt by key, copies are counted first, then the different rows of each key.  Few rows are copies, so
        # combining them before the shuffle would only hold a task's whole input in memory.
        rows = stored.repartition(key).groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("_rows"))
        keys = rows.groupBy(key).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                                     F.max("ModifiedDate").alias("_modified"))
        stats = keys.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_read"), F.coalesce(F.sum("_distinct"), F.lit(0)).alias("distinct_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
            F.count(key).alias("distinct_keys"), F.max("_modified").alias("max_modified_date"))
        parts.append(stats.select(
            F.lit(name).alias("source_table"), F.col("rows_read").cast("long"),
            F.col("distinct_rows").cast("long"), F.col("null_keys").cast("long"),
            F.col("distinct_keys").cast("long"), "max_modified_date"))
    return union_all(parts)
