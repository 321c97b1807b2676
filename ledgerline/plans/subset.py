"""A small copy of the source tables whose customers have all their orders, lines and persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.checks import union_all
from ..operators.versions import latest_versions
from ..sources.readers import Sources, load_sources, source_path


def _drawn(customer: str, share: float, seed: int) -> Column:
    """True for about ``share`` of all customers.  Only seed and id decide, so the order of rows does not matter."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(customer).cast("long")), 11) < F.lit(int(share * 2 ** 53))


def development_subset(sources: Sources, target: str, share: float = 0.05, seed: int = 1) -> Sources:
    """Write the seven tables of a subset below ``target`` and return them read back.

    An order belongs to the customer of its latest header, and keeps all its header versions and
    repeated lines.  Persons are those of the drawn customers and the salespersons of kept headers.
    Product tables are copied whole.  The folder can be read like any other load.
    """
    c, spark = F.col, sources.header.sparkSession

    def write(name: str, df: DataFrame) -> DataFrame:
        path = source_path(target, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    customers = write("sales_customer", sources.customer.where(_drawn("CustomerID", share, seed)))
    current = latest_versions(sources.header, "SalesOrderID", "ModifiedDate", ["CustomerID"])
    # the draw depends on the id alone, so most orders drop out before the join
    orders = current.where(_drawn("CustomerID", share, seed)).join(customers.select("CustomerID"), "CustomerID", "left_semi")
    headers = write("sales_order_header", sources.header.join(orders, "SalesOrderID", "left_semi").select(*sources.header.columns))
    write("sales_order_detail", sources.detail.join(headers.select("SalesOrderID"), "SalesOrderID", "left_semi")
          .select(*sources.detail.columns))
    persons = customers.select(c("PersonID").alias("BusinessEntityID")) \
        .union(headers.select("SalesPersonID")).where("BusinessEntityID is not null").distinct()
    write("person", sources.person.join(persons, "BusinessEntityID", "left_semi").select(*sources.person.columns))
    for name in ("product", "product_subcategory", "product_category"):
        write(name, sources.by_name()[name])
    return load_sources(spark, target)


def rows_per_key(sources: Sources) -> DataFrame:
    """Number of rows per table and value of its first column."""
    return union_all([df.groupBy(F.col(df.columns[0]).cast("long").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "key_value", "row_count") for name, df in sources.by_name().items()])
