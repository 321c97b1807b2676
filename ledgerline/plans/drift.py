"""How far the values that each month loads have moved from those of the month before."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.checks import union_all
from ..operators.ranking import group_running_sums
from ..operators.storage import stored

#: Columns with amounts, compared by how their values are distributed.
MEASURES = {"sales_order_header": ("TotalDue",), "sales_order_detail": ("OrderQty", "UnitPrice", "LineTotal")}
#: Columns with codes, compared by the share of each code.
CODES = {"sales_order_header": ("Status", "OnlineOrderFlag", "TerritoryID", "ShipMethodID"),
         "sales_order_detail": ("ProductID", "SpecialOfferID"), "sales_customer": ("TerritoryID",),
         "person": ("PersonType", "EmailPromotion")}

SERIES = ("source_table", "column_name", "load_month")


def _value_counts(sources: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], data_type: str) -> DataFrame:
    """Rows per table, column, month of load and value, from one scan of each table."""
    parts = []
    for table, names in columns.items():
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(data_type).alias("value")) for c in names]))
        parts.append(sources[table].where("ModifiedDate is not null")
                     .select(F.trunc("ModifiedDate", "month").alias("load_month"), values.alias("v"))
                     .groupBy(F.lit(table).alias("source_table"), "v.column_name", "load_month", "v.value")
                     .agg(F.count(F.lit(1)).alias("now")))
    return stored(union_all(parts), "value-counts")


def _beside_month_before(counts: DataFrame) -> DataFrame:
    """Per month and value its rows in that month (``now``) and in the one before (``before``)."""
    known = counts.where("value is not null")
    carried = known.select("source_table", "column_name", F.add_months("load_month", 1).alias("load_month"), "value",
                           F.lit(0).cast("long").alias("now"), F.col("now").alias("before"))
    return known.withColumn("before", F.lit(0).cast("long")).unionByName(carried) \
        .groupBy(*SERIES, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def monthly_load_drift(sources: Mapping[str, DataFrame], measures: Mapping[str, Sequence[str]] = MEASURES,
                       codes: Mapping[str, Sequence[str]] = CODES) -> DataFrame:
    """Rows, share of NULLs and shift against the month before, per table, month of load and column.

    The shift runs from 0, alike, to 1, nothing in common.  For measures it is the greatest distance
    between the two months' cumulative shares, for codes half the sum of the differences between
    shares.  It is NULL where one of the months has no values.
    """
    c = F.col
    measured, coded = _value_counts(sources, measures, "decimal(38,6)"), _value_counts(sources, codes, "string")
    running = group_running_sums(_beside_month_before(measured), SERIES, "value", ["now", "before"])
    distance = running.where("now_total > 0 and before_total > 0").groupBy(*SERIES).agg(
        F.max(F.abs(c("now_upto") / c("now_total") - c("before_upto") / c("before_total"))).alias("shift"))
    pairs = _beside_month_before(coded)
    totals = pairs.groupBy(*SERIES).agg(F.sum("now").alias("now_total"), F.sum("before").alias("before_total")) \
        .where("now_total > 0 and before_total > 0")
    difference = pairs.join(totals, list(SERIES)).groupBy(*SERIES).agg(
        (F.sum(F.abs(c("now") / c("now_total") - c("before") / c("before_total"))) / 2).alias("shift"))
    rows = measured.withColumn("value", c("value").cast("string")).unionByName(coded).groupBy(*SERIES).agg(
        F.sum("now").alias("row_count"), F.coalesce(F.sum(F.when(c("value").isNull(), c("now"))), F.lit(0)).alias("nulls"))
    return rows.join(distance.unionByName(difference), list(SERIES), "left").select(
        "source_table", "load_month", "column_name", "row_count", (c("nulls") / c("row_count")).alias("null_share"), "shift")
