"""How likely a new order is to ship after its due date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import day_diff, lit_ts
from .bronze import current_headers

#: Known when an order is placed; status, shipment, revisions and load times are not.
PLACED_COLUMNS = ("OrderDate", "DueDate", "OnlineOrderFlag", "SalesPersonID", "TerritoryID", "ShipMethodID", "TotalDue")
CODES = ("channel", "territory", "ship_method")
NUMBERS = ("has_salesperson", "days_allowed", "log_total")


def _features(headers: DataFrame) -> DataFrame:
    c = F.col
    return headers.select(
        "SalesOrderID", (c("ShipDate") > c("DueDate")).cast("int").alias("was_late"),
        F.coalesce(c("OnlineOrderFlag").cast("string"), F.lit("unknown")).alias("channel"),
        F.coalesce(c("TerritoryID").cast("string"), F.lit("unknown")).alias("territory"),
        F.coalesce(c("ShipMethodID").cast("string"), F.lit("unknown")).alias("ship_method"),
        c("SalesPersonID").isNotNull().cast("double").alias("has_salesperson"),
        F.coalesce(day_diff("OrderDate", "DueDate").cast("double"), F.lit(0.0)).alias("days_allowed"),
        F.log1p(F.greatest(F.coalesce(c("TotalDue").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_total"))


def late_shipment_risk(header: DataFrame, first_day: dt.datetime, days: int = 61) -> DataFrame:
    """Chance of late shipment of each order placed in the ``days`` from ``first_day`` on, and what came of it.

    A logistic regression learns from orders that were shipped and loaded before ``first_day``.  If all
    of them were on time, or all late, their share is the answer for every order; without any it is 0.5.
    """
    c, columns = F.col, [*PLACED_COLUMNS, "ShipDate"]
    known = _features(current_headers(header.where(c("ModifiedDate") < lit_ts(first_day)), columns)).where("was_late is not null")
    placed = _features(current_headers(header, columns).where(
        (c("OrderDate") >= lit_ts(first_day)) & (c("OrderDate") < lit_ts(first_day + dt.timedelta(days=days)))))
    share = known.agg(F.avg("was_late")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = placed.withColumn("late_probability", F.lit(0.5 if share is None else share))
    else:
        model = Pipeline(stages=[
            StringIndexer(inputCols=list(CODES), outputCols=[f"{n}_index" for n in CODES], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{n}_index" for n in CODES], outputCols=[f"{n}_vector" for n in CODES]),
            VectorAssembler(inputCols=[*[f"{n}_vector" for n in CODES], *NUMBERS], outputCol="features"),
            # an L1 penalty leaves out columns that say nothing about lateness
            LogisticRegression(labelCol="was_late", regParam=0.003, elasticNetParam=1.0)]).fit(known)
        scored = model.transform(placed).withColumn("late_probability", vector_to_array("probability")[1])
    return scored.select(c("SalesOrderID").alias("sales_order_id"), "late_probability", "was_late")
