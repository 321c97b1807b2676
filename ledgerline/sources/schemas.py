"""Declared schemas of the seven raw source extracts.

Every field is nullable so that bad rows still load and the quality checks can
report them instead of the reader failing on them.  Column names are those of
the source system; the bronze layer renames them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
LINE_TOTAL = DecimalType(38, 6)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_ORDER_HEADER = _schema(
    ("SalesOrderID", LongType()),
    ("RevisionNumber", ShortType()),
    ("OrderDate", TS),
    ("DueDate", TS),
    ("ShipDate", TS),
    ("Status", ShortType()),
    ("OnlineOrderFlag", BooleanType()),
    ("SalesOrderNumber", StringType()),
    ("PurchaseOrderNumber", StringType()),
    ("CustomerID", LongType()),
    ("SalesPersonID", LongType()),
    ("TerritoryID", LongType()),
    ("BillToAddressID", LongType()),
    ("ShipToAddressID", LongType()),
    ("ShipMethodID", LongType()),
    ("SubTotal", MONEY),
    ("TaxAmt", MONEY),
    ("Freight", MONEY),
    ("TotalDue", MONEY),
    ("Comment", StringType()),
    ("ModifiedDate", TS),
)

SALES_ORDER_DETAIL = _schema(
    ("SalesOrderID", LongType()),
    ("SalesOrderDetailID", LongType()),
    ("CarrierTrackingNumber", StringType()),
    ("OrderQty", ShortType()),
    ("ProductID", LongType()),
    ("SpecialOfferID", LongType()),
    ("UnitPrice", MONEY),
    ("UnitPriceDiscount", MONEY),
    ("LineTotal", LINE_TOTAL),
    ("ModifiedDate", TS),
)

SALES_CUSTOMER = _schema(
    ("CustomerID", LongType()),
    ("PersonID", LongType()),
    ("StoreID", LongType()),
    ("TerritoryID", LongType()),
    ("AccountNumber", StringType()),
    ("ModifiedDate", TS),
)

PERSON = _schema(
    ("BusinessEntityID", LongType()),
    ("PersonType", StringType()),
    ("NameStyle", BooleanType()),
    ("Title", StringType()),
    ("FirstName", StringType()),
    ("MiddleName", StringType()),
    ("LastName", StringType()),
    ("Suffix", StringType()),
    ("EmailPromotion", IntegerType()),
    ("Demographics", StringType()),
    ("ModifiedDate", TS),
)

PRODUCT = _schema(
    ("ProductID", LongType()),
    ("Name", StringType()),
    ("ProductNumber", StringType()),
    ("MakeFlag", BooleanType()),
    ("FinishedGoodsFlag", BooleanType()),
    ("Color", StringType()),
    ("SafetyStockLevel", ShortType()),
    ("ReorderPoint", ShortType()),
    ("StandardCost", MONEY),
    ("ListPrice", MONEY),
    ("Size", StringType()),
    ("SizeUnitMeasureCode", StringType()),
    ("WeightUnitMeasureCode", StringType()),
    ("Weight", DecimalType(8, 2)),
    ("DaysToManufacture", IntegerType()),
    ("ProductLine", StringType()),
    ("ProductSubcategoryID", LongType()),
    ("ProductModelID", LongType()),
    ("SellStartDate", TS),
    ("SellEndDate", TS),
    ("DiscontinuedDate", TS),
    ("ModifiedDate", TS),
)

PRODUCT_SUBCATEGORY = _schema(
    ("ProductSubcategoryID", LongType()),
    ("ProductCategoryID", LongType()),
    ("Name", StringType()),
    ("ModifiedDate", TS),
)

PRODUCT_CATEGORY = _schema(
    ("ProductCategoryID", LongType()),
    ("Name", StringType()),
    ("ModifiedDate", TS),
)

#: Source table name -> declared schema, in the order the sources are reported.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "sales_order_header": SALES_ORDER_HEADER,
    "sales_order_detail": SALES_ORDER_DETAIL,
    "sales_customer": SALES_CUSTOMER,
    "person": PERSON,
    "product": PRODUCT,
    "product_subcategory": PRODUCT_SUBCATEGORY,
    "product_category": PRODUCT_CATEGORY,
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

#: Boolean flag columns that downstream layers compare as 0/1 integers.
FLAG_COLUMNS: dict[str, tuple[str, ...]] = {
    "sales_order_header": ("OnlineOrderFlag",),
    "person": ("NameStyle",),
    "product": ("MakeFlag", "FinishedGoodsFlag"),
}
