"""Bronze layer: current source state renamed to snake case, joined and labelled.

* ``current_headers``: per order only the latest header version counts.
* ``distinct_details``: exact repeated detail rows count once.
* ``bronze_sales_orders``: one row per kept order line.
* ``bronze_customers``: one row per customer with its person's names.
* ``bronze_products``: one row per valid product with its hierarchy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.scalar import day_diff, full_name, lit_ts
from ..operators.versions import latest_versions

HEADER_COLUMNS = ("SalesOrderID", "RevisionNumber", "OrderDate", "DueDate", "ShipDate", "Status",
                  "OnlineOrderFlag", "SalesOrderNumber", "PurchaseOrderNumber", "CustomerID",
                  "SalesPersonID", "TerritoryID", "BillToAddressID", "ShipToAddressID",
                  "ShipMethodID", "SubTotal", "TaxAmt", "Freight", "TotalDue", "Comment",
                  "ModifiedDate")

DETAIL_COLUMNS = ("SalesOrderID", "SalesOrderDetailID", "OrderQty", "ProductID", "SpecialOfferID",
                  "UnitPrice", "UnitPriceDiscount", "LineTotal", "ModifiedDate")

BRONZE_LINE_COLUMNS = (
    "sales_order_id", "order_detail_id", "sales_order_number", "purchase_order_number",
    "order_date", "due_date", "ship_date", "days_to_ship", "status", "status_description",
    "online_order_flag", "order_channel", "customer_id", "sales_person_id", "territory_id",
    "bill_to_address_id", "ship_to_address_id", "ship_method_id", "product_id",
    "special_offer_id", "order_qty", "unit_price", "unit_price_discount", "line_total",
    "discount_percentage", "is_discounted", "order_subtotal", "order_tax_amount", "order_freight",
    "order_total_due", "header_modified_date", "detail_modified_date", "loaded_at")


def current_headers(header: DataFrame, columns=HEADER_COLUMNS, versions: bool = False) -> DataFrame:
    """Current order headers: per non-NULL SalesOrderID the latest ModifiedDate wins.

    ``versions`` adds the number of distinct ModifiedDate values seen per order.
    """
    cols = [c for c in columns if c != "SalesOrderID"]
    if "ModifiedDate" not in cols:
        cols.append("ModifiedDate")
    return latest_versions(header, "SalesOrderID", "ModifiedDate", cols,
                           count_col="versions" if versions else None)


def distinct_details(detail: DataFrame, columns=DETAIL_COLUMNS) -> DataFrame:
    """Detail rows with exact repeats removed.

    The de-duplicating aggregate combines map-side, so repeated copies of a
    row collapse inside each input task before anything is shuffled, however
    many copies one row has.  The join with the headers then shuffles the
    distinct rows by order id, where adaptive execution splits an order that
    holds a very large share of the lines.
    """
    return detail.select(*columns).dropDuplicates()


def join_order_lines(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Current headers inner-joined to distinct lines, keeping SalesOrderID > 0 and
    OrderQty > 0 (a NULL quantity drops).  Detail and header modification dates
    are renamed apart before the join."""
    h = headers.where(F.col("SalesOrderID") > 0).withColumnRenamed("ModifiedDate", "HeaderModifiedDate")
    d = (details.where((F.col("SalesOrderID") > 0) & (F.col("OrderQty") > 0))
         .withColumnRenamed("ModifiedDate", "DetailModifiedDate"))
    return h.join(d, "SalesOrderID", "inner")


def bronze_line_columns(joined: DataFrame, as_of: dt.datetime, more: Sequence[str] = ()) -> DataFrame:
    """Rename and label joined header/detail rows as bronze order lines; columns ``more`` stay as they are."""
    c = F.col
    return joined.select(
        c("SalesOrderID").alias("sales_order_id"),
        c("SalesOrderDetailID").alias("order_detail_id"),
        c("SalesOrderNumber").alias("sales_order_number"),
        c("PurchaseOrderNumber").alias("purchase_order_number"),
        c("OrderDate").alias("order_date"),
        c("DueDate").alias("due_date"),
        c("ShipDate").alias("ship_date"),
        day_diff("OrderDate", "ShipDate").alias("days_to_ship"),
        c("Status").cast("int").alias("status"),
        rules.order_status_label("Status").alias("status_description"),
        c("OnlineOrderFlag").cast("int").alias("online_order_flag"),
        rules.order_channel("OnlineOrderFlag").alias("order_channel"),
        c("CustomerID").alias("customer_id"),
        c("SalesPersonID").alias("sales_person_id"),
        c("TerritoryID").alias("territory_id"),
        c("BillToAddressID").alias("bill_to_address_id"),
        c("ShipToAddressID").alias("ship_to_address_id"),
        c("ShipMethodID").alias("ship_method_id"),
        c("ProductID").alias("product_id"),
        c("SpecialOfferID").alias("special_offer_id"),
        c("OrderQty").cast("int").alias("order_qty"),
        c("UnitPrice").alias("unit_price"),
        c("UnitPriceDiscount").alias("unit_price_discount"),
        c("LineTotal").alias("line_total"),
        rules.discount_percentage("UnitPrice", "UnitPriceDiscount").alias("discount_percentage"),
        rules.is_discounted("UnitPriceDiscount").alias("is_discounted"),
        c("SubTotal").alias("order_subtotal"),
        c("TaxAmt").alias("order_tax_amount"),
        c("Freight").alias("order_freight"),
        c("TotalDue").alias("order_total_due"),
        c("HeaderModifiedDate").alias("header_modified_date"),
        c("DetailModifiedDate").alias("detail_modified_date"),
        lit_ts(as_of).alias("loaded_at"),
        *more,
    )


def bronze_sales_orders(header: DataFrame, detail: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bronze order lines from raw header versions and raw (possibly repeated) lines."""
    return bronze_line_columns(join_order_lines(current_headers(header), distinct_details(detail)),
                               as_of)


def bronze_customers(customer: DataFrame, person: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every customer, left-joined to its person; text passes through untouched."""
    p = person.select(
        F.col("BusinessEntityID").alias("PersonID"), "PersonType", "Title", "FirstName",
        "MiddleName", "LastName", "Suffix", F.col("ModifiedDate").alias("PersonModifiedDate"))
    c = F.col
    return customer.join(p, "PersonID", "left").select(
        c("CustomerID").alias("customer_id"),
        c("AccountNumber").alias("account_number"),
        c("PersonID").alias("person_id"),
        c("PersonType").alias("person_type"),
        rules.person_type_label("PersonType").alias("person_type_description"),
        c("Title").alias("title"),
        c("FirstName").alias("first_name"),
        c("MiddleName").alias("middle_name"),
        c("LastName").alias("last_name"),
        c("Suffix").alias("suffix"),
        full_name("Title", "FirstName", "MiddleName", "LastName", "Suffix").alias("full_name"),
        c("StoreID").alias("store_id"),
        c("TerritoryID").alias("territory_id"),
        rules.customer_type("StoreID", "PersonID").alias("customer_type"),
        c("ModifiedDate").alias("customer_modified_date"),
        c("PersonModifiedDate").alias("person_modified_date"),
        lit_ts(as_of).alias("loaded_at"),
    )


def valid_products(product: DataFrame) -> DataFrame:
    """Products with ProductID > 0 and a non-NULL Name."""
    return product.where((F.col("ProductID") > 0) & F.col("Name").isNotNull())


def join_product_hierarchy(product: DataFrame, subcategory: DataFrame,
                           category: DataFrame) -> DataFrame:
    """Adds subcategory, then category, keeping uncategorised products.

    Both lookups are tiny fixed tables; Spark broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    sub = subcategory.select(
        "ProductSubcategoryID", F.col("ProductCategoryID").alias("SubcategoryCategoryID"),
        F.col("Name").alias("SubcategoryName"),
        F.col("ModifiedDate").alias("SubcategoryModifiedDate"))
    cat = category.select(
        F.col("ProductCategoryID").alias("SubcategoryCategoryID"),
        F.col("Name").alias("CategoryName"), F.col("ModifiedDate").alias("CategoryModifiedDate"))
    return (product.join(sub, "ProductSubcategoryID", "left")
            .join(cat, "SubcategoryCategoryID", "left"))


def list_margin_percentage(list_price="ListPrice", cost="StandardCost"):
    lp, sc = F.col(list_price), F.col(cost)
    return (F.when(lp > 0, (lp - sc).cast("double") / lp.cast("double") * 100.0)
            .otherwise(F.lit(0.0)))


def bronze_products(product: DataFrame, subcategory: DataFrame, category: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """Valid products with hierarchy names, flag labels, list margin and status."""
    now = lit_ts(as_of)
    c = F.col
    joined = join_product_hierarchy(valid_products(product), subcategory, category)
    return joined.select(
        c("ProductID").alias("product_id"),
        c("ProductNumber").alias("product_number"),
        c("Name").alias("product_name"),
        c("ProductSubcategoryID").alias("product_subcategory_id"),
        c("SubcategoryName").alias("subcategory_name"),
        c("SubcategoryCategoryID").alias("product_category_id"),
        c("CategoryName").alias("category_name"),
        c("Color").alias("color"),
        c("Size").alias("size"),
        c("Weight").alias("weight"),
        c("MakeFlag").cast("int").alias("make_flag"),
        rules.make_description("MakeFlag").alias("make_description"),
        c("FinishedGoodsFlag").cast("int").alias("finished_goods_flag"),
        rules.finished_goods_description("FinishedGoodsFlag").alias("finished_goods_description"),
        c("SafetyStockLevel").cast("int").alias("safety_stock_level"),
        c("ReorderPoint").cast("int").alias("reorder_point"),
        c("StandardCost").alias("standard_cost"),
        c("ListPrice").alias("list_price"),
        (c("ListPrice") - c("StandardCost")).alias("profit_margin"),
        list_margin_percentage().alias("profit_margin_percentage"),
        c("SellStartDate").alias("sell_start_date"),
        c("SellEndDate").alias("sell_end_date"),
        c("DiscontinuedDate").alias("discontinued_date"),
        rules.product_status("SellStartDate", "SellEndDate", "DiscontinuedDate", now)
        .alias("product_status"),
        rules.days_on_market("SellStartDate", "SellEndDate", now).cast("int").alias("days_on_market"),
        c("ProductModelID").alias("product_model_id"),
        c("ModifiedDate").alias("product_modified_date"),
        c("SubcategoryModifiedDate").alias("subcategory_modified_date"),
        c("CategoryModifiedDate").alias("category_modified_date"),
        now.alias("loaded_at"),
    )
