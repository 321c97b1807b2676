"""The layered warehouse over one load of the source extracts.

``Warehouse`` builds each model lazily from the sources and an explicit
``as_of`` clock, so a job that needs only the daily mart never plans the
customer or product models.  Only ``with_stored_lines`` triggers Spark actions.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.scalar import to_datetime
from ..operators.storage import stored
from ..sources.readers import Sources, load_sources
from . import bronze, customers, daily, products, silver

LINE_HEADER_COLUMNS = tuple(c for c in bronze.HEADER_COLUMNS if c not in ("RevisionNumber", "Comment"))

#: Default clock of a run: the morning after the last load of the extracts.
DEFAULT_AS_OF = dt.datetime(2023, 7, 15, 0, 0, 0)


class Warehouse:
    """Lazily built bronze, silver and gold models of one source load."""

    def __init__(self, spark: SparkSession, sources: Sources | str,
                 as_of: dt.datetime | dt.date | str = DEFAULT_AS_OF):
        self.spark = spark
        self.sources = load_sources(spark, sources) if isinstance(sources, str) else sources
        self.as_of = to_datetime(as_of)

    # ---- bronze -----------------------------------------------------------
    @cached_property
    def headers(self) -> DataFrame:
        """Current headers with the columns the line models use."""
        return bronze.current_headers(self.sources.header, LINE_HEADER_COLUMNS)

    @cached_property
    def details(self) -> DataFrame:
        return bronze.distinct_details(self.sources.detail)

    @cached_property
    def bronze_lines(self) -> DataFrame:
        return bronze.bronze_line_columns(bronze.join_order_lines(self.headers, self.details),
                                          self.as_of)

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return bronze.bronze_customers(self.sources.customer, self.sources.person, self.as_of)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return bronze.bronze_products(self.sources.product, self.sources.subcategory,
                                      self.sources.category, self.as_of)

    # ---- silver -----------------------------------------------------------
    @cached_property
    def silver_base(self) -> DataFrame:
        """The silver lines without the columns that follow from a row's others."""
        return silver.base_lines_of(self.headers, self.details, self.as_of)

    @cached_property
    def silver_lines(self) -> DataFrame:
        return self.as_silver_lines(self.silver_base)

    def as_silver_lines(self, base: DataFrame) -> DataFrame:
        """The silver lines, or some of them, with all columns; further columns of ``base`` stay as they are."""
        return silver.silver_columns(base, self.as_of, [c for c in base.columns if c not in silver.BASE_COLUMNS])

    @cached_property
    def completed_lines(self) -> DataFrame:
        return silver.completed_lines(self.silver_lines)

    # ---- gold -------------------------------------------------------------
    @cached_property
    def gold_sales_summary(self) -> DataFrame:
        return daily.gold_sales_summary(self.completed_lines, self.as_of)

    @cached_property
    def customer_profile(self) -> DataFrame:
        """Every customer with history, RFM measures and segments (no names)."""
        return customers.customer_profile(self.sources.customer, self.silver_lines, self.as_of)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return customers.silver_customers(self.bronze_customers, self.silver_lines, self.as_of)

    @cached_property
    def gold_customer_metrics(self) -> DataFrame:
        return customers.gold_customer_metrics(self.silver_customers, self.as_of)

    @cached_property
    def product_profile(self) -> DataFrame:
        """Every valid product with sales history, profit, lifecycle and strategy."""
        return products.product_profile(self.bronze_products, self.silver_lines, self.as_of)

    @cached_property
    def silver_products(self) -> DataFrame:
        return products.silver_products(self.bronze_products, self.silver_lines, self.as_of)

    @cached_property
    def gold_product_performance(self) -> DataFrame:
        return products.gold_product_performance(self.silver_products, self.as_of)

    # ---- all of them ------------------------------------------------------
    def models(self) -> dict[str, DataFrame]:
        """The nine tables of the three layers by name."""
        return {"bronze_sales_orders": self.bronze_lines, "bronze_customers": self.bronze_customers,
                "bronze_products": self.bronze_products, "silver_sales_orders": self.silver_lines,
                "silver_customers": self.silver_customers, "silver_products": self.silver_products,
                "gold_sales_summary": self.gold_sales_summary, "gold_customer_metrics": self.gold_customer_metrics,
                "gold_product_performance": self.gold_product_performance}

    def with_stored_lines(self) -> Warehouse:
        """Store what most models build on, so that a job that reads many of them builds it once.

        Bronze and silver lines are stored as one table: the other silver columns follow row by row.
        Call this before any of the models is used.
        """
        lines = stored(silver.all_lines_of(self.headers, self.details, self.as_of), "order-lines")
        self.bronze_lines = lines.select(*bronze.BRONZE_LINE_COLUMNS)
        self.silver_base = silver.passes_amount_rules(lines).select(*silver.BASE_COLUMNS)
        self.silver_customers = stored(self.silver_customers, "silver-customers")
        self.silver_products = stored(self.silver_products, "silver-products")
        self.gold_sales_summary = stored(self.gold_sales_summary, "gold-sales-summary")
        return self
