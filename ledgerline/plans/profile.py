"""Column profiles of tables, each from one scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from ..operators.checks import union_all

#: Size of the sketches of distinct values, as a power of two: their estimates are about 1% off.
SKETCH_SIZE = 14

MEASURES = {"row_count": "long", "null_count": "long", "distinct_values": "long", "min_number": "double", "max_number": "double",
            "mean_number": "double", "min_time": "timestamp_ntz", "max_time": "timestamp_ntz", "min_length": "int",
            "max_length": "int", "blank_count": "long"}


def _measures(df: DataFrame, name: str) -> dict[str, Column]:
    """The measures that fit a column's type."""
    c, kind = F.col(name), df.schema[name].dataType
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(SKETCH_SIZE)))
    found = {"row_count": F.count(F.lit(1)), "null_count": F.count_if(c.isNull()), "distinct_values": F.coalesce(distinct, F.lit(0))}
    if isinstance(kind, (NumericType, BooleanType)):
        number = c.cast("int").cast("double") if isinstance(kind, BooleanType) else c.cast("double")
        found |= {"min_number": F.min(number), "max_number": F.max(number), "mean_number": F.avg(number)}
    elif isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        found |= {"min_time": F.min(c), "max_time": F.max(c)}
    elif isinstance(kind, StringType):
        blank = F.coalesce(c.rlike(r"\A[ \t\r\n]*\z"), F.lit(False))
        found |= {"min_length": F.min(F.char_length(c)), "max_length": F.max(F.char_length(c)),
                  "blank_count": F.when(F.count(c) > 0, F.count_if(blank))}
    return found


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name and the measures, NULL where they do not fit its type.

    All aggregates, sketches of distinct values among them, are merged from partial ones, so the
    table is scanned once and only one row per task is shuffled.
    """
    aggregates = [F.struct(F.lit(name).alias("column_name"), *[
        found.get(m, F.lit(None)).cast(kind).alias(m) for m, kind in MEASURES.items()])
        for name in df.columns for found in [_measures(df, name)]]
    return df.agg(F.array(*aggregates).alias("columns")).select(F.inline("columns"))


def source_column_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """``column_profile`` of several tables, with the name of each as source_table."""
    return union_all([column_profile(df).select(F.lit(name).alias("source_table"), "*") for name, df in sources.items()])
