"""Table utilities: stacking by name, date spines, pivots, equality diffs.

All are thin compositions of built-in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_relations(tables: Mapping[str, DataFrame], source_column: str = "source_relation",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Stack tables by column name, padding missing columns with NULL and tagging
    each row with the name of the table it came from.  Rows are not deduplicated.

    ``columns`` fixes the output column order; by default columns appear in the
    order they are first met.
    """
    if not tables:
        raise ValueError("union_relations needs at least one table")
    names = list(columns) if columns else []
    types = {}
    for df in tables.values():
        for f in df.schema.fields:
            if f.name not in types:
                types[f.name] = f.dataType
                if not columns:
                    names.append(f.name)
    parts = []
    for name, df in tables.items():
        present = set(df.columns)
        parts.append(df.select(
            F.lit(name).alias(source_column),
            *[(F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in names]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_spine(bounds: DataFrame, start_col: str, end_col: str, name: str = "date") -> DataFrame:
    """One row per calendar date from ``start_col`` to ``end_col`` inclusive, for
    each row of ``bounds`` (normally one row).  The spine's size is the number of
    days in the range, independent of the data volume."""
    return bounds.select(F.explode(F.sequence(F.to_date(start_col), F.to_date(end_col),
                                              F.expr("INTERVAL 1 DAY"))).alias(name))


def select_except(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All columns but the named ones."""
    return df.drop(*columns)


def pivot_values(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[object],
                 agg: Column) -> DataFrame:
    """One aggregate column per listed value of ``column`` (listing the values
    spares Spark a pass to discover them)."""
    return df.groupBy(*keys).pivot(column, list(values)).agg(agg)


def check_equality(a: DataFrame, b: DataFrame, columns: Sequence[str],
                   side_column: str = "side", a_label: str = "only_in_a",
                   b_label: str = "only_in_b") -> DataFrame:
    """Distinct rows (on ``columns``) found in only one of two tables, with a label
    saying which.  Both directions are anti-joins on all listed columns, so the
    comparison is a pair of shuffles, never a pairwise scan."""
    left = a.select(*columns).distinct()
    right = b.select(*columns).distinct()
    cond = [left[c].eqNullSafe(right[c]) for c in columns]
    only_a = left.join(right, cond, "left_anti").withColumn(side_column, F.lit(a_label))
    only_b = right.join(left, [right[c].eqNullSafe(left[c]) for c in columns], "left_anti") \
        .withColumn(side_column, F.lit(b_label))
    return only_a.unionByName(only_b)
