"""Scalar helpers shared by every layer: dates, guarded ratios, names and keys.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(cases: Iterable[tuple[Column, object]], otherwise: object = None) -> Column:
    """A searched CASE: the first true condition wins; a NULL condition falls through."""
    expr = None
    for cond, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        raise ValueError("first_match needs at least one case")
    if otherwise is None:
        return expr
    return expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))


def as_double(c: ColumnLike) -> Column:
    return col(c).cast("double")


def pct(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den x 100 in double precision; the caller guards the denominator."""
    return as_double(num) / as_double(den) * 100.0


def pct_if_positive(num: ColumnLike, den: ColumnLike, default: object = 0.0) -> Column:
    """num / den x 100 when den > 0, else ``default`` (0 unless given; None keeps NULL)."""
    expr = F.when(col(den) > 0, pct(num, den))
    return expr if default is None else expr.otherwise(F.lit(default).cast("double"))


def ratio_if_positive(num: ColumnLike, den: ColumnLike, default: object = 0.0) -> Column:
    """num / den as a double when den > 0, else ``default``."""
    expr = F.when(col(den) > 0, as_double(num) / as_double(den))
    return expr if default is None else expr.otherwise(F.lit(default).cast("double"))


def integer_average(total: ColumnLike, count: ColumnLike) -> Column:
    """Truncated integer mean (sum div count), NULL when there are no values."""
    return F.when(col(count) > 0, (col(total) / col(count)).cast("long").cast("int"))


def int_mean(c: ColumnLike) -> Column:
    """Aggregate: mean of an integer column truncated toward zero, NULL for no values."""
    return integer_average(F.sum(col(c)), F.count(col(c)))


def lit_ts(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def lit_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def day_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar dates crossed from start to end (midnights), as an int."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Month boundaries crossed from start to end: 31 Jan to 1 Feb is 1."""
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def fiscal_year(d: ColumnLike, start_month: int = 7) -> Column:
    """Fiscal year starting in ``start_month``, named for the calendar year it ends in."""
    return F.year(F.add_months(F.to_date(col(d)), (13 - start_month) % 12)).cast("int")


def fiscal_quarter(d: ColumnLike, start_month: int = 7) -> Column:
    """Fiscal quarter 1-4 for a year starting in ``start_month`` (July: Jul-Sep is 1)."""
    return F.quarter(F.add_months(F.to_date(col(d)), (13 - start_month) % 12)).cast("int")


def weekday_name(d: ColumnLike) -> Column:
    """Full English weekday name, independent of session locale."""
    return F.date_format(col(d), "EEEE")


def month_name(d: ColumnLike) -> Column:
    """Full English month name, independent of session locale."""
    return F.date_format(col(d), "MMMM")


def is_weekend(d: ColumnLike) -> Column:
    """1 on Saturday and Sunday, 0 on other days, NULL for a NULL date."""
    dow = F.dayofweek(col(d))
    return F.when(dow.isNull(), F.lit(None).cast("int")).when(dow.isin(1, 7), 1).otherwise(0)


def is_weekday(d: ColumnLike) -> Column:
    dow = F.dayofweek(col(d))
    return F.when(dow.isNull(), F.lit(None).cast("int")).when(dow.isin(1, 7), 0).otherwise(1)


def full_name(*parts: ColumnLike) -> Column:
    """Join name parts with single spaces, skipping NULLs; all NULL gives ''."""
    return F.concat_ws(" ", *(col(p) for p in parts))


def two_part_name(first: ColumnLike, last: ColumnLike) -> Column:
    """First name, a space, last name; a NULL part counts as the empty string."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


NULL_MARKER = "_null_"


def surrogate_key(*cols: ColumnLike, sep: str = "-") -> Column:
    """Lower-case hex MD5 of the columns' text joined by ``sep``; NULL parts become
    ``_null_`` so that NULL and the empty string give different keys."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0)


def count_if(cond: Column) -> Column:
    """Aggregate: rows where the condition holds, as a bigint (0 for none)."""
    return F.count(F.when(cond, F.lit(1)))
