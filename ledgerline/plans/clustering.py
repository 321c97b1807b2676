"""Tables stored so that a lookup on any of several columns opens few files.

Each column's values are put into a few ranges of equal weight.  The bits of the range numbers are
interleaved into one number, and rows are dealt to files by ranges of it, so that every file covers
a narrow part of all columns.  Readers skip files by the least and greatest values in their footers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.storage import stored

#: Ranges per column, as a power of two.
BITS = 4


def _range_number(value: Column, cuts: Sequence[float]) -> Column:
    """How many of the cuts lie below the value; 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.array(*[F.lit(float(x)) for x in cuts]), lambda x: x < value)), F.lit(0))


def write_clustered(df: DataFrame, path: str, columns: dict[str, Column], key: Sequence[str], files: int,
                    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Replace the table at ``path`` by ``df`` in about ``files`` files and return it read back.

    ``columns`` gives the number to cluster by for each lookup column.  The unique ``key`` deals rows
    that are equal in them, so a value with very many rows fills several files.  ``derive`` adds the
    columns that follow from a row's others after the rows are dealt, so that they are not shuffled.
    """
    df = stored(df, "lines-to-cluster")  # read for the cuts, for the files' bounds and to deal the rows
    shares = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    cuts = df.agg(*[F.percentile_approx(value.cast("double"), shares, 1000).alias(name) for name, value in columns.items()]).first()
    place = F.lit(0)
    for i, (name, value) in enumerate(columns.items()):
        number = _range_number(value.cast("double"), cuts[name] or [])
        for bit in range(BITS):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + i)
    derive(df.repartitionByRange(files, place, F.xxhash64(*key))).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def file_ranges(table: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Rows and the range of each column per file of a stored table: file_number, row_count, min_*, max_*."""
    ranges = [f(value).alias(f"{f.__name__}_{name}") for name, value in columns.items() for f in (F.min, F.max)]
    files = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("row_count"), *ranges)
    return files.select(F.row_number().over(Window.orderBy("file")).alias("file_number"), *files.columns[1:])
