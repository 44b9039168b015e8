"""Ordered work over tables of any size: rows are cut into ranges of their order, and ranges pass on what later ones need.

A window over all rows, or over a key that holds many of them, would run in
one task. Here rows are range-partitioned by their order and written with the
number of their range. Windows then run inside one range, and a small table
with a row per range (and key) carries totals or last values from one range
to the next. The number of ranges never shows in a query plan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.session import cut_lineage

ROWS_PER_RANGE = 1_000_000


def cut_ranges(df: DataFrame, order: list[str], rows_per_range: int = ROWS_PER_RANGE, name: str = "_range") -> DataFrame:
    """Add ``name``: the number of each row's range by ``order``, from 0; rows equal in it share a range."""
    ranges = math.ceil(df.count() / rows_per_range)
    if ranges < 2:
        return df.withColumn(name, F.lit(0))
    return cut_lineage(df.repartitionByRange(ranges, *order).withColumn(name, F.spark_partition_id()))


def number_rows(df: DataFrame, order: list[str], name: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``name``: each row's place by ``order`` over the whole table, 1 for the first, without gaps."""
    cut = cut_ranges(df, order, rows_per_range)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row per range of about a million rows, so the offsets are always small.
    return cut.withColumn("_inside", inside).join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias(name)
    )


def carry_last(df: DataFrame, key: str, order: list[str], value: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Replace ``value`` by the last one that is not null on an earlier row of the same ``key``, null if there is none.

    This is the as-of join: with the rows of two tables in one, every row finds
    the latest entry before it, and no pairs are formed. A key with very many
    rows is spread over the ranges.
    """
    cut = cut_ranges(df, order, rows_per_range)
    earlier = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges_before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = cut.groupBy(key, "_range").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end")
    )
    carried = ends.select(
        F.col(key).alias("_key"), F.col("_range").alias("_at"), F.last("_end", ignorenulls=True).over(ranges_before).alias("_carried")
    )
    inside = cut.withColumn("_inside", F.last(value, ignorenulls=True).over(earlier))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at"))
    return inside.join(carried, same).withColumn(value, F.coalesce("_inside", "_carried")).select(*df.columns)
