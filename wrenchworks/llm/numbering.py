"""Gapless positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.llm.staging import stage_table


def number_rows(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Add ``name``: each row's position in its ``group`` by ``order``, from 0.

    Rows are dealt to ranges of (group, order), numbered inside each range, and
    moved on by the sizes of the ranges before it, so that a large group is
    spread over many tasks.
    """
    ranges = stage_table(
        df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()), "numbered-ranges"
    )
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(group, "_range").count()
    offsets = sizes.select(group, "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order)) - 1
    placed, moved = ranges.withColumn("_inside", inside).alias("p"), offsets.alias("o")
    same = F.col(f"p.{group}").eqNullSafe(F.col(f"o.{group}")) & (F.col("p._range") == F.col("o._range"))
    return placed.join(moved, same).select(
        *(F.col(f"p.{c}") for c in df.columns), (F.col("_offset") + F.col("_inside")).alias(name)
    )
