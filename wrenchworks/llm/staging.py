"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wrenchworks.session import checkpoint_dir

# Most parts that a table is cut into: 100 TB give 50,000 parts of 2 GB.
MOST_PARTS = 50_000


def parts_for(n_bytes: int, part_bytes: int) -> int:
    """How many parts a table is cut into: of ``part_bytes`` each, or larger ones where that would make too many."""
    return min(MOST_PARTS, max(1, round(n_bytes / part_bytes)))


def stage_table(df: DataFrame, name: str, folders: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps read the files instead of recomputing the input, so a lost
    executor costs a re-read. Unlike a checkpoint of rows, readers take only
    the columns they need. Every call uses a folder of its own. ``folders``
    names a column whose values get a folder each, so that readers of a few
    values skip the rest.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    (df.write.partitionBy(folders) if folders else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
