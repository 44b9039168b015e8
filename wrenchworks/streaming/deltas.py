"""Append-only delta tables written from ``foreachBatch``.

Each micro-batch writes what it changed to ``root/batch_id=<n>/attempt=<id>``
and never touches earlier files. A replayed batch (after a stop between the
write and the checkpoint commit) writes a second attempt with the same rows,
so readers keep one row per key from the highest batch and drop exact
repeats. This gives upsert-by-key semantics and exactly-once results on plain
Parquet, without rewriting the whole table per batch.

A table with few keys and many updates is also merged now and then: the newest
row of every key goes to ``root-merged/batch_id=<n>``, and readers take that
and the later deltas only. What a reader reads is then bounded by the number of
keys, not by the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wrenchworks.sources.tables import finished_folders, path_exists

# A merged table is merged again after this many batches.
MERGE_EVERY = 16


def write_delta(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one batch's rows as a new attempt folder; ``partition_by`` adds folders readers can prune on."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")


def read_all(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every delta row ever written under ``root``, with its ``batch_id``."""
    full = StructType([*schema.fields]).add("batch_id", "long").add("attempt", "string")
    if not path_exists(spark, root):
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.schema(full).option("basePath", root).parquet(f"{root}/batch_id=*/attempt=*").drop("attempt")


def read_latest(spark: SparkSession, root: str, key: str | list[str], schema: StructType) -> DataFrame:
    """One row per ``key`` (a column or a list of columns): the one from the highest batch that wrote it.

    A key has at most one row per batch (plus identical replays), so each
    window partition is bounded by the number of batches since the last merge.
    """
    rows = read_all(spark, root, schema)
    merged = _last_merge(spark, root)
    if merged:
        batch_id, path = merged
        earlier = spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows = earlier.unionByName(rows.where(F.col("batch_id") > batch_id))
    keys = [key] if isinstance(key, str) else list(key)
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r", "batch_id")


def merge_deltas(
    spark: SparkSession, root: str, key: str | list[str], schema: StructType, batch_id: int, every: int = MERGE_EVERY
) -> None:
    """After every ``every``-th batch, write the newest row of each key where ``read_latest`` starts from.

    Call it when the batch has written its delta. A batch that is replayed
    after its merge reads its own rows as earlier ones, so what it writes must
    not depend on them.
    """
    if (batch_id + 1) % every == 0:
        write_delta(read_latest(spark, root, key, schema), f"{root}-merged", batch_id)


def _last_merge(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the last batch whose merge was finished."""
    folders = finished_folders(spark, f"{root}-merged/batch_id=*/attempt=*")
    return max(((int(f.split("/batch_id=")[-1].split("/")[0]), f) for f in folders), default=None)
