"""Exact deduplication through an extendible-hash index kept as files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.staging import stage_table

# Characters that do not count when texts are compared.
IGNORED = "[\\x20\\x09-\\x0D]+"

# Tasks that share the texts of one key while they are compared.
SPREAD = 16


def group_equal_texts(
    docs: DataFrame, id_col: str, text_col: str, bucket_entries: int = 20_000, key_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are equal but for white space, and choose the one that stays.

    Returns a row per input row: ``id_col``, ``keep_id`` (of the longest
    original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the compared text in UTF-8). A null text counts as
    empty. Of rows repeated with one id, exactly one is kept. Other columns of
    ``docs`` are not read.

    The index holds one entry per key, the leading ``key_bits`` of a hash of
    the text, however many copies there are. Its buckets own ranges of keys,
    and a bucket with more than ``bucket_entries`` is split. Where rows share
    a key, their texts are compared byte by byte; a key with different texts
    chains one group for each of them.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), IGNORED, "")
    key = F.shiftleft(F.shiftright(F.xxhash64(text), 64 - key_bits), 64 - key_bits)
    rows = stage_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"),
            key.alias("key"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("sha"),
        ),
        "text-keys",
    )
    group = (F.count("*").alias("n"), F.min(F.struct(-F.col("length"), "id", "row")).alias("best"))
    index = write_index(stage_table(rows.groupBy("key").agg(*group), "text-entries"), bucket_entries)

    # Each copied key is repeated per share, so that the copies of one text meet in many tasks.
    copied = index.where("n > 1").select("bucket", "key", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"))
    share = F.pmod(F.hash(id_col), F.lit(SPREAD)).alias("share")
    different = (
        docs.select(key.alias("key"), share, text.alias("text"))
        .join(copied, ["key", "share"])
        .groupBy("bucket", "key")
        .agg(F.min("text").alias("first"), F.max("text").alias("last"))
        .where("first != last")
    )
    collided = stage_table(different.select("key"), "text-collisions")

    chains = rows.join(collided, "key", "left_semi").groupBy("key", "sha").agg(*group)
    single = index.join(collided, "key", "left_anti").select("key", "n", "best")
    return (
        rows.join(single, "key")
        .unionByName(rows.join(chains, ["key", "sha"]))
        .select(
            F.col("id").alias(id_col),
            F.col("best.id").alias("keep_id"),
            F.col("n").alias("group_size"),
            (F.col("row") == F.col("best.row")).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
    )


def write_index(entries: DataFrame, bucket_entries: int) -> DataFrame:
    """Write entries with distinct ``key`` in buckets of at most ``bucket_entries``, one folder per ``bucket``.

    A bucket is the range of keys that share their leading bits; its number is
    those bits behind a 1. The directory starts with enough bits to leave a
    quarter of each bucket free, and doubles for the buckets that are still
    overfull.
    """

    def leading(bits: int) -> Column:
        return F.shiftrightunsigned("key", 64 - bits) + F.lit(1 << bits)

    bits = max(1, math.ceil(math.log2(max(1, entries.count()) / (0.75 * bucket_entries))))
    bucket, inside = leading(bits), entries
    while bits < 62:
        sizes = inside.groupBy(leading(bits).alias("bucket")).count()
        overfull = [r.bucket for r in sizes.where(F.col("count") > bucket_entries).collect()]
        if not overfull:
            break
        inside = inside.where(leading(bits).isin(overfull))
        bucket = F.when(bucket.isin(overfull), leading(bits + 1)).otherwise(bucket)
        bits += 1
    return stage_table(entries.withColumn("bucket", bucket).repartition("bucket"), "text-index", folders="bucket")
