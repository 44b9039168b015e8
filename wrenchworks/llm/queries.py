"""The corpus jobs as functions of a session and the folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchworks.llm import (
    credentials,
    exact,
    language,
    mixing,
    packing,
    personal_data,
    quality,
    sharding,
    simhash,
    winnowing,
)

# Share of the tokens that each language gets in the training mix; low-quality and toxic text gets none.
MIX = {"en": 0.56, "de": 0.16, "fr": 0.16, "es": 0.12, "unwanted": 0.0}


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded documents: one point for quality and one for not being toxic."""
    return read(spark, base_dir, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def labelled_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of documents labelled good and harmless, "unwanted" for the other labelled ones."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return (
        read(spark, base_dir, "labels")
        .join(read(spark, base_dir, "documents").select("doc_id", "lang"), "doc_id")
        .select("doc_id", F.when(good, F.col("lang")).otherwise("unwanted").alias("domain"))
    )


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(read(spark, base_dir, "documents"), "doc_id", "text", shards=8)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    packed = packing.pack_documents(read(spark, base_dir, "documents"), "doc_id", "text", capacity=2048)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def mix_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rate and number of copies at which every document enters the training mix."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    mixed = mixing.mix_domains(docs, labelled_domains(spark, base_dir), "doc_id", "text", "domain", MIX)
    return mixed.drop("text")


def grade_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of the best grade, and whether it is selected."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    graded = quality.grade_documents(docs, ratings(spark, base_dir), "doc_id", "text", "grade")
    return graded.drop("text").withColumn("selected", F.col("tail_probability") >= 0.5)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    grouped = simhash.group_near_texts(read(spark, base_dir, "documents"), "doc_id", "text", shingle=4, max_bits=4)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of texts equal but for white space, and the one that stays."""
    return exact.group_equal_texts(read(spark, base_dir, "documents"), "doc_id", "text")


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's passwords, keys and tokens, by position."""
    return credentials.find_credentials(read(spark, base_dir, "documents"), "doc_id", "text")


def fingerprint_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's winnowing fingerprint, compared with an edited version and the next document."""
    return winnowing.compare_with_edits(read(spark, base_dir, "documents"), "doc_id", "text")


def find_private(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's e-mail and IP addresses, card and phone numbers, by position."""
    return personal_data.find_personal_data(read(spark, base_dir, "documents"), "doc_id", "text")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of those whose language is known."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = language.predict_languages(docs.drop("lang"), docs.where("not held_out"), "doc_id", "text", "lang")
    return found.select("doc_id", "held_out", "lang_pred", "score")
