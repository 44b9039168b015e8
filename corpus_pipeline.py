"""From raw documents to packed training sequences: select, deduplicate, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchworks.llm import exact, mixing, packing, quality, queries, simhash
from wrenchworks.llm.staging import stage_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely than not to deserve the best grade."""
    graded = quality.grade_documents(docs, queries.ratings(spark, sf_dir), "doc_id", "text", "grade")
    return graded.where("tail_probability >= 0.5").select(docs.columns)


def number_documents(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of its own for every document, whatever its id; written, so that it stays the same."""
    return stage_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts, also where ids are missing or repeated."""
    numbered = number_documents(docs)
    # Known ids come first, so that they are preferred among texts of one length.
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row").alias("place")
    kept = exact.group_equal_texts(numbered.select(place, "text"), "place", "text").where("kept").select("place._row")
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, one without id only if no other has one."""
    numbered = number_documents(docs)
    grouped = simhash.group_near_texts(numbered, "_row", "text", shingle=4, max_bits=4)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = grouped.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(place).alias("first"))
    return numbered.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the languages get their shares of the tokens; only unwanted ones are left out."""
    domains = queries.labelled_domains(spark, sf_dir)
    mixed = mixing.mix_domains(docs, domains, "doc_id", "text", "domain", queries.MIX, least_rate=1.0)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select(*docs.columns, copies.alias("_copy")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, a row per piece of a document."""
    return packing.pack_documents(docs, "doc_id", "text", capacity=2048)


STAGES = [
    ("quality classifier", select_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's result is written before the next."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
