"""Positions of pattern matches in texts, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters kept on either side of a match.
CONTEXT = 12


def find_spans(docs: DataFrame, id_col: str, text_col: str, worth: str, patterns: dict[str, str]) -> DataFrame:
    """The leftmost non-overlapping matches of each pattern in whole texts.

    Only texts that match ``worth`` are searched. Returns ``row`` (a number for
    the input row), ``id``, ``kind`` (the pattern's name), ``start`` and
    ``end`` in code points with the end exclusive, ``value``, and the
    characters ``before`` and ``after``. Every input row has at least one
    result row; where nothing matches, it has a null ``value``.

    A text is cut at the matches, and the lengths of pieces and matches are
    summed up to give positions, so the work grows with the text and not with
    the square of its matches.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def found(kind: str, pattern: str) -> Column:
        gaps = F.split(text, pattern, -1)
        zipped = F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
            F.transform(gaps, lambda g: F.length(g)).alias("gap"),
            F.transform(gaps, lambda g: F.right(g, F.lit(CONTEXT))).alias("before"),
            F.slice(F.transform(gaps, lambda g: F.left(g, F.lit(CONTEXT))), 2, 1 << 30).alias("after"),
        )
        return F.struct(F.lit(kind).alias("kind"), zipped.alias("found"))

    searched = F.when(text.rlike(worth), F.array(*(found(k, p) for k, p in patterns.items())))
    pieces = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), searched.alias("kinds"))
        .select("row", "id", F.explode_outer("kinds").alias("of"))
        .select("row", "id", "of.kind", F.posexplode_outer("of.found").alias("at", "m"))
    )
    upto = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("m.gap") + F.coalesce(F.length("m.value"), F.lit(0))).over(upto)
    return pieces.withColumn("end", end).select(
        "row", "id", "kind", (F.col("end") - F.length("m.value")).alias("start"), "end", "m.value", "m.before", "m.after"
    )


def joined(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def per_document(spans: DataFrame, id_col: str, base: list[str]) -> DataFrame:
    """One row per document from its reported spans (``row``, ``id``, ``kind``, ``start``, ``end``, ``is_base``).

    Spans are ordered by start, then kind: those of ``base`` in their order,
    then the others by name. A document without spans has a row with null
    ``kind``.
    """
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, base)), F.col("kind")), F.lit(0))
    order = F.when(rank > 0, rank).otherwise(len(base) + 1)
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "kind", "end", "is_base"))
    counts = [F.count(F.when(F.col("is_base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in base]
    return (
        spans.groupBy("row", "id")
        .agg(*counts, F.array_sort(F.collect_list(span)).alias("found"))
        .select(
            F.col("id").alias(id_col),
            *(f"n_{k}" for k in base),
            F.sha2(joined(F.filter("found", lambda s: s["is_base"])).cast("binary"), 256).alias("base_sha256"),
            joined(F.col("found")).alias("spans"),
        )
    )
