"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.session import cut_lineage


def least_linked(links: DataFrame, a: str, b: str) -> DataFrame:
    """The least id that every linked id reaches: columns ``id`` and ``least``.

    Each round, every id with a smaller neighbour is merged into its smallest
    one, and the links of the merged ids pass on to the id that stays. Two
    rounds at least halve the ids that still have links, so long chains take
    few rounds, and an id with very many links is only ever a key to join on.
    NULLs and links of an id to itself are ignored; ids without links have no row.
    """
    open_links = cut_lineage(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    ids = open_links.select(F.explode(F.array("high", "low")).alias("id")).distinct()
    reached = ids.withColumn("least", F.col("id"))
    while not open_links.isEmpty():
        merged = _ends(open_links.groupBy(F.col("high").alias("from")).agg(F.min("low").alias("to")))
        reached = cut_lineage(
            reached.join(merged, reached["least"] == merged["from"], "left").select("id", F.coalesce("to", "least").alias("least"))
        )
        high = merged.select(F.col("from").alias("high"), F.col("to").alias("_high"))
        low = merged.select(F.col("from").alias("low"), F.col("to").alias("_low"))
        moved = open_links.join(high, "high").join(low, "low", "left").select("_high", F.coalesce("_low", "low").alias("_low"))
        open_links = cut_lineage(
            moved.where("_high != _low").select(F.greatest("_high", "_low").alias("high"), F.least("_high", "_low").alias("low")).distinct()
        )
    return reached


def _ends(steps: DataFrame) -> DataFrame:
    """Follow steps ``from`` an id ``to`` a smaller one up to where they end, twice as far each round."""
    while True:
        further = steps.select(F.col("from").alias("_at"), F.col("to").alias("_to"))
        jumped = cut_lineage(
            steps.join(further, F.col("to") == F.col("_at"), "left").select("from", F.coalesce("_to", "to").alias("to"), F.col("_to").isNotNull().alias("_moved"))
        )
        steps = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return steps
