"""Key generation, defaults and key maintenance across the foreign-key graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.operators.ranges import ROWS_PER_RANGE, number_rows
from wrenchworks.schema import TableSpec, edges_to


def assign_keys(
    batch: DataFrame,
    key: str,
    seq: str,
    high_water: int | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Give rows with a NULL ``key`` the next integers above ``high_water`` in ``seq`` order.

    Rows with a key keep it. The high-water mark defaults to the largest key
    in the batch. The numbers have no gaps, and no sort runs over the whole
    batch in one task.
    """
    if high_water is None:
        hw = batch.agg(F.max(key)).first()[0]
        high_water = int(hw) if hw is not None else 0
    fresh = number_rows(batch.where(F.col(key).isNull()), [seq], "_place", rows_per_range)
    numbered = fresh.withColumn(key, (F.lit(high_water) + F.col("_place")).cast("long")).select(*batch.columns)
    return batch.where(F.col(key).isNotNull()).unionByName(numbered)


def apply_defaults(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill declared defaults into columns the batch omits; explicit NULLs stay NULL.

    Returns the batch with the table's columns in declared order; omitted
    columns without a default are NULL.
    """
    present = set(batch.columns)
    cols = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in spec.defaults:
            cols.append(F.lit(spec.defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def delete_set_null(
    parent: DataFrame, children: dict[str, DataFrame], parent_table: str, doomed: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parent rows by key and set every child reference to them to NULL.

    ``doomed`` holds the parent keys to delete (column named as the parent
    key). References inside the parent table itself, such as an employee's
    manager, are set to NULL as well. Returns the remaining parents and the
    rewritten children; no derived value is recomputed.
    """
    edges = edges_to(parent_table)
    pkey = edges[0].parent_key
    gone = doomed.select(pkey).where(F.col(pkey).isNotNull()).distinct()
    kept = parent.join(gone, pkey, "left_anti").select(*parent.columns)
    out = {}
    for name, child in {parent_table: kept, **children}.items():
        df = child
        for fk in (e for e in edges if e.child == name):
            flag = f"_gone_{fk.column}"
            hit = gone.select(F.col(pkey).alias(flag)).withColumn(f"{flag}_hit", F.lit(True))
            df = df.join(hit, df[fk.column] == hit[flag], "left").withColumn(
                fk.column, F.when(F.col(f"{flag}_hit"), F.lit(None).cast("long")).otherwise(F.col(fk.column))
            )
        out[name] = df.select(*child.columns)
    return out.pop(parent_table), out


class KeyCollision(ValueError):
    """A key mapping would give two rows the same key."""


def cascade_key_update(
    parent: DataFrame, children: dict[str, DataFrame], parent_table: str, mapping: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Renumber parent keys by ``mapping`` (old_key, new_key) and carry them into the children.

    Raises ``KeyCollision`` before anything is rewritten when a new key equals
    a kept key or another new key, or when an old key is mapped twice.
    """
    edges = edges_to(parent_table)
    pkey = edges[0].parent_key
    m = mapping.select("old_key", "new_key")
    repeated_old = m.groupBy("old_key").count().where(F.col("count") > 1).limit(1).count()
    kept_keys = parent.select(F.col(pkey).alias("k")).join(
        m.select(F.col("old_key").alias("k")), "k", "left_anti"
    )
    targets = kept_keys.unionByName(m.select(F.col("new_key").alias("k")))
    clashes = targets.groupBy("k").count().where(F.col("count") > 1).limit(1).count()
    if repeated_old or clashes:
        raise KeyCollision(f"mapping for {parent_table}.{pkey} collides with existing or new keys")

    def remap(df: DataFrame, column: str) -> DataFrame:
        flag = f"_old_{column}"
        mm = m.select(F.col("old_key").alias(flag), F.col("new_key").alias(f"{flag}_new"))
        return df.join(mm, df[column] == mm[flag], "left").withColumn(
            column, F.coalesce(F.col(f"{flag}_new"), F.col(column))
        )

    new_parent = remap(parent, pkey).select(*parent.columns)
    out = {}
    for name, child in {parent_table: new_parent, **children}.items():
        df = child
        for fk in (e for e in edges if e.child == name):
            df = remap(df, fk.column)
        out[name] = df.select(*child.columns)
    return out.pop(parent_table), out
