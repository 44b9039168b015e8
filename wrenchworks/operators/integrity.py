"""Bulk integrity checks and maintenance operations driven by the declared schema.

The checks report violations as rows, so they run as ordinary distributed
scans, aggregations and anti joins over whole tables:

* not-null and domain checks are one projection per table;
* unique checks are one aggregation per checked column;
* foreign-key checks aggregate the child keys first and anti-join the
  (much smaller) set of distinct keys with the parent keys.

``flag_rows`` attaches the broken rules to every row, which is what the
validation and ingest jobs use to split clean rows from quarantined ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchworks.functions.columns import folded, valid_time
from wrenchworks.schema import (
    FOREIGN_KEYS,
    KEYED_TABLES,
    PAYMENT_STATUSES,
    TABLES,
    YEAR_MAX,
    YEAR_MIN,
    ForeignKey,
    TableSpec,
    edges_of,
)
from wrenchworks.sources.tables import Workshop

NOT_NULL, DOMAIN, FOREIGN_KEY, UNIQUE = "not_null", "domain", "foreign_key", "unique"
ALL_RULES = (NOT_NULL, DOMAIN, FOREIGN_KEY, UNIQUE)

# Tables checked by each report.
NOT_NULL_TABLES = (*KEYED_TABLES, "part_usage")
DOMAIN_TABLES = KEYED_TABLES


def _row_key(spec: TableSpec) -> Column:
    return F.col(spec.key).cast("long") if spec.key else F.lit(None).cast("long")


def required_columns(spec: TableSpec) -> list[str]:
    """Declared NOT NULL columns plus the table's key column."""
    cols = list(spec.required)
    if spec.key and spec.key not in cols:
        cols.insert(0, spec.key)
    return cols


def null_checks(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNull()) for c in required_columns(spec)]


def domain_checks(spec: TableSpec) -> list[tuple[str, Column]]:
    """(column, is-bad) pairs; NULL is never bad here."""
    checks = [(c, F.char_length(F.col(c)) > F.lit(n)) for c, n in spec.max_length.items()]
    cols = set(spec.columns)
    if "payment_status" in cols:
        checks.append(("payment_status", ~F.upper("payment_status").isin(*PAYMENT_STATUSES)))
    if "pur_year" in cols:
        checks.append(("pur_year", ~F.col("pur_year").between(YEAR_MIN, YEAR_MAX)))
    if "time" in cols:
        checks.append(("time", ~valid_time("time")))
    return [(c, F.coalesce(bad, F.lit(False))) for c, bad in checks]


def _explode_bad(df: DataFrame, spec: TableSpec, checks: list[tuple[str, Column]]) -> DataFrame:
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, row_key bigint, column_name string")
    bad = F.filter(F.array(*[F.when(b, F.lit(c)) for c, b in checks]), lambda x: x.isNotNull())
    return (
        df.select(_row_key(spec).alias("row_key"), bad.alias("_bad"))
        .where(F.size("_bad") > 0)
        .select(F.lit(spec.name).alias("table_name"), "row_key", F.explode("_bad").alias("column_name"))
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(db: Workshop, tables: Iterable[str] = NOT_NULL_TABLES) -> DataFrame:
    """One row per (table, row, required column) holding NULL."""
    return union_all(_explode_bad(db[t], TABLES[t], null_checks(TABLES[t])) for t in tables if t in db)


def check_domains(db: Workshop, tables: Iterable[str] = DOMAIN_TABLES) -> DataFrame:
    """One row per (table, row, column) outside its domain."""
    return union_all(_explode_bad(db[t], TABLES[t], domain_checks(TABLES[t])) for t in tables if t in db)


def _key_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("value"),
            "row_count",
        )
    )


def _text_duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values equal ignoring case and accents; NULLs never collide."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(folded(column).alias("_k"))
        .agg(F.min(column).alias("value"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
    )


def check_unique(db: Workshop, tables: Iterable[str] = KEYED_TABLES) -> DataFrame:
    """One row per (table, column, value) held by more than one row."""
    frames = []
    for t in tables:
        if t not in db:
            continue
        spec = TABLES[t]
        frames.append(_key_duplicates(db[t], t, spec.key))
        frames.extend(_text_duplicates(db[t], t, c) for c in spec.unique_text)
    return union_all(frames)


def _parent_keys(db: Workshop, fk: ForeignKey) -> DataFrame:
    return db[fk.parent].select(F.col(fk.parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()


def check_foreign_keys(db: Workshop, edges: Iterable[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """One row per (child table, column, missing parent key) with the rows holding it.

    Child keys are counted per value before the anti join, so the join sees
    one row per distinct key rather than every child row.
    """
    frames = []
    for fk in edges:
        if fk.child not in db or fk.parent not in db:
            continue
        counts = (
            db[fk.child]
            .where(F.col(fk.column).isNotNull())
            .groupBy(F.col(fk.column).alias("missing_key"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = _parent_keys(db, fk)
        frames.append(
            counts.join(parents, counts["missing_key"] == parents["_pk"], "left_anti").select(
                F.lit(fk.child).alias("child_table"),
                F.lit(fk.column).alias("child_column"),
                "missing_key",
                "row_count",
            )
        )
    return union_all(frames)


def validation_rules(name: str) -> tuple[str, ...]:
    """The rules a row of a raw table is validated against."""
    rules = []
    if name in NOT_NULL_TABLES:
        rules.append(NOT_NULL)
    if name in DOMAIN_TABLES:
        rules.append(DOMAIN)
    rules.append(FOREIGN_KEY)
    if name in KEYED_TABLES:
        rules.append(UNIQUE)
    return tuple(rules)


def flag_rows(
    df: DataFrame,
    spec: TableSpec,
    rules: Iterable[str] = ALL_RULES,
    parents: Mapping[str, DataFrame] | None = None,
    unique_key: bool = True,
    required: Iterable[str] | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Attach ``_reasons``: the rules each row breaks, as ``rule:column`` strings.

    ``parents`` maps a foreign-key column to a DataFrame of its parent rows;
    edges without an entry are not checked. Unique checks mark every row
    carrying a colliding value (keys exactly, text ignoring case and accents),
    and also rows whose value is taken in ``stored``, the rows already there.
    """
    rules = set(rules)
    reasons: list[Column] = []
    out = df
    if NOT_NULL in rules:
        cols = list(required) if required is not None else required_columns(spec)
        reasons += [F.when(F.col(c).isNull(), F.lit(f"{NOT_NULL}:{c}")) for c in cols]
    if DOMAIN in rules:
        reasons += [F.when(bad, F.lit(f"{DOMAIN}:{c}")) for c, bad in domain_checks(spec)]
    if FOREIGN_KEY in rules and parents:
        for fk in edges_of(spec.name):
            if fk.column not in parents:
                continue
            flag = f"_fk_{fk.column}"
            keys = (
                parents[fk.column]
                .select(F.col(fk.parent_key).alias(flag))
                .where(F.col(flag).isNotNull())
                .distinct()
                .withColumn(f"{flag}_hit", F.lit(True))
            )
            out = out.join(keys, out[fk.column] == keys[flag], "left")
            reasons.append(
                F.when(
                    F.col(fk.column).isNotNull() & F.col(f"{flag}_hit").isNull(),
                    F.lit(f"{FOREIGN_KEY}:{fk.column}"),
                )
            )
    if UNIQUE in rules:
        # Colliding values are found by an aggregation (partial counts per
        # partition) and joined back, so one value held by many rows is never
        # gathered into a single window partition.
        cols = []
        if unique_key and spec.key and spec.name in KEYED_TABLES:
            cols.append((spec.key, lambda c: F.col(c)))
        cols += [(c, folded) for c in spec.unique_text]
        for c, key_of in cols:
            flag = f"_dup_{c}"
            dups = (
                df.where(F.col(c).isNotNull())
                .groupBy(key_of(c).alias(flag))
                .agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .select(flag)
            )
            if stored is not None:
                # Joined with the values of the batch first, so that few stored ones go on.
                asked = df.select(key_of(c).alias("_asked")).distinct()
                taken = stored.select(key_of(c).alias(flag))
                dups = dups.union(taken.join(asked, taken[flag] == asked["_asked"], "left_semi")).distinct()
            dups = dups.withColumn(f"{flag}_hit", F.lit(True))
            out = out.join(dups, key_of(c) == dups[flag], "left")
            reasons.append(F.when(F.col(f"{flag}_hit"), F.lit(f"{UNIQUE}:{c}")))
    found = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    return out.select(*[F.col(c) for c in df.columns], found.alias("_reasons"))
