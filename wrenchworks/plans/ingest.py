"""Loading, validating and ingesting the raw workshop tables.

Every job here writes its results as new Parquet snapshots under a run
folder, registers the tables in the catalog, publishes the reports that read them again (by default a fresh one under the session's output root) and returns
a small report read back from what it wrote. Each batch is judged once into a
"decisions" table (every row with its broken rules); accepted rows, the
quarantine and the report are all cut from that written table, so nothing is
computed twice and a lost executor only costs re-reading files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchworks.functions.columns import (
    annual_salary,
    invoice_total,
    padded_time,
)
from wrenchworks.operators import integrity as chk
from wrenchworks.operators.rules import refresh_last_service, stamp_odometer
from wrenchworks.operators.stock import consume_stock
from wrenchworks.plans.publishing import DATABASE, tables_written
from wrenchworks.schema import TABLES, TableSpec
from wrenchworks.session import new_run_dir
from wrenchworks.sources.tables import (
    SchemaMismatch,
    load_workshop,
    read_table,
    schema_problems,
    table_path,
    write_table,
)

QUARANTINE_SCHEMA = "table_name string, row_key bigint, rule string, row string"


def run_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir``, or a fresh folder for this run of ``job``."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def quarantine(decisions: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (bad row, broken rule), with the row itself as JSON."""
    row_cols = [c for c in decisions.columns if not c.startswith("_") and c != "accepted"]
    key = F.col(spec.key).cast("long") if spec.key else F.lit(None).cast("long")
    return decisions.where(F.size("_reasons") > 0).select(
        F.lit(spec.name).alias("table_name"),
        key.alias("row_key"),
        F.explode("_reasons").alias("rule"),
        F.to_json(F.struct(*row_cols)).alias("row"),
    )


def _decide(flagged: DataFrame, spec: TableSpec, run_dir: str) -> DataFrame:
    """Write the judged batch, its accepted rows and its quarantine; return the decisions."""
    decisions = write_table(
        flagged.withColumn("accepted", F.size("_reasons") == 0), f"{run_dir}/_decisions/{spec.name}"
    )
    accepted = decisions.where(F.col("accepted")).select(*spec.columns)
    write_table(accepted, f"{run_dir}/{spec.name}")
    write_table(quarantine(decisions, spec), f"{run_dir}/_quarantine/{spec.name}")
    return decisions


# ---- loading -----------------------------------------------------------------


def load_workshop_tables(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, database: str = DATABASE
) -> DataFrame:
    """Read the eleven raw tables with their declared schemas and store them as typed tables.

    Every file's schema is checked before anything is written; one drifted
    file fails the job. Rows are kept exactly as read. Returns
    (table_name, row_count) counted from the written snapshots.
    """
    problems = [p for name in TABLES for p in schema_problems(spark, table_path(base_dir, name), TABLES[name])]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    run_dir = run_folder(spark, "load_workshop_tables", out_dir)
    counts = []
    for name in TABLES:
        path = f"{run_dir}/{name}"
        written = write_table(read_table(spark, base_dir, name, check=False), path)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    tables_written(spark, base_dir, run_dir, TABLES, database)
    return chk.union_all(counts)


# ---- validation --------------------------------------------------------------


def validate_workshop_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split every raw table into clean and quarantined rows under the declared rules.

    A row is quarantined when a not-null, domain or foreign-key check reports
    it, or when it carries a key or unique value held by another row. Writes
    the clean tables and a quarantine per table; returns
    (table_name, rows_in, rows_quarantined, rows_clean).
    """
    db = load_workshop(spark, base_dir, TABLES)
    run_dir = run_folder(spark, "validate_workshop_tables", out_dir)
    counts = []
    for name, spec in TABLES.items():
        parents = {fk.column: db[fk.parent] for fk in chk.edges_of(name)}
        flagged = chk.flag_rows(db[name], spec, chk.validation_rules(name), parents)
        decisions = _decide(flagged, spec, run_dir)
        counts.append(
            decisions.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rows_quarantined"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows_in",
                "rows_quarantined",
                (F.col("rows_in") - F.col("rows_quarantined")).alias("rows_clean"),
            )
        )
    return chk.union_all(counts)


# ---- ingest jobs -------------------------------------------------------------


def _ingest_flags(
    batch: DataFrame,
    spec: TableSpec,
    rules: Iterable[str],
    parents: dict[str, DataFrame] | None = None,
    required: Iterable[str] | None = None,
    unique_key: bool = False,
) -> DataFrame:
    return chk.flag_rows(batch, spec, rules, parents, unique_key=unique_key, required=required)


def ingest_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the customer batch; reject NULL required fields, over-long text and repeated keys."""
    spec = TABLES["workshop_customers"]
    batch = read_table(spark, base_dir, spec.name)
    flagged = _ingest_flags(
        batch, spec, (chk.NOT_NULL, chk.DOMAIN, chk.UNIQUE), required=spec.required, unique_key=True
    )
    run_dir = run_folder(spark, "ingest_customers", out_dir)
    decisions = _decide(flagged, spec, run_dir)
    tables_written(spark, base_dir, run_dir, [spec.name])
    return decisions.select("customer_id", "accepted")


def ingest_employees(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append employees with salary = pay x 2184; a manager may appear anywhere in the batch."""
    spec = TABLES["employees"]
    batch = read_table(spark, base_dir, spec.name).withColumn("ann_salary", annual_salary("hourly_pay"))
    teams = read_table(spark, base_dir, "teams")
    flagged = _ingest_flags(
        batch,
        spec,
        (chk.NOT_NULL, chk.DOMAIN, chk.FOREIGN_KEY),
        parents={"team_id": teams, "mng_id": batch},
        required=spec.required,
    )
    run_dir = run_folder(spark, "ingest_employees", out_dir)
    decisions = _decide(flagged, spec, run_dir)
    tables_written(spark, base_dir, run_dir, [spec.name])
    return decisions.select("emp_id", "accepted", "ann_salary")


def ingest_spare_parts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append parts with stock value = price x quantity; no restock on insert.

    A stock value that does not fit decimal(10,2) rejects the row.
    """
    spec = TABLES["spare_parts"]
    raw = read_table(spark, base_dir, spec.name)
    product = F.col("purchase_price") * F.col("quantity")
    batch = raw.withColumn("total_price", product.try_cast("decimal(10,2)")).withColumn(
        "_overflow", product.isNotNull() & F.col("total_price").isNull()
    )
    flagged = _ingest_flags(batch, spec, (chk.NOT_NULL, chk.DOMAIN), required=spec.required)
    flagged = flagged.withColumn(
        "_reasons",
        F.when(F.col("_overflow"), F.array_append("_reasons", F.lit("domain:total_price"))).otherwise(
            F.col("_reasons")
        ),
    ).drop("_overflow")
    run_dir = run_folder(spark, "ingest_spare_parts", out_dir)
    decisions = _decide(flagged, spec, run_dir)
    tables_written(spark, base_dir, run_dir, [spec.name])
    return decisions.select("part_id", "accepted", "quantity", "total_price")


def ingest_vehicles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append vehicles; check owner, text lengths, purchase year and unique reg_no / vin."""
    spec = TABLES["vehicles"]
    batch = read_table(spark, base_dir, spec.name)
    customers = read_table(spark, base_dir, "workshop_customers")
    flagged = _ingest_flags(
        batch,
        spec,
        (chk.NOT_NULL, chk.DOMAIN, chk.FOREIGN_KEY, chk.UNIQUE),
        parents={"customer_id": customers},
        required=spec.required,
    )
    run_dir = run_folder(spark, "ingest_vehicles", out_dir)
    decisions = _decide(flagged, spec, run_dir)
    tables_written(spark, base_dir, run_dir, [spec.name])
    return decisions.select("vehicle_id", "accepted")


def ingest_service_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append visits with the odometer stamped from the vehicle, then refresh last service dates.

    Valid times are stored as HH:mm:ss. Each vehicle with an accepted visit
    gets the latest delivery date over its accepted visits.
    """
    spec = TABLES["service_records"]
    vehicles = read_table(spark, base_dir, "vehicles")
    customers = read_table(spark, base_dir, "workshop_customers")
    batch = stamp_odometer(read_table(spark, base_dir, spec.name), vehicles)
    flagged = _ingest_flags(
        batch,
        spec,
        (chk.DOMAIN, chk.FOREIGN_KEY),
        parents={"vehicle_id": vehicles, "customer_id": customers},
        required=(),
    ).withColumn("time", F.when(F.size("_reasons") == 0, padded_time("time")).otherwise(F.col("time")))
    run_dir = run_folder(spark, "ingest_service_records", out_dir)
    decisions = _decide(flagged, spec, run_dir)
    accepted = decisions.where(F.col("accepted"))
    write_table(refresh_last_service(vehicles, accepted), f"{run_dir}/vehicles")
    tables_written(spark, base_dir, run_dir, [spec.name, "vehicles"])
    return decisions.select("record_id", "accepted", "odometer_reading")


def ingest_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append invoices with taxed totals from their visit and status in upper case."""
    spec = TABLES["payments"]
    records = read_table(spark, base_dir, "service_records")
    vehicles = read_table(spark, base_dir, "vehicles")
    customers = read_table(spark, base_dir, "workshop_customers")
    raw = read_table(spark, base_dir, spec.name)
    costs = records.select(F.col("record_id").alias("_rid"), "service_cost", "material_cost")
    batch = (
        raw.join(costs, raw["record_id"] == costs["_rid"], "left")
        .withColumn("total_amount", invoice_total())
        .withColumn("payment_status", F.upper("payment_status"))
        .select(*spec.columns)
    )
    flagged = _ingest_flags(
        batch,
        spec,
        (chk.NOT_NULL, chk.DOMAIN, chk.FOREIGN_KEY),
        parents={"customer_id": customers, "vehicle_id": vehicles, "record_id": records},
        required=spec.required,
    )
    run_dir = run_folder(spark, "ingest_payments", out_dir)
    decisions = _decide(flagged, spec, run_dir)
    tables_written(spark, base_dir, run_dir, [spec.name])
    return decisions.select("payment_id", "accepted", "total_amount", "payment_status")


def ingest_part_usage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append usages whose references exist, then consume stock in usage_seq order.

    Returns every part with its closing quantity and stock value.
    """
    spec = TABLES["part_usage"]
    db = load_workshop(spark, base_dir, ("part_usage", "spare_parts", "service_records", "vehicles", "teams"))
    parents = {
        "record_id": db.service_records,
        "vehicle_id": db.vehicles,
        "team_id": db.teams,
        "part_id": db.spare_parts,
    }
    flagged = _ingest_flags(db.part_usage, spec, (chk.FOREIGN_KEY,), parents=parents, required=())
    run_dir = run_folder(spark, "ingest_part_usage", out_dir)
    decisions = _decide(flagged, spec, run_dir)
    parts = write_table(
        consume_stock(db.spare_parts, decisions.where(F.col("accepted"))).drop("lots"),
        f"{run_dir}/spare_parts",
    )
    tables_written(spark, base_dir, run_dir, [spec.name, "spare_parts"])
    return parts.select("part_id", "quantity", "total_price")
