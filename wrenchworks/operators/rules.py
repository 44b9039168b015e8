"""Derivation rules of the workshop, applied to whole batches of rows.

Each rule fires in the source system once per inserted or updated row; here it
is a set-based transform over a batch, usually one projection or one join.
Derived values are snapshots: they are computed when a row is written and not
recomputed when the row they were derived from changes later.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.functions.columns import (
    annual_salary,
    invoice_total,
    taxed_cost,
    money,
    restocked,
    stock_value,
)
from wrenchworks.schema import HOURS_PER_YEAR, MATERIAL_TAX, SERVICE_TAX


def derive_annual_salary(new_employees: DataFrame) -> DataFrame:
    """Annual salary = hourly pay x 2184 for new employees, replacing any supplied value."""
    return new_employees.withColumn("ann_salary", annual_salary("hourly_pay"))


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """The last change per key by (changed_at, change_id); repeated rows count once."""
    order = F.struct("changed_at", "change_id")
    cols = [c for c in changes.columns if c != key]
    return changes.groupBy(key).agg(
        *[F.max_by(F.col(c), order).alias(c) for c in cols]
    )


def adjust_annual_salary(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pay update rule: the new salary moves by (new pay - old pay) x 2184.

    ``old`` holds the stored rows (emp_id, hourly_pay, ann_salary); ``new`` the
    updates (emp_id, hourly_pay). The stored salary is moved by the pay delta
    rather than recomputed, so manual offsets survive and NULL stays NULL.
    Updates for unknown employees are ignored.
    """
    o = old.select("emp_id", F.col("hourly_pay").alias("old_pay"), "ann_salary")
    n = new.select("emp_id", "hourly_pay")
    delta = (F.col("hourly_pay") - F.col("old_pay")) * F.lit(HOURS_PER_YEAR)
    return n.join(o, "emp_id", "inner").select(
        "emp_id", "hourly_pay", money(F.col("ann_salary") + delta).alias("ann_salary")
    )


def derive_stock_value(new_parts: DataFrame) -> DataFrame:
    """Stock value = unit price x quantity for new parts (no restock on insert)."""
    return new_parts.withColumn("total_price", stock_value("purchase_price", "quantity"))


def restock_when_low(updated_parts: DataFrame) -> DataFrame:
    """Update rule: a quantity below 10 gets one lot of 100, once."""
    return updated_parts.withColumn("quantity", restocked("quantity"))


def revalue_stock(updated_parts: DataFrame) -> DataFrame:
    """Update rules in firing order: restock first, then revalue from the final quantity."""
    return restock_when_low(updated_parts).withColumn(
        "total_price", stock_value("purchase_price", "quantity")
    )


def stamp_odometer(new_records: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Insert rule: a visit's odometer is its vehicle's current kms_driven.

    NULL when the visit has no vehicle, an unknown one, or no reading.
    """
    kms = vehicles.select("vehicle_id", F.col("kms_driven").alias("_kms"))
    return (
        new_records.join(kms, "vehicle_id", "left")
        .withColumn("odometer_reading", F.col("_kms"))
        .select(*new_records.columns)
    )


def refresh_odometer(records: DataFrame, updated_keys: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Update rule: updated visits are restamped from the vehicle; others keep their reading."""
    hit = updated_keys.select("record_id").distinct().withColumn("_updated", F.lit(True))
    kms = vehicles.select("vehicle_id", F.col("kms_driven").alias("_kms"))
    return (
        records.join(hit, "record_id", "left")
        .join(kms, "vehicle_id", "left")
        .withColumn(
            "odometer_reading",
            F.when(F.col("_updated"), F.col("_kms")).otherwise(F.col("odometer_reading")),
        )
        .select(*records.columns)
    )


def record_costs(records: DataFrame) -> DataFrame:
    return records.select("record_id", "service_cost", "material_cost")


def compute_invoice_total(
    new_payments: DataFrame,
    records: DataFrame,
    service_tax: str | Decimal = SERVICE_TAX,
    material_tax: str | Decimal = MATERIAL_TAX,
) -> DataFrame:
    """Insert rule: an invoice's total is its visit's costs, each taxed, rounded once.

    One left join on record_id fetches both costs; any supplied total is
    replaced, and it is NULL when the visit or a cost is missing.
    """
    costs = record_costs(records).withColumnRenamed("record_id", "_rid")
    return (
        new_payments.join(costs, new_payments["record_id"] == costs["_rid"], "left")
        .withColumn(
            "total_amount",
            invoice_total("service_cost", "material_cost", service_tax, material_tax),
        )
        .select(*new_payments.columns)
    )


def refresh_last_service(vehicles: DataFrame, new_records: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """After-insert rule: touched vehicles get the latest delivery date of their visits.

    A vehicle with at least one visit in ``new_records`` takes the greatest
    delivery_date over those visits and its visits ``stored`` earlier, NULL
    when all are NULL, whatever its previous value. Other vehicles keep their
    date.
    """
    visits = new_records.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "delivery_date")
    if stored is not None:
        touched = visits.select("vehicle_id").distinct()
        visits = visits.unionByName(stored.select("vehicle_id", "delivery_date").join(touched, "vehicle_id"))
    last = (
        visits
        .groupBy("vehicle_id")
        .agg(F.max("delivery_date").alias("_last"))
        .withColumn("_hit", F.lit(True))
    )
    return (
        vehicles.join(last, "vehicle_id", "left")
        .withColumn(
            "prev_service",
            F.when(F.col("_hit"), F.col("_last")).otherwise(F.col("prev_service")),
        )
        .select(*vehicles.columns)
    )


def invoices(payments: DataFrame, records: DataFrame) -> DataFrame:
    """Payments with their derived invoice totals (stored totals are ignored), wide enough to be summed."""
    costs = record_costs(records).withColumnRenamed("record_id", "_rid")
    return (
        payments.join(costs, payments["record_id"] == costs["_rid"], "left")
        .withColumn("total_amount", taxed_cost())
        .select(*payments.columns)
    )
