"""Updates of chosen rows, with the rules that the workshop applies to every updated row."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchworks.functions.columns import money, restocked, stock_value, yearly_pay
from wrenchworks.schema import TABLES


@dataclass(frozen=True)
class Update:
    """New ``values`` for the rows of ``table`` that meet ``condition``: columns or SQL expressions over the old row."""

    table: str
    condition: str | Column
    values: Mapping[str, str | Column]


def _expression(c: str | Column) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def _part_rules(old: Column, new: Column) -> dict[str, Column]:
    """Stock below 10 gets a lot, once; then the value is computed again."""
    quantity = restocked(new["quantity"])
    return {"quantity": quantity, "total_price": stock_value(new["purchase_price"], quantity)}


def _employee_rules(old: Column, new: Column) -> dict[str, Column]:
    """The salary moves with the pay, so that what was agreed beside it stays."""
    return {"ann_salary": money(new["ann_salary"] + yearly_pay(new["hourly_pay"]) - yearly_pay(old["hourly_pay"]))}


def _visit_rules(old: Column, new: Column) -> dict[str, Column]:
    """The odometer is read again from the vehicle."""
    return {"odometer_reading": F.col("_kms")}


RULES: dict[str, Callable[[Column, Column], dict[str, Column]]] = {
    "spare_parts": _part_rules,
    "employees": _employee_rules,
    "service_records": _visit_rules,
}


def update_rows(rows: DataFrame, updates: list[tuple[int, Update]], vehicles: DataFrame | None = None) -> DataFrame:
    """Apply numbered updates of one table in order, each followed by the table's rules on the rows it met.

    Returns the whole table with two more columns: ``_met``, the numbers of the
    updates that a row met, and ``_log``, an entry (update_no, column_name,
    old_value, new_value) for every value that an update changed. A NULL
    condition isn't met. ``vehicles`` is needed for updates of visits.
    """
    table = updates[0][1].table
    columns = TABLES[table].schema.fields
    log_type = "array<struct<update_no:int,column_name:string,old_value:string,new_value:string>>"
    state = rows.select(
        F.struct(*rows.columns).alias("row"), F.array().cast("array<int>").alias("_met"), F.array().cast(log_type).alias("_log")
    )
    if table == "service_records":
        kms = vehicles.select("vehicle_id", F.col("kms_driven").alias("_kms"))
        state = state.join(kms, state["row.vehicle_id"] == kms["vehicle_id"], "left").drop("vehicle_id")
    for number, update in updates:
        # Conditions and values name the columns of the row as it is before the update.
        state = state.select("*", "row.*")
        met = F.coalesce(_expression(update.condition), F.lit(False))
        given = {c: _expression(v) for c, v in update.values.items()}
        new = F.struct(*(given.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in columns))
        state = state.select(*(c for c in state.columns if c not in rows.columns), met.alias("_hit"), new.alias("_new"))
        derived = RULES[table](F.col("row"), F.col("_new")) if table in RULES else {}
        after = F.struct(*(derived.get(f.name, F.col("_new")[f.name]).cast(f.dataType).alias(f.name) for f in columns))
        state = state.withColumn("_new", F.when(F.col("_hit"), after).otherwise(F.col("row")))
        entries = [
            F.when(
                ~F.col("row")[f.name].eqNullSafe(F.col("_new")[f.name]),
                F.struct(
                    F.lit(number).alias("update_no"),
                    F.lit(f.name).alias("column_name"),
                    F.col("row")[f.name].cast("string").alias("old_value"),
                    F.col("_new")[f.name].cast("string").alias("new_value"),
                ),
            )
            for f in columns
        ]
        state = (
            state.withColumn("_log", F.concat("_log", F.array_compact(F.array(*entries))))
            .withColumn("_met", F.when(F.col("_hit"), F.array_append("_met", F.lit(number))).otherwise(F.col("_met")))
            .withColumn("row", F.col("_new"))
            .drop("_hit", "_new")
        )
    return state.select("row.*", "_met", "_log")
