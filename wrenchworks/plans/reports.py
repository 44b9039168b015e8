"""The ten workshop reports, as functions of a ``Workshop`` bundle.

Wherever a report joins a fact table to another fact table only to multiply
rows (the team reports), the multiplicities are counted per key first and the
sum is weighted by them, so the plan never materialises the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.functions.columns import folded, money, sum_to, taxed_cost, visit_cost, yearly_pay
from wrenchworks.operators.rules import invoices
from wrenchworks.sources.tables import Workshop


def team_names(db: Workshop) -> DataFrame:
    return db.teams.select("team_id", "team_name")


def service_count(db: Workshop) -> DataFrame:
    """Part-usage rows per team (the workshop's "service count"); idle teams are absent."""
    per_team = (
        db.part_usage.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.count(F.lit(1)).alias("service_count"))
    )
    return per_team.join(team_names(db), "team_id").select("team_id", "team_name", "service_count")


def maintenance_record(db: Workshop) -> DataFrame:
    """Visits with the vehicle's name and the name of the visit's own customer."""
    r = db.service_records.select(
        "record_id", "vehicle_id", "customer_id", "date", "service_cost", "material_cost", "delivery_date"
    )
    v = db.vehicles.select("vehicle_id", "vehicle_name")
    c = db.workshop_customers.select("customer_id", "customer_name")
    return r.join(v, "vehicle_id").join(c, "customer_id").select(
        "record_id",
        "vehicle_name",
        "customer_name",
        "vehicle_id",
        "customer_id",
        "date",
        "service_cost",
        "material_cost",
        "delivery_date",
    )


def payment_record(db: Workshop) -> DataFrame:
    """Invoices with the vehicle's name and the name of the invoice's own customer."""
    p = db.payments.select(
        "payment_id", "vehicle_id", "customer_id", "record_id", "invoice_id", "payment_date", "payment_status"
    )
    v = db.vehicles.select("vehicle_id", "vehicle_name")
    c = db.workshop_customers.select("customer_id", "customer_name")
    return p.join(v, "vehicle_id").join(c, "customer_id").select(
        "payment_id",
        "vehicle_name",
        "customer_name",
        "vehicle_id",
        "customer_id",
        "record_id",
        "invoice_id",
        "payment_date",
        "payment_status",
    )


def vehicle_service_expense(db: Workshop) -> DataFrame:
    """Visit cost summed per (vehicle, customer) pair; NULL keys form their own groups."""
    return db.service_records.groupBy("vehicle_id", "customer_id").agg(
        sum_to(visit_cost()).alias("total_cost")
    )


def invoiced(db: Workshop) -> DataFrame:
    """Payments with their derived invoice totals."""
    return invoices(db.payments, db.service_records)


def vehicle_bill_paid(db: Workshop) -> DataFrame:
    """Invoice totals summed per (vehicle, customer) pair, pending invoices included."""
    return invoiced(db).groupBy("vehicle_id", "customer_id").agg(
        sum_to("total_amount").alias("total_amount_paid")
    )


def team_salary_split_up(db: Workshop) -> DataFrame:
    """Annual salary (pay x 2184) summed per staffed team."""
    per_team = (
        db.employees.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(sum_to(yearly_pay("hourly_pay")).alias("total_salary"))
    )
    return per_team.join(team_names(db), "team_id").select("team_id", "team_name", "total_salary")


def board_of_managers(db: Workshop) -> DataFrame:
    """Each manager-to-team link with both names; repeated links repeat."""
    e = db.employees.select(F.col("emp_id").alias("mng_id"), "emp_name")
    return (
        db.departments.join(e, "mng_id")
        .join(team_names(db), "team_id")
        .select(F.col("mng_id").alias("emp_id"), "emp_name", "team_id", "team_name")
    )


def _usage_per_record_team(db: Workshop) -> DataFrame:
    """Usage rows counted per (visit, team), restricted to known teams."""
    return (
        db.part_usage.where(F.col("record_id").isNotNull() & F.col("team_id").isNotNull())
        .groupBy("record_id", "team_id")
        .agg(F.count(F.lit(1)).alias("_uses"))
    )


def team_expense(db: Workshop) -> DataFrame:
    """Visit cost per team over visit x (invoice on the same visit and vehicle) x team usage.

    A visit counts once per matching invoice and per usage row, as in the
    source report; the multiplicities are counted first and used as weights.
    """
    pays = (
        db.payments.where(F.col("record_id").isNotNull() & F.col("vehicle_id").isNotNull())
        .groupBy("record_id", "vehicle_id")
        .agg(F.count(F.lit(1)).alias("_pays"))
    )
    rec = db.service_records.select("record_id", "vehicle_id", visit_cost().alias("_cost"))
    weighted = rec.join(pays, ["record_id", "vehicle_id"]).join(_usage_per_record_team(db), "record_id")
    per_team = weighted.groupBy("team_id").agg(
        sum_to(F.col("_cost") * F.col("_pays") * F.col("_uses")).alias("total_cost")
    )
    return per_team.join(team_names(db), "team_id").select("team_id", "team_name", "total_cost")


def team_paid(db: Workshop) -> DataFrame:
    """Invoice totals per team over visit x invoice on the visit x team usage.

    A payment counts once per usage row of its visit; the vehicle is not compared.
    """
    rec = db.service_records.select("record_id", "service_cost", "material_cost")
    pays = db.payments.where(F.col("record_id").isNotNull()).select("record_id")
    on_visit = pays.join(rec, "record_id").select("record_id", taxed_cost().alias("_total"))
    per_record = on_visit.groupBy("record_id").agg(F.sum("_total").alias("_paid"))
    weighted = per_record.join(_usage_per_record_team(db), "record_id")
    per_team = weighted.groupBy("team_id").agg(
        sum_to(F.col("_paid") * F.col("_uses")).alias("total_bill_amount"),
    )
    return per_team.join(team_names(db), "team_id").select("team_id", "team_name", "total_bill_amount")


def profit_margin_of(paid: DataFrame, expense: DataFrame) -> DataFrame:
    """Invoiced minus cost per team, pairing the two team reports by team name.

    Names pair ignoring case and accents, so two teams sharing a name give
    four rows. The id and name shown are the invoiced side's.
    """
    p = paid.select("team_id", "team_name", "total_bill_amount")
    e = expense.select(F.col("team_name").alias("_e_name"), "total_cost")
    return p.join(e, folded(p["team_name"]) == folded(e["_e_name"])).select(
        "team_id",
        "team_name",
        (F.col("total_bill_amount") - F.col("total_cost")).cast("decimal(21,2)").alias("profit_margin"),
    )


def profit_margin(db: Workshop) -> DataFrame:
    return profit_margin_of(team_paid(db), team_expense(db))


# Report name to report function, in publication order; profit_margin last
# because it reads two published reports.
REPORTS = {
    "service_count": service_count,
    "maintenance_record": maintenance_record,
    "payment_record": payment_record,
    "vehicle_service_expense": vehicle_service_expense,
    "vehicle_bill_paid": vehicle_bill_paid,
    "team_salary_split_up": team_salary_split_up,
    "board_of_managers": board_of_managers,
    "team_expense": team_expense,
    "team_paid": team_paid,
    "profit_margin": profit_margin,
}

# The tables that each report reads.
REPORT_TABLES = {
    "service_count": ("part_usage", "teams"),
    "maintenance_record": ("service_records", "vehicles", "workshop_customers"),
    "payment_record": ("payments", "vehicles", "workshop_customers"),
    "vehicle_service_expense": ("service_records",),
    "vehicle_bill_paid": ("payments", "service_records"),
    "team_salary_split_up": ("employees", "teams"),
    "board_of_managers": ("departments", "employees", "teams"),
    "team_expense": ("service_records", "payments", "part_usage", "teams"),
    "team_paid": ("service_records", "payments", "part_usage", "teams"),
    "profit_margin": ("service_records", "payments", "part_usage", "teams"),
}
