"""Ad-hoc questions and analytics over a ``Workshop`` bundle.

Literal values of the original questions (a team, a year, a month, a name)
are parameters with the same defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.functions.columns import (
    exact_mean,
    folded,
    is_pending,
    month_start,
    normalized,
    sum_to,
    visit_cost,
    yearly_pay,
)
from wrenchworks.plans.reports import invoiced
from wrenchworks.sources.tables import Workshop

VEHICLE_BRIEF = ("vehicle_id", "customer_id", "vehicle_name")
EMPLOYEE_BRIEF = ("emp_id", "emp_name", "team_id", "mng_id")


def inventory_value(db: Workshop) -> DataFrame:
    """Total value of stocked parts: sum of price x quantity (stored values ignored)."""
    return db.spare_parts.agg(
        sum_to(F.col("purchase_price") * F.col("quantity")).alias("inventory_value")
    )


def find_customers(db: Workshop, text: str = "Rao") -> DataFrame:
    """Customers whose name contains ``text``, ignoring case and accents."""
    return db.workshop_customers.where(F.contains(folded("customer_name"), F.lit(text))).select(
        "customer_id", "customer_name"
    )


def team_employees(db: Workshop, team_id: int = 1) -> DataFrame:
    return db.employees.where(F.col("team_id") == F.lit(team_id)).select(*EMPLOYEE_BRIEF)


def vehicles_in_service(db: Workshop) -> DataFrame:
    """Vehicles with at least one visit not yet delivered."""
    open_visits = db.service_records.where(F.col("delivery_date").isNull()).select("vehicle_id")
    return db.vehicles.join(open_visits, "vehicle_id", "left_semi").select(*VEHICLE_BRIEF, "reg_no")


def pending_payments(db: Workshop) -> DataFrame:
    return db.payments.where(is_pending("payment_status")).select(
        "payment_id", "record_id", "invoice_id", "payment_date"
    )


def direct_reports(db: Workshop, manager_id: int = 1) -> DataFrame:
    return db.employees.where(F.col("mng_id") == F.lit(manager_id)).select(*EMPLOYEE_BRIEF)


def vehicles_by_purchase_year(db: Workshop, year: int = 2023) -> DataFrame:
    return db.vehicles.where(F.col("pur_year") == F.lit(year)).select(*VEHICLE_BRIEF, "pur_year")


def month_sales(db: Workshop, month: int = 12) -> DataFrame:
    """Invoice totals of one calendar month, summed across all years and statuses."""
    return (
        invoiced(db)
        .where(F.month("payment_date") == F.lit(month))
        .agg(sum_to("total_amount").alias("total_sales"))
    )


def vehicles_serviced_before(db: Workshop, as_of: dt.date | str | None = None) -> DataFrame:
    """Vehicles with a visit delivered strictly before ``as_of`` (default: today)."""
    cutoff = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    done = db.service_records.where(F.col("delivery_date") < cutoff).select("vehicle_id")
    return db.vehicles.join(done, "vehicle_id", "left_semi").select(*VEHICLE_BRIEF)


def high_paying_customers(db: Workshop) -> DataFrame:
    """Customers with an invoice strictly above the mean invoice total.

    The comparison is exact: total x count > sum, with no rounded mean.
    """
    inv = invoiced(db).select("customer_id", "total_amount")
    stats = inv.agg(F.sum("total_amount").alias("s"), F.count("total_amount").alias("n"))
    total_sum = stats.select("s").scalar()
    total_n = stats.select("n").scalar()
    above = inv.where(
        F.col("total_amount").cast("decimal(38,2)") * total_n > total_sum
    ).select("customer_id")
    return db.workshop_customers.join(above, "customer_id", "left_semi").select(
        "customer_id", "customer_name"
    )


def vehicle_teams(db: Workshop) -> DataFrame:
    """Distinct (vehicle name, team name) pairs linked by part usage.

    Names merge ignoring case and accents; each shows its least spelling.
    """
    links = (
        db.part_usage.where(F.col("vehicle_id").isNotNull() & F.col("team_id").isNotNull())
        .select("vehicle_id", "team_id")
        .distinct()
    )
    v = db.vehicles.select("vehicle_id", "vehicle_name").where(F.col("vehicle_name").isNotNull())
    t = db.teams.select("team_id", "team_name").where(F.col("team_name").isNotNull())
    named = links.join(v, "vehicle_id").join(t, "team_id")
    return named.groupBy(folded("vehicle_name").alias("_v"), folded("team_name").alias("_t")).agg(
        F.min("vehicle_name").alias("vehicle_name"), F.min("team_name").alias("team_name")
    ).select("vehicle_name", "team_name")


def avg_cost_per_vehicle(db: Workshop) -> DataFrame:
    return db.service_records.groupBy("vehicle_id").agg(exact_mean(visit_cost()).alias("avg_service_cost"))


def avg_service_cost(db: Workshop) -> DataFrame:
    return db.service_records.agg(exact_mean(visit_cost()).alias("avg_service_cost"))


def avg_bill_amount(db: Workshop) -> DataFrame:
    return invoiced(db).agg(exact_mean("total_amount").alias("avg_bill_amount"))


def avg_profit_margin(db: Workshop) -> DataFrame:
    """Mean invoice total minus mean visit cost, each over its own rows."""
    cost = avg_service_cost(db).select("avg_service_cost").scalar()
    return avg_bill_amount(db).select(
        (F.col("avg_bill_amount") - cost).cast("decimal(21,6)").alias("avg_profit_margin")
    )


def team_headcount(db: Workshop) -> DataFrame:
    """Employees per team, 0 for a team with none."""
    per_team = (
        db.employees.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.count("emp_id").alias("_n"))
    )
    return db.teams.join(per_team, "team_id", "left").select(
        "team_id", "team_name", F.coalesce("_n", F.lit(0)).cast("long").alias("employee_count")
    )


def multi_vehicle_customers(db: Workshop, more_than: int = 1) -> DataFrame:
    """Owners of more than ``more_than`` vehicles; ownerless vehicles form one group."""
    return (
        db.vehicles.groupBy("customer_id")
        .agg(F.count("vehicle_id").alias("vehicle_count"))
        .where(F.col("vehicle_count") > F.lit(more_than))
    )


def never_serviced_vehicles(db: Workshop) -> DataFrame:
    """Vehicles named by no visit, with NOT IN's NULL rule.

    ``NOT IN`` over a list holding a NULL is never true, so one visit without
    a vehicle empties the result. Written as an anti join plus a one-value
    guard instead of a broadcast of all visits.
    """
    r = db.service_records.select("vehicle_id")
    has_null = r.agg(F.max(F.col("vehicle_id").isNull().cast("int")).alias("x")).select("x").scalar()
    return (
        db.vehicles.join(r.where(F.col("vehicle_id").isNotNull()), "vehicle_id", "left_anti")
        .where(F.coalesce(has_null, F.lit(0)) == 0)
        .select(*VEHICLE_BRIEF)
    )


def employee_managers(db: Workshop) -> DataFrame:
    """Each employee with the name of their direct manager (NULL if none or unknown)."""
    m = db.employees.select(F.col("emp_id").alias("_m_id"), F.col("emp_name").alias("manager_name"))
    e = db.employees.select("emp_id", "emp_name", "mng_id")
    return e.join(m, e["mng_id"] == m["_m_id"], "left").select("emp_id", "emp_name", "mng_id", "manager_name")


def total_service_amount(db: Workshop) -> DataFrame:
    """Sum of service costs plus sum of material costs (not the sum of visit costs)."""
    return db.service_records.agg(
        (F.sum("service_cost") + F.sum("material_cost")).cast("decimal(21,2)").alias("total_service_amount")
    )


def total_salary_expenditure(db: Workshop) -> DataFrame:
    return db.employees.agg(sum_to(yearly_pay("hourly_pay")).alias("total_salary_expenditure"))


def customer_account_summary(db: Workshop) -> DataFrame:
    """One account line per customer: vehicles, visits, cost, invoiced and pending amounts.

    Every measure is aggregated per customer before it meets the customer
    table, so a fleet owner with many vehicles costs one row per partition.
    """
    vehicles = db.vehicles.groupBy("customer_id").agg(F.count(F.lit(1)).alias("vehicle_count"))
    visits = db.service_records.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_count"), sum_to(visit_cost()).alias("total_cost")
    )
    billed = invoiced(db).groupBy("customer_id").agg(
        sum_to("total_amount").alias("total_invoiced"),
        sum_to(F.when(is_pending("payment_status"), F.col("total_amount"))).alias("pending_amount"),
    )
    out = (
        db.workshop_customers.select("customer_id")
        .join(vehicles, "customer_id", "left")
        .join(visits, "customer_id", "left")
        .join(billed, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        F.coalesce("vehicle_count", F.lit(0)).cast("long").alias("vehicle_count"),
        F.coalesce("visit_count", F.lit(0)).cast("long").alias("visit_count"),
        "total_cost",
        "total_invoiced",
        "pending_amount",
    )


def usage_link_mismatches(db: Workshop) -> DataFrame:
    """Usage rows whose vehicle differs from their visit's vehicle (both known)."""
    u = db.part_usage.where(F.col("vehicle_id").isNotNull() & F.col("record_id").isNotNull()).select(
        "usage_seq", "record_id", F.col("vehicle_id").alias("usage_vehicle_id")
    )
    r = db.service_records.where(F.col("vehicle_id").isNotNull()).select(
        "record_id", F.col("vehicle_id").alias("record_vehicle_id")
    )
    return (
        u.join(r, "record_id")
        .where(F.col("usage_vehicle_id") != F.col("record_vehicle_id"))
        .select("usage_seq", "record_id", "usage_vehicle_id", "record_vehicle_id")
    )


def payment_link_mismatches(db: Workshop) -> DataFrame:
    """Invoices whose vehicle or customer differs from their visit's (both known)."""
    p = db.payments.where(F.col("record_id").isNotNull()).select(
        "payment_id", "record_id", F.col("vehicle_id").alias("_pv"), F.col("customer_id").alias("_pc")
    )
    r = db.service_records.select("record_id", F.col("vehicle_id").alias("_rv"), F.col("customer_id").alias("_rc"))
    vd = F.coalesce(F.col("_pv") != F.col("_rv"), F.lit(False))
    cd = F.coalesce(F.col("_pc") != F.col("_rc"), F.lit(False))
    return (
        p.join(r, "record_id")
        .select("payment_id", "record_id", vd.alias("vehicle_differs"), cd.alias("customer_differs"))
        .where(F.col("vehicle_differs") | F.col("customer_differs"))
    )


def duplicate_invoice_ids(db: Workshop) -> DataFrame:
    """Invoice numbers used by more than one payment (compared exactly)."""
    return (
        db.payments.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("payment_count"))
        .where(F.col("payment_count") > 1)
    )


def monthly_team_workload(db: Workshop) -> DataFrame:
    """Usage rows and distinct visits per team and calendar month of the visit.

    Counted per (team, month, visit) first, so the distinct count is a plain
    count of the second aggregation rather than a distinct aggregate.
    """
    r = db.service_records.where(F.col("date").isNotNull()).select(
        "record_id", month_start("date").alias("month")
    )
    u = db.part_usage.where(F.col("team_id").isNotNull() & F.col("record_id").isNotNull()).select(
        "record_id", "team_id"
    )
    per_visit = u.join(r, "record_id").groupBy("team_id", "month", "record_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_visit.groupBy("team_id", "month").agg(
        F.sum("_rows").cast("long").alias("usage_rows"), F.count(F.lit(1)).alias("visits")
    )


def part_consumption_by_team(db: Workshop) -> DataFrame:
    return db.part_usage.groupBy("team_id", "part_id").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
    )


def service_turnaround(db: Workshop) -> DataFrame:
    """Days from visit to delivery per service type, and deliveries dated before the visit."""
    days = F.datediff("delivery_date", "date")
    return (
        db.service_records.where(F.col("date").isNotNull() & F.col("delivery_date").isNotNull())
        .groupBy(normalized("service_type").alias("service_type"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.avg(days).cast("double").alias("avg_days"),
            F.count(F.when(days < 0, F.lit(1))).alias("early_deliveries"),
        )
    )


def approx_service_cost_quantiles(db: Workshop, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of visit cost per service type.

    percentile_approx keeps a bounded sketch per group and merges sketches
    across partitions; its rank error is at most n / accuracy.
    """
    cost = visit_cost()
    q = F.percentile_approx(cost, [0.5, 0.9], accuracy)
    return (
        db.service_records.where(cost.isNotNull())
        .groupBy(normalized("service_type").alias("service_type"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "service_type",
            "n",
            F.col("_q")[0].cast("decimal(11,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(11,2)").alias("p90"),
        )
    )


def approx_distinct_vehicles_per_team(db: Workshop, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per team (about 1% standard error)."""
    return (
        db.part_usage.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.approx_count_distinct("vehicle_id", rsd).cast("long").alias("vehicles"))
    )


def late_arrivals(db: Workshop, days: int = 7) -> DataFrame:
    """Visits and invoices that arrived more than ``days`` days after their business date."""

    def late(df: DataFrame, table: str, key: str, date_col: str) -> DataFrame:
        lag = F.datediff(F.to_date("loaded_at"), F.col(date_col))
        return df.where(F.col(date_col).isNotNull() & (lag > F.lit(days))).select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("row_key"),
            F.col(date_col).alias("business_date"),
            "loaded_at",
            lag.cast("int").alias("days_late"),
        )

    return late(db.service_records, "service_records", "record_id", "date").unionByName(
        late(db.payments, "payments", "payment_id", "payment_date")
    )


def vehicle_service_history(db: Workshop) -> DataFrame:
    return (
        db.service_records.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.min("date").alias("first_visit"),
            F.max("date").alias("last_visit"),
            F.max("delivery_date").alias("last_delivery"),
            sum_to(visit_cost()).alias("total_cost"),
        )
    )


def top_used_parts(db: Workshop, k: int = 10) -> DataFrame:
    """Parts in the most usage rows; rank = 1 + parts with a higher count, ties kept.

    The k-th highest count comes from a distributed top-k; ranks come from a
    histogram of the counts at or above it, which has at most k rows.
    """
    counts = (
        db.part_usage.where(F.col("part_id").isNotNull())
        .groupBy("part_id")
        .agg(F.count(F.lit(1)).alias("usage_rows"))
    )
    kth = counts.orderBy(F.desc("usage_rows")).limit(k).agg(F.min("usage_rows").alias("t")).select("t").scalar()
    top = counts.where(F.col("usage_rows") >= kth)
    above = Window.orderBy(F.desc("usage_rows")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        top.groupBy("usage_rows")
        .agg(F.count(F.lit(1)).alias("_parts"))
        .select("usage_rows", (F.coalesce(F.sum("_parts").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    )
    names = db.spare_parts.select("part_id", "part_name")
    return (
        top.join(F.broadcast(ranks), "usage_rows")
        .where(F.col("rank") <= k)
        .join(names, "part_id", "left")
        .select("part_id", "part_name", "usage_rows", "rank")
    )


def monthly_revenue(db: Workshop) -> DataFrame:
    """Invoice count and invoiced amount per calendar month and normalised status."""
    return (
        invoiced(db)
        .where(F.col("payment_date").isNotNull())
        .groupBy(month_start("payment_date").alias("month"), normalized("payment_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("invoices"), sum_to("total_amount").alias("total"))
    )
