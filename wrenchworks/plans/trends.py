"""How visits follow each other, how full the shop is, and who still owes money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.functions.columns import is_pending, month_start, normalized, sum_to, taxed_cost, visit_cost
from wrenchworks.operators.histories import team_members_by_month
from wrenchworks.operators.ranges import ROWS_PER_RANGE, number_rows
from wrenchworks.plans.reports import invoiced
from wrenchworks.session import cut_lineage
from wrenchworks.sources.tables import Workshop

# The day after the last one in the books, from which ages and intervals are counted.
AS_OF = dt.date(2025, 1, 1)


def _visits_in_order() -> Window:
    return Window.partitionBy("vehicle_id").orderBy("date", "record_id")


def repeat_visit_rate(db: Workshop, max_days: int = 30) -> DataFrame:
    """Per service type, the share of visits whose vehicle is back within ``max_days`` days.

    The next visit alone decides, whatever its type; one on the same day counts.
    """
    visits = db.service_records.where("vehicle_id is not null and date is not null")
    back = F.datediff(F.lead("date").over(_visits_in_order()), "date") <= max_days
    return (
        visits.select(normalized("service_type").alias("service_type"), back.alias("back"))
        .groupBy("service_type")
        .agg(F.count("*").alias("visits"), F.count_if("back").alias("repeated"))
        .withColumn("rate", F.col("repeated").cast("double") / F.col("visits"))
    )


def invoice_aging(db: Workshop, as_of: dt.date = AS_OF) -> DataFrame:
    """Each customer's pending invoice amounts by days since the payment date."""
    age = F.datediff(F.lit(as_of), "payment_date")
    ages = {
        "days_to_30": age <= 30,
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
        "undated": age.isNull(),
    }
    owed = (
        invoiced(db)
        .where(is_pending())
        .groupBy("customer_id")
        .agg(F.count("*").alias("invoices"), *(sum_to(F.when(c, F.col("total_amount"))).alias(n) for n, c in ages.items()))
    )
    customers = db.workshop_customers.select("customer_id", "customer_name", "contact_number")
    return owed.join(customers, "customer_id", "left").select(
        "customer_id", "customer_name", "contact_number", "invoices", *ages
    )


def service_interval(db: Workshop, as_of: dt.date = AS_OF, max_days: int = 180, max_kms: int = 5000) -> DataFrame:
    """Days and kilometres from each visit to the vehicle's next one, and whether the vehicle is overdue.

    For a vehicle's latest visit they run to ``as_of`` and to the kilometres
    it has driven by now.
    """
    visits = db.service_records.where("vehicle_id is not null and date is not null").select("record_id", "vehicle_id", "date")
    following = _visits_in_order()
    days = F.datediff(F.coalesce(F.lead("date").over(following), F.lit(as_of)), "date")
    latest = F.lead("record_id").over(following).isNull()
    read = (
        visits.join(db.odometer_readings, "record_id", "left")
        .withColumn("days", days)
        .withColumn("latest", latest)
        .withColumn("_next", F.lead("odometer_reading").over(following))
    )
    kms = F.when(F.col("latest"), F.col("kms_driven")).otherwise(F.col("_next")) - F.col("odometer_reading")
    overdue = F.col("latest") & ((F.col("days") > max_days) | F.coalesce(F.col("kms") > max_kms, F.lit(False)))
    return (
        read.join(db.vehicles.select("vehicle_id", "kms_driven"), "vehicle_id", "left")
        .withColumn("kms", kms.cast("decimal(8,1)"))
        .select("record_id", "vehicle_id", "date", "days", "kms", "latest", overdue.alias("overdue"))
    )


def customer_retention(db: Workshop) -> DataFrame:
    """Customers who are back in each later month, by the month of their first visit."""
    months = (
        db.service_records.where("customer_id is not null and date is not null")
        .select("customer_id", month_start("date").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    back = months.groupBy("cohort", later).agg(F.count("*").alias("customers"))
    # Everyone in a cohort has a visit in its own month.
    everyone = F.max("customers").over(Window.partitionBy("cohort"))
    return back.withColumn("share", F.col("customers").cast("double") / everyone)


def daily_shop_load(db: Workshop) -> DataFrame:
    """Visits arriving, delivered and still in the shop at the end of each day on which something moved."""
    visits = db.service_records.where("date is not null")
    left = visits.where("delivery_date is not null").select(F.greatest("date", "delivery_date").alias("day"), F.lit(0).alias("came"))
    days = (
        visits.select(F.col("date").alias("day"), F.lit(1).alias("came"))
        .unionByName(left)
        .groupBy("day")
        .agg(F.sum("came").alias("arrived"), F.sum(1 - F.col("came")).alias("delivered"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per day
    return days.withColumn("in_shop", F.sum(F.col("arrived") - F.col("delivered")).over(so_far))


def parts_used_together(db: Workshop, min_visits: int = 5) -> DataFrame:
    """Pairs of parts used on at least ``min_visits`` common visits, with their lift over chance.

    Parts on too few visits to form such a pair leave before the visits are
    joined with themselves.
    """
    uses = db.part_usage.where("part_id is not null and record_id is not null and quantity > 0")
    uses = uses.select("record_id", "part_id").distinct()
    on = uses.groupBy("part_id").agg(F.count("*").alias("visits")).where(F.col("visits") >= min_visits)
    n = uses.agg(F.count_distinct("record_id")).scalar()
    common = uses.join(on.select("part_id"), "part_id", "left_semi")
    pairs = (
        common.withColumnRenamed("part_id", "part_a")
        .join(common.withColumnRenamed("part_id", "part_b"), "record_id")
        .where("part_a < part_b")
        .groupBy("part_a", "part_b")
        .agg(F.count("*").alias("visits"))
        .where(F.col("visits") >= min_visits)
    )
    with_a = on.select(F.col("part_id").alias("part_a"), F.col("visits").cast("double").alias("_a"))
    with_b = on.select(F.col("part_id").alias("part_b"), F.col("visits").cast("double").alias("_b"))
    return pairs.join(with_a, "part_a").join(with_b, "part_b").select(
        "part_a", "part_b", "visits", (F.col("visits") * n / (F.col("_a") * F.col("_b"))).alias("lift")
    )


def team_revenue_per_employee(db: Workshop) -> DataFrame:
    """Amount invoiced per team and month of payment, and per member of the team at the month's end.

    As in the report of what teams were paid, a payment counts once for every
    part that the team used on the visit. Usages are counted per visit and
    team first, so those pairs are never made.
    """
    uses = (
        db.part_usage.join(db.teams.select("team_id"), "team_id", "left_semi")
        .groupBy("record_id", "team_id")
        .agg(F.count("*").alias("uses"))
    )
    costs = db.service_records.select("record_id", taxed_cost().alias("total"))
    paid = (
        db.payments.where("payment_date is not null")
        .groupBy("record_id", month_start("payment_date").alias("month"))
        .agg(F.count("*").alias("payments"))
        .join(costs, "record_id")
    )
    invoiced = paid.join(uses, "record_id").groupBy("team_id", "month").agg(
        sum_to(F.col("total") * F.col("payments") * F.col("uses")).alias("invoiced"), F.lit(True).alias("asked")
    )
    moves = team_members_by_month(db.employees, db.employee_team_changes)
    upto = Window.partitionBy("team_id").orderBy(F.asc_nulls_first("month"))
    members = F.coalesce(F.sum("change").over(upto), F.lit(0))
    per_employee = F.round(F.try_divide("invoiced", F.col("members").cast("decimal(10,0)")), 2).cast("decimal(20,2)")
    return (
        invoiced.join(moves, (invoiced["team_id"] == moves["team_id"]) & invoiced["month"].eqNullSafe(moves["month"]), "full")
        .select(F.coalesce(invoiced["team_id"], moves["team_id"]).alias("team_id"), F.coalesce(invoiced["month"], moves["month"]).alias("month"), "invoiced", "asked", "change")
        .withColumn("members", members)
        .where("asked")
        .select("team_id", "month", "invoiced", "members", per_employee.alias("per_employee"))
    )


def vehicle_cost_outliers(db: Workshop, spread: float = 3.0, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Vehicles whose visit cost per 1,000 km is far above that of their model.

    That is more than ``spread`` times the distance between the quartiles above
    the upper one. Quartiles are exact: rates are numbered in one order of
    models and rates, and those at the places of the quartiles are picked, so a
    model with very many vehicles is never sorted in one task.
    """
    costs = db.service_records.groupBy("vehicle_id").agg(F.sum(visit_cost()).alias("cost"))
    driven = db.vehicles.where("model is not null and kms_driven > 0")
    rate = F.col("cost").cast("double") * 1000 / F.col("kms_driven").cast("double")
    rates = driven.join(costs.where("cost is not null"), "vehicle_id").select(
        "vehicle_id", normalized("model").alias("model"), rate.alias("cost_per_1000_km")
    )
    placed = cut_lineage(number_rows(rates, ["model", "cost_per_1000_km", "vehicle_id"], "place", rows_per_range))
    models = placed.groupBy("model").agg(F.min("place").alias("first"), F.count("*").alias("n"))

    def at(share: float) -> Column:
        """The rate at a share of the way through a model's vehicles, between two of them in proportion."""
        exact = share * (F.col("n") - 1)
        below = F.floor(exact)
        low, high = (F.max(F.when(F.col("place") - F.col("first") == p, F.col("cost_per_1000_km"))) for p in (below, F.ceil(exact)))
        return low + (high - low) * F.max(exact - below)

    quartiles = placed.join(models, "model").groupBy("model").agg(at(0.25).alias("q1"), at(0.5).alias("model_median"), at(0.75).alias("q3"))
    limits = quartiles.select("model", "model_median", (F.col("q3") + spread * (F.col("q3") - F.col("q1"))).alias("model_limit"))
    return (
        placed.join(limits, "model")
        .where("cost_per_1000_km > model_limit")
        .select("vehicle_id", "model", "cost_per_1000_km", "model_median", "model_limit")
    )


def visit_facts(db: Workshop) -> DataFrame:
    """One row per visit with its vehicle's model, cost, teams, parts and invoices, so that sums over it count no visit twice.

    ``teams`` and ``parts`` are lists in ascending order, empty if there are
    none. All invoices of a visit have the same total, so they are only counted.
    """
    uses = (
        db.part_usage.where("record_id is not null")
        .groupBy("record_id", "part_id")
        .agg(F.sum("quantity").alias("quantity"), F.collect_set("team_id").alias("teams"))
        .groupBy("record_id")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("teams")))).alias("teams"),
            F.array_sort(F.collect_list(F.when(F.col("part_id").isNotNull(), F.struct("part_id", "quantity")))).alias("parts"),
        )
    )
    invoices = db.payments.groupBy("record_id").agg(F.count("*").alias("invoices"), F.count_if(is_pending()).alias("_pending"))
    models = db.vehicles.select("vehicle_id", "model")

    def total(number: str) -> Column:
        return F.when(F.col(number) > 0, taxed_cost() * F.col(number)).cast("decimal(20,2)")

    return (
        db.service_records.join(models, "vehicle_id", "left")
        .join(uses, "record_id", "left")
        .join(invoices, "record_id", "left")
        .select(
            "record_id",
            "date",
            "vehicle_id",
            "customer_id",
            "model",
            visit_cost().alias("cost"),
            F.coalesce("teams", F.array().cast("array<bigint>")).alias("teams"),
            F.coalesce("parts", F.array().cast("array<struct<part_id:bigint,quantity:bigint>>")).alias("parts"),
            F.coalesce("invoices", F.lit(0)).alias("invoices"),
            total("invoices").alias("invoiced"),
            total("_pending").alias("pending"),
        )
    )
