"""When parts run out, how long they last, and what they and everything else leave as profit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.functions.columns import month_start, sum_to, taxed_cost, visit_cost
from wrenchworks.operators.histories import part_cost_by_month, payroll_by_month
from wrenchworks.operators.stock import consume_stock
from wrenchworks.schema import RESTOCK_THRESHOLD
from wrenchworks.sources.tables import Workshop


def part_reorder_forecast(db: Workshop, as_of: dt.date, days: int = 90) -> DataFrame:
    """Stock of each part after all usages, its mean daily use in the ``days`` before ``as_of``, and the days it will last.

    A part lasts until its stock falls below the level at which it is ordered
    again. It is not known how long if nothing was used or more came back.
    """
    recent = db.service_records.where(F.col("date").between(F.lit(as_of - dt.timedelta(days)), F.lit(as_of - dt.timedelta(1))))
    used = db.part_usage.join(recent.select("record_id"), "record_id", "left_semi").groupBy("part_id").agg(F.sum("quantity").alias("used"))
    daily = F.coalesce(F.col("used") / F.lit(float(days)), F.lit(0.0))
    left = F.when(F.col("quantity") < RESTOCK_THRESHOLD, 0.0).when(
        F.col("daily_use") > 0, (F.col("quantity") - RESTOCK_THRESHOLD) / F.col("daily_use")
    )
    return (
        consume_stock(db.spare_parts, db.part_usage)
        .select("part_id", F.col("quantity").cast("long").alias("quantity"))
        .join(used, "part_id", "left")
        .select("part_id", "quantity", daily.alias("daily_use"))
        .withColumn("days_left", F.when(F.col("quantity").isNotNull(), left))
    )


def part_service_life(db: Workshop, as_of: dt.date, horizons: tuple[int, ...] = (90, 365)) -> DataFrame:
    """How many fittings of each part were replaced, and the estimated share that lasts longer than each of ``horizons`` days.

    A fitting lasts until the part is next fitted to the same vehicle. Those
    still in use on ``as_of`` count as long as they were seen (Kaplan-Meier),
    so that parts fitted lately don't look short-lived.
    """
    dated = db.service_records.where(F.col("date") < F.lit(as_of)).select("record_id", "date")
    fitted = (
        db.part_usage.where("quantity > 0 and part_id is not null and vehicle_id is not null")
        .join(dated, "record_id")
        .select("part_id", "vehicle_id", "date")
        .distinct()
    )
    again = F.lead("date").over(Window.partitionBy("part_id", "vehicle_id").orderBy("date"))
    # One row per part and number of days, which the calendar bounds.
    by_days = (
        fitted.withColumn("again", again)
        .groupBy("part_id", F.datediff(F.coalesce("again", F.lit(as_of)), "date").alias("days"))
        .agg(F.count("*").alias("ended"), F.count("again").alias("replaced"))
    )
    seen_longer = F.sum("ended").over(Window.partitionBy("part_id").orderBy(F.desc("days")))
    lasting = 1 - F.col("replaced") / F.col("seen")
    return (
        by_days.withColumn("seen", seen_longer)
        .groupBy("part_id")
        .agg(
            F.sum("ended").alias("fitted"),
            F.sum("replaced").alias("replaced"),
            *(F.coalesce(F.product(F.when(F.col("days") <= d, lasting)), F.lit(1.0)).alias(f"lasting_{d}") for d in horizons),
        )
    )


def monthly_profit(db: Workshop) -> DataFrame:
    """Invoiced work before tax, less the parts used and the wages, for each month with a payment.

    Parts cost what they did when they were used, and wages follow the pay
    that was valid at the end of the month.
    """
    payments = (
        db.payments.where("payment_date is not null")
        .groupBy("record_id", month_start("payment_date").alias("month"))
        .agg(F.count("*").alias("payments"))
    )
    costs = db.service_records.select("record_id", visit_cost().alias("cost"), (taxed_cost() - visit_cost()).alias("tax"))
    revenue = (
        payments.join(costs, "record_id", "left")
        .groupBy("month")
        .agg(sum_to(F.col("cost") * F.col("payments")).alias("revenue"), sum_to(F.col("tax") * F.col("payments")).alias("tax"))
    )
    parts = part_cost_by_month(db.part_usage, db.spare_parts, db.part_stock_changes).groupBy("month").agg(sum_to("cost").alias("parts_cost"))
    wages = payroll_by_month(db.employees, db.employee_pay_changes)
    # One row per month from here on.
    so_far = Window.orderBy(F.asc_nulls_first("month"))
    amounts = ("revenue", "tax", "parts_cost", "payroll")
    return (
        revenue.withColumn("asked", F.lit(True))
        .join(parts, "month", "left")
        .unionByName(wages, allowMissingColumns=True)
        .groupBy("month")
        .agg(*(F.max(c).alias(c) for c in ("revenue", "tax", "parts_cost", "asked")), F.sum("change").alias("change"))
        .withColumn("payroll", F.sum("change").over(so_far))
        .where("asked")
        .select("month", *(F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c) for c in amounts))
        .withColumn("profit", (F.col("revenue") - F.col("parts_cost") - F.col("payroll")).cast("decimal(20,2)"))
    )
