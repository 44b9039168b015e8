"""What was valid when: employees' pay and team over time, the payroll, and the price of a part on the day it was used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.operators.ranges import ROWS_PER_RANGE, carry_last
from wrenchworks.schema import HOURS_PER_YEAR


def employee_history(employees: DataFrame, pay_changes: DataFrame, team_changes: DataFrame) -> DataFrame:
    """Periods in which an employee's hourly pay and team stay the same.

    The first period starts with the values of ``employees`` and has no
    ``valid_from``; the last has no ``valid_to``. Of several changes of a feed
    at the same instant the one with the greatest change_id counts; changes of
    both feeds at the same instant take effect together. A change to NULL
    counts, one to the value already valid starts no period. Rows delivered
    twice make no difference, and changes of unknown employees are ignored.
    """

    def feed(changes: DataFrame, column: str) -> DataFrame:
        latest = F.max_by(F.struct(column), "change_id").alias(f"new_{column}")
        return changes.groupBy("emp_id", F.col("changed_at").alias("valid_from")).agg(latest)

    given = employees.select(
        "emp_id",
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.struct("hourly_pay").alias("new_hourly_pay"),
        F.struct("team_id").alias("new_team_id"),
    )
    changed = feed(pay_changes, "hourly_pay").join(feed(team_changes, "team_id"), ["emp_id", "valid_from"], "full")
    changed = changed.join(employees.select("emp_id"), "emp_id", "left_semi").where("valid_from is not null")
    by_time = Window.partitionBy("emp_id").orderBy(F.asc_nulls_first("valid_from"))

    def valid(column: str):
        return F.last(f"new_{column}", ignorenulls=True).over(by_time)[column]

    values = F.struct(valid("hourly_pay").alias("hourly_pay"), valid("team_id").alias("team_id"))
    return (
        given.unionByName(changed)
        .select("emp_id", "valid_from", values.alias("now"))
        .withColumn("before", F.lag("now").over(by_time))
        .where("before is null or not (before <=> now)")
        .select(
            "emp_id",
            F.row_number().over(by_time).alias("period"),
            "valid_from",
            F.lead("valid_from").over(by_time).alias("valid_to"),
            "now.hourly_pay",
            "now.team_id",
        )
    )


def priced_usages(usage: DataFrame, parts: DataFrame, changes: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Part usages with the ``price`` that was valid when they were loaded.

    That is the latest changed price up to then (ties: the greatest change_id),
    or the part's own price before the first change. Usages and price changes
    are put in one order and each usage takes over the last price before it,
    so no usage is paired with all prices of its part. Usages of NULL or
    unknown parts are left out. Returns part_id, quantity, loaded_at and price.
    """
    prices = changes.where("purchase_price is not null").select(
        "part_id", F.col("changed_at").alias("at"), F.lit(0).alias("kind"), F.col("change_id").alias("seq"), F.col("purchase_price").alias("price")
    )
    used = usage.select("part_id", F.col("loaded_at").alias("at"), F.lit(1).alias("kind"), F.col("usage_seq").alias("seq"), "quantity")
    rows = used.unionByName(prices, allowMissingColumns=True).where("part_id is not null")
    carried = carry_last(rows, "part_id", ["at", "kind", "seq"], "price", rows_per_range).where("kind = 1")
    own = parts.select("part_id", F.col("purchase_price").alias("own"))
    return carried.join(own, "part_id").select("part_id", "quantity", F.col("at").alias("loaded_at"), F.coalesce("price", "own").alias("price"))


def part_cost_by_month(usage: DataFrame, parts: DataFrame, changes: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Quantity used and its cost per part and month, at the prices valid when parts were used; returns count as negative."""
    cost = F.sum(F.col("quantity") * F.col("price")).cast("decimal(20,2)")
    month = F.trunc("loaded_at", "month").alias("month")
    priced = priced_usages(usage, parts, changes, rows_per_range)
    return priced.groupBy("part_id", month).agg(F.sum("quantity").alias("used"), cost.alias("cost"))


def team_members_by_month(employees: DataFrame, team_changes: DataFrame) -> DataFrame:
    """How many more employees each team has at the end of each month than at the end of the month before.

    Returns team_id, month and change; month is NULL for the members before
    any move. Only an employee's last move in a month counts.
    """
    latest = F.max_by(F.struct("team_id"), F.struct("changed_at", "change_id")).alias("to")
    moves = team_changes.join(employees.select("emp_id"), "emp_id", "left_semi").groupBy("emp_id", F.trunc("changed_at", "month").alias("month")).agg(latest)
    first = employees.select("emp_id", F.lit(None).cast("date").alias("month"), F.struct("team_id").alias("to"))
    by_time = Window.partitionBy("emp_id").orderBy(F.asc_nulls_first("month"))
    steps = F.array(
        F.struct(F.col("to.team_id").alias("team_id"), F.lit(1).alias("by")), F.struct(F.col("left").alias("team_id"), F.lit(-1).alias("by"))
    )
    moved = first.unionByName(moves).withColumn("left", F.lag("to.team_id").over(by_time)).select("month", F.inline(steps))
    return moved.where("team_id is not null").groupBy("team_id", "month").agg(F.sum("by").alias("change"))


def payroll_by_month(employees: DataFrame, pay_changes: DataFrame) -> DataFrame:
    """By how much the monthly payroll at the end of each month differs from that of the month before.

    Returns month and change; month is NULL for the payroll before any change
    of pay. Only an employee's last change in a month counts, and a NULL pay
    adds nothing.
    """
    latest = F.max_by(F.coalesce("hourly_pay", F.lit(0)), F.struct("changed_at", "change_id")).alias("pay")
    changed = pay_changes.join(employees.select("emp_id"), "emp_id", "left_semi").groupBy("emp_id", F.trunc("changed_at", "month").alias("month")).agg(latest)
    first = employees.select("emp_id", F.lit(None).cast("date").alias("month"), F.coalesce("hourly_pay", F.lit(0)).alias("pay"))
    before = F.lag("pay", 1, 0).over(Window.partitionBy("emp_id").orderBy(F.asc_nulls_first("month")))
    hours = F.lit(HOURS_PER_YEAR // 12)
    steps = first.unionByName(changed).select("month", ((F.col("pay") - before) * hours).alias("change"))
    return steps.groupBy("month").agg(F.sum("change").cast("decimal(20,2)").alias("change"))
