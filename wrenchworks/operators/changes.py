"""Applying the pay and stock change feeds.

Both feeds are ordered per key (changed_at, then change_id), but neither
needs a sequential fold:

* Pay: each change moves the salary by (new - old pay) x 2184, so the moves
  telescope to (last pay) x 2184, unless a NULL pay appeared somewhere, after
  which the salary stays NULL.
* Stock: a change may set the quantity, the price or both, and every change
  then restocks once if the quantity is below 10. Only the last quantity
  change and the number of changes from it on matter; repeated restocks of
  a fixed quantity have a closed form.

So each feed is a couple of per-key aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.functions.columns import annual_salary, ceil_div, stock_value
from wrenchworks.schema import LOT_SIZE, RESTOCK_THRESHOLD



def change_order():
    """Order of changes for one key: by changed_at, ties by change_id."""
    return F.struct("changed_at", "change_id")


def apply_pay_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Employees after every pay change, with salary moved by each pay delta.

    The starting salary is hourly_pay x 2184. Repeated change rows count once,
    changes for unknown employees are ignored. Returns the employee rows with
    the final hourly_pay and ann_salary.
    """
    per_emp = changes.groupBy("emp_id").agg(
        F.max_by("hourly_pay", change_order()).alias("_last_pay"),
        F.max(F.col("hourly_pay").isNull().cast("int")).alias("_had_null"),
    )
    out = employees.join(per_emp, "emp_id", "left")
    changed = F.col("_had_null").isNotNull()
    pay = F.when(changed, F.col("_last_pay")).otherwise(F.col("hourly_pay"))
    salary = F.when(
        changed & ((F.col("_had_null") == 1) | F.col("hourly_pay").isNull()), F.lit(None)
    ).otherwise(annual_salary(pay))
    return out.withColumn("ann_salary", salary.cast("decimal(10,2)")).withColumn("hourly_pay", pay).select(
        *employees.columns
    )


def _restock_times(base, times):
    """``base`` after ``times`` restock checks (each adds 100 once if below 10)."""
    lots = F.least(times.cast("long"), ceil_div(F.lit(RESTOCK_THRESHOLD) - base.cast("long"), LOT_SIZE))
    return F.when(base < RESTOCK_THRESHOLD, base + F.lit(LOT_SIZE) * lots).otherwise(base)


def apply_stock_changes(parts: DataFrame, changes: DataFrame) -> DataFrame:
    """Parts after every stock or price change, each followed by restock and revaluation.

    Repeated change rows (same change_id) count once; changes for unknown
    parts are ignored. Parts without changes keep quantity and price, with
    total_price = price x quantity.
    """
    has_q = F.col("quantity").isNotNull()
    has_p = F.col("purchase_price").isNotNull()
    # First by part and day, so that a part with very many changes is spread over many tasks.
    same_day = Window.partitionBy("part_id", "_day")
    last_count = F.max(F.when(has_q, change_order())).over(same_day)
    daily = (
        changes.dropDuplicates(["change_id"])
        .where("part_id is not null")
        .withColumn("_day", F.to_date("changed_at"))
        .withColumn("_qord", last_count)
        .groupBy("part_id", "_day")
        .agg(
            F.max("_qord").alias("_qord"),
            F.max_by("quantity", F.when(has_q, change_order())).alias("_q"),
            F.max(F.when(has_p, F.struct("changed_at", "change_id", "purchase_price"))).alias("_priced"),
            F.count_if(F.col("_qord").isNull() | (change_order() >= F.col("_qord"))).alias("_hits"),
        )
    )
    # Changes count from the last day on which a quantity was set.
    last_day = F.max(F.when(F.col("_qord").isNotNull(), F.col("_day"))).over(Window.partitionBy("part_id"))
    last = (
        daily.withColumn("_since", last_day)
        .groupBy("part_id")
        .agg(
            F.max("_qord").alias("_qord"),
            F.max_by("_q", "_qord").alias("_q"),
            F.max("_priced")["purchase_price"].alias("_p"),
            F.sum(F.when(F.col("_since").isNull() | (F.col("_day") >= F.col("_since")), F.col("_hits"))).alias("_hits"),
        )
    )
    out = parts.join(last, "part_id", "left")
    base = F.when(F.col("_qord").isNotNull(), F.col("_q")).otherwise(F.col("quantity"))
    quantity = F.when(F.col("_hits").isNull(), F.col("quantity")).otherwise(
        _restock_times(base, F.col("_hits"))
    )
    price = F.coalesce(F.col("_p"), F.col("purchase_price"))
    return (
        out.withColumn("quantity", quantity.cast("int"))
        .withColumn("purchase_price", price)
        .withColumn("total_price", stock_value("purchase_price", "quantity"))
        .select(*parts.columns)
    )
