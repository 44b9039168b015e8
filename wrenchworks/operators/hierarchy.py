"""Management chains by pointer jumping.

Every employee points at their manager. Each round joins the table of
current pointers with itself, so every pointer jumps twice as far and a chain
of depth d is resolved in about log2(d) rounds of one shuffle join each,
whatever the number of employees. A chain that reaches an employee twice
never ends at a head; after the pointers have jumped further than the
number of employees, such chains are marked as cycles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchworks.session import cut_lineage


def management_chain(employees: DataFrame) -> DataFrame:
    """Per employee: the head at the top of their chain and the number of steps to it.

    A chain ends at an employee whose manager is NULL or unknown (depth 0 for
    that employee). Employees whose chain runs into a cycle get NULL head and
    depth.
    """
    staff = employees.select("emp_id", "mng_id").where(F.col("emp_id").isNotNull())
    ids = staff.select(F.col("emp_id").alias("_mid")).distinct().withColumn("_known", F.lit(True))
    # Pointer state: (emp_id, ptr, dist, done). ``ptr`` is the employee reached
    # after ``dist`` steps; ``done`` when ptr is a head.
    start = staff.join(ids, staff["mng_id"] == ids["_mid"], "left").select(
        "emp_id",
        F.when(F.col("_known"), F.col("mng_id")).otherwise(F.col("emp_id")).alias("ptr"),
        F.when(F.col("_known"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.col("_known").isNull().alias("done"),
    )
    total = staff.count()
    state = cut_lineage(start)
    reach = 1
    while reach <= total and not state.where("not done").isEmpty():
        # Finished employees only answer for others; they do not meet at their head's key again.
        nxt = state.select(
            F.col("emp_id").alias("_p"), F.col("ptr").alias("_pptr"), F.col("dist").alias("_pdist"), F.col("done").alias("_pdone")
        )
        jumped = (
            state.where("not done")
            .join(nxt, F.col("ptr") == F.col("_p"), "left")
            .select(
                "emp_id", F.col("_pptr").alias("ptr"), (F.col("dist") + F.col("_pdist")).alias("dist"), F.col("_pdone").alias("done")
            )
        )
        state = cut_lineage(state.where("done").unionByName(jumped))
        reach *= 2
    return state.select(
        "emp_id",
        F.when(F.col("done"), F.col("ptr")).alias("top_manager_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def totals_below(employees: DataFrame, amount: Column) -> DataFrame:
    """Per manager: direct_reports, all_reports and the ``total`` amount of everyone below, at any depth.

    In a cycle, each member stands below every other; nobody stands below
    themselves. A manager who is NULL or unknown ends the way up; a NULL
    amount adds nothing.

    Sums double their depth every round: once everyone knows the total of the
    2^k levels below them, handing it to the manager 2^k steps up gives the
    next 2^k levels. So no list of everyone below everyone is ever made.
    """
    ids = employees.select(F.col("emp_id").alias("_known")).where("_known is not null").distinct()
    staff = cut_lineage(
        employees.where("emp_id is not null")
        .join(ids, F.col("mng_id") == F.col("_known"), "left")
        .select("emp_id", F.col("_known").alias("up"), F.coalesce(amount, F.lit(0)).cast("decimal(28,2)").alias("own"))
    )
    cycles = _cycle_members(staff.select("emp_id", "up"))
    # The least member of a cycle answers for all of it; the others report to that one.
    manager = F.when(F.col("cycle").isNull(), F.col("up")).when(F.col("cycle") != F.col("emp_id"), F.col("cycle"))
    state = cut_lineage(
        staff.join(cycles, "emp_id", "left").select(
            "emp_id", manager.alias("up"), F.lit(1).cast("long").alias("heads"), F.col("own").alias("total")
        )
    )
    while not state.where("up is not null").isEmpty():
        given = state.where("up is not null").groupBy(F.col("up").alias("emp_id")).agg(
            F.sum("heads").alias("_heads"), F.sum("total").alias("_total")
        )
        above = state.select(F.col("emp_id").alias("_at"), F.col("up").alias("_up"))
        state = cut_lineage(
            state.join(given, "emp_id", "left").join(above, F.col("up") == F.col("_at"), "left").select(
                "emp_id",
                F.col("_up").alias("up"),
                (F.col("heads") + F.coalesce("_heads", F.lit(0))).alias("heads"),
                (F.col("total") + F.coalesce("_total", F.lit(0))).cast("decimal(28,2)").alias("total"),
            )
        )
    direct = staff.where("up != emp_id").groupBy(F.col("up").alias("emp_id")).agg(F.count("*").alias("direct_reports"))
    asked = staff.join(cycles, "emp_id", "left").select(
        F.col("emp_id").alias("_id"), "own", F.coalesce("cycle", "emp_id").alias("emp_id")
    )
    return (
        asked.join(state, "emp_id")
        .where("heads > 1")
        .select(
            F.col("_id").alias("emp_id"),
            (F.col("heads") - 1).alias("all_reports"),
            (F.col("total") - F.col("own")).cast("decimal(20,2)").alias("total"),
        )
        .join(direct, "emp_id")
        .select("emp_id", "direct_reports", "all_reports", "total")
    )


def _cycle_members(staff: DataFrame) -> DataFrame:
    """Everyone (emp_id) who is above themselves at some distance, with the least id of their ``cycle``.

    Pointers jump twice as far each round, as in :func:`management_chain`, and
    note the least id they pass. Those that have jumped further than there are
    employees and reached no head have come to a cycle.
    """
    total, reach = staff.count(), 1
    state = cut_lineage(staff.where("up is not null").withColumn("cycle", F.col("emp_id")))
    while reach <= total and not state.isEmpty():
        ahead = state.select(F.col("emp_id").alias("_at"), F.col("up").alias("_up"), F.col("cycle").alias("_cycle"))
        # A pointer to someone without a manager leads nowhere further and is dropped.
        state = cut_lineage(
            state.join(ahead, F.col("up") == F.col("_at")).select(
                "emp_id", F.col("_up").alias("up"), F.least("cycle", "_cycle").alias("cycle")
            )
        )
        reach *= 2
    on_cycle = state.select(F.col("up").alias("emp_id")).distinct()
    return state.join(on_cycle, "emp_id", "left_semi").select("emp_id", "cycle")
