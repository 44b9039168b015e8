"""The catalog that SQL users read: the latest snapshot of every table, and the reports made from them.

Tables and reports are entries of one database of Spark's catalog, so any
session that shares the catalog reads them by name. A job that writes a table
calls :func:`tables_written`, which registers it and publishes the reports that
read it again.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wrenchworks.plans.reports import REPORT_TABLES, REPORTS, profit_margin_of
from wrenchworks.schema import CORE_TABLES
from wrenchworks.sources.tables import Workshop, load_workshop, register_table, source_of, write_table

DATABASE = "workshop"


def current_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str] = CORE_TABLES, database: str = DATABASE
) -> Workshop:
    """The named tables: as a job last wrote them, or else as they lie in ``base_dir``.

    Snapshots that were made from another folder are not mixed in.
    """
    source, names = base_dir.rstrip("/"), list(names)
    written = {n: spark.table(f"{database}.{n}") for n in names if source_of(spark, database, n) == source}
    return load_workshop(spark, base_dir, [n for n in names if n not in written], check=False).replace(**written)


def publish(
    db: Workshop, run_dir: str, base_dir: str, names: Iterable[str] = tuple(REPORTS), database: str = DATABASE
) -> dict[str, DataFrame]:
    """Write the named reports and register them; returns what was written.

    Reports are independent, so they are written side by side. Only
    profit_margin waits: it is made from the published team_paid and
    team_expense, so that readers of all three see figures that fit together.
    """
    spark, names = db.spark, set(names)
    written = {}

    def write(name: str, report: DataFrame) -> None:
        written[name] = write_table(report, f"{run_dir}/{name}")

    with ThreadPoolExecutor(4) as pool:
        run = inheritable_thread_target(spark)(write)
        for done in [pool.submit(run, n, REPORTS[n](db)) for n in REPORTS if n in names and n != "profit_margin"]:
            done.result()
    for name in written:
        register_table(spark, database, name, f"{run_dir}/{name}", base_dir)
    if "profit_margin" in names:
        write("profit_margin", profit_margin_of(*(spark.table(f"{database}.{n}") for n in ("team_paid", "team_expense"))))
        register_table(spark, database, "profit_margin", f"{run_dir}/profit_margin", base_dir)
    return written


def tables_written(
    spark: SparkSession, base_dir: str, run_dir: str, names: Iterable[str], database: str = DATABASE
) -> None:
    """Register the tables that a job wrote to ``run_dir`` and publish all reports that read them again."""
    names = set(names)
    for name in sorted(names):
        register_table(spark, database, name, f"{run_dir}/{name}", base_dir)
    stale = [report for report, tables in REPORT_TABLES.items() if names & set(tables)]
    if stale:
        needed = {table for report in stale for table in REPORT_TABLES[report]}
        publish(current_tables(spark, base_dir, needed, database), f"{run_dir}/_reports", base_dir, stale, database)
