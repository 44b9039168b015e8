"""Runnable jobs: each reads the raw workshop tables under ``base_dir`` and
returns its result as a DataFrame.

Every job takes ``(spark, base_dir)`` plus optional parameters with the
defaults of the workshop's own questions, so it can be scheduled as is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchworks.functions.columns import yearly_pay
from wrenchworks.operators import hierarchy, histories, rules, stock
from wrenchworks.plans import queries as q
from wrenchworks.plans import reports as r
from wrenchworks.plans import parts, trends
from wrenchworks.sources.tables import Workshop, load_workshop

# Jobs that write snapshots, re-exported so every job is reachable from here.
from wrenchworks.plans.ingest import (
    ingest_customers,
    ingest_employees,
    ingest_part_usage,
    ingest_payments,
    ingest_service_records,
    ingest_spare_parts,
    ingest_vehicles,
    load_workshop_tables,
    validate_workshop_tables,
)
from wrenchworks.plans.maintenance import (
    apply_pay_changes,
    apply_stock_changes,
    check_domains,
    check_foreign_keys,
    check_not_null,
    check_unique,
    delete_vehicles_set_null,
    employee_history,
    publish_reports,
    rebuild_workshop_snapshot,
    remove_and_renumber_staff,
    renumber_vehicle_keys,
)
from wrenchworks.plans.updates import (
    append_service_records,
    append_vehicles,
    close_open_visits,
    load_new_arrivals,
    merge_duplicate_vehicles,
    update_tables,
    visit_facts,
)
from wrenchworks.streaming.jobs import (
    stream_invoice_totals,
    stream_last_service,
    stream_part_usage_stock,
)

# Date the "serviced before" question is pinned to for reproducible runs;
# pass ``as_of=None`` for today.
PINNED_AS_OF = dt.date(2022, 1, 1)


def _db(spark: SparkSession, base_dir: str, *names: str) -> Workshop:
    return load_workshop(spark, base_dir, names)


# ---- reports -----------------------------------------------------------------


def service_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.service_count(_db(spark, base_dir, "part_usage", "teams"))


def maintenance_record(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.maintenance_record(_db(spark, base_dir, "service_records", "vehicles", "workshop_customers"))


def payment_record(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.payment_record(_db(spark, base_dir, "payments", "vehicles", "workshop_customers"))


def vehicle_service_expense(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.vehicle_service_expense(_db(spark, base_dir, "service_records"))


def vehicle_bill_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.vehicle_bill_paid(_db(spark, base_dir, "payments", "service_records"))


def team_salary_split_up(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.team_salary_split_up(_db(spark, base_dir, "employees", "teams"))


def board_of_managers(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.board_of_managers(_db(spark, base_dir, "departments", "employees", "teams"))


_TEAM_CHAIN = ("service_records", "payments", "part_usage", "teams")


def team_expense(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.team_expense(_db(spark, base_dir, *_TEAM_CHAIN))


def team_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.team_paid(_db(spark, base_dir, *_TEAM_CHAIN))


def profit_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.profit_margin(_db(spark, base_dir, *_TEAM_CHAIN))


# ---- questions ---------------------------------------------------------------


def inventory_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.inventory_value(_db(spark, base_dir, "spare_parts"))


def find_customers(spark: SparkSession, base_dir: str, text: str = "Rao") -> DataFrame:
    return q.find_customers(_db(spark, base_dir, "workshop_customers"), text)


def team_employees(spark: SparkSession, base_dir: str, team_id: int = 1) -> DataFrame:
    return q.team_employees(_db(spark, base_dir, "employees"), team_id)


def vehicles_in_service(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.vehicles_in_service(_db(spark, base_dir, "vehicles", "service_records"))


def pending_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.pending_payments(_db(spark, base_dir, "payments"))


def direct_reports(spark: SparkSession, base_dir: str, manager_id: int = 1) -> DataFrame:
    return q.direct_reports(_db(spark, base_dir, "employees"), manager_id)


def vehicles_by_purchase_year(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    return q.vehicles_by_purchase_year(_db(spark, base_dir, "vehicles"), year)


def month_sales(spark: SparkSession, base_dir: str, month: int = 12) -> DataFrame:
    return q.month_sales(_db(spark, base_dir, "payments", "service_records"), month)


def vehicles_serviced_before(
    spark: SparkSession, base_dir: str, as_of: dt.date | str | None = PINNED_AS_OF
) -> DataFrame:
    return q.vehicles_serviced_before(_db(spark, base_dir, "vehicles", "service_records"), as_of)


def high_paying_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.high_paying_customers(_db(spark, base_dir, "workshop_customers", "payments", "service_records"))


def vehicle_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.vehicle_teams(_db(spark, base_dir, "part_usage", "vehicles", "teams"))


def avg_cost_per_vehicle(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.avg_cost_per_vehicle(_db(spark, base_dir, "service_records"))


def avg_service_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.avg_service_cost(_db(spark, base_dir, "service_records"))


def avg_bill_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.avg_bill_amount(_db(spark, base_dir, "payments", "service_records"))


def avg_profit_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.avg_profit_margin(_db(spark, base_dir, "payments", "service_records"))


def team_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.team_headcount(_db(spark, base_dir, "teams", "employees"))


def multi_vehicle_customers(spark: SparkSession, base_dir: str, more_than: int = 1) -> DataFrame:
    return q.multi_vehicle_customers(_db(spark, base_dir, "vehicles"), more_than)


def never_serviced_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.never_serviced_vehicles(_db(spark, base_dir, "vehicles", "service_records"))


def employee_managers(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.employee_managers(_db(spark, base_dir, "employees"))


def total_service_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.total_service_amount(_db(spark, base_dir, "service_records"))


def total_salary_expenditure(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.total_salary_expenditure(_db(spark, base_dir, "employees"))


def management_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.management_chain(_db(spark, base_dir, "employees").employees)


def payroll_under_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    staff = _db(spark, base_dir, "employees").employees
    return hierarchy.totals_below(staff, yearly_pay()).withColumnRenamed("total", "payroll")


def customer_account_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.customer_account_summary(
        _db(spark, base_dir, "workshop_customers", "vehicles", "service_records", "payments")
    )


def usage_link_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.usage_link_mismatches(_db(spark, base_dir, "part_usage", "service_records"))


def payment_link_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.payment_link_mismatches(_db(spark, base_dir, "payments", "service_records"))


def duplicate_invoice_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.duplicate_invoice_ids(_db(spark, base_dir, "payments"))


def monthly_team_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.monthly_team_workload(_db(spark, base_dir, "part_usage", "service_records"))


def part_consumption_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.part_consumption_by_team(_db(spark, base_dir, "part_usage"))


def service_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.service_turnaround(_db(spark, base_dir, "service_records"))


def approx_service_cost_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.approx_service_cost_quantiles(_db(spark, base_dir, "service_records"))


def approx_distinct_vehicles_per_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.approx_distinct_vehicles_per_team(_db(spark, base_dir, "part_usage"))


def late_arrivals(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    return q.late_arrivals(_db(spark, base_dir, "service_records", "payments"), days)


def vehicle_service_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.vehicle_service_history(_db(spark, base_dir, "service_records"))


def top_used_parts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return q.top_used_parts(_db(spark, base_dir, "part_usage", "spare_parts"), k)


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.monthly_revenue(_db(spark, base_dir, "payments", "service_records"))


# ---- trends --------------------------------------------------------------------


def repeat_visit_rate(spark: SparkSession, base_dir: str, max_days: int = 30) -> DataFrame:
    return trends.repeat_visit_rate(_db(spark, base_dir, "service_records"), max_days)


def invoice_aging(spark: SparkSession, base_dir: str, as_of: dt.date = trends.AS_OF) -> DataFrame:
    return trends.invoice_aging(_db(spark, base_dir, "payments", "service_records", "workshop_customers"), as_of)


def service_interval(spark: SparkSession, base_dir: str, as_of: dt.date = trends.AS_OF) -> DataFrame:
    return trends.service_interval(_db(spark, base_dir, "service_records", "odometer_readings", "vehicles"), as_of)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.customer_retention(_db(spark, base_dir, "service_records"))


def daily_shop_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.daily_shop_load(_db(spark, base_dir, "service_records"))


def parts_used_together(spark: SparkSession, base_dir: str, min_visits: int = 5) -> DataFrame:
    return trends.parts_used_together(_db(spark, base_dir, "part_usage"), min_visits)


def team_revenue_per_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("payments", "service_records", "part_usage", "teams", "employees", "employee_team_changes")
    return trends.team_revenue_per_employee(_db(spark, base_dir, *names))


def vehicle_cost_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.vehicle_cost_outliers(_db(spark, base_dir, "vehicles", "service_records"))


def part_reorder_forecast(spark: SparkSession, base_dir: str, as_of: dt.date = trends.AS_OF) -> DataFrame:
    return parts.part_reorder_forecast(_db(spark, base_dir, "spare_parts", "part_usage", "service_records"), as_of)


def part_service_life(spark: SparkSession, base_dir: str, as_of: dt.date = trends.AS_OF) -> DataFrame:
    return parts.part_service_life(_db(spark, base_dir, "part_usage", "service_records"), as_of)


def monthly_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("payments", "service_records", "part_usage", "spare_parts", "part_stock_changes", "employees", "employee_pay_changes")
    return parts.monthly_profit(_db(spark, base_dir, *names))


# ---- derivation rules over whole tables ---------------------------------------


def derive_annual_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.derive_annual_salary(_db(spark, base_dir, "employees").employees).select("emp_id", "ann_salary")


def adjust_annual_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    db = _db(spark, base_dir, "employees", "employee_pay_changes")
    latest = rules.latest_changes(db.employee_pay_changes.select("emp_id", "change_id", "hourly_pay", "changed_at"), "emp_id")
    return rules.adjust_annual_salary(db.employees, latest)


def derive_stock_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.derive_stock_value(_db(spark, base_dir, "spare_parts").spare_parts).select(
        "part_id", "quantity", "total_price"
    )


def restock_when_low(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.restock_when_low(_db(spark, base_dir, "spare_parts").spare_parts).select("part_id", "quantity")


def revalue_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.revalue_stock(_db(spark, base_dir, "spare_parts").spare_parts).select(
        "part_id", "quantity", "total_price"
    )


def stamp_odometer(spark: SparkSession, base_dir: str) -> DataFrame:
    db = _db(spark, base_dir, "service_records", "vehicles")
    return rules.stamp_odometer(db.service_records, db.vehicles).select("record_id", "odometer_reading")


def compute_invoice_total(spark: SparkSession, base_dir: str) -> DataFrame:
    db = _db(spark, base_dir, "payments", "service_records")
    return rules.compute_invoice_total(db.payments, db.service_records).select("payment_id", "total_amount")


def refresh_last_service(spark: SparkSession, base_dir: str) -> DataFrame:
    db = _db(spark, base_dir, "vehicles", "service_records")
    return rules.refresh_last_service(db.vehicles, db.service_records).select("vehicle_id", "prev_service")


def _consumed(spark: SparkSession, base_dir: str) -> DataFrame:
    db = _db(spark, base_dir, "spare_parts", "part_usage")
    return stock.consume_stock(db.spare_parts, db.part_usage)


def consume_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return _consumed(spark, base_dir).select("part_id", "quantity", "total_price")


def low_stock_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        _consumed(spark, base_dir)
        .where(F.col("quantity") < 10)
        .select("part_id", "part_name", "quantity")
    )


def restock_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    return _consumed(spark, base_dir).where(F.col("lots") > 0).select("part_id", "lots")


def stock_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    db = _db(spark, base_dir, "spare_parts", "part_usage")
    return stock.stock_ledger(db.spare_parts, db.part_usage)


def stock_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    db = _db(spark, base_dir, "spare_parts", "part_usage", "part_stock_changes")
    return stock.stock_reconciliation(db.spare_parts, db.part_usage, db.part_stock_changes)


def part_cost_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    db = _db(spark, base_dir, "spare_parts", "part_usage", "part_stock_changes")
    return histories.part_cost_by_month(db.part_usage, db.spare_parts, db.part_stock_changes)
