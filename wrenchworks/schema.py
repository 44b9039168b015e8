"""Declared schemas and integrity rules of the workshop tables.

Everything the loaders, checks and ingest jobs need to know about a table is
declared here once, as data: column types, the key, required columns, text
limits, unique columns, defaults and foreign-key edges.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
KMS = DecimalType(7, 1)

# Annual salary is hourly pay times this many paid hours per year.
HOURS_PER_YEAR = 2184
# Stock below this level gets one restock lot of LOT_SIZE after an update.
RESTOCK_THRESHOLD = 10
LOT_SIZE = 100
# Invoice tax rates on service cost and on material cost.
SERVICE_TAX = "0.18"
MATERIAL_TAX = "0.18"
# Invoice statuses allowed by the payment table.
PAYMENT_STATUSES = ("PAID", "PENDING")
# Allowed purchase years.
YEAR_MIN, YEAR_MAX = 1901, 2155
# Collation used wherever text compares without regard to case or accents.
FOLDED = "UNICODE_CI_AI"


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    unique_text: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


TEAMS = TableSpec(
    "teams",
    _schema(
        ("team_id", LongType()),
        ("team_name", StringType()),
        ("bay_no", IntegerType()),
        ("mng_start_date", DateType()),
    ),
    key="team_id",
    required=("team_name", "mng_start_date"),
    max_length={"team_name": 30},
)

EMPLOYEES = TableSpec(
    "employees",
    _schema(
        ("emp_id", LongType()),
        ("emp_name", StringType()),
        ("team_id", LongType()),
        ("dob", DateType()),
        ("sex", StringType()),
        ("mng_id", LongType()),
        ("hourly_pay", MONEY),
        ("ann_salary", MONEY),
        ("email_id", StringType()),
        ("phone_no", LongType()),
    ),
    key="emp_id",
    required=("emp_name", "dob", "sex", "hourly_pay", "email_id", "phone_no"),
    max_length={"emp_name": 30, "sex": 10, "email_id": 50},
)

DEPARTMENTS = TableSpec(
    "departments",
    _schema(("mng_id", LongType()), ("team_id", LongType())),
)

CUSTOMERS = TableSpec(
    "workshop_customers",
    _schema(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("contact_number", LongType()),
        ("dob", DateType()),
        ("address", StringType()),
        ("emailid", StringType()),
    ),
    key="customer_id",
    required=("customer_name", "contact_number", "dob", "address", "emailid"),
    max_length={"customer_name": 50, "address": 1000, "emailid": 25},
)

SPARE_PARTS = TableSpec(
    "spare_parts",
    _schema(
        ("part_id", LongType()),
        ("part_name", StringType()),
        ("part_description", StringType()),
        ("manufacturer", StringType()),
        ("purchase_date", DateType()),
        ("purchase_price", MONEY),
        ("quantity", IntegerType()),
        ("total_price", MONEY),
    ),
    key="part_id",
    required=("part_name", "purchase_date"),
    max_length={"part_name": 25, "part_description": 100, "manufacturer": 25},
)

VEHICLES = TableSpec(
    "vehicles",
    _schema(
        ("vehicle_id", LongType()),
        ("customer_id", LongType()),
        ("vehicle_name", StringType()),
        ("reg_no", StringType()),
        ("vin", StringType()),
        ("color", StringType()),
        ("model", StringType()),
        ("pur_year", IntegerType()),
        ("kms_driven", KMS),
        ("prev_service", DateType()),
        ("prev_service_des", StringType()),
        ("fuel_level", StringType()),
    ),
    key="vehicle_id",
    required=("vehicle_name",),
    max_length={
        "vehicle_name": 25,
        "reg_no": 25,
        "vin": 25,
        "color": 25,
        "model": 25,
        "fuel_level": 25,
        "prev_service_des": 100,
    },
    unique_text=("reg_no", "vin"),
    defaults={"model": "BASIC VARIANT", "fuel_level": "EMPTY"},
)

SERVICE_RECORDS = TableSpec(
    "service_records",
    _schema(
        ("record_id", LongType()),
        ("vehicle_id", LongType()),
        ("customer_id", LongType()),
        ("service_type", StringType()),
        ("date", DateType()),
        ("time", StringType()),
        ("service_cost", MONEY),
        ("material_cost", MONEY),
        ("odometer_reading", KMS),
        ("customer_requirements", StringType()),
        ("description", StringType()),
        ("delivery_date", DateType()),
        ("loaded_at", TimestampType()),
    ),
    key="record_id",
    max_length={"service_type": 100, "customer_requirements": 100, "description": 100},
    defaults={"service_type": "FREE SERVICE"},
)

PAYMENTS = TableSpec(
    "payments",
    _schema(
        ("payment_id", LongType()),
        ("customer_id", LongType()),
        ("vehicle_id", LongType()),
        ("record_id", LongType()),
        ("invoice_id", StringType()),
        ("payment_date", DateType()),
        ("total_amount", MONEY),
        ("payment_status", StringType()),
        ("mode_of_payment", StringType()),
        ("loaded_at", TimestampType()),
    ),
    key="payment_id",
    required=("invoice_id",),
    max_length={"invoice_id": 25, "mode_of_payment": 50},
    defaults={"mode_of_payment": "CASH"},
)

PART_USAGE = TableSpec(
    "part_usage",
    _schema(
        ("record_id", LongType()),
        ("vehicle_id", LongType()),
        ("team_id", LongType()),
        ("part_id", LongType()),
        ("quantity", IntegerType()),
        ("usage_seq", LongType()),
        ("loaded_at", TimestampType()),
    ),
    # usage_seq is not a declared key: it only orders statements and
    # identifies a usage row in reports.
    key="usage_seq",
    required=("quantity",),
)

PAY_CHANGES = TableSpec(
    "employee_pay_changes",
    _schema(
        ("change_id", LongType()),
        ("emp_id", LongType()),
        ("hourly_pay", MONEY),
        ("changed_at", TimestampType()),
    ),
)

STOCK_CHANGES = TableSpec(
    "part_stock_changes",
    _schema(
        ("change_id", LongType()),
        ("part_id", LongType()),
        ("quantity", IntegerType()),
        ("purchase_price", MONEY),
        ("changed_at", TimestampType()),
    ),
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TEAMS,
        EMPLOYEES,
        DEPARTMENTS,
        CUSTOMERS,
        SPARE_PARTS,
        VEHICLES,
        SERVICE_RECORDS,
        PAYMENTS,
        PART_USAGE,
        PAY_CHANGES,
        STOCK_CHANGES,
    )
}

# Tables that reports may read but that loading and validation leave alone.
ODOMETER_READINGS = TableSpec(
    "odometer_readings",
    _schema(("record_id", LongType()), ("odometer_reading", KMS)),
    key="record_id",
)
TEAM_CHANGES = TableSpec(
    "employee_team_changes",
    _schema(("change_id", LongType()), ("emp_id", LongType()), ("team_id", LongType()), ("changed_at", TimestampType())),
)
SIDE_TABLES = {t.name: t for t in (ODOMETER_READINGS, TEAM_CHANGES)}

# The nine tables of the workshop itself (without the two change feeds).
CORE_TABLES = (
    "teams",
    "employees",
    "departments",
    "workshop_customers",
    "spare_parts",
    "vehicles",
    "service_records",
    "payments",
    "part_usage",
)

# Tables whose key is declared as a primary key (part_usage has none).
KEYED_TABLES = (
    "teams",
    "employees",
    "workshop_customers",
    "spare_parts",
    "vehicles",
    "service_records",
    "payments",
)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str


# Every declared foreign-key edge: child table and column, parent table and key.
# All are nullable, set to NULL when the parent is deleted and follow a change
# of the parent key.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("employees", "team_id", "teams", "team_id"),
    ForeignKey("departments", "team_id", "teams", "team_id"),
    ForeignKey("part_usage", "team_id", "teams", "team_id"),
    ForeignKey("employees", "mng_id", "employees", "emp_id"),
    ForeignKey("departments", "mng_id", "employees", "emp_id"),
    ForeignKey("vehicles", "customer_id", "workshop_customers", "customer_id"),
    ForeignKey("service_records", "customer_id", "workshop_customers", "customer_id"),
    ForeignKey("payments", "customer_id", "workshop_customers", "customer_id"),
    ForeignKey("service_records", "vehicle_id", "vehicles", "vehicle_id"),
    ForeignKey("payments", "vehicle_id", "vehicles", "vehicle_id"),
    ForeignKey("part_usage", "vehicle_id", "vehicles", "vehicle_id"),
    ForeignKey("payments", "record_id", "service_records", "record_id"),
    ForeignKey("part_usage", "record_id", "service_records", "record_id"),
    ForeignKey("part_usage", "part_id", "spare_parts", "part_id"),
)


def edges_of(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def edges_to(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]
