"""Column expressions shared by the workshop jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; money stays in exact decimals throughout.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wrenchworks.schema import (
    FOLDED,
    HOURS_PER_YEAR,
    LOT_SIZE,
    MATERIAL_TAX,
    MONEY,
    RESTOCK_THRESHOLD,
    SERVICE_TAX,
)

# A valid check-in time: H:mm:ss or HH:mm:ss, hour 0-23, minutes and seconds 0-59.
TIME_PATTERN = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to decimal(10,2); rounds half up and fails on overflow (ANSI mode)."""
    return col(c).cast(MONEY)


def sum_to(c: str | Column, precision: int = 20, scale: int = 2) -> Column:
    return F.sum(col(c)).cast(f"decimal({precision},{scale})")


def visit_cost(service: str | Column = "service_cost", material: str | Column = "material_cost") -> Column:
    """A visit's cost: service plus material cost, NULL if either is NULL."""
    return col(service) + col(material)


def taxed_cost(
    service: str | Column = "service_cost",
    material: str | Column = "material_cost",
    service_tax: str | Decimal = SERVICE_TAX,
    material_tax: str | Decimal = MATERIAL_TAX,
) -> Column:
    """Service and material cost with tax, rounded once to cents (half up), wide enough for any costs."""
    s_rate = F.lit(Decimal(1) + Decimal(str(service_tax)))
    m_rate = F.lit(Decimal(1) + Decimal(str(material_tax)))
    return F.round(col(service) * s_rate + col(material) * m_rate, 2)


def invoice_total(*costs_and_taxes: str | Column | Decimal) -> Column:
    """:func:`taxed_cost` as an invoice stores it, in decimal(10,2)."""
    return money(taxed_cost(*costs_and_taxes))


def yearly_pay(pay: str | Column = "hourly_pay") -> Column:
    """Hourly pay times the paid hours of a year, wide enough for any pay."""
    return col(pay) * F.lit(HOURS_PER_YEAR)


def annual_salary(pay: str | Column = "hourly_pay") -> Column:
    """:func:`yearly_pay` as an employee row stores it, in decimal(10,2)."""
    return money(yearly_pay(pay))


def restocked(q: str | Column = "quantity") -> Column:
    """One restock lot added once when the quantity is below the threshold."""
    q = col(q)
    return F.when(q < RESTOCK_THRESHOLD, q + LOT_SIZE).otherwise(q)


def stock_value(price: str | Column = "purchase_price", q: str | Column = "quantity") -> Column:
    return money(col(price) * col(q))


def folded(c: str | Column) -> Column:
    """The text under a case- and accent-insensitive collation."""
    return F.collate(col(c), FOLDED)


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column, rounded half up to six places.

    Widening the input first keeps Spark from averaging small decimals in
    floating point.
    """
    return F.avg(col(c).cast("decimal(28,2)")).cast("decimal(20,6)")


def valid_time(c: str | Column = "time") -> Column:
    return col(c).rlike(TIME_PATTERN)


def padded_time(c: str | Column = "time") -> Column:
    """A valid H:mm:ss time as HH:mm:ss."""
    return F.lpad(col(c), 8, "0")


def normalized(c: str | Column) -> Column:
    """Upper case with surrounding white space removed (NULL stays NULL)."""
    return F.upper(F.regexp_replace(col(c), r"(?U)^\s+|\s+\z", ""))


def is_pending(status: str | Column = "payment_status") -> Column:
    return F.coalesce(F.upper(col(status)) == F.lit("PENDING"), F.lit(False))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def floor_div(a: Column, n: int) -> Column:
    """Exact floor division of a long by a positive constant, as a long."""
    a = a.cast("long")
    exact_multiple = (a - F.pmod(a, F.lit(n))).cast("decimal(38,0)")
    return (exact_multiple / F.lit(Decimal(n))).cast("long")


def ceil_div(a: Column, n: int) -> Column:
    """Exact ceiling division of a long by a positive constant, as a long."""
    return -floor_div(-a.cast("long"), n)
