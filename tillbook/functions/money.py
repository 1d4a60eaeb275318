"""Exact decimal arithmetic on prices. All rounding is HALF_UP (ties away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, try_mod, try_multiply
from pyspark.sql.types import DecimalType

from tillbook.schemas import MONEY


def order_amounts(
    quantity: Column,
    unit_price: Column,
    discount: Column,
    decimal_type: DecimalType = MONEY,
) -> dict[str, Column]:
    """Compute gross, discount and net amounts as ``decimal_type``; null on null input or overflow.

    Each is rounded separately from the exact product, so discount plus net may be a cent off gross.
    """
    gross = try_multiply(quantity, unit_price)
    return {
        "gross_sales": gross.try_cast(decimal_type),
        "discount_amount": try_multiply(gross, discount).try_cast(decimal_type),
        "net_sales": try_multiply(gross, 1 - discount).try_cast(decimal_type),
    }


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole to two places; null if ``whole`` is 0 or decimal(18,2) cannot hold it.

    A quotient of wide decimals has six places, and rounding it again can be a hundredth off.
    Cutting the quotient after the third place instead leaves a single rounding.
    """
    scaled = part * 100_000
    thousandths = try_divide(scaled - try_mod(scaled, whole), whole)
    return try_multiply(thousandths, lit(Decimal("0.001"))).try_cast(MONEY)
