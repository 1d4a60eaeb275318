"""Cast raw or staged orders to the fact table's types and compute their sales amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DecimalType

from tillbook.functions import parsing
from tillbook.functions.money import order_amounts
from tillbook.functions.text import all_not_null, concat_matching_names
from tillbook.schemas import FACT_COLUMNS, FRACTION, MONEY, MONEY_TOTAL


def parse_raw_orders(raw: DataFrame) -> DataFrame:
    """Parse the id, date and numeric columns of raw text orders without dropping any rows.

    Unparseable values become null, and the added ``unreadable`` column lists the affected columns.
    """
    parsed_columns = {
        "order_id": parsing.parse_integer(col("order_id")),
        "order_date": parsing.parse_date(col("order_date")),
        "quantity": parsing.parse_truncated(col("quantity")),
        "unit_price": parsing.parse_decimal(col("unit_price"), MONEY),
        "discount": parsing.parse_decimal(col("discount"), FRACTION),
    }
    not_null_flags = {f"had_{name}": col(name).isNotNull() for name in parsed_columns}
    parse_failures = {
        name: col(f"had_{name}") & col(name).isNull() for name in parsed_columns
    }
    return (
        raw.withColumns(not_null_flags | parsed_columns)
        .withColumn("unreadable", concat_matching_names(parse_failures))
        .drop(*not_null_flags)
    )


def cast_staged_orders(feed: DataFrame, price_type: DecimalType = MONEY) -> DataFrame:
    """Parse the dates of staged orders and round their floats to exact decimals.

    Floats are rounded from their shortest decimal representation, so 1.005 becomes 1.01. NaN,
    infinite and out-of-range values become null.
    """
    return feed.withColumns(
        {
            "order_date": parsing.parse_date(col("order_date")),
            "unit_price": col("unit_price").try_cast(price_type),
            "discount": col("discount").try_cast(FRACTION),
        }
    )


def with_amounts(orders: DataFrame) -> DataFrame:
    """Add ``gross_sales``, ``discount_amount`` and ``net_sales`` to typed orders."""
    return orders.withColumns(
        order_amounts(orders.quantity, orders.unit_price, orders.discount)
    )


def enrich_raw_orders(raw: DataFrame) -> DataFrame:
    """Parse raw text orders and add their sales amounts."""
    return with_amounts(parse_raw_orders(raw))


def enrich_staged_orders(feed: DataFrame) -> DataFrame:
    """Cast staged orders and add their sales amounts."""
    return with_amounts(cast_staged_orders(feed))


def enrich_for_aggregation(feed: DataFrame) -> DataFrame:
    """Add amounts at ``MONEY_TOTAL`` precision to valid staged orders, for aggregation-only jobs.

    An amount is null only if it would also overflow the type used for totals.
    """
    orders = cast_staged_orders(feed, MONEY_TOTAL)
    amounts = order_amounts(
        orders.quantity, orders.unit_price, orders.discount, MONEY_TOTAL
    )
    for name, discount in (("discount_amount", 0), ("net_sales", 1)):
        amounts[name] = when(orders.discount == discount, 0).otherwise(amounts[name])
    return orders.withColumns(amounts)


def flag_conforming(orders: DataFrame) -> DataFrame:
    """Add ``conforms``: whether the row fills all the fact table's required columns."""
    return orders.withColumn("conforms", all_not_null(FACT_COLUMNS))
