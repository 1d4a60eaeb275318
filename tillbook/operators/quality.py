"""Data quality rules for orders, and checks that count and list violations."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.money import order_amounts
from tillbook.functions.parsing import finite, parse_date
from tillbook.functions.text import all_not_null, concat_matching_names
from tillbook.schemas import MONEY, ORDER_COLUMNS

PASS = "PASS"
FAIL = "FAIL"


@dataclass(frozen=True)
class RangeRule:
    """A range check on a single column. Nulls do not count as range violations."""

    name: str
    column: str
    is_broken: Callable[[Column], Column]


RANGE_RULES = (
    RangeRule("invalid_quantity", "quantity", lambda quantity: quantity <= 0),
    RangeRule("invalid_price", "unit_price", lambda price: price < 0),
    RangeRule("invalid_discount", "discount", lambda discount: ~discount.between(0, 1)),
)
NULL_COUNTS = tuple(f"null_{name}" for name in ORDER_COLUMNS)
RANGE_COUNTS = tuple(rule.name for rule in RANGE_RULES)
ERROR_COUNTS = (*NULL_COUNTS, *RANGE_COUNTS, "duplicate_orders")

_STAGED_PARSERS = {"order_date": parse_date, "unit_price": finite, "discount": finite}
# If the floating-point gross amount is below this limit, the exact amount cannot overflow.
_SAFE_AMOUNT_LIMIT = 1e15


def _parse_staged_column(name: str) -> Column:
    parser = _STAGED_PARSERS.get(name)
    return parser(col(name)) if parser else col(name)


def nullify_unparseable_values(feed: DataFrame) -> DataFrame:
    """Replace invalid dates, NaN and infinities in staged orders with nulls before validation.

    Numbers are not rounded, so a price of -0.001 is still negative.
    """
    return feed.withColumns(
        {name: _parse_staged_column(name) for name in _STAGED_PARSERS}
    )


def sum_columns(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, map(col, columns))


def violates_any_rule() -> Column:
    """Return whether a typed order has a null or out-of-range value."""
    violations = (rule.is_broken(col(rule.column)) for rule in RANGE_RULES)
    return reduce(operator.or_, violations, ~all_not_null(ORDER_COLUMNS))


def violation_counts() -> list[Column]:
    """Return aggregates that count nulls per order column and violations per range rule."""
    null_counts = [
        count_if(col(column).isNull()).alias(name)
        for column, name in zip(ORDER_COLUMNS, NULL_COUNTS)
    ]
    range_counts = [
        count_if(rule.is_broken(col(rule.column))).alias(rule.name)
        for rule in RANGE_RULES
    ]
    return null_counts + range_counts


def build_quality_report(
    orders: DataFrame,
    group_by: Sequence[str] = (),
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Validate typed orders in a single scan, returning one row per ``group_by`` key or overall.

    Each row has ``row_count``, the ``ERROR_COUNTS``, their sum ``total_errors`` and a ``status``
    that is PASS only with no errors. Errors count violations, not rows, and null ids are duplicates
    of each other. Conditions in ``extra_counts`` are counted in the same scan but are not errors.
    """
    has_null_id = (count("order_id") < count("*")).cast("bigint")
    duplicate_count = count("*") - count_distinct("order_id") - has_null_id
    counts = orders.groupBy(*group_by).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in (extra_counts or {}).items()
        ),
        *violation_counts(),
        duplicate_count.alias("duplicate_orders"),
    )
    return counts.withColumn("total_errors", sum_columns(ERROR_COUNTS)).withColumn(
        "status", when(col("total_errors") == 0, PASS).otherwise(FAIL)
    )


def with_empty_batches(report: DataFrame, batches: DataFrame) -> DataFrame:
    """Extend a report to all keys in ``batches``. Empty batches get zero counts and pass."""
    return (
        batches.join(report, batches.columns, "left").fillna(0).fillna({"status": PASS})
    )


def get_error_counts(report_row: Row) -> dict[str, int]:
    """Return the non-zero error counts from a quality report row."""
    return {name: report_row[name] for name in ERROR_COUNTS if report_row[name]}


def _staged_failure_conditions() -> dict[str, Column]:
    conditions = {name: _parse_staged_column(name).isNull() for name in ORDER_COLUMNS}
    for rule in RANGE_RULES:
        conditions[rule.column] |= rule.is_broken(col(rule.column))
    return conditions


def _amounts_fit() -> Column:
    """Return whether a valid staged order's largest amount, gross sales, fits the money type."""
    quantity = col("quantity")
    price = col("unit_price")
    gross = order_amounts(quantity, price.try_cast(MONEY), lit(0))["gross_sales"]
    return (quantity * price < _SAFE_AMOUNT_LIMIT) | gross.isNotNull()


def failed_columns() -> Column:
    """Return a staged order's columns that fail validation, comma-separated, or null if none do."""
    return coalesce(
        concat_matching_names(_staged_failure_conditions()),
        when(~_amounts_fit(), "gross_sales"),
    )


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the staged orders with no missing values or range violations, unchanged."""
    return feed.filter(~reduce(operator.or_, _staged_failure_conditions().values()))


def count_nulls(feed: DataFrame) -> DataFrame:
    """Count null and unparseable values per staged batch and order column."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_values"),
            (count(name) - count(_parse_staged_column(name))).alias(
                "unreadable_values"
            ),
        )
        for name in ORDER_COLUMNS
    ]
    batch_counts = feed.groupBy("batch_id").agg(array(*counts).alias("counts"))
    return batch_counts.select("batch_id", inline("counts"))


def find_range_violations(feed: DataFrame) -> DataFrame:
    """Return one row per staged order and violated range rule, with the invalid value."""
    violations = [
        rule.is_broken(_parse_staged_column(rule.column)) for rule in RANGE_RULES
    ]
    invalid_values = [
        when(is_violated, col(rule.column).cast("double")).alias(rule.name)
        for rule, is_violated in zip(RANGE_RULES, violations)
    ]
    # Filter on the raw columns so the predicate can be pushed down to the Parquet scan.
    prefilter = reduce(
        operator.or_, (rule.is_broken(col(rule.column)) for rule in RANGE_RULES)
    )
    return (
        feed.filter(prefilter)
        .unpivot(
            ["row_id", "batch_id", "order_id", "store_id"],
            invalid_values,
            "rule",
            "bad_value",
        )
        .filter(col("bad_value").isNotNull())
        .select("row_id", "rule", "batch_id", "order_id", "store_id", "bad_value")
    )


def duplicate_orders(feed: DataFrame) -> DataFrame:
    """Find duplicate order ids in each staged batch; ``versions`` above 1 indicates a conflict."""
    versions = feed.groupBy("batch_id", *ORDER_COLUMNS).agg(
        count("*").alias("copies"), F.min("row_id").alias("first_row_id")
    )
    return (
        versions.groupBy("batch_id", "order_id")
        .agg(
            (F.sum("copies") - 1).alias("surplus_rows"),
            count("*").alias("versions"),
            F.min("first_row_id").alias("first_row_id"),
        )
        .filter(col("surplus_rows") > 0)
    )
