"""Schemas for every table that Tillbook reads or writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
FRACTION = DecimalType(7, 4)
# Quantities are summed as decimals because a bigint overflow would fail the job.
WIDE_QUANTITY = DecimalType(20, 0)


def required(**columns: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional(**columns: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [StructField(name, data_type) for name, data_type in columns.items()]


ORDER_SCHEMA = StructType(
    required(
        order_id=LongType(),
        order_date=DateType(),
        customer_id=StringType(),
        product_id=StringType(),
        category=StringType(),
        quantity=LongType(),
        unit_price=MONEY,
        discount=FRACTION,
        store_id=StringType(),
        payment_method=StringType(),
    )
)
FACT_SCHEMA = StructType(
    ORDER_SCHEMA.fields
    + required(gross_sales=MONEY, discount_amount=MONEY, net_sales=MONEY)
)
# Fact rows with a lineage column identifying the source file or staged row.
FILE_FACT_SCHEMA = StructType(required(file_id=LongType()) + FACT_SCHEMA.fields)
FEED_FACT_SCHEMA = StructType(required(row_id=LongType()) + FACT_SCHEMA.fields)

# Staged orders keep the types assigned by schema inference.
FEED_SCHEMA = StructType(
    required(row_id=LongType(), batch_id=LongType(), received_at=TimestampType())
    + optional(
        order_id=LongType(),
        order_date=StringType(),
        customer_id=StringType(),
        product_id=StringType(),
        category=StringType(),
        quantity=LongType(),
        unit_price=DoubleType(),
        discount=DoubleType(),
        store_id=StringType(),
        payment_method=StringType(),
    )
)
LANDING_FILES_SCHEMA = StructType(
    required(
        file_id=LongType(),
        file_name=StringType(),
        landed_at=TimestampType(),
        header=StringType(),
    )
)
LANDING_LINES_SCHEMA = StructType(
    required(line_id=LongType(), file_id=LongType(), line=StringType())
)

ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)
ORDER_DETAILS = ORDER_COLUMNS[1:]
FACT_COLUMNS = tuple(FACT_SCHEMA.names)
AMOUNT_COLUMNS = FACT_COLUMNS[len(ORDER_COLUMNS) :]

LABEL_COLUMNS = ("category", "store_id", "payment_method")
PARTITION_COLUMN = "order_date"
CLUSTER_COLUMNS = ("category", "store_id")

MEASURE_TYPES = {
    "order_count": LongType(),
    "total_quantity": LongType(),
    "gross_sales": MONEY_TOTAL,
    "total_discount": MONEY_TOTAL,
    "net_sales": MONEY_TOTAL,
}
MEASURES = tuple(MEASURE_TYPES)
# Null is a valid dimension member. A sum is null if it has no input values or overflows its type.
TOTALS_SCHEMA = StructType(
    required(dimension=StringType())
    + optional(member=StringType())
    + [
        StructField(name, data_type, name != "order_count")
        for name, data_type in MEASURE_TYPES.items()
    ]
)


@dataclass(frozen=True)
class Summary:
    """Summary table definition: one row per value of ``dimension``, with its ``measures``."""

    table: str
    dimension: str
    measures: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        dimension_field = StructField(
            self.dimension, ORDER_SCHEMA[self.dimension].dataType
        )
        return StructType(
            [dimension_field, *(TOTALS_SCHEMA[name] for name in self.measures)]
        )


DAILY_SALES = Summary("daily_sales", "order_date", MEASURES)
CATEGORY_SALES = Summary(
    "category_sales", "category", ("order_count", "total_quantity", "net_sales")
)
STORE_SALES = Summary(
    "store_sales", "store_id", ("order_count", "total_quantity", "net_sales")
)
PAYMENT_SALES = Summary(
    "payment_method_sales", "payment_method", ("order_count", "net_sales")
)

SUMMARIES = (DAILY_SALES, CATEGORY_SALES, STORE_SALES, PAYMENT_SALES)
DIMENSIONS = tuple(summary.dimension for summary in SUMMARIES)
