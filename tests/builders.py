"""Test data builders for small order tables. All IDs, labels and amounts are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schemas import FACT_SCHEMA, FEED_SCHEMA, ORDER_COLUMNS
from tillbook.sources.literal import create_local_df

HEADER = ",".join(ORDER_COLUMNS)
FEED_START = datetime(2026, 9, 1, tzinfo=timezone.utc)

_DEFAULT_DIMENSIONS = {
    "customer_id": "C1",
    "product_id": "P1",
    "category": "Gadgets",
    "store_id": "S1",
    "payment_method": "Card",
}


def day(offset: int) -> date:
    return date(2026, 7, 1) + timedelta(days=offset)


def feed_timestamp(**offset) -> datetime:
    return FEED_START + timedelta(**offset)


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def fact(order_id, quantity=1, unit_price="10", discount="0", **changes) -> dict:
    """Build an order fact row with amounts derived from its quantity, price and discount."""
    price = Decimal(unit_price)
    discount_rate = Decimal(discount)
    return {
        "order_id": order_id,
        "order_date": day(0),
        **_DEFAULT_DIMENSIONS,
        "quantity": quantity,
        "unit_price": price,
        "discount": discount_rate,
        "gross_sales": round_to_cents(quantity * price),
        "discount_amount": round_to_cents(quantity * price * discount_rate),
        "net_sales": round_to_cents(quantity * price * (1 - discount_rate)),
    } | changes


def staged_row(row_id, order_id, **changes) -> dict:
    """Build a valid staged row that matches ``fact(order_id)`` unless overridden by ``changes``."""
    return {
        "row_id": row_id,
        "batch_id": 1,
        "received_at": FEED_START,
        "order_id": order_id,
        "order_date": str(day(0)),
        **_DEFAULT_DIMENSIONS,
        "quantity": 1,
        "unit_price": 10.0,
        "discount": 0.0,
    } | changes


def csv_line(order_id, columns=ORDER_COLUMNS, **changes) -> str:
    """Build a valid CSV line that matches ``fact(order_id)`` unless overridden by ``changes``."""
    row = staged_row(0, order_id, **changes)
    return ",".join(str(row[name]) for name in columns)


def make_facts_df(spark, rows):
    return create_local_df(spark, rows, FACT_SCHEMA.toNullable())


def make_feed_df(spark, rows):
    return create_local_df(spark, rows, FEED_SCHEMA)


def write_parquet(path: Path, rows, schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable())), path
    )


def write_csv(path: Path, *lines: str, header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return str(path)


def values(df, *columns) -> list:
    """Collect rows as sorted tuples, or as scalars if one column is given. Nulls sort first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def list_data_files(folder) -> set[Path]:
    """Return relative paths of the Parquet files in ``folder``, skipping those Spark hides."""
    root = Path(str(folder))
    paths = (path.relative_to(root) for path in root.rglob("*.parquet"))
    return {path for path in paths if not any(part[0] in "_." for part in path.parts)}
