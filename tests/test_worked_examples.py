"""Tests for catalogue queries, using small synthetic inputs and hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import write_data_folder
from tests.builders import (
    HEADER,
    day,
    fact,
    csv_line,
    feed_timestamp,
    staged_row,
    values,
)
from tillbook.queries.catalogue import catalogue

JUNE, JULY, AUGUST, SEPTEMBER = (date(2026, month, 1) for month in (6, 7, 8, 9))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return its sorted rows, optionally selecting columns."""

    def run_query(name, *columns, **tables):
        return values(
            catalogue()[name].run(spark, write_data_folder(tmp_path, **tables)),
            *columns,
        )

    return run_query


def sale(net_sales, **overrides):
    return fact(1, unit_price=str(net_sales), **overrides)


def test_order_id_gaps(run):
    orders = [(1, 0), (2, 3), (2, 1), (4, 4), (5, 5), (9, 6)]
    facts = [fact(order_id, order_date=day(offset)) for order_id, offset in orders]
    assert run("order_id_gaps", facts=facts) == [
        (3, 3, 1, day(1), day(4)),
        (6, 8, 3, day(5), day(6)),
    ]


def test_resent_files(run):
    files = {
        1: (HEADER, [csv_line(1), csv_line(2), csv_line("")]),
        2: (
            HEADER,
            [
                csv_line(1),
                csv_line(1),
                csv_line(2, quantity=2),
                csv_line(3),
                csv_line(4),
                csv_line(""),
            ],
        ),
        3: (HEADER, [csv_line(2, quantity="2.7")]),
    }
    assert run("resent_files", files=files) == [(2, 1, 2, 1, 0.5), (3, 2, 1, 0, 1.0)]


def test_file_schema_drift(run):
    header = "order_id,quantity,order_date,Note,order_id,discount"
    lines = [" 7 ,1,2024-02-29,1,x,", f"+8,{2**63}, 2026-07-01,2026-07-01,x,", "", "9"]
    result = run("file_schema_drift", files={1: (header, lines)})
    assert [row[1:] for row in result if row[3] != "missing"] == [
        ("Note", 4, "extra", 2, "string"),
        ("discount", 6, "moved", 0, None),
        ("order_date", 3, "moved", 2, "date"),
        ("order_id", 1, "same", 3, "integer"),
        ("quantity", 2, "moved", 2, "decimal"),
    ]
    assert len(result) == 11 and (1, "category", None, "missing", 0, None) in result


def test_sum_overflow_returns_null_without_affecting_other_files(run):
    overflow_fields = {"quantity": 9 * 10**18, "unit_price": 0}
    files = {
        1: (HEADER, [csv_line(1, **overflow_fields), csv_line(2, **overflow_fields)]),
        2: (HEADER, [csv_line(3)]),
    }
    result = run(
        "source_summaries",
        "dimension",
        "file_id",
        "order_count",
        "total_quantity",
        files=files,
    )
    assert result[:2] == [("category", 1, 2, None), ("category", 2, 1, 1)]


def test_rejected_order_backlog(run):
    files = {
        1: (
            HEADER,
            [
                csv_line(1),
                csv_line(2, quantity=0),
                csv_line(3),
                csv_line(4),
                csv_line(5),
                csv_line(""),
            ],
        ),
        2: (HEADER, [csv_line(3)]),
        3: (
            HEADER,
            [
                csv_line(2),
                csv_line(4),
                csv_line(4),
                csv_line(5),
                csv_line(5, store_id=""),
            ],
        ),
    }
    assert run("rejected_order_backlog", files=files, facts=[fact(1)]) == [
        (2, 1, 3, 2, "held_back"),
        (4, 1, 3, 3, "repeated"),
        (5, 1, 3, 3, "invalid"),
    ]


def test_skipped_changes(run):
    facts = [fact(1), fact(1, quantity=2, store_id="S2")]
    feed = [
        staged_row(1, 1, quantity=2, unit_price=10.004),
        staged_row(2, 1, unit_price=10.005, category="gadgets"),
        staged_row(3, 1, quantity=0),
        staged_row(4, 9, quantity=5),
    ]
    assert run("skipped_changes", facts=facts, feed=feed) == [
        (2, 1, 1, "category,unit_price")
    ]


def test_batch_mix_drift(run):
    facts = [fact(1), fact(1), fact(2), fact(3, category="Toys")]
    categories = ["Gadgets", "toys", "toys", None]
    feed = [
        staged_row(n, n, category=name, store_id="S9")
        for n, name in enumerate(categories)
    ]
    assert run("batch_mix_drift", facts=facts, feed=feed) == [
        (1, "category", 0.75, 1),
        (1, "payment_method", 0.0, 0),
        (1, "store_id", 1.0, 1),
    ]


def test_late_arrivals(run):
    dates = [
        "2026-09-01",
        "2026-08-31",
        "2026-08-30",
        "2026-08-30",
        "2026-09-02",
        "2026-9-1",
    ]
    before_midnight = feed_timestamp(hours=23, minutes=59)
    feed = [
        staged_row(n, 1, order_date=date_str, received_at=before_midnight)
        for n, date_str in enumerate(dates)
    ]
    feed.append(staged_row(9, 2, order_date=None, batch_id=2))
    assert run("late_arrivals", feed=feed) == [
        (1, 5, 1, 2, 1, 2, 4),
        (2, 0, 1, 0, 0, None, 0),
    ]


def test_flat_table_drift(run):
    flat_rows = [fact(1)] * 3 + [fact(2, net_sales=None), fact(3, order_date=None)]
    facts = [fact(1), fact(2), fact(4, order_date=day(1))]
    assert run("flat_table_drift", flat=flat_rows, facts=facts) == [
        (None, 1, 0, 1, 0, -10),
        (day(0), 4, 2, 3, 1, -10),
        (day(1), 0, 1, 0, 1, 10),
    ]


def test_price_outliers(run):
    prices_by_product = {
        "usual": ["0", "1.99", "2", "10", "11", "50", "50.01", "50.01"],
        "rare": ["1", "1", "1", "900"],
        "free": ["0", "0", "0", "5", "5"],
    }
    facts = [
        sale(price, product_id=product)
        for product, prices in prices_by_product.items()
        for price in prices
    ]
    assert run(
        "price_outliers", "unit_price", "median_price", "direction", facts=facts
    ) == [
        (0, 10, "low"),
        (Decimal("1.99"), 10, "low"),
        (Decimal("50.01"), 10, "high"),
        (Decimal("50.01"), 10, "high"),
    ]


def test_double_entered_orders(run):
    facts = [
        fact(5),
        fact(3),
        fact(5),
        fact(8),
        fact(4, category="gadgets"),
        *[fact(6, 2)] * 2,
    ]
    result = run("double_entered_orders", facts=facts)
    assert result == [
        (5, 3, day(0), "C1", "P1", "S1"),
        (8, 3, day(0), "C1", "P1", "S1"),
    ]


def test_product_category_conflicts(run):
    categories = ["Toys", " toys ", "Games", "GAMES", ""]
    facts = [
        fact(n, category=name, order_date=day(n)) for n, name in enumerate(categories)
    ]
    facts += [fact(9, product_id="P2", category=name) for name in categories[:2]]
    assert run("product_category_conflicts", facts=facts) == [
        ("P1", "", 1, day(4), day(4), False),
        ("P1", "games", 2, day(2), day(3), True),
        ("P1", "toys", 2, day(0), day(1), False),
    ]


def test_missing_store_days(run):
    sales_days_by_store = {"S1": [0, 1, 1, 5, 7], "s1": [3], "S3": [9]}
    facts = [
        fact(1, store_id=store, order_date=day(n))
        for store, days in sales_days_by_store.items()
        for n in days
    ]
    result = run("missing_store_days", facts=facts)
    assert result == [("S1", day(2), day(4), 3, 2), ("S1", day(6), day(6), 1, 1)]


def test_store_rolling_sales(run):
    net_sales = {0: 1, 6: 2, 7: 4, 27: 8, 28: 16, 31: 32}
    facts = [sale(net, order_date=day(offset)) for offset, net in net_sales.items()]
    assert run("store_rolling_sales", facts=[*facts, sale(64, store_id="S2")]) == [
        ("S1", day(0), 1, 1, 1, 1),
        ("S1", day(6), 2, 3, 3, 3),
        ("S1", day(7), 4, 6, 7, 7),
        ("S1", day(27), 8, 8, 15, 15),
        ("S1", day(28), 16, 24, 30, 31),
        ("S1", day(31), 32, 56, 62, 32),
        ("S2", day(0), 64, 64, 64, 64),
    ]


def test_monthly_growth(run):
    net_sales = [
        ("A", JUNE, 800),
        ("A", JULY, 799),
        ("A", SEPTEMBER, 5),
        ("B", JUNE, 0),
        ("B", JULY, 799),
    ]
    facts = [
        sale(net, category=category, order_date=month)
        for category, month, net in net_sales
    ]
    assert run("monthly_growth", facts=[*facts, sale(1, category="C")]) == [
        ("A", JUNE, 800, None, None, 1),
        ("A", JULY, 799, 800, Decimal("-0.13"), 1),
        ("A", SEPTEMBER, 5, None, None, 1),
        ("B", JUNE, 0, None, None, 2),
        ("B", JULY, 799, 0, None, 1),
        ("C", JULY, 1, None, None, 3),
    ]


def test_top_products_per_store(run):
    net_sales = [
        ("f", 1),
        ("a", 1),
        ("Z", 1),
        ("b", 200),
        ("b", 200),
        ("c", 300),
        ("d", 97),
    ]
    facts = [sale(net, product_id=product) for product, net in net_sales]
    assert run("top_products_per_store", facts=[*facts, sale(0, store_id="S2")]) == [
        ("S1", 1, "b", 2, 400, 50),
        ("S1", 2, "c", 1, 300, Decimal("37.50")),
        ("S1", 3, "d", 1, 97, Decimal("12.13")),
        ("S1", 4, "Z", 1, 1, Decimal("0.13")),
        ("S1", 5, "a", 1, 1, Decimal("0.13")),
        ("S2", 1, "P1", 1, 0, None),
    ]


def test_product_abc(run):
    net_sales = {"b": 40, "a": 40, "c": 15, "d": 7, "e": 0, "f": -2}
    assert run(
        "product_abc",
        facts=[sale(net, product_id=product) for product, net in net_sales.items()],
    ) == [
        ("a", 40, 1, 40, "A"),
        ("b", 40, 2, 80, "A"),
        ("c", 15, 3, 95, "B"),
        ("d", 7, 4, 102, "C"),
        ("e", 0, 5, 102, "C"),
        ("f", -2, 6, 100, "C"),
    ]


def test_price_history(run):
    prices_by_day = {0: [5, 5, 9], 4: [5], 5: [5, 6], 6: [5]}
    facts = [
        sale(price, order_date=day(n))
        for n, prices in prices_by_day.items()
        for price in prices
    ]
    assert run("price_history", facts=facts) == [
        ("P1", day(0), day(5), 5, 4),
        ("P1", day(5), day(6), 6, 2),
        ("P1", day(6), None, 5, 1),
    ]


def test_customer_rfm(run):
    purchases = [("a", 0, 5), ("a", 0, 5), ("b", 9, 10), ("c", 9, 1), ("c", 2, 30)]
    facts = [
        sale(net, customer_id=customer, order_date=day(n))
        for customer, n, net in purchases
    ]
    assert run("customer_rfm", facts=facts) == [
        ("a", 9, 1, 10, 1, 1, 1),
        ("b", 0, 1, 10, 2, 1, 1),
        ("c", 0, 2, 31, 2, 4, 4),
    ]


def test_cohort_retention(run):
    purchases = [
        ("a", day(-1)),
        ("a", JULY),
        ("a", day(30)),
        ("b", JUNE),
        ("b", SEPTEMBER),
    ]
    facts = [
        fact(1, customer_id=customer, order_date=order_date)
        for customer, order_date in [*purchases, ("A", AUGUST)]
    ]
    assert run("cohort_retention", facts=facts) == [
        (JUNE, 0, 2, 2, 1.0, 20),
        (JUNE, 1, 2, 1, 0.5, 20),
        (JUNE, 3, 2, 1, 0.5, 10),
        (AUGUST, 0, 1, 1, 1.0, 10),
    ]


def test_discount_bands(run):
    discounts = ["0", "0.0001", "0.10", "0.1001", "0.25", "0.2501", "1", "1.5", "-0.1"]
    facts = [fact(1, 1, "100", discount) for discount in discounts]
    assert run(
        "discount_bands", facts=[*facts, fact(2, 2, "100", customer_id="C2")]
    ) == [
        ("Gadgets", "deep", 1, 2, 2, 200, Decimal("125.01"), Decimal("74.99")),
        ("Gadgets", "invalid", 1, 2, 2, 200, 140, 60),
        ("Gadgets", "light", 1, 2, 2, 200, Decimal("10.01"), Decimal("189.99")),
        ("Gadgets", "medium", 1, 2, 2, 200, Decimal("35.01"), Decimal("164.99")),
        ("Gadgets", "none", 2, 2, 3, 300, 0, 300),
    ]


def test_sales_cube_returns_no_rows_for_empty_input(run):
    assert run("sales_cube") == []
