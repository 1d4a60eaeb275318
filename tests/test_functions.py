"""Test column expressions against hand-computed values and Python's exact decimal arithmetic."""

import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tests.builders import feed_timestamp
from tillbook.functions import dates, money, parsing, text
from tillbook.schemas import MONEY
from tillbook.session import temporary_settings

batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, *columns: pa.Array) -> list:
    """Apply ``expression`` to the columns and return one result per row."""
    df = spark.createDataFrame(
        pa.table({f"c{n}": column for n, column in enumerate(columns)})
    )
    return df.select(expression(*map(col, df.columns))).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate(spark, expression, pa.array(list(cases))))) == cases


def to_money(amount: Decimal) -> Decimal | None:
    rounded = amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**16 else None


def compute_amounts(spark, orders) -> list[tuple]:
    dtypes = (pa.int64(), pa.decimal128(18, 2), pa.decimal128(7, 4))
    columns = [pa.array(column, dtype) for column, dtype in zip(zip(*orders), dtypes)]
    amounts = evaluate(
        spark, lambda *cols: array(*money.order_amounts(*cols).values()), *columns
    )
    return list(map(tuple, amounts))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2026-02-30",
        "2026-7-1",
        "07/01/2026",
        "2026-07-01\n",
        " 2026-07-01",
        None,
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2026-07-01T10:15:00": None,
        "0000-01-01": None,
    }
    assert_maps(spark, parsing.parse_date, cases | dict.fromkeys(invalid_dates))


def test_parse_integer_rejects_decimals_and_int64_overflow(spark):
    cases = {
        " +007 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1\t": None,
    }
    assert_maps(spark, parsing.parse_integer, cases)


def test_quantities_are_truncated_toward_zero(spark):
    cases = {
        "2.7": 2,
        "2.0": 2,
        " -2.7 ": -2,
        "-0.9": 0,
        "2.": None,
        ".5": None,
        "1e2": None,
    }
    assert_maps(
        spark, parsing.parse_truncated, cases | {"9007199254740993.9": 9007199254740993}
    )


@batch_settings
@given(
    st.lists(
        st.text("0123456789" * 3 + "..+- e,", max_size=24), min_size=100, max_size=100
    )
)
def test_parsed_prices_match_python_decimal(spark, texts):
    def parse_expected(value):
        is_valid = re.fullmatch(r" *[+-]?\d+(\.\d+)? *", value)
        return to_money(Decimal(value)) if is_valid else None

    actual = evaluate(
        spark, lambda column: parsing.parse_decimal(column, MONEY), pa.array(texts)
    )
    assert actual == list(map(parse_expected, texts))


def test_amounts_are_rounded_half_up_independently(spark):
    orders = [
        (2, "25000", "0.05"),
        (1, "10.10", "0.05"),
        (1, "1.15", "0.10"),
        (-1, "1.15", "0.10"),
    ]
    actual = compute_amounts(spark, [(q, Decimal(p), Decimal(d)) for q, p, d in orders])
    assert [" ".join(map(str, row)) for row in actual] == [
        "50000.00 2500.00 47500.00",
        "10.10 0.51 9.60",
        "1.15 0.12 1.04",
        "-1.15 -0.12 -1.04",
    ]


def test_null_or_overflow_affects_only_dependent_amounts(spark):
    orders = [(2, Decimal(3), None), (2**62, Decimal(100), Decimal(0))]
    assert compute_amounts(spark, orders) == [(6, None, None), (None, 0, None)]


order_strategy = st.tuples(
    st.integers(-(2**63), 2**63 - 1),
    st.decimals(-(10**15), 10**15, places=2),
    st.decimals(-999, 999, places=4),
)


@batch_settings
@given(st.lists(order_strategy, min_size=50, max_size=50))
def test_amounts_match_python_decimal(spark, orders):
    with localcontext(prec=80):
        expected = [
            tuple(to_money(q * p * factor) for factor in (1, d, 1 - d))
            for q, p, d in orders
        ]
    assert compute_amounts(spark, orders) == expected


def test_percentages_are_rounded_once(spark):
    cases = {
        ("1", "800"): Decimal("0.13"),
        ("-1", "800"): Decimal("-0.13"),
        ("124999999999.99", "100000000000000"): Decimal("0.12"),
        ("999999999999.99", "0.01"): Decimal("9999999999999900.00"),
        ("1", "0"): None,
        ("0", "0"): None,
        ("1e25", "0.01"): None,
    }
    columns = (
        pa.array(map(Decimal, operands), pa.decimal128(28, 2))
        for operands in zip(*cases)
    )
    assert evaluate(spark, money.percentage, *columns) == list(cases.values())


def test_fold_label_normalises_case_spaces_and_unicode_but_keeps_accents(spark):
    other_whitespace = "a\N{NO-BREAK SPACE}\tb"
    cases = {
        "  CAFE\N{COMBINING ACUTE ACCENT}   Bar ": "café bar",
        other_whitespace: other_whitespace,
    }
    assert_maps(spark, text.fold_label, cases | {"Cafe": "cafe", " ": "", None: None})


def test_windows_and_dates_use_utc_regardless_of_session_time_zone(spark):
    end_of_day = feed_timestamp(hours=23, minutes=59)
    pre_epoch = feed_timestamp(days=-30_000, minutes=10)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_maps(
            spark,
            dates.utc_date,
            {end_of_day: end_of_day.date(), pre_epoch: pre_epoch.date()},
        )
        window_starts = {
            end_of_day: feed_timestamp(hours=23),
            pre_epoch: feed_timestamp(days=-30_000),
        }
        assert_maps(
            spark,
            lambda column: dates.window_start(column, timedelta(hours=1)),
            window_starts,
        )
