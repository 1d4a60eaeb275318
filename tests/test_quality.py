import pytest

from tests.builders import fact, make_facts_df, make_feed_df, staged_row, values
from tillbook.operators import incremental, quality
from tillbook.plans.gate import QualityError, admit_batches
from tillbook.schemas import FEED_SCHEMA


def run_quality_report(spark, rows):
    return quality.build_quality_report(
        quality.nullify_unparseable_values(make_feed_df(spark, rows))
    ).first()


@pytest.mark.parametrize(
    "rows", [[], [staged_row(1, 1), staged_row(2, 2, unit_price=0.0, discount=1.0)]]
)
def test_empty_batches_and_boundary_values_pass(spark, rows):
    result = run_quality_report(spark, rows)
    assert (result.status, result.total_errors, result.row_count) == (
        "PASS",
        0,
        len(rows),
    )


def test_discount_above_one_fails(spark):
    result = run_quality_report(spark, [staged_row(1, 1, discount=1.5)])
    assert (result.status, quality.get_error_counts(result)) == (
        "FAIL",
        {"invalid_discount": 1},
    )


def test_total_errors_counts_violations_not_rows(spark):
    rows = [
        staged_row(1, 1),
        staged_row(2, 1),
        staged_row(3, 2, quantity=0),
        staged_row(4, 3, unit_price=-1.0, discount=-0.1),
        staged_row(5, 4, unit_price=0.0, discount=1.0),
        staged_row(6, None, quantity=None),
        staged_row(7, None, customer_id=None, discount=1.5),
    ]
    result = run_quality_report(spark, rows)
    assert result.total_errors == 10
    assert quality.get_error_counts(result) == {
        "null_order_id": 2,
        "null_customer_id": 1,
        "null_quantity": 1,
        "invalid_quantity": 1,
        "invalid_price": 1,
        "invalid_discount": 2,
        "duplicate_orders": 2,
    }


def test_nan_and_infinity_count_as_nulls_not_range_violations(spark):
    rows = [staged_row(1, 1, unit_price=float("-inf"), discount=float("nan"))]
    assert quality.get_error_counts(run_quality_report(spark, rows)) == {
        "null_unit_price": 1,
        "null_discount": 1,
    }
    assert quality.find_range_violations(make_feed_df(spark, rows)).isEmpty()


MIXED_FEED = [
    staged_row(1, 1),
    staged_row(2, 2),
    staged_row(3, 1, batch_id=2),
    staged_row(4, 3, batch_id=2, quantity=0),
]


def test_quality_gate_admits_whole_batches_and_reports_rejections(spark, warehouse):
    admitted_table = warehouse.table("admitted", FEED_SCHEMA)
    rejections = []
    admit_batches(make_feed_df(spark, MIXED_FEED), admitted_table, rejections.append)
    assert values(admitted_table.read()) == values(make_feed_df(spark, MIXED_FEED[:2]))
    (rejection,) = rejections
    assert (rejection.batch, rejection.errors) == (
        "batch_id=2",
        {"invalid_quantity": 1},
    )


def test_quality_gate_writes_nothing_when_rejection_handler_raises(spark, warehouse):
    def raise_error(error):
        raise error

    admitted_table = warehouse.table("admitted", FEED_SCHEMA)
    with pytest.raises(QualityError, match="invalid_quantity=1"):
        admit_batches(make_feed_df(spark, MIXED_FEED), admitted_table, raise_error)
    assert not admitted_table.exists()


@pytest.mark.parametrize(
    "source, stored, new",
    [
        ([1, 2, 3], [1, 2], [3]),
        ([1, 1, 2, 2], [1, 1], [2, 2]),
        ([1, 2], [1, 2], []),
        ([None, 2], [1], [2]),
        ([None, 2], [], [None, 2]),
    ],
)
def test_new_orders_are_identified_by_order_id_only(spark, source, stored, new):
    feed_df = make_feed_df(
        spark,
        [staged_row(n, key, order_date="2020-01-01") for n, key in enumerate(source)],
    )
    facts_df = make_facts_df(spark, map(fact, stored))
    assert values(incremental.new_orders(feed_df, facts_df), "order_id") == new

    counts = incremental.reconcile(feed_df, facts_df).first()
    assert (counts.new_records, counts.already_loaded) == (
        len(new),
        len(source) - len(new),
    )
    assert (counts.existing_orders, counts.null_keys) == (
        len(set(stored)),
        source.count(None),
    )
