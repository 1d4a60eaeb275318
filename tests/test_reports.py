"""Test report ordering, tie-breaking, edge cases and query plan efficiency."""

from decimal import Decimal

import pytest

from tests.builders import day, fact, make_facts_df, values
from tillbook.operators import audits, quality, reports, trends
from tillbook.operators.summaries import summarize
from tillbook.queries.catalogue import catalogue
from tillbook.schemas import CATEGORY_SALES
from tillbook.sources.datasets import order_feed


@pytest.fixture
def query(spark, data_root):
    return lambda name: catalogue()[name].run(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, column",
    [
        ("daily_performance", "order_date"),
        ("category_sales", "category"),
        ("category_performance", "position"),
        ("store_performance", "position"),
        ("payment_performance", "position"),
        ("category_share", "position"),
        ("discount_analysis", "position"),
        ("top_orders", "position"),
    ],
)
def test_report_rows_are_sorted(query, name, column):
    actual = [row[column] for row in query(name).collect()]
    assert len(actual) > 1 and actual == sorted(actual)


def test_top_orders_breaks_ties_by_order_id(spark):
    top_df = reports.top_orders(make_facts_df(spark, map(fact, [6, 5, 4, 3, 2, 1])))
    assert [(row.position, row.order_id) for row in top_df.collect()] == [
        (n, n) for n in range(1, 6)
    ]


def test_percentage_is_null_when_denominator_is_zero(spark):
    facts_df = make_facts_df(
        spark, [fact(1), fact(2, -1, category="Returns"), fact(3, 0, category="Free")]
    )
    shares_df = reports.category_share(summarize(facts_df, CATEGORY_SALES))
    assert values(shares_df, "sales_percentage") == [None] * 3
    discounts = values(
        reports.discount_analysis(facts_df), "category", "discount_percentage"
    )
    assert discounts == [
        ("Free", None),
        ("Gadgets", Decimal(0)),
        ("Returns", Decimal(0)),
    ]


def test_amount_audit_detects_mismatch_when_exact_amount_overflows(spark):
    audit = audits.audit_amounts(
        make_facts_df(spark, [fact(1) | {"quantity": 10**17}])
    ).first()
    assert (audit.mismatched_rows, audit.net_difference) == (1, 10 - 10**18)


@pytest.mark.parametrize("orders, alerts", [(8, []), (9, [3.5])])
def test_anomaly_alert_requires_z_score_above_three(spark, orders, alerts):
    weekly_counts = [1, 1, 1, 5, orders]
    rows = [
        fact(0, order_date=day(7 * week))
        for week, n in enumerate(weekly_counts)
        for _ in range(n)
    ]
    assert (
        values(trends.detect_store_day_anomalies(make_facts_df(spark, rows)), "z_score")
        == alerts
    )


def test_category_total_pushes_down_filter_and_prunes_columns(query, plan):
    plan_text = plan(query("category_total"))
    assert "EqualTo(category,Gadgets)" in plan_text
    assert "ReadSchema: struct<category:string,net_sales:decimal(18,2)>" in plan_text


def test_top_orders_avoids_shuffle(query, plan):
    plan_text = plan(query("top_orders"))
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


def test_new_sales_reads_only_order_id_from_fact_table(query, plan):
    scans = [
        line for line in plan(query("new_sales")).splitlines() if "order_facts" in line
    ]
    assert len(scans) == 1 and scans[0].endswith("ReadSchema: struct<order_id:bigint>")


def test_all_quality_rules_share_one_scan(spark, data_root, plan):
    orders_df = quality.nullify_unparseable_values(
        order_feed(spark, str(data_root / "sf0.001"))
    )
    assert (
        plan(quality.build_quality_report(orders_df, ["batch_id"])).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["net_sales_by_dimension", "sales_cube", "label_variants", "approx_heavy_hitters"],
)
def test_multiple_groupings_share_one_scan_without_python_udfs(query, plan, name):
    plan_text = plan(query(name))
    assert plan_text.count("FileScan") == 1 and "Python" not in plan_text


def test_audit_sample_applies_window_group_limit_before_shuffle(query, plan):
    assert "row_number(), 20, Partial" in plan(query("audit_sample"))
