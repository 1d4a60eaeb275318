"""Test approximate queries against exact results computed with pandas."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.builders import fact, make_facts_df, values
from tillbook.operators import key_screen, sampling, sketches
from tillbook.queries import estimates
from tillbook.schemas import DIMENSIONS, FACT_SCHEMA
from tillbook.sources.datasets import order_facts


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture
def facts(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/order_facts.parquet")


def assert_close_counts(estimated, exact):
    """Assert that at least 99% of estimates are within max(5%, 2), and all within twice that."""
    errors = np.abs(np.subtract(estimated, exact)) / np.maximum(
        0.05 * np.array(exact), 2
    )
    assert (errors <= 1).mean() >= 0.99 and errors.max() <= 2


def test_distinct_customers(spark, data_dir, facts):
    exact = sorted(
        (dimension, str(member), len(customer_ids), customer_ids.nunique())
        for dimension in DIMENSIONS
        for member, customer_ids in facts.groupby(dimension).customer_id
    )
    actual = values(estimates.approx_distinct_customers(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert_close_counts([row[3] for row in actual], [row[3] for row in exact])


def test_active_customers(spark, data_dir, facts):
    daily_customers = (
        facts.groupby(["category", "order_date"]).customer_id.agg(set).to_dict()
    )
    actual = estimates.approx_active_customers(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(daily_customers)

    def count_active_customers(row, days):
        keys = (
            (row.category, row.order_date - timedelta(days=offset))
            for offset in range(days)
        )
        return len(set().union(*(daily_customers.get(key, ()) for key in keys)))

    for days in (7, 28):
        estimated = [row[f"customers_{days}d"] for row in actual]
        assert_close_counts(
            estimated, [count_active_customers(row, days) for row in actual]
        )


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir, facts):
    sales_by_store = dict(list(facts.groupby("store_id").net_sales)) | {
        None: facts.net_sales
    }
    actual = estimates.approx_order_quantiles(spark, data_dir).collect()
    order_counts = {store: len(sales) for store, sales in sales_by_store.items()}
    assert {row.store_id: row.order_count for row in actual} == order_counts
    for row in actual:
        sales, tolerance = sales_by_store[row.store_id], 0.002 * row.order_count + 1
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = (sales < value).sum() + 1
            max_rank = (sales <= value).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.order_count
                <= max_rank + tolerance
            )


def test_heavy_hitters(spark, data_dir, facts):
    actual = estimates.approx_heavy_hitters(spark, data_dir).collect()
    for dimension in ("customer_id", "product_id", "store_id"):
        shares = facts[dimension].value_counts(normalize=True)
        estimated = {
            row.member: row.estimated_orders
            for row in actual
            if row.dimension == dimension
        }
        assert set(shares.index[shares >= 0.005]) <= set(estimated)
        assert set(shares.index[shares >= 0.004]) >= set(estimated)
        assert all(
            abs(n / len(facts) - shares[member]) <= 0.001
            for member, n in estimated.items()
        )


@pytest.mark.parametrize(
    "estimate",
    [
        sketches.distinct_customers,
        sketches.order_value_quantiles,
        sketches.heavy_hitters,
    ],
)
def test_two_level_merge_matches_single_partition_on_small_input(
    spark, monkeypatch, estimate
):
    rows = [fact(n, customer_id=f"C{n % 17}", store_id=f"S{n % 3}") for n in range(90)]
    facts_df = make_facts_df(spark, rows)
    facts_df = facts_df.withColumn(
        "net_sales", (facts_df.order_id / 4).cast("decimal(18,2)")
    )
    expected = set(estimate(facts_df.coalesce(1)).collect())
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    assert expected and set(estimate(facts_df.repartition(7)).collect()) == expected


def test_sketches_handle_empty_table(spark, warehouse):
    empty_table = warehouse.table("empty", FACT_SCHEMA)
    empty_table.create_if_absent()
    assert sketches.distinct_customers(empty_table.read()).collect() == []
    assert sketches.heavy_hitters(empty_table.read()).collect() == []
    assert values(sketches.order_value_quantiles(empty_table.read())) == [
        (None, 0, None, None, None)
    ]


def test_bloom_filter_has_no_false_negatives(spark, data_dir, facts):
    result_pdf = (
        estimates.loaded_key_screen(spark, data_dir).toPandas().set_index("order_id")
    )
    feed_pdf = pd.read_parquet(
        f"{data_dir}/order_feed.parquet", dtype_backend="pyarrow"
    )
    assert result_pdf.feed_rows.to_dict() == feed_pdf.order_id.value_counts().to_dict()

    is_loaded = result_pdf.index.isin(facts.order_id)
    assert result_pdf.maybe_loaded[is_loaded].all()
    assert result_pdf.maybe_loaded[~is_loaded].sum() <= 0.01 * (~is_loaded).sum() + 5


def test_bloom_filter_uses_under_four_bytes_per_key(spark, data_root, warehouse):
    facts_df = order_facts(spark, str(data_root / "sf0.1"))
    filter_table = warehouse.table("key_filter", key_screen.BLOOM_FILTER_SCHEMA)
    filter_table.replace(key_screen.build_bloom_filter(facts_df))
    files = Path(filter_table.location.path).glob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 4 * facts_df.count()


def test_audit_sample_is_uniform_and_weighted_per_store(spark, data_dir, facts):
    orders_pdf = facts[["store_id", "order_id"]].drop_duplicates()
    by_store = orders_pdf.groupby("store_id").order_id
    orders_pdf = orders_pdf.assign(
        place=by_store.rank(), exact_orders=by_store.transform("size")
    )
    sample_pdf = (
        estimates.audit_sample(spark, data_dir)
        .toPandas()
        .merge(orders_pdf, validate="1:1")
    )

    assert sample_pdf.groupby("store_id").size().equals(by_store.size().clip(upper=20))
    assert (sample_pdf.store_orders == sample_pdf.exact_orders).all()
    assert np.allclose(sample_pdf.groupby("store_id").weight.sum(), by_store.size())
    relative_rank = (sample_pdf.place - 0.5) / sample_pdf.store_orders
    assert abs(relative_rank.mean() - 0.5) <= 1.2 / len(sample_pdf) ** 0.5


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, awkward_dir
):
    facts_df = order_facts(spark, awkward_dir)
    reordered_df = facts_df.union(facts_df.where("quantity > 1")).repartition(7)
    assert values(sampling.audit_sample(reordered_df)) == values(
        sampling.audit_sample(facts_df)
    )
    assert values(sampling.audit_sample(facts_df, seed=2)) != values(
        sampling.audit_sample(facts_df)
    )
