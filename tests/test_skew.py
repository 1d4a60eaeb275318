"""Test that operators that split hot keys and large sorts match their naive equivalents."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import fact, make_facts_df, make_feed_df, staged_row, values
from tillbook import skew
from tillbook.operators import baskets, ranking
from tillbook.operators.components import connected_components
from tillbook.operators.versions import build_version_history
from tillbook.session import temporary_settings


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 3000, numPartitions=10).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_size, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("int(id) AS key", "-id AS found")
    expected = values(skewed.join(lookup_df, "key", how))
    assert values(skew.lookup_join(skewed, lookup_df, ["key"], how)) == expected


def test_shuffle_join_spreads_hot_keys_across_tasks(spark, skewed, as_if_large):
    joined_df = skew.shuffle_join(
        skewed, skewed.groupBy("key").count(), ["key"], "left"
    )
    rows_per_task = Counter(
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 3000 and max(rows_per_task.values()) < 300


def test_only_hot_keys_are_deduplicated(skewed, as_if_large):
    key_counts = Counter(
        values(
            skew.deduplicate_hot_keys(skewed.union(skewed).drop("id"), ["key"]), "key"
        )
    )
    assert (key_counts[0], key_counts[None], key_counts[1], len(key_counts)) == (
        1,
        1,
        2,
        1002,
    )


def test_broadcast_decision_uses_measured_size(spark):
    ids_df = spark.range(1000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        assert skew.fits_broadcast(ids_df)
        assert not skew.fits_broadcast(ids_df, row_count=10_000)
        assert not skew.fits_broadcast(ids_df.selectExpr("repeat('x', 100) AS text"))


def test_running_totals_and_quantiles_are_exact_across_range_partitions(
    spark, either_size
):
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), n, rng.choice([0, 0, n])) for n in range(400)] + [
        ("d", 400, 1)
    ]
    df = make_df(spark, rows, "group", "n", "x")
    groups = {name: [x for group, _, x in rows if group == name] for name in "abcd"}

    totals_df = ranking.with_running_totals(df, ["n"], ["x"], ["group"])
    actual = [
        row[2:] for row in values(totals_df, "group", "n", "running_x", "total_x")
    ]
    assert actual == [
        (running, sum(xs)) for xs in groups.values() for running in accumulate(xs)
    ]

    assert values(ranking.compute_exact_quantiles(df, ["group"], "x", parts=4)) == [
        (name, quartile, sorted(xs)[math.ceil(quartile * len(xs) / 4) - 1], len(xs))
        for name, xs in groups.items()
        for quartile in (1, 2, 3)
    ]


def test_hot_key_version_can_span_multiple_range_partitions(spark, as_if_large):
    runs = [(1, 3), (2, 200), (1, 1), (2, 1), (3, 95)]
    rows = []
    for batch_id, (quantity, row_count) in enumerate(runs):
        rows += [
            staged_row(len(rows) + n, 7, batch_id=batch_id, quantity=quantity)
            for n in range(row_count)
        ]
    assert values(build_version_history(make_feed_df(spark, rows))) == [
        (7, 1, 0, 0, 1, 3),
        (7, 2, 3, 1, 2, 200),
        (7, 3, 203, 2, 3, 1),
        (7, 4, 204, 3, 4, 1),
        (7, 5, 205, 4, None, 95),
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2)]
    )
    components = defaultdict(list)
    for node, component in values(
        connected_components(make_df(spark, edges, "a", "b"))
    ):
        components[component].append(node)
    assert list(components.values()) == [
        [-2, -1],
        list(range(201)),
        list(range(1000, 1100)),
    ]


def make_basket_facts_df(spark, transactions):
    rows = [
        fact(0, customer_id=f"C{index}", product_id=product)
        for index, products in enumerate(transactions)
        for product in products * 2
    ]
    return make_facts_df(spark, rows)


def count_itemsets(transactions, size):
    return Counter(
        itemset
        for products in transactions
        for itemset in combinations(sorted(products), size)
    )


@pytest.mark.parametrize("wide_sizes", [[40], [40, 39, 30, 21, 9], [40, 40, 40]])
def test_frequent_pairs_are_exact_with_wide_baskets(spark, either_size, wide_sizes):
    rng = random.Random(2)
    product_ids = [f"P{n}" for n in range(40)]
    transactions = [
        rng.sample(product_ids, size) for size in wide_sizes + [1, 2, 3, 4] * 40
    ]
    pairs_df = baskets.find_frequent_pairs(
        baskets.build_baskets(make_basket_facts_df(spark, transactions)), 3, width=4
    )
    assert values(pairs_df) == sorted(
        (*pair, n) for pair, n in count_itemsets(transactions, 2).items() if n >= 3
    )


def test_oversized_basket_is_counted_without_exploding_all_pairs(spark):
    sizes_df = spark.range(3).selectExpr(
        "id AS basket", "IF(id = 0, 200000, 2) AS size"
    )
    baskets_df = sizes_df.selectExpr("basket", "sequence(1, size) AS products")
    assert values(baskets.find_frequent_pairs(baskets_df, 3)) == [(1, 2, 3)]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    transactions = [rng.sample("ABCDEFGHIJKL", rng.randint(1, 6)) for _ in range(80)]
    transactions += [list("ABCDEF")] * 5
    expected = [
        (list(products), size, count)
        for size in range(2, 7)
        for products, count in count_itemsets(transactions, size).items()
        if count >= 5
    ]
    assert values(
        baskets.find_frequent_itemsets(make_basket_facts_df(spark, transactions))
    ) == sorted(expected)


def test_frequent_itemsets_are_exact_with_wide_baskets(spark, either_size):
    rng = random.Random(5)
    product_ids = "ABCDEFGHIJKLMNOPQRST"
    transactions = [
        rng.sample(product_ids, size) for size in [20, 17, 12] + [2, 3, 4] * 50
    ]
    expected = [
        (list(products), size, count)
        for size in range(2, 5)
        for products, count in count_itemsets(transactions, size).items()
        if count >= 5
    ]
    assert values(
        baskets.find_frequent_itemsets(
            make_basket_facts_df(spark, transactions), width=3
        )
    ) == sorted(expected)


def test_oversized_basket_prefix_tails_are_pruned_to_frequent_pairs(spark):
    basket_df = spark.range(1).selectExpr(
        "id AS basket", "sequence(1, 200000) AS products"
    )
    pairs_df = spark.sql(
        "SELECT array(1) AS prefix, explode(array(2, 3, 200001)) AS last"
    )
    (row,) = baskets._init_prefixes(basket_df, pairs_df, baskets.CHUNK_WIDTH).collect()
    assert (row.prefix, sorted(row.tail)) == ([1], [2, 3])
