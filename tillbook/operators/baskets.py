"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
)

from tillbook.operators.components import connected_components
from tillbook.skew import (
    lookup_pair_values,
    lookup_join,
    shuffle_join,
    deduplicate_hot_keys,
)
from tillbook.sources.scratch import materialize, staged

BASKET_KEY = ("customer_id", "store_id", "order_date")

# Baskets with more products than this count as large and are processed across multiple tasks.
CHUNK_WIDTH = 64
_MAX_OUTLIER_BASKETS = 8


def build_baskets(facts: DataFrame) -> DataFrame:
    """Materialize one row per basket, with a ``basket`` id and its sorted, distinct ``products``.

    Basket size is bounded by the product catalogue, regardless of the number of orders.
    """
    items = deduplicate_hot_keys(facts.select(*BASKET_KEY, "product_id"), BASKET_KEY)
    baskets = items.groupBy(*BASKET_KEY).agg(_sorted_products())
    return materialize(
        baskets.select(monotonically_increasing_id().alias("basket"), "products")
    )


def _sorted_products() -> Column:
    return sort_array(collect_set("product_id")).alias("products")


def compute_product_support(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each product."""
    items = baskets.select(explode("products").alias("product_id"))
    return items.groupBy("product_id").agg(count("*").alias("baskets"))


def find_frequent_pairs(
    baskets: DataFrame, min_baskets: int, width: int = CHUNK_WIDTH
) -> DataFrame:
    """Return exact ``pair_baskets`` counts for product pairs in at least ``min_baskets`` baskets.

    Co-occurrences are aggregated map-side, so only partial counts are shuffled. A frequent pair
    still occurs after removing any ``min_baskets - 1`` baskets, so the largest outliers are never
    expanded into pairs, only checked for candidates from the other baskets. The remaining large
    baskets are pruned of infrequent products and split into chunks distributed across the cluster.
    """
    size = F.size("products")
    max_outliers = min(min_baskets - 1, _MAX_OUTLIER_BASKETS)
    large_sizes = baskets.filter(size > width).select(size.alias("size"))
    top_sizes = [
        row.size for row in large_sizes.orderBy(desc("size")).take(max_outliers + 1)
    ]
    size_cutoff = top_sizes[max_outliers] if len(top_sizes) > max_outliers else width
    num_outliers = sum(basket_size > size_cutoff for basket_size in top_sizes)

    chunks = baskets.filter(size.between(2, width)).select("products")
    if size_cutoff > width:
        large_baskets = baskets.filter(size.between(width + 1, size_cutoff))
        large_baskets = _drop_infrequent_products(
            large_baskets, compute_product_support(baskets), min_baskets
        )
        chunks = chunks.unionByName(_chunk_baskets(large_baskets, width))
    left_products = posexplode(F.slice("products", 1, width)).alias(
        "index", "product_a"
    )
    pairs = (
        chunks.select("products", left_products)
        .select(
            "product_a", explode(_slice_after("products", "index")).alias("product_b")
        )
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("pair_baskets"))
        .filter(col("pair_baskets") >= min_baskets - num_outliers)
    )
    if num_outliers:
        pairs = _add_outlier_basket_counts(
            materialize(pairs), baskets.filter(size > size_cutoff)
        )
    return pairs.filter(col("pair_baskets") >= min_baskets)


def _slice_after(array_column: str, index_column: str) -> Column:
    """Return the array elements after the zero-based position in ``index_column``."""
    return F.slice(array_column, col(index_column) + 2, F.size(array_column))


def _drop_infrequent_products(
    baskets: DataFrame, support: DataFrame, min_baskets: int
) -> DataFrame:
    """Remove products whose support is too low to be part of a frequent pair."""
    frequent = materialize(
        support.filter(col("baskets") >= min_baskets).select("product_id")
    )
    items = baskets.select("basket", explode("products").alias("product_id"))
    filtered_items = lookup_join(items, frequent, ["product_id"], "left_semi")
    return filtered_items.groupBy("basket").agg(_sorted_products())


def _chunk_baskets(baskets: DataFrame, width: int) -> DataFrame:
    """Split each basket into chunks: suffixes that start every ``width`` products.

    Each chunk generates the pairs for its first ``width`` products. Range partitioning on the first
    product co-locates similar chunks, which keeps each task's aggregation state small.
    """
    starts = explode(sequence(lit(1), F.size("products"), lit(width)))
    suffix = F.slice("products", col("start"), F.size("products")).alias("products")
    num_tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = baskets.withColumn("start", starts).select("basket", suffix)
    return chunks.repartitionByRange(num_tasks, get("products", 0), "basket").select(
        "products"
    )


def _add_outlier_basket_counts(
    pairs: DataFrame, outlier_baskets: DataFrame
) -> DataFrame:
    """Increment each pair's count for each of the few outlier baskets containing both products."""
    baskets_by_product = materialize(
        outlier_baskets.select("basket", explode("products").alias("product_id"))
        .groupBy("product_id")
        .agg(collect_list("basket").alias("holders"))
    )
    shared_count = coalesce(
        array_size(array_intersect("holders_a", "holders_b")), lit(0)
    )
    return lookup_pair_values(pairs, baskets_by_product, "product").select(
        "product_a",
        "product_b",
        (col("pair_baskets") + shared_count).alias("pair_baskets"),
    )


def score_basket_pairs(facts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute support and lift for product pairs that share at least ``min_baskets`` baskets."""
    baskets = build_baskets(facts)
    pairs = materialize(find_frequent_pairs(baskets, min_baskets))
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("pair_baskets").cast("double") * baskets.count() / lift_denominator
    return lookup_pair_values(
        pairs, materialize(compute_product_support(baskets)), "product"
    ).select(*pairs.columns, "baskets_a", "baskets_b", lift.alias("lift"))


def find_frequent_itemsets(
    facts: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 10_000),
    width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Find all itemsets of two or more products meeting both ``min_baskets`` and ``min_support``.

    ``min_support`` is a fraction of all baskets. Itemsets grow by one product per iteration. For
    each ``prefix`` in a basket, the ``tail`` is pruned to the later products that form a frequent
    itemset with it, so the search space shrinks quickly.
    """
    baskets = build_baskets(facts)
    min_count = max(min_baskets, math.ceil(baskets.count() * min_support))
    itemsets = materialize(
        find_frequent_pairs(baskets, min_count).select(
            array("product_a").alias("prefix"),
            col("product_b").alias("last"),
            col("pair_baskets").alias("baskets"),
        )
    )
    tails = _init_prefixes(baskets, itemsets, width)
    levels = [itemsets]
    while not itemsets.isEmpty():
        extensions = itemsets.groupBy("prefix").agg(
            collect_list("last").alias("partners")
        )
        with staged(extensions) as extensions:
            joined = lookup_join(
                tails.filter(F.size("tail") > 1), extensions, ["prefix"]
            )
            frequent_tail = sort_array(array_intersect("partners", "tail"))
            pruned = joined.withColumn("tail", frequent_tail)
            tails = materialize(
                _sum_baskets(_extend_prefixes(pruned), "prefix", "tail")
            )
        candidates = _sum_baskets(
            tails.withColumn("last", explode("tail")), "prefix", "last"
        )
        itemsets = materialize(candidates.filter(col("baskets") >= min_count))
        levels.append(itemsets)

    products = concat("prefix", array("last"))
    return reduce(DataFrame.unionByName, levels).select(
        products.alias("products"), F.size(products).alias("set_size"), "baskets"
    )


def _init_prefixes(baskets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """Emit each product in a basket as a ``prefix``, with the later products as its ``tail``.

    Large baskets are not copied once per product. Instead, each product is joined to its frequent
    pairs and filtered to those present in the basket, distributing the work across the cluster.
    """
    size = F.size("products")
    unit_count = lit(1).alias("baskets")
    empty_prefix = array().cast(pairs.schema["prefix"].dataType).alias("prefix")
    small_baskets = baskets.filter(size.between(3, width))
    tails = _extend_prefixes(
        small_baskets.select(empty_prefix, col("products").alias("tail"), unit_count)
    )
    large_baskets = baskets.filter(size > width)
    if large_baskets.isEmpty():
        return tails
    items = large_baskets.select("basket", explode("products").alias("last"))
    candidates = items.select("basket", array("last").alias("prefix")).join(
        pairs.select("prefix", "last").hint("merge"), "prefix"
    )
    return tails.unionByName(
        candidates.join(items.hint("merge"), ["basket", "last"], "left_semi")
        .groupBy("basket", "prefix")
        .agg(collect_list("last").alias("tail"), unit_count)
        .drop("basket")
    )


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Extend each prefix by each product in its tail, keeping later products as the new tail."""
    return (
        tails.select("*", posexplode_outer("tail").alias("index", "product"))
        .filter(col("index") + 1 < F.size("tail"))
        .select(
            concat("prefix", array("product")).alias("prefix"),
            _slice_after("tail", "index").alias("tail"),
            "baskets",
        )
    )


def _sum_baskets(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))


def find_product_groups(
    facts: DataFrame, min_baskets: int = 3, min_percent: int = 3
) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    Two products are connected if they share at least ``min_baskets`` baskets and have a Jaccard
    similarity of at least ``min_percent`` percent. ``group_id`` is the group's lowest product id.
    """
    baskets = build_baskets(facts)
    support = materialize(compute_product_support(baskets))
    pairs = lookup_pair_values(
        materialize(find_frequent_pairs(baskets, min_baskets)), support, "product"
    )
    union_count = col("baskets_a") + col("baskets_b") - col("pair_baskets")
    edges = pairs.filter(col("pair_baskets") * 100 >= union_count * min_percent)
    components = connected_components(edges.select("product_a", "product_b"))

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = shuffle_join(components, groups, ["component"]).withColumnRenamed(
        "node", "product_id"
    )
    return support.join(members, "product_id", "left").select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
