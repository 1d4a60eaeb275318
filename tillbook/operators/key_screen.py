"""A Bloom filter of loaded order ids, stored as a table so that no single node holds all of it.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each id sets a few bits in one
64-bit word. It is built with an aggregation and probed with a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tillbook.schemas import required

BLOOM_FILTER_SCHEMA = StructType(
    required(word=LongType(), bits=LongType(), word_count=LongType())
)

# About three bytes of storage per id, with a false positive rate of about 1 in 300.
_IDS_PER_WORD = 3.5
_BITS_PER_ID = 6
# Size limit for a broadcast filter: 64 MB. The false positive rate rises beyond 15 million ids.
_MAX_BROADCAST_WORDS = 1 << 22


def _word_index(word_count: int) -> Column:
    return pmod(xxhash64("order_id"), lit(word_count)).alias("word")


def _bit_mask() -> Column:
    id_hash = xxhash64("order_id", lit("bits"))
    bit_offsets = (
        shiftright(id_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_ID)
    )
    one = lit(1).cast("bigint")
    masks = (
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _compute_word_count(facts: DataFrame) -> int:
    return 1 + int(facts.count() / _IDS_PER_WORD)


def build_bloom_filter(facts: DataFrame, word_count: int | None = None) -> DataFrame:
    """Build the filter as one row per non-zero word, sized from the row count by default."""
    word_count = word_count or _compute_word_count(facts)
    return (
        facts.groupBy(_word_index(word_count))
        .agg(
            bit_or(_bit_mask()).alias("bits"),
            lit(word_count).cast("bigint").alias("word_count"),
        )
        .sortWithinPartitions("word")
    )


def apply_bloom_filter(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the ``orders`` whose id is in ``ids``, plus false positives, without shuffling them."""
    word_count = min(_MAX_BROADCAST_WORDS, _compute_word_count(ids))
    words = broadcast(build_bloom_filter(ids, word_count).select("word", "bits"))
    probed = orders.select(
        "*", _word_index(word_count), _bit_mask().alias("wanted")
    ).join(words, "word")
    might_contain = col("bits").bitwiseAND(col("wanted")) == col("wanted")
    return probed.filter(might_contain).select(*orders.columns)


def flag_maybe_loaded_orders(feed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each staged order id's row count and ``maybe_loaded`` flag; false means it is new."""
    first_row = bloom_filter.select("word_count").first()
    orders = (
        feed.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count("*").alias("feed_rows"))
        .select(
            "*",
            _word_index(first_row.word_count if first_row else 1),
            _bit_mask().alias("wanted"),
        )
    )
    might_contain = col("bits").bitwiseAND(col("wanted")).eqNullSafe(col("wanted"))
    return orders.join(bloom_filter, "word", "left").select(
        "order_id", "feed_rows", might_contain.alias("maybe_loaded")
    )
