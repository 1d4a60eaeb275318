"""Mix sources by target weight, truncating each source at its exact word budget.

Each source is shuffled deterministically by a range sort on hashed keys. Distributed prefix sums
then give each document's word offset within its source. Documents are sampled in that order until
the budget is reached, repeating for as many epochs as needed. Only keys and sizes are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.columns import WORD_PATTERN, null_to_empty
from tillbook.operators.ranking import with_running_totals
from tillbook.skew import lookup_join
from tillbook.sources.scratch import materialize, staged

_KEY = "_mix_key"
_TAKE = "_mix_take"
_EPOCH = "_mix_epoch"


def cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in name order with nulls last."""
    sources = documents.select(
        _source_key().alias("source_key"), lit(1).alias("sources")
    )
    with staged(sources.distinct()) as sources:
        ranked_sources = with_running_totals(sources, ["source_key"], ["sources"])
    weight_idx = ((col("running_sources") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_idx]
    return ranked_sources.select("source_key.source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document (``doc_id``, ``source``, ``text``).

    The total budget is ``fraction`` times the corpus word count, allocated by ``weights``
    (``source``, ``weight``). Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the others by weight. The result has ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (per source), ``taken`` (including repeats) and the sort ``key``.

    Null text counts as zero words, and null is a valid source. Sources without a positive weight
    contribute nothing. Duplicate rows and rows with a null id are counted normally. Other columns
    are ignored.
    """
    doc_sizes = documents.select(
        _source_key().alias("source_key"),
        _shuffle_key(seed).alias("key"),
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    with staged(doc_sizes) as doc_sizes:
        targets = _compute_source_targets(doc_sizes, weights, fraction, max_epochs)
        running_totals = with_running_totals(
            doc_sizes, ["key"], ["size"], group=["source_key"]
        )

    size = col("size")
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    remaining_budget = budget % epoch_size - (col("running_size") - size)
    full_epochs = call_function("div", budget, epoch_size)
    sampled_words = full_epochs * size + least(size, greatest(remaining_budget, lit(0)))
    return lookup_join(running_totals, targets, ["source_key"]).select(
        "key.doc_id",
        "source_key.source",
        size,
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "key",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix defined by ``plan_mix``, emitting each document once per sampled epoch.

    All columns are preserved, and repeated documents keep their id. The document that crosses a
    source's budget is truncated after the last sampled word. Documents without words are dropped.
    Duplicates on id, source and text all take their other columns from one arbitrary duplicate.
    """
    allocations = (
        plan_mix(documents, weights, fraction, max_epochs, seed)
        .filter(col("taken") > 0)
        .groupBy(col("key").alias(_KEY))
        .agg(
            struct(F.max("size").alias("size"), F.sum("taken").alias("words")).alias(
                _TAKE
            )
        )
    )
    size = col(_TAKE)["size"]
    sampled_words = col(_TAKE)["words"]
    remaining = sampled_words - col(_EPOCH) * size
    truncated = arrow_udf(_truncate_to_words, "string")(
        when(remaining < size, col("text")), remaining
    )
    epochs = sequence(
        lit(0).cast("long"), call_function("div", sampled_words - 1, size)
    )
    return (
        documents.withColumn(_KEY, _shuffle_key(seed))
        .dropDuplicates([_KEY])
        .join(allocations.hint("merge"), _KEY)
        .withColumn(_EPOCH, explode(epochs))
        .withColumn("text", coalesce(truncated, "text"))
        .drop(_KEY, _TAKE, _EPOCH)
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts nulls last."""
    return struct(col("source").isNull().alias("is_null"), "source")


def _shuffle_key(seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), "doc_id", _source_key(), "text").alias("lot"), "doc_id"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and its water-filling target, min(cap, level * weight).

    Sources saturate in ascending order of cap / weight. Assuming that exactly the preceding sources
    are saturated gives each source a lower bound on the level. That bound is exact for the first
    unsaturated source, so the level is the maximum of these bounds.
    """
    cap, weight = col("cap"), col("weight")
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum(weight).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.hint("merge"), "source_key", "left")
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size") * max_epochs)
    )
    with staged(sources) as sources:
        budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
        running_totals = with_running_totals(
            sources.filter(weight > 0),
            [try_divide(cap, weight), "source_key"],
            ["cap", "weight"],
        )
        remaining_weight = col("total_weight") - col("running_weight") + weight
        candidate_level = (budget - (col("running_cap") - cap)) / remaining_weight
        level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
        target = least(cap.cast("double"), weight * level)
        return materialize(
            sources.select("source_key", "source_size", target.alias("target"))
        )


def _truncate_to_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    def truncate(text: str, count: int) -> str:
        return text[
            : next(islice(re.finditer(WORD_PATTERN, text), count - 1, None)).end()
        ]

    pairs = zip(texts.to_pylist(), counts.to_pylist())
    return pa.array(
        [text and truncate(text, count) for text, count in pairs], pa.string()
    )
