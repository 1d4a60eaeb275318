"""A document quality classifier trained with attention-based multiple-instance learning.

Labels are document-level; the model learns which passages determine them. It is fitted on a
bounded sample and then scores every passage of every text, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    xxhash64,
)

from tillbook.llm.attention import AttentionModel
from tillbook.llm.batches import to_binary_array, flatten_bytes, slice_texts
from tillbook.llm.columns import byte_count
from tillbook.llm.passages import (
    FEATURE_COUNT,
    PASSAGE_BYTES,
    PassageBags,
    extract_passage_features,
)
from tillbook.llm.settings import use_small_arrow_batches
from tillbook.operators.ranking import with_running_totals
from tillbook.sources.scratch import staged

_SLICE_BYTES = 256 << 10


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> AttentionModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    A label is 1 for a good document and 0 for a bad one. Training uses a deterministic random
    sample of whole documents: at most ``max_documents`` labelled ids and ``max_passages`` passages
    in total. Null ids and null labels are ignored, and multiple labels for an id are averaged. With
    no training examples, the model scores everything 0.5.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.select("doc_id", col("label").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    passage_count = greatest(ceil(byte_count("text") / PASSAGE_BYTES), lit(1))
    examples = documents.select("doc_id", "text", passage_count.alias("passages"))
    with staged(examples.join(broadcast(sampled_labels), "doc_id")) as examples:
        examples_with_totals = with_running_totals(
            examples, [sample_key, "doc_id", xxhash64("text")], ["passages"]
        )
    features = arrow_udf(_extract_packed_features, "binary")("text")
    sample = (
        examples_with_totals.filter(col("running_passages") <= max_passages)
        .select("running_passages", "label", features.alias("features"))
        .toArrow()
        .sort_by("running_passages")
    )
    if not sample.num_rows:
        return AttentionModel.untrained(seed)
    data, offsets = flatten_bytes(sample["features"])
    feature_matrix = data.view(np.float32).reshape(-1, FEATURE_COUNT)
    bags = PassageBags(feature_matrix, offsets // feature_matrix[0].nbytes)
    return AttentionModel.fit(bags, sample["label"].to_numpy(), seed)


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``attention``, the weight of each passage in text order.

    The score depends only on ``text``; a null or empty text is scored as one empty passage.
    All rows are preserved, and existing ``score`` and ``attention`` columns are overwritten.
    """

    @arrow_udf("struct<score:double,attention:array<float>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        results = []
        for row_slice in slice_texts(texts, _SLICE_BYTES):
            bags = extract_passage_features(texts[row_slice])
            output = model.apply(bags)
            attention = pa.ListArray.from_arrays(
                bags.offsets, output.attention.astype(np.float32)
            )
            # Round because the last digits of a matrix product depend on which rows share a batch.
            scores = output.scores.round(9)
            results.append(
                pa.StructArray.from_arrays([scores, attention], ["score", "attention"])
            )
        return pa.concat_arrays(results)

    use_small_arrow_batches(documents.sparkSession)
    prediction = score_texts("text")
    return documents.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    bag_batches = (
        extract_passage_features(texts[row_slice])
        for row_slice in slice_texts(texts, _SLICE_BYTES)
    )
    return pa.concat_arrays(
        [
            to_binary_array(bags.features.ravel(), bags.offsets * FEATURE_COUNT)
            for bags in bag_batches
        ]
    )
