"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from tillbook.llm import datasets
from tillbook.llm.attention import AttentionModel
from tillbook.llm.quality import fit_quality_model

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train the classifier on the quality labels in ``data_dir``, excluding the held-out set."""
    train_labels = datasets.read_labels(spark, data_dir).filter(~is_held_out())
    return fit_quality_model(
        datasets.read_documents(spark, data_dir),
        train_labels.select("doc_id", col("quality").alias("label")),
    )
