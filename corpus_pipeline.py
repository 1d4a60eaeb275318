"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return the ``read_documents`` columns plus any extra input columns. Every stage processes
full texts of any length and returns an empty DataFrame for empty input.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct

from tillbook.llm import datasets, recipe
from tillbook.llm.mixing import cyclic_weights, mix_sources
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import score_quality
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.settings import eager_shuffle_cleanup
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.tokens import resolve_tokenizer_path
from tillbook.session import build_session
from tillbook.sources.scratch import materialize, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is
    scored as an empty string. If there are no labels, all documents are kept.
    """
    nested_df = docs.select(struct("*").alias("document"), "text")
    scored_df = score_quality(nested_df, recipe.train_quality_model(spark, sf_dir))
    return scored_df.filter(col("score") >= recipe.MIN_QUALITY_SCORE).select(
        "document.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Identical rows collapse to one. Null and blank texts form one group, and null IDs sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets. No rows are dropped, and null texts stay null."""
    return _update_char_counts(redact_secrets(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document once per epoch that samples it.

    Null is a separate source, duplicate rows each count, and texts with no words are dropped.
    """
    return _update_char_counts(
        mix_sources(docs, cyclic_weights(docs, recipe.SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 4096-token sequences.

    Every row is packed, with duplicates numbered in ``copy``. Null or empty text is encoded as a
    single EOS token.
    """
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(recipe.VOCABULARY_FILE), recipe.END_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written to shared scratch storage and deleted once the next stage's
    output has been written.
    """
    *preprocessing_stages, (_, final_stage) = PIPELINE_STAGES
    docs = datasets.read_documents(spark, sf_dir)
    with eager_shuffle_cleanup(spark), ExitStack() as previous_stack:
        for _, stage in preprocessing_stages:
            current_stack = ExitStack()
            docs = current_stack.enter_context(staged(stage(spark, docs, sf_dir)))
            previous_stack.close()
            previous_stack.push(current_stack)
        return materialize(final_stage(spark, docs, sf_dir))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text``, keeping the existing count where the text is null."""
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
