"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillbook.llm import datasets, recipe
from tillbook.llm.columns import byte_count, to_hex
from tillbook.llm.hamming_search import find_nearest_codes, sign_code
from tillbook.llm.mixing import cyclic_weights, plan_mix
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import score_quality
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.tokens import resolve_tokenizer_path
from tillbook.llm.warc import read_archive, write_archive
from tillbook.sources.scratch import create_scratch_folder


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every twentieth vector by sign-bit Hamming distance."""
    codes = datasets.read_embeddings(spark, data_dir).select(
        col("vec_id").alias("id"), sign_code(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.filter(col("id") % 20 == 0), codes, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH codes AS (
    SELECT vec_id, CAST(list_sum([
        CASE WHEN embedding[i + 1] > 0 AND NOT isnan(embedding[i + 1])
             THEN 1::HUGEINT << i ELSE 0 END
        FOR i IN range(64)
    ]) AS UBIGINT) AS code
    FROM embeddings WHERE embedding IS NOT NULL
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
           CAST(bit_count(xor(q.code, c.code)) AS INTEGER) AS distance
    FROM codes q, codes c WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS INTEGER)
           AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest for the three base kinds.

    Base spans cover the whole match, so an assignment's span includes both its name and its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(datasets.read_documents(spark, data_dir), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with weights 5, 2 and 1."""
    documents = datasets.read_documents(spark, data_dir)
    plan = plan_mix(documents, cyclic_weights(documents, recipe.SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    model = recipe.train_quality_model(spark, data_dir)
    return score_quality(datasets.read_documents(spark, data_dir), model).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive; return each record's type and payload digest."""
    archive_dir = create_scratch_folder(spark, "archive")
    write_archive(datasets.read_pages(spark, data_dir), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM compared
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(datasets.read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_repeats(datasets.read_documents(spark, data_dir)).select(
        "doc_id",
        byte_count("text").alias("n_bytes"),
        (byte_count("text") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        datasets.read_documents(spark, data_dir),
        resolve_tokenizer_path(recipe.VOCABULARY_FILE),
        recipe.END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
