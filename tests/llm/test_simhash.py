"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, generate_text
from tillbook.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[pos : pos + 4] for pos in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    component_ids = {}
    for root in range(len(fingerprints)):
        queue = [] if root in component_ids else [root]
        for node in queue:
            for candidate, fingerprint in enumerate(fingerprints):
                if (
                    candidate not in component_ids
                    and (fingerprint ^ fingerprints[node]).bit_count() <= 4
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return sorted(component_ids.items())


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "la " * 70_000,
        generate_text(rng, 500),
    ]
    result_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", simhash.simhash("text")
    )
    assert [value % 2**64 for _, value in values(result_df)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_at_least_one_block_mask_matches_at_hamming_distance_four(count):
    rng = random.Random(count)
    masks = simhash._block_masks(count, 4)
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_grouping_is_exact_with_chains_duplicates_and_skewed_buckets(spark):
    rng = random.Random(8)

    def flip_bits(fingerprint, num_bits, bit_width=64):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), num_bits)
        )

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.choice([4, 4, 4, 5])))
    cluster = [flip_bits(centre, rng.randrange(9), bit_width=24) for _ in range(200)]
    fingerprints = rng.sample(chain + cluster + [centre] * 139, 400)
    signed = [(value + 2**63) % 2**64 - 2**63 for value in fingerprints]

    fingerprints_df = make_df(
        spark, enumerate(signed), doc_id=pa.int64(), fingerprint=pa.int64()
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, strip_size=32)
    assert values(groups_df, "doc_id", "component_id") == reference_components(
        fingerprints
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_size):
    rng = random.Random(9)
    long_text = generate_text(rng, 3_000)
    other_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    near_duplicates = [
        (5, long_text),
        (3, long_text + " end"),
        (3, long_text + " end"),
        (None, long_text),
    ]
    rows = [
        *near_duplicates,
        (3, other_text),
        (None, null_id_text),
        (8, None),
        (7, ""),
        (9, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, rows).withColumn("count", lit(0))
    )
    expected = [(None, null_id_text), (3, long_text + " end"), (3, other_text), (7, "")]
    assert values(deduplicated_df) == values(
        make_documents_df(spark, expected).withColumn("count", lit(0))
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
