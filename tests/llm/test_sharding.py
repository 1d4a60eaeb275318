"""Test min-cost flow against brute force, and resharding up, down and after a failure."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, records
from tillbook.llm.flow import solve_min_cost_flow
from tillbook.llm.sharding import ShardStore
from tillbook.sources.filesystem import Location


def test_min_cost_flow_matches_brute_force_optimum():
    rng = np.random.default_rng(13)
    for _ in range(100):
        supplies = rng.multinomial(5, [1 / 3] * 3)
        capacities = rng.multinomial(6, [1 / 4] * 4)
        costs = rng.integers(0, 9, (3, 4))
        flow = solve_min_cost_flow(supplies, capacities, costs)
        assert (flow.sum(axis=1) == supplies).all() and (
            flow.sum(axis=0) <= capacities
        ).all()

        sources = np.repeat(range(3), supplies)
        sinks = np.repeat(range(4), capacities)
        min_cost = costs[sources, list(permutations(sinks, 5))].sum(axis=1).min()
        assert flow.min() >= 0 and (flow * costs).sum() == min_cost


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        solve_min_cost_flow([3], [1, 1], np.zeros((1, 2), int))


def shard_sizes(store, rows):
    """Assert that all rows are stored in contiguous slots and return each shard's size in bytes."""
    stored_rows = records(store.read())
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    assert Counter((row["doc_id"], row["text"]) for row in stored_rows) == Counter(rows)
    for row in stored_rows:
        assert row["size"] == len((row["text"] or "").encode()) + 1
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(len(sizes))]


def test_reshard_scales_up_and_down_with_minimal_data_movement(spark, tmp_path):
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(60)) for _ in range(900)),
        *["copy " * 30] * 450,
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    store = ShardStore(spark, str(tmp_path / "a store"))
    documents_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["shard", "slot"], lit("clash"))
    )
    store.create(documents_df, shards=3, file_bytes=16_000)
    initial_sizes = shard_sizes(store, rows)
    initial_files = {file.file for file in store.files()}
    total_bytes = sum(initial_sizes)

    result = store.reshard(store.equal_capacities(4))
    assert shard_sizes(store, rows) == pytest.approx([total_bytes / 4] * 4, rel=0.01)
    assert result.moved_bytes == pytest.approx(total_bytes / 4, rel=0.01)
    untouched_files = initial_files & {file.file for file in store.files()}
    assert len(untouched_files) == result.untouched_files >= len(initial_files) / 2

    store.reshard([total_bytes // 4, total_bytes - total_bytes // 4])
    assert shard_sizes(store, rows) == pytest.approx(
        [total_bytes / 4, total_bytes * 3 / 4], rel=0.01
    )


def test_reshard_keeps_small_duplicate_groups_colocated(spark, tmp_path):
    store = ShardStore(spark, str(tmp_path))
    store.create(
        make_documents_df(spark, [(n, f"text {n % 100}") for n in range(500)]), shards=2
    )
    store.reshard(store.equal_capacities(5))
    assert store.read().select("text", "shard").distinct().count() == 100


def test_failed_reshard_preserves_existing_shards(spark, tmp_path):
    rows = [(doc_id, f"{doc_id:09}") for doc_id in range(20)]
    store = ShardStore(spark, str(tmp_path))
    store.create(make_documents_df(spark, rows), shards=1)
    with mock.patch.object(Location, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.reshard([100, 100])
    assert shard_sizes(store, rows) == [200]
    store.reshard([100, 100])
    assert shard_sizes(store, rows) == [100, 100]
    assert store.reshard([100, 100]).rewritten_files == 0


def test_missing_store_raises_and_empty_store_can_be_resharded(spark, tmp_path):
    store = ShardStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read()
    store.create(make_documents_df(spark, []), shards=2)
    store.reshard(store.equal_capacities(8))
    assert shard_sizes(store, []) == []
