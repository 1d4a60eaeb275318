"""Sharded corpus storage that changes shard counts and sizes with minimal data movement.

A store is a directory of immutable Parquet files and versioned manifests. Resharding solves a
minimum-cost flow between the old sizes and the new capacities, rewrites only the files that lose
rows, and then publishes a new manifest. An interrupted run leaves the previous manifest active.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.llm.columns import byte_count
from tillbook.llm.flow import solve_min_cost_flow
from tillbook.llm.settings import eager_shuffle_cleanup
from tillbook.skew import lookup_join
from tillbook.sources.filesystem import Location
from tillbook.sources.literal import create_local_df
from tillbook.sources.scratch import staged

_BLOCKS_PER_FILE = 256
# Identical texts are co-located unless their total size exceeds a file or this fraction of a shard.
_MAX_GROUP_FRACTION = 1 / 8

_MANIFEST_SCHEMA = "file string, shard int, rows long, bytes long, first_slot long"
_PLACEMENT, _FILE, _LOOKUP = "_shard_placement", "_shard_file", "_shard_lookup"


@dataclass(frozen=True)
class ShardFile:
    """A manifest entry; ``file`` is a path relative to the store root."""

    file: str
    shard: int
    rows: int
    bytes: int
    first_slot: int


@dataclass(frozen=True)
class ReshardResult:
    """Resharding statistics. ``transfers`` holds the planned bytes per source and target shard."""

    transfers: np.ndarray
    moved_bytes: int
    rewritten_files: int
    untouched_files: int


class ShardStore:
    """A sharded dataset in a single directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def create(
        self, documents: DataFrame, shards: int, file_bytes: int = 32 << 20
    ) -> None:
        """Hash-partition ``documents`` by ``text`` into the given number of ``shards``.

        A row's size is the UTF-8 byte length of its text (0 for null) plus 1. Duplicate rows and
        null ids are kept, rows are never split, and empty input creates an empty store. All columns
        are stored, but ``read`` overwrites those named ``size``, ``shard`` or ``slot``.
        """
        if self._versions():
            raise FileExistsError(self.location.path)
        sized_df = documents.withColumns(
            {"size": byte_count("text") + 1, _PLACEMENT: xxhash64("text")}
        )
        group_sizes = sized_df.groupBy(_PLACEMENT).agg(F.sum("size").alias(_LOOKUP))
        with eager_shuffle_cleanup(self.spark), staged(group_sizes) as group_sizes:
            shard_bytes = (group_sizes.agg(F.sum(_LOOKUP)).first()[0] or 0) // shards
            # Safe to broadcast: there are at most eight skewed keys per output file.
            skewed_keys = group_sizes.filter(
                col(_LOOKUP) > min(file_bytes, shard_bytes * _MAX_GROUP_FRACTION)
            )
            salted_key = when(col(_LOOKUP).isNotNull(), xxhash64(_PLACEMENT, "doc_id"))
            file_count = shards * (shard_bytes // file_bytes + 1)
            sharded_df = (
                sized_df.join(broadcast(skewed_keys), _PLACEMENT, "left")
                .withColumn(_PLACEMENT, coalesce(salted_key, _PLACEMENT))
                .drop(_LOOKUP)
                .withColumn("shard", pmod(_PLACEMENT, lit(shards)).cast("int"))
                .repartitionById(
                    file_count, pmod(_PLACEMENT, lit(file_count)).cast("int")
                )
            )
            schema_df = sized_df.drop("shard").limit(0)
            schema_df.write.mode("ignore").parquet((self.location / "columns").path)
            self._publish([], sharded_df)

    def files(self) -> list[ShardFile]:
        """Return the current manifest entries, sorted by shard and first slot."""
        entries = self._manifest().toArrow().to_pylist()
        return sorted(
            (ShardFile(**entry) for entry in entries),
            key=lambda f: (f.shard, f.first_slot),
        )

    def read(self) -> DataFrame:
        """Read all rows with their ``size``, ``shard`` and ``slot`` (0-based index per shard)."""
        file_positions = self._manifest().select(
            col("file").alias(_FILE), struct("shard", "first_slot").alias(_LOOKUP)
        )
        position = col(_LOOKUP)
        return (
            lookup_join(self._scan(self.files()), file_positions, [_FILE])
            .withColumns(
                {
                    "shard": position["shard"],
                    "slot": position["first_slot"] + col("slot"),
                }
            )
            .drop(_FILE, _LOOKUP, _PLACEMENT)
        )

    def equal_capacities(self, shards: int) -> list[int]:
        """Return capacities that distribute the stored bytes evenly across ``shards``."""
        total_bytes = sum(file.bytes for file in self.files())
        return [(total_bytes + shard) // shards for shard in range(shards)]

    def reshard(
        self,
        capacities: Sequence[int],
        distance: Callable[[int, int], int] = lambda src, dst: 1,
    ) -> ReshardResult:
        """Redistribute rows into one shard per entry in ``capacities``, given in bytes.

        Moving a byte costs the ``distance`` between its source and target shards; leaving it in
        place costs nothing. Rows move in blocks of about 1/256 of a file, so a shard's size can
        differ from its capacity by a few blocks.
        """
        files = self.files()
        shard_sizes = np.zeros(
            1 + max((file.shard for file in files), default=0), np.int64
        )
        for file in files:
            shard_sizes[file.shard] += file.bytes
        costs = [
            [0 if src == dst else distance(src, dst) for dst in range(len(capacities))]
            for src in range(len(shard_sizes))
        ]
        transfers = solve_min_cost_flow(shard_sizes, capacities, np.array(costs))

        routes, moved_bytes = self._route_blocks(files, transfers.copy())
        affected = {
            file: route for file, route in routes.items() if set(route) != {file.shard}
        }
        if affected:
            route_rows = (
                {_FILE: file.file, _LOOKUP: route} for file, route in affected.items()
            )
            schema = StructType.fromDDL(f"{_FILE} string, {_LOOKUP} array<int>")
            routes_df = create_local_df(self.spark, route_rows, schema)
            resharded_df = (
                lookup_join(self._scan(list(affected)), routes_df, [_FILE])
                .withColumn("shard", col(_LOOKUP)[_block_id() % F.size(_LOOKUP)])
                .drop(_FILE, _LOOKUP, "slot")
            )
            self._publish(
                [file for file in files if file not in affected], resharded_df
            )
        return ReshardResult(
            transfers, moved_bytes, len(affected), len(files) - len(affected)
        )

    def _route_blocks(
        self, files: list[ShardFile], quotas: np.ndarray
    ) -> tuple[dict[ShardFile, list[int]], int]:
        """Return each file's target shards (one per file or one per block) and the bytes moved.

        Whole files are assigned first where they fit a quota, preferring their current shard. The
        few remaining files are split into blocks, which are assigned, largest first, to the shard
        with the most remaining quota.
        """
        routes, split_files, moved_bytes = {}, {}, 0

        def allocate(size: int, src: int, dst: int) -> int:
            nonlocal moved_bytes
            quotas[src, dst] -= size
            moved_bytes += size if dst != src else 0
            return dst

        for file in sorted(files, key=lambda file: -file.bytes):
            remaining = quotas[file.shard]
            fits_in_place = (
                file.shard < len(remaining) and remaining[file.shard] >= file.bytes
            )
            dst = file.shard if fits_in_place else int(remaining.argmax())
            if remaining[dst] >= file.bytes:
                routes[file] = [allocate(file.bytes, file.shard, dst)]
            else:
                routes[file], split_files[file.file] = [
                    file.shard
                ] * _BLOCKS_PER_FILE, file

        block_sizes = (
            self._scan(list(split_files.values()))
            .groupBy(_FILE, _block_id())
            .sum("size")
            .collect()
        )
        blocks = [(split_files[name], block, size) for name, block, size in block_sizes]
        for file, block, size in sorted(
            blocks, key=lambda b: (-b[2], b[0].first_slot, b[1])
        ):
            routes[file][block] = allocate(
                size, file.shard, int(quotas[file.shard].argmax())
            )
        return routes, moved_bytes

    def _versions(self) -> list[int]:
        folders = (self.location / "manifests").folders_holding("_published")
        return [int(folder.name) for folder in folders]

    def _manifest(self) -> DataFrame:
        if not (versions := self._versions()):
            raise FileNotFoundError(f"{self.location} holds no shards")
        manifest_dir = self.location / "manifests" / str(max(versions))
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_dir.pattern)

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        """Read ``files``, adding each row's source file and its index in that file as ``slot``."""
        return self._scan_paths([self.location / file.file for file in files])

    def _scan_paths(self, paths: Sequence[Location]) -> DataFrame:
        schema_dir = self.location / "columns"
        reader = self.spark.read.schema(
            self.spark.read.parquet(schema_dir.pattern).schema
        )
        df = reader.parquet(
            *(path.pattern for path in paths or [schema_dir]), recursiveFileLookup=True
        )
        metadata = df.metadataColumn("_metadata")
        return df.withColumns(
            {
                _FILE: substring_index(metadata["file_path"], "/", -3),
                "slot": metadata["row_index"],
            }
        )

    def _publish(self, retained_files: list[ShardFile], df: DataFrame) -> None:
        """Write ``df`` to new files and commit a manifest listing them after ``retained_files``."""
        output_dir = self.location / f"files-{uuid.uuid4().hex}"
        writer = df.sortWithinPartitions("shard", _PLACEMENT, "doc_id").write
        writer.partitionBy("shard").parquet(output_dir.path, compression="zstd")
        file_stats = (
            self._scan_paths([output_dir])
            .groupBy(_FILE, regexp_extract(_FILE, "/shard=([0-9]+)/", 1).cast("int"))
            .agg(count("*"), F.sum("size"), F.min(_PLACEMENT).alias("first"))
            .collect()
        )
        file_stats.sort(key=lambda row: row["first"])
        new_files = [ShardFile(*row[:4], first_slot=0) for row in file_stats]

        entries, next_slots = [], {}
        for file in [*retained_files, *new_files]:
            entries.append(asdict(file) | {"first_slot": next_slots.get(file.shard, 0)})
            next_slots[file.shard] = next_slots.get(file.shard, 0) + file.rows
        manifest_root = self.location / "manifests"
        manifest_dir = manifest_root / str(
            1 + max((int(e.name) for e in manifest_root.entries()), default=0)
        )
        manifest_df = create_local_df(
            self.spark, entries, StructType.fromDDL(_MANIFEST_SCHEMA)
        )
        manifest_df.coalesce(1).write.parquet(manifest_dir.path)
        (manifest_dir / "_published").write_text("")


def _block_id() -> Column:
    return pmod(xxhash64(_PLACEMENT), lit(_BLOCKS_PER_FILE)).cast("int")
