"""Web archives: WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``, which
maps each record id to its bundle, frame and offset within that frame. Each task attempt writes
uniquely named bundles, and only those referenced by the committed index belong to the archive.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    length,
    md5,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.batches import slice_by_size, slice_texts
from tillbook.llm.columns import utf8_bytes
from tillbook.llm.seekable import FrameWriter, read_frame, read_seek_table
from tillbook.llm.settings import use_small_arrow_batches
from tillbook.skew import lookup_join
from tillbook.sources.filesystem import Location
from tillbook.sources.scratch import materialize, staged

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:unknown"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"

_ADDRESS_FIELDS = {
    "bundle": pa.string(),
    "frame": pa.int32(),
    "offset": pa.int64(),
    "length": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "original_id": pa.string(),
        **_ADDRESS_FIELDS,
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_SLICE_BYTES = 4 << 20
_TASK_BYTES = 32 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written
    as a response record and the others as revisit records. Null html becomes an empty payload, and
    a revisit never refers to a null id. Invalid URL characters are percent-encoded. Rows with the
    same id and payload are all written and share a record id. Other columns are ignored.
    """
    use_small_arrow_batches(pages.sparkSession)
    archive = Location(pages.sparkSession, path)
    hashed_df = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    hashed_df = hashed_df.withColumn("digest", sha2("payload", 256))
    originals = (
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    original_page_id = col("original")
    page_id = col("page_id")
    is_revisit = original_page_id.isNotNull() & ~original_page_id.eqNullSafe(page_id)
    write_bundles = partial(
        _write_bundles,
        folder_uri=(archive / "bundles").uri,
        date=(captured_at or datetime.now())
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
        level=level,
    )
    with staged(originals) as originals:
        records = lookup_join(hashed_df, originals, ["digest"], "left").select(
            _record_id(page_id).alias("record_id"),
            "page_id",
            when(is_revisit, _record_id(original_page_id)).alias("original_id"),
            "url",
            "digest",
            length("payload").alias("payload_bytes"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        index_df = records.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA))
        index_df.write.parquet((archive / "index").path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's id, ``page_id`` and address, plus the original record id for revisits."""
    index_dir = Location(spark, path) / "index"
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        index_dir.pattern
    )


def read_archive(
    spark: SparkSession, path: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read archived pages, resolving each revisit's ``payload`` from its original response.

    ``refers_to`` is the ``page_id`` of that response. If ``keys_df`` provides ``record_id`` or
    ``page_id`` values, only the frames containing those records and their responses are read.
    """
    index_df = selected_df = read_index(spark, path)
    if keys_df is not None:
        selected_df = index_df.join(keys_df, keys_df.columns, "left_semi")
    original_ids = (
        selected_df.select(col("original_id").alias("record_id")).dropna().distinct()
    )
    originals = materialize(
        index_df.join(original_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("payload_id"))
        .agg(F.min(struct(*_ADDRESS_FIELDS)).alias("original"))
    )
    addresses = lookup_join(
        selected_df.withColumn("payload_id", coalesce("original_id", "record_id")),
        originals,
        ["payload_id"],
        "left",
    ).select(
        *_ADDRESS_FIELDS,
        "original",
        greatest("length", "original.length").alias("bytes"),
    )

    # Size partitions by record bytes, since the index is far smaller than the data it references.
    stored_bytes = selected_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, stored_bytes // _TASK_BYTES
    )
    read_records = partial(
        _read_records, folder_uri=(Location(spark, path) / "bundles").uri
    )
    return (
        addresses.repartition(num_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_records, from_arrow_schema(_PAGES_SCHEMA))
    )


def _record_id(page_id: Column) -> Column:
    """Build a deterministic name-based UUID so a revisit can derive the id of its response."""
    hex_digest = md5(concat_ws(":", page_id, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder_uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records and yield the index rows of each completed bundle."""
    fs, folder = _resolve_filesystem(folder_uri)
    pages = chain.from_iterable(
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in slice_texts(batch["payload"], _SLICE_BYTES)
    )
    for first_page in pages:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        index_rows = []
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as stream:
            writer, bytes_written = FrameWriter(stream, frame_bytes, level), 0
            for page in chain([first_page], pages):
                record = _format_record(page, date)
                ids = page["record_id"], page["page_id"], page["original_id"]
                index_rows.append((*ids, bundle, *writer.append(record), len(record)))
                bytes_written += len(record)
                if bytes_written >= bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX_SCHEMA)


def _format_record(page: dict[str, Any], date: str) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (page["payload_bytes"], page["payload"] or b"")
    )
    original_id = page["original_id"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _UNKNOWN_URL, _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP response body."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("the index does not point at a record")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]


def _read_records(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(folder_uri)

    @lru_cache(maxsize=64)
    def load_seek_table(bundle: str) -> list[int]:
        with fs.open_input_file(f"{folder}/{bundle}") as stream:
            return read_seek_table(stream)

    @lru_cache(maxsize=16)
    def load_frame(bundle: str, frame_index: int) -> bytes:
        with fs.open_input_file(f"{folder}/{bundle}") as stream:
            return read_frame(stream, load_seek_table(bundle), frame_index)

    def read_record(address: dict[str, Any]) -> tuple[dict[str, str], bytes]:
        content = load_frame(address["bundle"], address["frame"])
        start = address["offset"]
        return _parse_record(content[start : start + address["length"]])

    def read_page(address: dict[str, Any]) -> tuple:
        (fields, payload), refers_to = read_record(address), None
        if fields["WARC-Type"] == "revisit":
            original_fields, payload = read_record(address["original"])
            if original_fields["WARC-Record-ID"] != fields["WARC-Refers-To"]:
                raise ValueError(
                    f"the index has the wrong response for {fields['WARC-Record-ID']}"
                )
            refers_to = int(original_fields["Page-ID"])
        page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
        url = (
            None
            if fields["WARC-Target-URI"] == _UNKNOWN_URL
            else fields["WARC-Target-URI"]
        )
        return (
            fields["WARC-Record-ID"][1:-1],
            page_id,
            url,
            fields["WARC-Type"],
            refers_to,
            payload,
        )

    for batch in batches:
        for row_slice in slice_by_size(batch["bytes"].to_numpy(), _SLICE_BYTES):
            pages = map(read_page, batch[row_slice].to_pylist())
            yield pa.record_batch(list(zip(*pages)), schema=_PAGES_SCHEMA)
