"""Round-trip tests for WARC archives. All pages are synthetic."""

import io
import random
from collections import Counter

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import lit

from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, records
from tillbook.llm.seekable import FrameWriter, read_frame, read_seek_table
from tillbook.llm.warc import read_archive, read_index, write_archive

URL = "http://example.com/a?b=c#d"


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def test_bundle_supports_random_access_and_sequential_reads():
    stream = io.BytesIO()
    items = [b"a" * 6, b"b" * 6, b"c" * 30, b"d"]
    writer = FrameWriter(stream, frame_bytes=10, level=1)
    assert [writer.append(item) for item in items] == [(0, 0), (0, 6), (1, 0), (2, 0)]
    writer.finish()

    assert stream.getvalue().endswith(bytes.fromhex("03000000 00 b1ea928f"))
    assert read_frame(stream, read_seek_table(stream), 1) == items[2]
    reader = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert reader.read() == b"".join(items)
    with pytest.raises(ValueError):
        read_seek_table(io.BytesIO(stream.getvalue()[:-1]))


def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path, either_size):
    rng = random.Random(6)
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 4
    unique_payloads = [
        *EDGE_CASE_TEXTS,
        warc_like_html,
        "x" * 2_000_000,
        *(generate_text(rng, 50) for _ in range(40)),
    ]
    responses = [
        *enumerate([*unique_payloads, "s" * 99, "s" * 99]),
        (-5, duplicate_html),
        (-5, duplicate_html),
        (None, "z"),
    ]
    revisits = [
        (None, duplicate_html),
        *((page_id, duplicate_html) for page_id in range(100, 160)),
    ]
    pages_df = make_pages_df(
        spark, [(page_id, URL, html) for page_id, html in revisits + responses]
    )
    archive_path = str(tmp_path / "an archive [1]")
    write_archive(
        pages_df.withColumn("digest", lit(0)),
        archive_path,
        frame_bytes=2_000,
        bundle_bytes=6_000,
    )

    actual = values(
        read_archive(spark, archive_path),
        "page_id",
        "url",
        "payload",
        "record_type",
        "refers_to",
    )
    assert Counter(actual) == Counter(
        [
            (page_id, URL, (html or "").encode(), "response", None)
            for page_id, html in responses
        ]
        + [(page_id, URL, html.encode(), "revisit", -5) for page_id, html in revisits]
    )


def test_lookup_reads_only_required_frames(spark, tmp_path):
    rows = [
        (1, URL, "first " * 30),
        (2, "http://é x\r\n", "second"),
        (3, None, "third"),
    ]
    write_archive(make_pages_df(spark, rows).coalesce(1), str(tmp_path), frame_bytes=1)
    index_df = read_index(spark, str(tmp_path))
    (first_entry,) = records(index_df.filter("page_id = 1"))
    # Deliberately corrupt the first page's frame.
    with (tmp_path / "bundles" / first_entry["bundle"]).open("r+b") as bundle:
        bundle.seek(read_seek_table(bundle)[first_entry["frame"]] + 30)
        bundle.write(b"damage")

    result_df = read_archive(
        spark, str(tmp_path), index_df.filter("page_id > 1").select("record_id")
    )
    assert values(result_df, "url", "payload") == [
        (None, b"third"),
        ("http://%C3%A9%20x%0D%0A", b"second"),
    ]
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_archive_round_trips_and_rejects_overwrite(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_archive(make_pages_df(spark, [(1, URL, "x")]), str(tmp_path))
