"""Test reading and landing CSV order files. The malformed lines are synthetic test data."""

import csv
import gzip
import io
import os
import random
from pathlib import Path

import pytest

from tests.builders import HEADER, csv_line, values, write_csv
from tillbook.schemas import ORDER_COLUMNS
from tillbook.sources.landing import land_files
from tillbook.sources.order_files import list_order_files, read_fields, read_orders


def read(spark, source):
    return read_orders(spark, list_order_files(spark, str(source)))


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "nothing.csv")


def test_reads_single_file_from_uri(spark, tmp_path):
    path = write_csv(tmp_path / "sales.csv", csv_line(1), csv_line(2))
    assert values(read(spark, f"file://{path}"), "file_id", "order_id") == [
        (1, "1"),
        (1, "2"),
    ]


def test_plain_files_get_ids_in_arrival_order_regardless_of_name(spark, tmp_path):
    for number, name in enumerate(["z [1].csv", "été 50%.csv", "a{b}*.csv"], 1):
        os.utime(
            write_csv(tmp_path / "in box" / name, csv_line(number)), (number, number)
        )
    actual = values(read(spark, tmp_path / "in box"), "file_id", "order_id")
    assert actual == [(1, "1"), (2, "2"), (3, "3")]


def test_columns_are_resolved_by_exact_name_in_each_header(spark, tmp_path):
    write_csv(tmp_path / "a.csv", "S1,1,x,2", header="store_id,order_id,note,order_id")
    write_csv(tmp_path / "b.csv", "3,S2", header="order_id,Store_ID")
    actual = values(
        read(spark, tmp_path), "order_id", "store_id", "category", "malformed"
    )
    assert actual == [("1", "S1", None, False), ("3", None, None, False)]


def test_malformed_lines_are_flagged_and_kept(spark, tmp_path):
    lines = [
        csv_line(1),
        "",
        "  ",
        "2,2026-07-01",
        csv_line(3) + ",extra",
        '4,"cut, off',
        '5,"',
        HEADER,
    ]
    orders_df = read(spark, write_csv(tmp_path / "a.csv", *lines))
    assert values(orders_df, "order_id", "order_date", "malformed") == [
        ("1", "2026-07-01", False),
        ("2", "2026-07-01", True),
        ("3", "2026-07-01", True),
        ("4", "cut, off", True),
        ("5", None, True),
        ("order_id", "order_date", False),
    ]
    assert orders_df.filter("malformed").count() == 4


def test_quoted_line_truncated_at_any_offset_keeps_preceding_fields(spark, tmp_path):
    full_line = '"a, ""b""","""",\x01,"Tap, Card"'
    lines = [
        f"{offset:02},{full_line[:offset]}" for offset in range(len(full_line) + 1)
    ]
    columns = ["order_id", "category", "customer_id", "store_id", "payment_method"]
    orders_df = read(
        spark, write_csv(tmp_path / "a.csv", *lines, header=",".join(columns))
    )

    actual = values(orders_df, *columns, "malformed")
    assert actual == [
        (
            *(field or None for field in fields),
            *[None] * (5 - len(fields)),
            len(fields) != 5,
        )
        for fields in (next(csv.reader([line])) for line in lines)
    ]
    assert actual[full_line.index("Tap")][1:] == ('a, "b"', '"', "\x01", None, False)


def test_handles_gzip_bom_and_crlf(spark, tmp_path):
    content = f"\ufeff{HEADER}\r\n{csv_line(1)}\r\n".encode()
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "empty.csv").write_bytes(b"")
    assert values(read(spark, tmp_path), "order_id", "payment_method") == [
        ("1", "Card")
    ]


def test_part_file_with_mismatched_header_fails_read(spark, tmp_path):
    write_csv(tmp_path / "export" / "part-0.csv", csv_line(1))
    write_csv(
        tmp_path / "export" / "part-1.csv",
        csv_line(2),
        header=",".join(ORDER_COLUMNS[::-1]),
    )
    with pytest.raises(Exception, match="part-1.csv"):
        read(spark, tmp_path).collect()


def test_random_fields_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(3)
    records = [
        [
            f"{n:03}",
            *("".join(rng.choices(' ,"\\a#é\t', k=rng.randrange(5))) for _ in range(3)),
        ]
        for n in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    source = write_csv(tmp_path / "a.csv", buffer.getvalue(), header="a,b,c,d")
    actual = values(read_fields(spark, list_order_files(spark, source)), "fields")
    assert actual == [[field or None for field in record] for record in records]


def test_large_file_lands_as_part_files_and_reads_back_complete(spark, tmp_path):
    files_df = spark.range(1, 3).selectExpr(
        "id AS file_id", "'order_id,store_id' AS header"
    )
    lines_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "id AS line_id", "1L AS file_id", "id || ',S1' AS line"
    )
    land_files(files_df, lines_df, str(tmp_path))

    parts = list(Path(tmp_path, "file_id=1").rglob("part-*"))
    assert len(parts) == 4
    assert all(part.read_text().startswith("order_id,store_id\n") for part in parts)
    assert sorted(os.listdir(tmp_path)) == ["file_id=1", "file_id=2"]
    assert sorted(map(int, values(read(spark, tmp_path), "order_id"))) == list(
        range(100)
    )
