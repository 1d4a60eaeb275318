"""Generate a small edge-case dataset. All rows, including the corrupt ones, are synthetic.

The data has skewed keys, frequent ties, and labels that differ only in case, whitespace or
Unicode normalization.
"""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.builders import (
    HEADER,
    day,
    fact,
    csv_line,
    feed_timestamp,
    staged_row,
    write_parquet,
)
from tillbook import schemas
from tillbook.skew import HOT_ROWS_SETTING

# Force large-data code paths on small tables: no broadcast joins, a low hot-key threshold and
# multiple range partitions.
LARGE_DATA_CONF = {
    HOT_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

CATEGORIES = [
    *[
        "Gadgets",
        "gadgets",
        " Gadgets",
        "Café",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "A  B",
        "a b",
    ],
    *["", " ", "\N{GRINNING FACE}", "\N{REPLACEMENT CHARACTER}"],
]
STORES = ["S1", "S1", "S1", "s1", "S2", "S3"]
PRICES = ["1.15", "10.10", "10.10", "10.10", "10.20", "0", "101.00", "-3.33"]
DISCOUNTS = ["0", "0", "0.05", "0.1", "0.1001", "0.25", "1", "1.5", "-0.05"]
NAN, INFINITY = float("nan"), float("inf")

BAD_STAGED_VALUES = [
    *({name: None} for name in schemas.ORDER_COLUMNS),
    *(
        {"order_date": text}
        for text in ["2026-02-30", "2026-7-1", "", "2026-07-01 ", "0000-01-01"]
    ),
    *(
        {"unit_price": value}
        for value in [NAN, INFINITY, -INFINITY, -0.001, 1e300, 1.005, -0.0]
    ),
    *(
        {"discount": value}
        for value in [NAN, INFINITY, 1.00001, -1e-9, 0.00005, 1.0, 5000.0]
    ),
    *({"quantity": value} for value in [0, -2, 2**62]),
]
EDGE_CASE_FIELDS = [
    *(
        {"order_id": text}
        for text in ["", " 7 ", "+8", "9.0", "9223372036854775808", "x"]
    ),
    *(
        {"order_date": text}
        for text in ["2026-02-30", " 2026-07-01", "20260701", "2024-02-29"]
    ),
    *(
        {"quantity": text}
        for text in ["2.7", "-0.9", "2.", ".5", "1e2", "٣", "9" * 18, "9" * 20]
    ),
    *(
        {"unit_price": text}
        for text in ["1.005", "-0.004", "NaN", '"1,000"', "9" * 16, "9" * 17]
    ),
    *(
        {"discount": text}
        for text in ["0.00005", "1.00004", "999.99995", "5%", '""', " "]
    ),
    *(
        {"category": text}
        for text in ['"a, b"', '"12"" disc"', " x ", "back\\slash", "#1", "null"]
    ),
]


def _random_dimensions(rng: random.Random) -> dict:
    return {
        "customer_id": rng.choice(
            ["HOT", "HOT", "", *(f"C{rng.randrange(n)}" for n in (30, 9))]
        ),
        "product_id": rng.choice(
            ["P0", f"P{rng.randrange(6)}", f"P{rng.randrange(25)}"]
        ),
        "category": rng.choice(CATEGORIES + ["Gadgets"] * 5),
        "store_id": rng.choice(STORES),
        "payment_method": rng.choice(["Card", "card ", "Cash"]),
    }


def generate_fact_orders(rng: random.Random) -> list[dict]:
    rows = [
        fact(
            rng.choice([1, i, i]),
            quantity=rng.choice([1, 1, 2, 3, 0, -1]),
            unit_price=rng.choice(PRICES),
            discount=rng.choice(DISCOUNTS),
            order_date=day(
                rng.choice([7, -7 * rng.randrange(16), -rng.randrange(110)])
            ),
            **_random_dimensions(rng),
        )
        for i in range(900)
    ]
    duplicates = rng.sample(rows, 40)
    rekeyed_rows = [
        row | {"order_id": n} for n, row in enumerate(rows[:10] + rows[:1] * 40, 2000)
    ]
    bad_totals = [
        row | {"net_sales": row["net_sales"] + Decimal("0.01")} for row in rows[10:20]
    ]
    return rows + duplicates + rekeyed_rows + bad_totals


def generate_flat_orders(rng: random.Random, facts: list[dict]) -> list[dict]:
    early = [row for row in facts if row["order_date"] < day(-80)]
    with_nulls = [rng.choice(early) | {name: None} for name in schemas.FACT_COLUMNS * 2]
    unmatched = [
        fact(3000 + n % 3, order_date=date(2026, 3, 16 + n % 4)) for n in range(20)
    ]
    return (
        rng.sample(early, len(early) - 10)
        + early[:15]
        + with_nulls
        + with_nulls[:3]
        + unmatched
    )


def generate_staged_orders(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(600):
        overrides = rng.choice(
            [
                {},
                {},
                {"quantity": 2},
                _random_dimensions(rng),
                {"order_date": str(day(70))},
            ]
        )
        order_id = rng.choice([1, rng.randrange(900), 5000 + rng.randrange(90)])
        received_at = feed_timestamp(
            minutes=rng.choice([0, 30 * rng.randrange(9), 720 * rng.randrange(40)])
        )
        row = staged_row(
            i * 7 - 100, order_id, batch_id=i // 150, received_at=received_at
        )
        rows.append(
            row | overrides | (rng.choice(BAD_STAGED_VALUES) if i % 4 == 0 else {})
        )
    bad_rows = [
        staged_row(9000 + n, 7000 + n) | bad for n, bad in enumerate(BAD_STAGED_VALUES)
    ]
    null_id_rows = [staged_row(9100 + n, None, unit_price=NAN) for n in range(60)]
    clean_batch = [
        staged_row(9200 + n, 8000 + n, batch_id=9, category="") for n in range(5)
    ]
    return rows + bad_rows + null_id_rows + clean_batch


def generate_order_files() -> dict[int, tuple[str, list[str]]]:
    reordered = schemas.ORDER_COLUMNS[::-1]
    edge_case_lines = [
        csv_line(**{"order_id": 6100 + n} | fields)
        for n, fields in enumerate(EDGE_CASE_FIELDS)
    ]
    malformed_lines = [
        "6200",
        '6201,2026-07-01,"C, cut',
        '6202,2026-07-01,"',
        csv_line(6203) + ",x",
        HEADER,
        ",",
    ]
    return {
        -1: (
            HEADER,
            [
                csv_line(1),
                csv_line(6000),
                "",
                "   ",
                csv_line(6001, order_date="2026-12-31"),
            ],
        ),
        2: (
            ",".join(reordered),
            [csv_line(n, reordered, quantity="2.9") for n in (6000, 6002)],
        ),
        3: (HEADER, edge_case_lines + [csv_line(6003)]),
        4: (HEADER, [*malformed_lines, "\t"]),
        5: (HEADER, []),
        6: (
            HEADER + ',"a, note",category',
            [csv_line(6003) + ',"x, y",ignored', csv_line(6004)],
        ),
        7: (
            HEADER.replace("payment_method", "Payment_Method"),
            [csv_line(1), csv_line(6005)],
        ),
        10: (
            HEADER,
            [csv_line(6006, quantity=-1)] * 50 + [csv_line(6000, category="")],
        ),
        11: (HEADER, [csv_line(6005, category=""), csv_line(6007)]),
        12: (HEADER, [csv_line(6007, discount="1"), csv_line(6006, unit_price="0")]),
        13: (HEADER, [csv_line(6008, quantity="9" * 18)]),
        14: ("", [csv_line(6009)]),
    }


def write_data_folder(folder: Path, facts=(), flat=(), feed=(), files=None) -> str:
    """Write the five input tables; ``files`` maps a file ID to its header and lines."""
    files = files or {}
    file_rows = [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "landed_at": feed_timestamp(),
            "header": header,
        }
        for file_id, (header, _) in files.items()
    ]
    raw_lines = [
        (file_id, text) for file_id, (_, lines) in files.items() for text in lines
    ]
    raw_lines.append((99, "a line of an unknown file"))
    lines = [
        {"line_id": 3 * n, "file_id": file_id, "line": text}
        for n, (file_id, text) in enumerate(raw_lines)
    ]
    write_parquet(folder / "order_facts.parquet", facts, schemas.FACT_SCHEMA)
    write_parquet(folder / "flat_orders.parquet", flat, schemas.FACT_SCHEMA)
    write_parquet(folder / "order_feed.parquet", feed, schemas.FEED_SCHEMA)
    write_parquet(
        folder / "landing_files.parquet", file_rows, schemas.LANDING_FILES_SCHEMA
    )
    write_parquet(folder / "landing_lines.parquet", lines, schemas.LANDING_LINES_SCHEMA)
    return str(folder)


def write_edge_case_folder(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    facts = generate_fact_orders(rng)
    flat = generate_flat_orders(rng, facts)
    return write_data_folder(
        folder, facts, flat, generate_staged_orders(rng), generate_order_files()
    )
