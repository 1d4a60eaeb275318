"""Compare a Spark result with what DuckDB computes from the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return conn


def _strip_time_zones(table: pa.Table) -> pa.Table:
    def strip_tz(dtype):
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, strip_tz(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_matches_sql(result: pa.Table, sql: str, data_dir) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query.

    Row order is ignored, and floats are compared with a tolerance.
    """
    actual = _strip_time_zones(result)
    with connect_duckdb(data_dir) as conn:
        expected = _strip_time_zones(conn.sql(sql).to_arrow_table())
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
