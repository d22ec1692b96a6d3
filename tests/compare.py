"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmart.sources.tables import INPUT_SCHEMAS, table_path


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                parquet_path = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(parquet_path)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query output."""
    assert_tables_equal(result, run_duckdb_query(data_dir, sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within floating-point tolerance."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_values_match, got, wanted)), (
            actual.column_names,
            got,
            wanted,
        )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order: scalars for one column, tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sorted_fields = sorted(
        table.schema, key=lambda f: (pa.types.is_floating(f.type), f.name)
    )
    return table.select([field.name for field in sorted_fields])


def _types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    normalized_columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in sorted_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
