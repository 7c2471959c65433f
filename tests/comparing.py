"""Helpers for comparing Spark results with each other, with expected rows, and with DuckDB reference results."""

import io
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from submart.crosscheck import build_crosscheck_sql
from tests.sources import SCHEMAS


def run_sql(query: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def run_reference_query(name: str, source: str) -> pa.Table:
    """Run the named cross-check query in DuckDB against the raw tables in a source directory."""
    return run_sql(build_crosscheck_sql(name), source)


def assert_tables_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _sort_rows(result), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (left, right) in enumerate(zip(actual_col, expected_col))
                if left.as_py() != right.as_py()
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    assert Counter(rows_of(result)) == Counter(expected)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving row order, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def read_in_file_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Read the given columns from the DataFrame's Parquet files sequentially, in file name order."""
    return [
        row
        for file in sorted(df.inputFiles())
        for row in rows_of(pq.read_table(file, columns=list(columns)))
    ]


def get_query_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        result.explain()
    return output.getvalue()


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = _to_arrow(data)
    return table.sort_by(
        [
            (f.name, "ascending")
            for f in table.schema
            if not pa.types.is_floating(f.type)
        ]
    )
