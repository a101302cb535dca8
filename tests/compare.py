"""Compare results ignoring row order. Column names, types and values must match, with a tolerance for floats."""

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.queries import plain_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(
    data_dir: str, query_name: str, select: str = "SELECT * FROM result"
) -> pa.Table:
    """Run a query's reference SQL in DuckDB, optionally applying `select` to its output (the `result` CTE)."""
    with connect(data_dir) as connection:
        return connection.sql(
            f"WITH result AS ({plain_sql.build_sql(query_name)}) {select}"
        ).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, datetime) and isinstance(right, datetime):
        return left.astimezone(UTC) == right.astimezone(UTC)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    actual_columns, expected_columns = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns} instead of {expected_columns}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def collect_sorted(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the rows, or the given SQL expressions over them, as tuples sorted ascending with nulls first."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Includes the final adaptive (AQE) plan once `df` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
