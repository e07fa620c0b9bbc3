"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freshet.sources.schemas import RAW_TABLE_SCHEMAS
from freshet.sources.scratch import setting


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the raw tables in a directory."""
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_files(df: DataFrame) -> int:
    """Execute the query and count the files scanned after partition pruning."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        (executed_df := df.select("*")).collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (leaves.apply(i).metrics().get("numFiles") for i in range(leaves.size()))
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@contextmanager
def made_unreadable(files: list[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any job that reads them fails."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = df.select(*columns or ["*"]).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_cols = [
        name
        for name in exact_cols + float_cols
        if not pa.types.is_nested(actual[name].type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls in {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            tolerance,
            tolerance,
            err_msg=name,
        )


def assert_rows(
    actual: DataFrame, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    table = actual.toArrow()
    records = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same(table, pa.Table.from_pylist(records, table.schema), tolerance)


def assert_close_in_rank(estimate: float, values: list[float], quantile: float) -> None:
    """Assert that a quantile estimate is one of the values and has at most 1% rank error."""
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)
