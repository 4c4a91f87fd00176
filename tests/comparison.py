"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from nextread.runtime import run_concurrently

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def find_unscalable_operators(plans: Sequence[str]) -> set[str]:
    """Return the cross join and row-at-a-time Python UDF operators found in the physical plans."""
    assert plans
    return {
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    }


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result_df: DataFrame, statement: str, folder: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and within float tolerance."""
    assert_same_rows(result_df.toArrow(), run_sql(statement, folder))


def assert_query_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    statement: str,
    folders: Sequence[str],
) -> list[DataFrame]:
    """Run a query on all folders concurrently, assert that each result matches the SQL, and return the results."""

    def run_and_compare(folder: str) -> DataFrame:
        try:
            result_df = query(spark, folder)
            assert_matches_sql(result_df, statement, folder)
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise
        return result_df

    return run_concurrently(
        spark, *(partial(run_and_compare, folder) for folder in folders)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and within float tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    scalars = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    order = [
        (field.name, "ascending")
        for field in sorted(scalars, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(f"{name}[]", actual.flatten(), expected.flatten())
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field, left, right in zip(
            actual.type.names, actual.flatten(), expected.flatten()
        ):
            _assert_same_values(f"{name}.{field}", left, right)
    elif pa.types.is_timestamp(actual.type):
        _assert_same_values(name, actual.cast(pa.int64()), expected.cast(pa.int64()))
    else:
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type} is not {expected.type}"
        left = np.asarray(actual.drop_null())
        right = np.asarray(expected.drop_null())
        if pa.types.is_floating(actual.type):
            tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)
