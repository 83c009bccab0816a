"""Helpers to run each plan's equivalent SQL and compare results as multisets of rows."""

from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from genoframe.plans.equivalent_sql import load_statements
from tests.support.rows import TABLE_SCHEMAS

SQL_STATEMENTS = load_statements()

# These columns are differences of long sums, so they lose more precision than other doubles.
TOLERANCE_OVERRIDES = {
    "hwe_p": 1e-9,
    "genotype_quality": 1e-9,
    "fst": 1e-9,
    "standard_error": 1e-9,
}


@cache
def _connect_database(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(result_df, plan_name, data_dir):
    """Assert that a DataFrame matches the result of the plan's SQL on the same tables."""
    expected = (
        _connect_database(data_dir).sql(SQL_STATEMENTS[plan_name]).to_arrow_table()
    )
    assert_same_rows(result_df.toArrow(), expected)


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            tolerance = TOLERANCE_OVERRIDES.get(field.name, 1e-12)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((a, b) for a, b in pairs if a[field.name] != b[field.name])
            )


def collect_tuples(df, *columns):
    """Collect a DataFrame, or the given columns of it, as a sorted list of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df):
    """Return the physical plan as text (the final adaptive plan if `df` has been collected)."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def read_output_lines(output_dir):
    """Read the lines of all text part files in a directory, in file name order."""
    files = sorted(Path(output_dir).glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]
