"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import inspect
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.sources.schemas import TABLE_SCHEMAS

STEP_COLUMNS = "hadm_id string, step int, split string, length int, death int, features array<double>"


def make_arrow_table(name, records):
    """Build an Arrow input table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name].ddl))
    )


def make_input_df(spark, name, records):
    return spark.createDataFrame(
        make_arrow_table(name, records), StructType.fromDDL(TABLE_SCHEMAS[name].ddl)
    )


def write_inputs(data_dir, **tables):
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_steps_df(spark, sequences):
    """Build a randomly ordered steps DataFrame from one matrix per stay. Death labels alternate."""
    steps = [
        (
            hadm_id,
            step,
            "test",
            len(matrix),
            stay_index % 2,
            [float(value) for value in features],
        )
        for stay_index, (hadm_id, matrix) in enumerate(sequences.items())
        for step, features in enumerate(matrix, start=1)
    ]
    order = np.random.default_rng(0).permutation(len(steps))
    return spark.createDataFrame([steps[index] for index in order], STEP_COLUMNS)


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_by_key(df, *key_cols):
    """Collect rows into a dictionary by unique key, using tuples for composite keys."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_csv_lines(csv_dir):
    """Return the header and sorted data lines from a directory of CSV part files."""
    parts = [part.read_text().splitlines() for part in Path(csv_dir).glob("part-*")]
    return parts[0][0], sorted(line for lines in parts for line in lines[1:])


def jobs_with_sql(jobs_module, sql_module):
    """Map job names to (job, query) pairs for jobs with a matching query in `sql_module`."""
    return {
        name: (job, getattr(sql_module, name.upper()))
        for name, job in inspect.getmembers(jobs_module, inspect.isfunction)
        if job.__module__ == jobs_module.__name__ and hasattr(sql_module, name.upper())
    }


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result_df, query, data_dir):
    """Assert column names, types and rows match the query, ignoring row order and float rounding."""
    actual, expected = result_df.toArrow(), run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        while pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                1e-11,
                1e-10,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
