"""Helpers for building small inputs and comparing results. All requests and reviews built here are synthetic."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module

import duckdb
from pyspark.sql import functions as F

from textgate.sources.tables import SCHEMAS, create_local_df

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def get_reference_sql(query):
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(arrow_table):
    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    normalized_rows = [
        tuple(map(normalize, row.values())) for row in arrow_table.to_pylist()
    ]
    return sorted(
        normalized_rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _same_value(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def at_minute(minutes):
    """Return the timestamp ``minutes`` minutes after START_TIME."""
    return START_TIME + timedelta(minutes=minutes)


def request(request_id, text="fine", *, at=0, delay=0, **columns):
    """Build a request log row with one text argument.

    The request is received ``at`` minutes after START_TIME and logged ``delay`` minutes later.
    """
    defaults = {
        "request_id": request_id,
        "received_at": at_minute(at),
        "logged_at": at_minute(at + delay),
        "tenant_id": "t1",
        "user_id": 1,
        "prompt_id": "p1",
        "args": json.dumps({"text": text}),
    }
    return defaults | columns


def review(review_id, request_id, should_block, *, at=0):
    return {
        "review_id": review_id,
        "request_id": request_id,
        "reviewed_at": at_minute(at),
        "should_block": should_block,
    }


def table(spark, name, table_rows):
    return create_local_df(spark, table_rows, SCHEMAS[name])


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first, with timezone-aware timestamps."""
    selected_df = df.select(*columns) if columns else df
    tuples = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(spark, values, data_type, expression):
    """Evaluate a column expression on each of ``values`` and return the results in input order."""
    df = create_local_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [
        result for _, result in rows(df.select("place", expression(F.col("value"))))
    ]


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan, after adaptive query execution, as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("\n+- == Initial Plan ==", 1)[0]
    )


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def mount_folder(spark, local_dir):
    """Mount a local directory in a new ViewFS mount table and return a URI that only Hadoop can resolve."""
    mount_table = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", local_dir.as_uri()
    )
    return f"viewfs://{mount_table}/data"
