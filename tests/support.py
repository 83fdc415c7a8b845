"""Test helpers for building input rows and comparing results regardless of row order."""

import contextlib
import datetime as dt
import glob
import io
import json
import math
import os

import duckdb
from pyspark.sql.functions import spark_partition_id

from dryspell.operators import cleaning
from dryspell.schema import RAW_SCHEMA

TUESDAY = 20120103


def raw_row(state="AA", date=TUESDAY, level="D0", area=10.0, **other_columns):
    """Build a row of the raw long-format table."""
    row = dict.fromkeys(RAW_SCHEMA.names) | {
        "area_total": 1.0,
        "pop_pct": 2.0,
        "pop_total": 3.0,
    }
    row |= {
        "map_date": date,
        "state_abb": state,
        "drought_lvl": level,
        "area_pct": area,
    }
    return tuple((row | other_columns).values())


def make_raw_table(spark, rows):
    """Create a long-format DataFrame with the raw schema."""
    return spark.createDataFrame(list(rows), RAW_SCHEMA)


def make_cleaned_table(spark, rows):
    """Create a cleaned DataFrame from raw rows."""
    return cleaning.clean(make_raw_table(spark, rows))


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in glob.glob(os.path.join(data_dir, "*.parquet")):
            files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(
                os.path.basename(path).partition(".")[0]
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def collect_rows(rows):
    """Collect a DataFrame or an iterable of rows into a list of tuples."""
    return (
        _to_tuples(rows.toArrow())
        if hasattr(rows, "toArrow")
        else [tuple(row) for row in rows]
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextlib.contextmanager
def executed_plans(spark, folder):
    """Yield a list that is filled on exit with the text of each physical plan run in the block.

    Writes and checkpoints don't support ``explain()``, so plans come from an event log in ``folder``.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    plans = []
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield plans
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    latest_events = {
        event["executionId"]: event for event in events if "sparkPlanInfo" in event
    }
    plans += (_plan_nodes(event["sparkPlanInfo"]) for event in latest_events.values())


def partition_sizes(df):
    """Return the row count of each non-empty partition."""
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def parse_date(date_int):
    """Convert a yyyyMMdd integer to a date."""
    return dt.date(date_int // 10_000, date_int // 100 % 100, date_int % 100)


def _plan_nodes(node):
    """Render a plan tree as text, omitting the skipped nodes Spark lists under an EmptyRelation."""
    if node["nodeName"] == "EmptyRelation":
        return node["nodeName"]
    return "\n".join([node["simpleString"], *map(_plan_nodes, node["children"])])


def _column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    """Build a sort key of non-float values, then rounded floats, then full-precision floats.

    This keeps floating-point error from reordering rows.
    """
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    rounded, full_precision = (
        [
            f"{value + 0.0:.{digits}e}" if isinstance(value, float) else ""
            for value in row
        ]
        for digits in (6, 16)
    )
    return non_floats, rounded, full_precision


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
