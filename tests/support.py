"""Helpers for building small inputs and comparing results."""

import inspect
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.plans.index import all_queries

_UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
RATINGS_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "rating": pa.float64(),
        "rated_at": _UTC_TIMESTAMP,
        "loaded_at": _UTC_TIMESTAMP,
    }
)
MOVIES_SCHEMA = pa.schema(
    {"movie_id": pa.int64(), "title": pa.string(), "genres": pa.string()}
)
LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "byte_offset": pa.int64(), "line": pa.string()}
)
SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_updates": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "rating_export_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "pick_lines": LINES_SCHEMA,
    "named_pick_lines": LINES_SCHEMA,
    "title_count_lines": LINES_SCHEMA,
}

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so evaluating it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(struct)), struct
    )


def write_data_dir(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to a data directory as Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple[str, int, str]]:
    """Build (file_name, byte_offset, line) rows, assuming LF line endings."""
    rows = []
    for name, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((name, offset, line))
            offset += len(line.encode()) + 1
    return rows


def write_text_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def read_output_lines(directory: Path | str) -> list[str]:
    """Read all lines from an output directory in part-file order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [
        line for part in parts for line in part.read_text("utf-8-sig").split("\n")[:-1]
    ]


def open_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.from_arrow(pq.read_table(Path(data_dir) / f"{name}.parquet")).create(
            name
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert rows match in any order, comparing floats approximately and treating NaNs as equal."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: Path | str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB statement."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        actual_schema = connection.from_arrow(actual.limit(0).toArrow())
        assert list(zip(actual_schema.columns, actual_schema.types)) == list(
            zip(expected.columns, expected.types)
        )
        assert_same_rows(actual, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, times: int, every: float
) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle map output at ``every``-second intervals."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(times):
            if not stop_event.wait(every):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test using the fixture.

    Small Spark jobs leave most cores idle, so running them concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


class Stopped(Exception):
    """Raised to simulate a crash."""


def stop(*_arguments, **_options) -> None:
    raise Stopped


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read from files. The plan must have one scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    def key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, value.timestamp() if isinstance(value, datetime) else value)

    return [key(value) for value in row]
