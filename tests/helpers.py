"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math
import os
import shutil
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom import session
from offerloom.schemas import TABLE_SCHEMAS
from offerloom.sources.tables import Table


class Dataset:
    """A directory of Parquet input tables, each exposed as a DuckDB view."""

    def __init__(self, folder: str):
        self.folder = folder
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._database.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def sql(self, query: str) -> list[dict]:
        return self._database.sql(query).to_arrow_table().to_pylist()

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows: list[dict] | list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from dicts or tuples. Fields missing from a dict are null."""
    columns = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(to_arrow_table(records, schema))


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a new file with a later modification time than its existing files."""
    table_dir = path / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    latest_mtime = max(
        (file.stat().st_mtime for file in table_dir.iterdir()), default=0
    )
    file = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(to_arrow_table(rows, TABLE_SCHEMAS[table_name]), file)
    mtime = max(file.stat().st_mtime, latest_mtime + 0.01)
    os.utime(file, (mtime, mtime))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], ignoring: tuple[str, ...] = ()
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits.

    ``ignoring`` lists columns present only in ``actual``, which are excluded from the comparison.
    """
    rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    rows = _normalize_rows(
        [
            {name: value for name, value in row.items() if name not in ignoring}
            for row in rows
        ]
    )
    for row, expected_row in zip(rows, _normalize_rows(expected)):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        assert all(
            _values_equal(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"


def _normalize_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        doubles = [value for value in row.values() if isinstance(value, float)]
        return (
            repr(
                [0.0 if isinstance(value, float) else value for value in row.values()]
            ),
            doubles,
        )

    utc_rows = [
        {
            name: (
                row[name].astimezone(UTC)
                if isinstance(row[name], datetime)
                else row[name]
            )
            for name in sorted(row)
        }
        for row in rows
    ]
    return sorted(utc_rows, key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return its total uncompressed shuffle size in bytes."""

    def subtree_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return subtree_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            subtree_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return subtree_bytes(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@contextmanager
def intermediate_tables():
    """Capture the rows of each table that ``materialize`` writes within the block."""
    original_write, tables = session.written_to, []

    def write_and_capture(df, path):
        written_df = original_write(df, path)
        tables.append(collect_rows(written_df))
        return written_df

    with mock.patch.object(session, "written_to", write_and_capture):
        yield tables


class InjectedFailure(Exception):
    """A failure injected by a test."""


def run_with_injected_failures(job):
    """Retry ``job`` until it succeeds, injecting a failure right after the first write to each table."""
    original_write, failed_paths = Table._write, set()

    def write_and_fail_once(table, df, version):
        original_write(table, df, version)
        if table.path not in failed_paths:
            failed_paths.add(table.path)
            raise InjectedFailure("injected crash")

    with mock.patch.object(Table, "_write", write_and_fail_once):
        while True:
            try:
                return job()
            except (InjectedFailure, StreamingQueryException) as error:
                if "injected crash" not in str(error):
                    raise


def copy_tables(source: Dataset, target: Path, without: tuple[str, ...]) -> str:
    target.mkdir()
    for name in TABLE_SCHEMAS.keys() - set(without):
        shutil.copyfile(f"{source.folder}/{name}.parquet", target / f"{name}.parquet")
    return str(target)
