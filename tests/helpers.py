"""Helpers for building test tables and comparing results."""

import io
import json
import re
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import INPUT_TABLES, STORE_TABLES, TableSpec, to_ddl
from candlemill.store import Table

ALL_TABLES = (*STORE_TABLES, *INPUT_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def parametrize_datasets(scale: str):
    """Parametrize ``tables`` with the synthetic market and the sample tables at a given scale."""
    return pytest.mark.parametrize("tables", ["market", scale], indirect=True)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples in column order or mappings (missing columns are null)."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        r if isinstance(r, Mapping) else dict(zip(columns, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame using a table spec or a DDL schema such as ``"a int, b string"``."""
    columns = (
        dict(map(str.split, schema.split(",")))
        if isinstance(schema, str)
        else schema.columns
    )
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in ALL_TABLES:
        table = make_arrow_table(spec.columns, tables.get(spec.name, []))
        pq.write_table(table, folder / f"{spec.name}.parquet")
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a folder of tables."""
    with duckdb.connect() as connection:
        for spec in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            left, right = next((a, b) for a, b in pairs if a[name] != b[name])
            raise AssertionError(f"{name} differs: {left} != {right}")
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def daily_bars(ticker: str, closes: Iterable[float | None], **overrides) -> list[dict]:
    """Build one bar per closing price, on consecutive days starting 2025-01-01."""
    return [
        {
            "ticker": ticker,
            "bar_interval": "1day",
            "ts": at("2025-01-01") + timedelta(days=day),
            "open": close,
            "high": None if close is None else close + 1,
            "low": None if close is None else close - 1,
            "close": close,
            "volume": 100 + day,
            **overrides,
        }
        for day, close in enumerate(closes)
    ]


def make_raw_bar(
    seq: int, batch_id: int, ts: str, close: object = 10, **overrides
) -> dict:
    """Build a ``raw_bars`` row with all OHLC prices set to ``close``."""
    prices = dict.fromkeys(
        ["open", "high", "low", "close"], None if close is None else str(close)
    )
    series = {"ticker": "abc", "bar_interval": "1day"}
    return {
        "seq": seq,
        "batch_id": batch_id,
        "ts": ts,
        "volume": "1",
        **series,
        **prices,
        **overrides,
    }


def make_request(request_id: int, start: str, end: str, **overrides) -> dict:
    """Build a ``requests`` row, defaulting to daily bars for ABC."""
    return {
        "request_id": request_id,
        "kind": "price",
        "provider": "twelve_data",
        "ticker": "abc",
        "bar_interval": "1day",
        "start_ts": at(start),
        "end_ts": at(end),
        **overrides,
    }


def make_payload(payload_seq: int, provider: str, body: object, **overrides) -> dict:
    """Build a ``payloads`` row, serializing ``body`` as JSON unless it is a string or None."""
    return {
        **make_request(
            payload_seq,
            "2020-01-01",
            "2030-01-01",
            provider=provider,
            bar_interval="1min",
        ),
        "payload_seq": payload_seq,
        "fetched_at": at("2026-01-05 10:15"),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_twelve_data_body(closes: Mapping[str, float]) -> dict:
    """Build a Twelve Data response with one bar per timestamp and OHLC prices set to its close."""
    price_fields = ["open", "high", "low", "close"]
    return {
        "values": [
            {"datetime": ts, "volume": 1, **dict.fromkeys(price_fields, close)}
            for ts, close in closes.items()
        ]
    }


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def stopping_before(table_name: str):
    """Inject a failure between a table's data write and commit, and expect the block to raise."""
    original_commit = Table._commit

    def fail_or_commit(table, **kwargs):
        if table.spec.name == table_name and "added" in kwargs:
            raise RuntimeError("stopped for the test")
        return original_commit(table, **kwargs)

    with patch.object(Table, "_commit", fail_or_commit):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Return the formatted physical plans of all queries executed by ``action``."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    action()
    executions = map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_node_input_columns(node_type: str, plans: Iterable[str]) -> list[set[str]]:
    """Return the input columns of each ``node_type`` node in the formatted plans."""
    matches = re.findall(
        rf"\(\d+\) {node_type}\b.*\nInput \[\d+\]: (.*)", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in matches]


def count_file_scans(
    spark: SparkSession, path: str, action: Callable[[], object]
) -> int:
    """Count how many times ``action`` scans the files at ``path``."""
    plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with settings(spark, plan_conf):
        plans = capture_physical_plans(spark, action)
    return len(re.findall(rf"Location: .*{re.escape(path)}", "\n".join(plans)))


@contextmanager
def recorded_reads(spec: TableSpec):
    """Yield a list that records every DataFrame read from the table within the block."""
    recorded_dfs, original_read = [], Table.read

    def read_and_record(table, **options):
        df = original_read(table, **options)
        recorded_dfs.extend([df] if table.spec is spec else [])
        return df

    with patch.object(Table, "read", read_and_record):
        yield recorded_dfs


def live_folder_counts(table: Table) -> list[int]:
    """Return the number of active data folders after each commit to the table."""
    counts = []
    for commit in table.history():
        n_retained = 0 if commit.restarts else counts[-1] - len(commit.swapped)
        counts.append(n_retained + len(commit.added) + len(commit.carried))
    return counts
