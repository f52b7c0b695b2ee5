"""Tests for the store's atomic commits, schema migration and constraints."""

import json
import re
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlemill import schemas, session
from candlemill.schemas import FACTOR_VALUES, NEWS_IMPACT, PRICE_VOLUME, TableSpec
from candlemill.store import Store
from candlemill.store.files import Folder
from candlemill.store.layout import Partition
from tests.helpers import (
    at,
    daily_bars,
    make_df,
    get_physical_plan,
    collect_sorted,
    write_tables,
)

PAIRS = TableSpec("pairs", {"key": "string", "value": "int"}, key=("key",))


def read_all_files(path):
    return {file: file.read_bytes() for file in Path(path).rglob("*") if file.is_file()}


def test_open_creates_tables_idempotently(spark, tmp_path):
    store = Store.open(spark, str(tmp_path))
    for spec in schemas.STORE_TABLES:
        assert store.read(spec).dtypes == list(spec.columns.items())
        assert store.read(spec).count() == 0
    files_before = read_all_files(tmp_path)
    Store.open(spark, str(tmp_path))
    assert read_all_files(tmp_path) == files_before


def test_default_bar_interval_applies_only_to_legacy_rows(spark, tmp_path):
    factors_df = make_df(spark, FACTOR_VALUES, [{"ticker": "OLD"}])
    factors_df.drop("bar_interval").write.parquet(f"{tmp_path}/factor_values.parquet")
    store = Store.open(spark, str(tmp_path))
    store.table(FACTOR_VALUES).append(factors_df.withColumn("ticker", F.lit("NEW")))
    reloaded_df = Store.open(spark, str(tmp_path)).read(FACTOR_VALUES)
    assert collect_sorted(reloaded_df, "ticker", "bar_interval") == [
        ("NEW", None),
        ("OLD", "unknown"),
    ]


def test_scratch_copy_does_not_modify_seed_files(spark, tmp_path):
    folder = write_tables(tmp_path, price_volume=daily_bars("A", [1.0, 2.0]))
    files_before = read_all_files(folder)
    table = Store.scratch_copy(spark, folder).table(PRICE_VOLUME)
    table.overwrite(table.read().where("close > 1"))
    assert collect_sorted(table.read(), "close") == [(2.0,)]
    assert read_all_files(folder) == files_before


def test_open_raises_on_missing_seed_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, f"{tmp_path}/store", seed=f"{tmp_path}/nowhere")


def test_replacements_apply_to_earlier_rows_only(spark, store, either_path):
    table = store.table(PAIRS)
    first_commit = table.append(
        make_df(spark, PAIRS, [*[("a", 1)] * 40, ("a", 2), ("b", 3), (None, 4)])
    )
    table.replace(
        make_df(spark, PAIRS, []), make_df(spark, "key string", [("a",)]), "value = 1"
    )
    table.append(make_df(spark, PAIRS, [("a", 1)]))
    table.upsert(make_df(spark, PAIRS, [("b", 5)]))
    table.upsert(make_df(spark, PAIRS, [("b", 6), ("c", 7)]))
    assert collect_sorted(table.read()) == [
        (None, 4),
        ("a", 1),
        ("a", 2),
        ("b", 6),
        ("c", 7),
    ]
    assert table.read(as_of=first_commit).count() == 43


def test_compaction_preserves_rows_and_existing_files(spark, store):
    table = store.table(PAIRS)
    table.append(make_df(spark, PAIRS, [("a", 1), ("b", 2)]))
    table.upsert(make_df(spark, PAIRS, [("a", 3)]))
    files_before = read_all_files(store.path)
    assert table.compact().rows == 2
    assert collect_sorted(table.read()) == [("a", 3), ("b", 2)]
    assert files_before.items() <= read_all_files(store.path).items()
    assert len(table.superseded_folders()) == 3


def test_insert_new_skips_existing_keys(spark, store, either_path):
    table = store.table(PAIRS)
    assert table.insert_new(make_df(spark, PAIRS, [("a", 1)])).rows == 1
    assert table.insert_new(make_df(spark, PAIRS, [("a", 2), ("b", 2)])).rows == 1
    assert table.insert_new(make_df(spark, PAIRS, [("a", 3), ("b", 3)])).rows == 0
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]


def test_tagged_append_is_idempotent(spark, store):
    df = make_df(spark, PAIRS, [("a", 1)])
    first_commit = store.table(PAIRS).append(df, "load")
    assert Store(spark, store.path).table(PAIRS).append(df, "load") == first_commit
    assert store.read(PAIRS).count() == 1


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table(PAIRS)
    table.append(make_df(spark, PAIRS, [("a", 1)]))
    failing_df = spark.range(100).selectExpr("'a' AS key", "100 DIV (id - 99) AS value")
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(make_df(spark, PAIRS, [("a", 2)]))
    assert collect_sorted(table.read()) == [("a", 2)]


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("a", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("a", "second")
    assert folder.read_text("a") == "first"


def test_sql_binds_parameters_as_values(spark, store):
    store.table(PRICE_VOLUME).append(
        make_df(spark, PRICE_VOLUME, daily_bars("A", [1.0, 2.0]))
    )
    statement = "SELECT ts FROM price_volume WHERE ticker = ? AND close > ?"
    assert collect_sorted(store.sql(statement, ["A", 1])) == [(at("2025-01-02"),)]
    assert collect_sorted(store.sql(statement, ["A' OR 'x' = 'x", 0])) == []


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_spark)


def factor_rows(spark, series_keys, value):
    return make_df(
        spark, FACTOR_VALUES, [(None, *key, "f", value) for key in series_keys]
    )


def test_replace_rewrites_only_affected_partitions_and_leaves_no_stale_rows(
    spark, tmp_path
):
    series_keys = list(product("ABCDEFGH", ["1day", "1min", "", None]))
    seed = write_tables(
        tmp_path, factor_values=[(None, *key, "f", 0.0) for key in series_keys]
    )
    table = Store.scratch_copy(spark, seed).table(FACTOR_VALUES)
    for value in range(10):
        updates_df = factor_rows(spark, series_keys[:1], value)
        commit = table.replace(updates_df, updates_df.select(schemas.SERIES_KEY))
    replaced_partitions = set(map(Partition.of, commit.swapped))
    assert len(replaced_partitions) == len(commit.added) == 1 >= len(commit.carried)
    assert (
        spark.read.schema("ticker string").parquet(*table.read().inputFiles()).count()
        == 32
    )
    expected = {(*key, 0.0) for key in series_keys[1:]} | {("A", "1day", 9.0)}
    assert (
        set(collect_sorted(table.read(), *schemas.SERIES_KEY, "factor_value"))
        == expected
    )

    daily_df = table.read().where("bar_interval = '1day'")
    assert re.search(
        r"PartitionFilters: \[[^]]*_interval#\d+ = 1day", get_physical_plan(daily_df)
    )
    assert daily_df.count() == 8
