"""Tests that a large partition is sorted and written in ranges of bounded size."""

import pytest
from pyspark.sql import functions as F

from candlemill.schemas import FACTOR_VALUES
from candlemill.store import Store, layout
from tests.helpers import assert_rows_equal, make_df, settings


@pytest.mark.parametrize("ticker", ["concat('T', id DIV 50)", "string(NULL)"])
def test_delete_distributes_remaining_rows_across_tasks(spark, tmp_path, ticker):
    values = spark.range(0, 20_000, numPartitions=16).selectExpr(
        "timestamp_ntz'2025-01-01' AS ts",
        f"{ticker} AS ticker",
        "'1day' AS bar_interval",
        "IF(id % 5 = 0, 'weak', 'sound') AS factor_name",
        "sin(id) AS factor_value",
    )
    values.write.parquet(f"{tmp_path}/{FACTOR_VALUES.name}.parquet")
    table = Store(spark, str(tmp_path)).table(FACTOR_VALUES)
    limits = {
        layout.SORT_BYTES_SETTING: 20_000,
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings(spark, limits):
        table.delete(make_df(spark, "factor_name string", [("weak",)]))
    rows_per_file = table.read().groupBy(F.input_file_name()).count().collect()
    assert max(row_count for _, row_count in rows_per_file) <= 4000
    assert_rows_equal(table.read(), values.where("factor_name = 'sound'"))
