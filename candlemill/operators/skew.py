"""Data skew utilities: hot key detection and skew-aware joins."""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.session import materialize_with_metrics

BLOCK_ROWS_SETTING = "spark.candlemill.blockRows"
BROADCAST_ROWS_SETTING = "spark.candlemill.broadcastRows"

# Approximate limit on the total splits across hot groups. Bounds the size of per-split tables.
MAX_PIECES = 32_768
# Groups with more blocks than this are always split, regardless of the total data size.
MOST_BLOCKS_UNSPLIT = 256
_FEWEST_TASKS = 8
# Maximum number of values in an IN filter pushed down to a scan.
MOST_FILTER_VALUES = 200
# Uncompressed bytes per task: the minimum worth scheduling and the maximum sorted without spilling.
_LEAST_TASK_BYTES = 1 << 20
_MOST_TASK_BYTES = 64 << 20
_KEY_BYTES = 96


def get_block_rows(spark: SparkSession) -> int:
    """Return the block size, in rows, for splitting hot groups. Smaller groups are never split."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "32768"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_tasks(spark: SparkSession, n_rows: int, n_values: int) -> int:
    """Estimate the tasks needed for an in-memory sort, given total row and numeric value counts."""
    n_bytes = _KEY_BYTES * n_rows + 8 * n_values
    cores = spark.sparkContext.defaultParallelism
    waves = 1 + n_bytes // (cores * _MOST_TASK_BYTES)
    return min(1 + n_bytes // _LEAST_TASK_BYTES, waves * cores)


class GroupSizes(NamedTuple):
    """Precomputed group size statistics for a DataFrame.

    Attributes:
        table: Group keys and their ``_rows`` counts, as returned by :func:`count_groups`.
        total: Total row count across all groups.
        largest: Row count of the largest group.
    """

    table: DataFrame
    total: int
    largest: int


def count_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row count per key in a ``_rows`` column."""
    return rows.groupBy(*keys).agg(F.count("*").alias("_rows"))


def measure_groups(rows: DataFrame, keys: list[str]) -> GroupSizes:
    """Count the rows per key and materialize the result for reuse."""
    metric_exprs = {
        "total": "coalesce(sum(_rows), 0)",
        "largest": "coalesce(max(_rows), 0)",
    }
    counts_df, metrics = materialize_with_metrics(
        count_groups(rows, keys), **metric_exprs
    )
    return GroupSizes(counts_df, **metrics)


def find_oversized_groups(sizes: GroupSizes, width: int) -> DataFrame | None:
    """Return the keys of groups too large for one task at ``width`` values per row, or None."""
    block_rows = get_block_rows(sizes.table.sparkSession)
    max_rows = max(block_rows, MOST_BLOCKS_UNSPLIT * block_rows // max(width, 1))
    return (
        sizes.table.where(f"_rows > {max_rows}").drop("_rows")
        if sizes.largest > max_rows
        else None
    )


@dataclass(frozen=True)
class HotGroups:
    """Skewed groups that are too large for a single task.

    Attributes:
        table: Hot keys and their split counts (``_pieces``); at most MAX_PIECES rows.
        piece_rows: Target row count per split.
        prefilter: Pushdown predicate that matches at least every row in the hot groups.
    """

    table: DataFrame
    piece_rows: int
    prefilter: Column


def find_hot_groups(
    rows: DataFrame, keys: list[str], group_sizes: GroupSizes | None = None
) -> HotGroups | None:
    """Detect hot groups from per-key row counts. Return None if there are none.

    Uses ``group_sizes`` if provided; otherwise counts the rows, reading only the key columns.

    A group is hot if it exceeds both the block size and the average rows per task; many large
    groups of similar size are already evenly distributed. Only the MAX_PIECES largest groups are
    checked, since any other holds less than 1 / MAX_PIECES of the rows.
    """
    spark = rows.sparkSession
    block_rows = get_block_rows(spark)
    if group_sizes and group_sizes.largest <= block_rows:
        return None
    counts_df = (group_sizes.table if group_sizes else count_groups(rows, keys)).where(
        f"_rows > {block_rows}"
    )
    largest_groups = counts_df.orderBy(F.desc("_rows")).limit(MAX_PIECES).toArrow()
    if not largest_groups.num_rows:
        return None
    n_tasks = max(
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        _FEWEST_TASKS,
    )
    skew_threshold = min(
        (group_sizes.total if group_sizes else rows.count()) // n_tasks,
        MOST_BLOCKS_UNSPLIT * block_rows,
    )
    hot_groups = largest_groups.filter(pc.field("_rows") > skew_threshold)
    if not hot_groups.num_rows:
        return None
    rows_per_split = max(block_rows, pc.sum(hot_groups["_rows"]).as_py() // MAX_PIECES)
    hot_keys_df = spark.createDataFrame(hot_groups, counts_df.schema).selectExpr(
        *keys, f"CAST(ceil(_rows / {rows_per_split}) AS int) AS _pieces"
    )
    return HotGroups(
        hot_keys_df,
        rows_per_split,
        build_scan_filter(keys[0], hot_groups[keys[0]].unique().to_pylist()),
    )


def build_scan_filter(column: str, values: list) -> Column:
    """Build an IN predicate for a short list of strings, or an always-true predicate otherwise."""
    if len(values) <= MOST_FILTER_VALUES and all(
        isinstance(value, str) for value in values
    ):
        return F.col(column).isin(values)
    return F.lit(True)


def broadcast_join(
    rows: DataFrame, small_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a table with one row per hot group or split, using null-safe equality."""
    key_aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined_df = rows.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)), join_condition, how
    )
    return joined_df.drop(*key_aliases.values())


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a table of any size with few rows per key, salting the hot keys of ``rows``.

    Only ``lookup_df`` rows with hot keys are replicated, once per salt value. ``how`` must be
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    hot_groups = find_hot_groups(rows, on)
    if hot_groups is None:
        return rows.join(lookup_df, on, how)
    # Include the input partition ID in the salt so that duplicate rows are also distributed.
    row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
    n_salts = F.coalesce("_pieces", F.lit(1))
    salted_df = broadcast_join(rows, hot_groups.table, on).withColumn(
        "_salt", F.pmod(row_hash, n_salts).cast("int")
    )
    replicated_df = broadcast_join(lookup_df, hot_groups.table, on).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_pieces")
        .join(replicated_df.drop("_pieces"), [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str = "inner",
    count: int | None = None,
) -> DataFrame:
    """Broadcast join a narrow lookup table, or use :func:`salted_join` if it is too large.

    Pass the lookup table's row count as ``count``, if known, to avoid counting it again.
    """
    if (lookup_df.count() if count is None else count) <= broadcast_rows(
        rows.sparkSession
    ):
        return rows.join(F.broadcast(lookup_df), on, how)
    return salted_join(rows, lookup_df, on, how)
