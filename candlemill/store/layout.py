"""Partitioning and bucketing layout of a table's data files.

A folder's path encodes everything needed for partition pruning::

    _change=<version>-<buckets>-<id>/_carried=false/_interval=1day/_bucket=3

The bucket count doubles as a table grows, without triggering a rewrite: an older folder covers
several of the newer buckets, and is split among them the next time its rows are rewritten.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from candlemill.operators.keys import MAX_BUCKETS, partition_sql

BUCKET_BYTES_SETTING = "spark.candlemill.bucketBytes"
SORT_BYTES_SETTING = "spark.candlemill.sortBytes"

LEVELS = {
    "_change": "string",
    "_carried": "string",
    "_interval": "string",
    "_bucket": "int",
}
# Number of added, or of rewritten, folders in a partition at which the next write compacts them.
CROWD = 4
# A task partitioned by series writes a file per interval of its bucket, plus files for any blocks
# of long series.
OPEN_FILES = 64

_NAME = re.compile(r"_change=\d+-(\d+)-\w+/_carried=\w+/_interval=(\w+)/_bucket=(\d+)")


class Partition(NamedTuple):
    """A table partition: one interval and one of ``n_buckets`` hash buckets."""

    interval: str
    bucket: int
    n_buckets: int

    @classmethod
    def of(cls, folder: str) -> "Partition":
        """Parse the partition from a folder path."""
        n_buckets, interval, bucket = _NAME.fullmatch(folder).groups()
        return cls(interval, int(bucket), int(n_buckets))


def estimate_bucket_count(spark: SparkSession, size: int) -> int:
    """Return the power-of-two bucket count needed for ``size`` bytes at the target bucket size."""
    needed = -(-size // int(spark.conf.get(BUCKET_BYTES_SETTING, str(256 << 20))))
    return round_up_bucket_count(needed)


def round_up_bucket_count(needed: int) -> int:
    """Round ``needed`` up to a power of two, capped at ``MAX_BUCKETS``."""
    return min(1 << max(needed - 1, 0).bit_length(), MAX_BUCKETS)


def estimate_range_partitions(spark: SparkSession, size: int) -> int:
    """Return the range partition count for ``size`` stored bytes, which a sort expands tenfold."""
    return -(-size // int(spark.conf.get(SORT_BYTES_SETTING, str(16 << 20))))


def new_commit_folder(version: int, n_buckets: int) -> str:
    """Generate a commit's root folder name. The UUID isolates a retry from a failed attempt."""
    return f"_change={version}-{n_buckets}-{uuid.uuid4().hex}"


def holds_rewritten_rows(folder: str) -> bool:
    """Return whether a folder holds existing rows that its commit rewrote."""
    return "/_carried=true/" in folder


def select_folders_to_compact(folders: Iterable[str]) -> set[str]:
    """Select folders to compact so that no partition has more than ``2 * CROWD`` of them.

    A partition's newly added folders are small and are compacted together. The whole partition is
    rewritten only after several such compactions.
    """
    folders_by_partition = defaultdict(list)
    to_compact = set()
    for folder in folders:
        folders_by_partition[Partition.of(folder)].append(folder)
    for partition_folders in folders_by_partition.values():
        added = [
            folder for folder in partition_folders if not holds_rewritten_rows(folder)
        ]
        if len(partition_folders) - len(added) >= CROWD:
            to_compact.update(partition_folders)
        elif len(added) >= CROWD:
            to_compact.update(added)
    return to_compact


def latest_version_sql(
    versions: Mapping[Partition, int], earliest: int, hashed_by: Sequence[str]
) -> str:
    """Build a SQL expression for the latest version of a row's partition, at least ``earliest``."""
    n_buckets = max((partition.n_buckets for partition in versions), default=1)
    latest_by_interval = defaultdict(lambda: np.full(n_buckets, earliest))
    for partition, version in versions.items():
        covered_versions = latest_by_interval[partition.interval][
            partition.bucket :: partition.n_buckets
        ]
        np.maximum(covered_versions, version, out=covered_versions)
    interval_sql, bucket_sql = partition_sql(hashed_by, n_buckets)
    # One string literal per interval keeps the query plan small regardless of the bucket count.
    cases = " ".join(
        f"WHEN '{interval}' THEN int(split('{' '.join(map(str, bucket_versions))}', ' ')[{bucket_sql}])"
        for interval, bucket_versions in latest_by_interval.items()
    )
    return (
        f"CASE {interval_sql} {cases} ELSE {earliest} END" if cases else str(earliest)
    )


def partition_filter(folders: Iterable[str]) -> str:
    """Build a SQL predicate matching the intervals and buckets of the given folders."""
    buckets_by_interval = defaultdict(set)
    for interval, bucket, _ in map(Partition.of, folders):
        buckets_by_interval[interval].add(str(bucket))
    return " OR ".join(
        f"_interval = '{interval}' AND _bucket IN ({', '.join(sorted(bucket_ids))})"
        for interval, bucket_ids in buckets_by_interval.items()
    )
