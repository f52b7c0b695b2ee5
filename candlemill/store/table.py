"""A partitioned Parquet table with atomic commits.

A job that fails mid-write leaves partial output behind, so every write first creates new folders
under ``<table>/rows`` and then lists them in a small numbered file under ``<table>/commits``.

Replacing rows is copy-on-write: the affected partitions are rewritten with their retained rows,
and the commit swaps them in. A read therefore lists only live files, and a read by key only those
in the keys' partitions. Files are never modified or deleted, and a table has one writer at a time.
"""

import json
from collections.abc import Collection, Iterable
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.keys import OTHER_INTERVALS, KeySet, partition_sql
from candlemill.operators.skew import lookup_join
from candlemill.operators.timeline import RangeSet, is_between
from candlemill.schemas import TableSpec, to_ddl
from candlemill.session import materialize_with_count, open_files
from candlemill.store import layout
from candlemill.store.files import Folder

_PARTITION_COLUMNS = list(layout.LEVELS)[1:]
_COMPACTION_PREFIX = "compaction:"
# Most of a store's bytes are computed doubles, which Spark's default codec does not compress.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Commit:
    """An entry in a table's commit log.

    Attributes:
        version: Zero-based position in the table's history.
        size: Table size in bytes after the commit.
        buckets: Number of buckets per interval used for the write.
        restarts: Whether the commit supersedes all earlier data.
        tag: Idempotency key of the job step. A step whose tag is already committed is skipped.
        rows: Number of new rows written.
        added: Folders containing the new rows.
        swapped: Existing folders that the commit supersedes.
        carried: Folders containing the rows retained from the superseded folders.
        adopted: Path of the seed Parquet files registered in place.
        fill: Default values for columns missing from the seed files.
    """

    version: int
    size: int
    buckets: int = 1
    restarts: bool = False
    tag: str | None = None
    rows: int = 0
    added: list[str] = field(default_factory=list)
    swapped: list[str] = field(default_factory=list)
    carried: list[str] = field(default_factory=list)
    adopted: str | None = None
    fill: dict[str, str] = field(default_factory=dict)

    @property
    def is_compaction(self) -> bool:
        """Whether the commit only compacted files, leaving the data unchanged."""
        return (self.tag or "").startswith(_COMPACTION_PREFIX)


class _Contents(NamedTuple):
    """A set of data folders, plus the commit that references any seed files."""

    folders: frozenset[str] = frozenset()
    seed: Commit | None = None

    def after(self, commit: Commit) -> "_Contents":
        folders, seed = self
        if commit.restarts:
            folders = frozenset()
            seed = commit if commit.adopted else None
        retained = folders.difference(commit.swapped)
        return _Contents(retained.union(commit.added, commit.carried), seed)

    def near(self, keys: KeySet) -> "_Contents":
        matching = (
            folder
            for folder in self.folders
            if keys.touches(*layout.Partition.of(folder))
        )
        return _Contents(frozenset(matching), self.seed if keys.count else None)


class Table:
    """Reads and writes one table. Get an instance from :meth:`candlemill.store.Store.table`.

    The bucket count depends on table size, so writing to a bucketed table needs an approximate row
    count. Unless the caller passes ``n_rows``, the input is materialized and counted first.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._columns = {**spec.columns, **spec.provenance}
        self._log = Folder(spark, f"{path}/commits")
        self._rows = Folder(spark, f"{path}/rows")
        self._history: list[Commit] = []
        self._latest = _Contents()

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        while self._log.has(name := _commit_file_name(len(self._history))):
            self._remember(Commit(**json.loads(self._log.read_text(name))))
        return list(self._history)

    def find(self, tag: str | None) -> Commit | None:
        """Return the commit with the given tag, if any."""
        return next(
            (commit for commit in self.history() if tag and commit.tag == tag), None
        )

    def read(
        self,
        *,
        near: KeySet | None = None,
        as_of: Commit | None = None,
        provenance: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the table. Later commits don't affect the returned DataFrame.

        Args:
            near: Prune to the partitions of these keys, which must be hashed by the table's bucket
                columns. Seed files are unpartitioned and are read for any non-empty key set.
            as_of: Read the table as it was right after this commit.
            provenance: Include the columns that record where a row came from.
        """
        if near and near.hashed_by != self.spec.bucketed_by:
            raise ValueError(f"{self.spec.name} is not bucketed by {near.hashed_by}")
        snapshot = self._live(as_of)
        return self._scan(
            *(snapshot.near(near) if near else snapshot),
            provenance,
            is_pruned=bool(near),
        )

    def written_by(self, *commits: Commit, provenance: bool = False) -> DataFrame:
        """Read the rows added by the given commits."""
        folders = [folder for commit in commits for folder in commit.added]
        return self._scan(folders, provenance=provenance)

    def last_touched(self, commits: Iterable[Commit]) -> Column:
        """Return a column with the latest version in ``commits`` that modified a row's partition.

        An overwrite and the first replacement of seed files count as modifying every partition.
        """
        versions, base_version = {}, 0
        for commit in commits:
            if commit.restarts:
                versions, base_version = {}, commit.version
            else:
                changed_partitions = map(
                    layout.Partition.of, commit.added + commit.swapped
                )
                versions.update(dict.fromkeys(changed_partitions, commit.version))
        return F.expr(
            layout.latest_version_sql(versions, base_version, self.spec.bucketed_by)
        )

    def keys_near(self, incoming: KeySet) -> DataFrame:
        """Find existing keys that may match a key set from :meth:`measured`, without a shuffle."""
        *series_cols, last_key_col = incoming.on
        existing_keys = self.read(near=incoming).select(incoming.on)
        if last_key_col == "ts" and incoming.fits_broadcast:
            existing_keys = existing_keys.where(is_between(**incoming.totals))
        elif last_key_col == "ts":
            point_ranges = incoming.rows.selectExpr(
                *series_cols, "ts AS start_ts", "ts AS end_ts"
            )
            existing_keys = RangeSet.of(point_ranges, series_cols).narrow(existing_keys)
        return incoming.narrow(existing_keys)

    def measured(self, rows: DataFrame | KeySet) -> KeySet:
        """Materialize rows with unique keys as a ``KeySet`` with statistics, unless already one."""
        if isinstance(rows, KeySet):
            return rows
        ts_bounds = {"earliest": "string(min(ts))", "latest": "string(max(ts))"}
        metrics = ts_bounds if "ts" in self.spec.key else {}
        return KeySet.of(
            self._typed(rows), self.spec.key, self.spec.bucketed_by, **metrics
        )

    def writing_tasks(self, n_rows: int, n_series: int) -> int:
        """Return the partition count that aligns a shuffle by series with the table's buckets.

        Shuffling and bucketing use the same hash, so a multiple of the bucket count gives each task
        a single bucket. With fewer series than buckets, about one task per series is enough.
        """
        min_buckets = layout.estimate_bucket_count(
            self.spark, n_rows * self.spec.row_bytes
        )
        n_buckets = self._buckets_after(self.history()[-1], n_rows)
        step = min(n_buckets, layout.round_up_bucket_count(max(n_series, min_buckets)))
        return step * -(-self.spark.sparkContext.defaultParallelism // step)

    def create(self) -> Commit:
        """Initialize an empty table."""
        return self._commit(size=0, restarts=True)

    def adopt(self, path: str) -> Commit:
        """Seed the table from existing Parquet files without copying or modifying them.

        Columns missing from the files are filled with their declared defaults, if any.
        """
        source_cols = (
            self.spark.read.parquet(path).columns if self.spec.defaults else []
        )
        defaults = {
            name: value
            for name, value in self.spec.defaults.items()
            if name not in source_cols
        }
        size = Folder(self.spark, path).size(".")
        return self._commit(size=size, restarts=True, adopted=path, fill=defaults)

    def append(
        self, rows: DataFrame, tag: str | None = None, n_rows: int | None = None
    ) -> Commit:
        """Append rows, matching columns by name."""
        if existing_commit := self.find(tag):
            return existing_commit
        to_compact = _Contents(
            frozenset(layout.select_folders_to_compact(self._latest.folders))
        )
        retained_df = self._scan(*to_compact) if to_compact.folders else None
        return self._write(rows, n_rows, tag, to_compact, retained_df)

    def overwrite(
        self, rows: DataFrame, tag: str | None = None, n_rows: int | None = None
    ) -> Commit:
        """Overwrite the whole table. ``rows`` may be derived from the table itself."""
        return self.find(tag) or self._write(rows, n_rows, tag)

    def insert_new(self, rows: DataFrame | KeySet, tag: str | None = None) -> Commit:
        """Insert only the rows whose key is not in the table yet. Input keys must be unique."""
        if existing_commit := self.find(tag):
            return existing_commit
        incoming = self.measured(rows)
        new_rows = incoming.rows
        if any(self._latest.near(incoming)):
            new_rows = new_rows.join(self.keys_near(incoming), incoming.on, "left_anti")
        return self.append(new_rows, tag, incoming.count)

    def replace(
        self,
        rows: DataFrame,
        keys: DataFrame | KeySet,
        condition: str = "true",
        tag: str | None = None,
        n_rows: int | None = None,
        is_laid_out: bool = False,
    ) -> Commit:
        """Atomically delete the rows matching both ``keys`` and ``condition``, and insert ``rows``.

        ``keys`` holds distinct values for a subset of the table's columns, plus any extra columns
        that ``condition`` references. If it lacks the bucket columns, the table is scanned to find
        the affected partitions. Seed files are unpartitioned, so the first replacement rewrites
        all of their retained rows.

        Set ``is_laid_out`` if ``rows`` is already shuffled by series into :meth:`writing_tasks`
        partitions; it is then written without another shuffle or a sort.
        """
        if existing_commit := self.find(tag):
            return existing_commit
        bucket_cols = self.spec.bucketed_by
        if not isinstance(keys, KeySet):
            join_cols = [name for name in keys.columns if name in self._columns]
            typed_keys = keys.withColumns(
                {name: F.col(name).cast(self._columns[name]) for name in join_cols}
            )
            keys = KeySet.of(
                typed_keys,
                join_cols,
                bucket_cols if set(bucket_cols) <= set(join_cols) else (),
            )
        pruning_keys = keys
        if keys.hashed_by != bucket_cols:
            candidates = keys.narrow(
                self.read(provenance=True).select(*{*bucket_cols, *keys.on})
            ).distinct()
            pruning_keys = KeySet.of(
                keys.join(candidates, "left_semi").select(*bucket_cols).distinct(),
                bucket_cols,
            )
        affected_folders, seed = self._latest.near(pruning_keys)
        folders = self._latest.folders
        superseded = _Contents(
            (
                folders
                if seed
                else affected_folders | layout.select_folders_to_compact(folders)
            ),
            seed,
        )
        if not any(superseded):
            return self._write(rows, n_rows, tag, superseded, None, is_laid_out)
        flagged_keys = keys.rows.drop(*self._columns.keys() - keys.on).withColumn(
            "_hit", F.lit(True)
        )
        joined_df = lookup_join(
            self._scan(*superseded), flagged_keys, keys.on, "left", keys.count
        )
        retained_df = joined_df.where(f"(_hit AND ({condition})) IS NOT TRUE")
        return self._write(rows, n_rows, tag, superseded, retained_df, is_laid_out)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> Commit:
        """Insert rows, replacing existing rows with the same key. Input keys must be unique."""
        if existing_commit := self.find(tag):
            return existing_commit
        incoming = self.measured(rows)
        return self.replace(incoming.rows, incoming, tag=tag, n_rows=incoming.count)

    def delete(self, keys: DataFrame | KeySet, tag: str | None = None) -> Commit:
        """Delete the rows that match ``keys``. See :meth:`replace` for the key format."""
        return self.replace(self._scan([]), keys, tag=tag, n_rows=0)

    def compact(self) -> Commit:
        """Rewrite the table into a few files sorted by key, rebucketed for its current size."""
        rows = self.read(provenance=True)
        return self.overwrite(
            rows, f"{_COMPACTION_PREFIX}{len(self._history)}", rows.count()
        )

    def live_folders(self) -> list[str]:
        """List the data folders of the current version, excluding seed files."""
        return [f"{self.path}/rows/{folder}" for folder in sorted(self._live().folders)]

    def superseded_folders(self) -> list[str]:
        """List the folders referenced only by old versions, which a retention policy can expire."""
        all_folders = {
            folder
            for commit in self.history()
            for folder in commit.added + commit.carried
        }
        return [
            f"{self.path}/rows/{folder}"
            for folder in sorted(all_folders - self._latest.folders)
        ]

    def _live(self, as_of: Commit | None = None) -> _Contents:
        history = self.history()
        if as_of is None or as_of.version == history[-1].version:
            return self._latest
        return reduce(_Contents.after, history[: as_of.version + 1], _Contents())

    def _scan(
        self,
        folders: Collection[str],
        seed: Commit | None = None,
        provenance: bool = True,
        is_pruned: bool = False,
    ) -> DataFrame:
        def read_folders(is_other_interval: bool) -> list[DataFrame]:
            names = sorted(
                name
                for name in folders
                if (f"={OTHER_INTERVALS}/" in name) == is_other_interval
            )
            if not names:
                return []
            reader = self.spark.read.schema(to_ddl({**self._columns, **layout.LEVELS}))
            rows = reader.option("basePath", base_path).parquet(
                *(f"{base_path}/{name}" for name in names)
            )
            return [rows.where(layout.partition_filter(names)) if is_pruned else rows]

        base_path = f"{self.path}/rows"
        # Derive the interval from the partition column so that filters on it prune partitions.
        dfs = [
            rows.withColumn("bar_interval", F.col("_interval"))
            for rows in read_folders(False)
        ]
        dfs += read_folders(True)
        if seed:
            rows = self.spark.read.schema(to_ddl(self._columns)).parquet(seed.adopted)
            dfs.append(
                rows.withColumns(
                    {name: F.lit(value) for name, value in seed.fill.items()}
                )
            )
        if not dfs:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self._columns.items()
            )
            dfs = [self.spark.range(0).selectExpr(*null_exprs).limit(0)]
        columns = list(self._columns if provenance else self.spec.columns)
        return reduce(DataFrame.union, (df.selectExpr(*columns) for df in dfs))

    def _typed(self, rows: DataFrame) -> DataFrame:
        source_cols = [*self.spec.columns, *rows.columns]
        return rows.selectExpr(
            *(
                f"CAST({f'`{name}`' if name in source_cols else 'NULL'} AS {dtype}) AS `{name}`"
                for name, dtype in self._columns.items()
            )
        )

    def _write(
        self,
        rows: DataFrame,
        n_rows: int | None,
        tag: str | None,
        superseded: _Contents | None = None,
        retained_df: DataFrame | None = None,
        is_laid_out: bool = False,
    ) -> Commit:
        """Commit ``rows`` and ``retained_df``, replacing ``superseded`` (all data if None)."""
        if n_rows is None and self.spec.bucketed_by:
            rows, n_rows = materialize_with_count(rows)
        base_commit = Commit(0, size=0) if superseded is None else self._history[-1]
        n_buckets = self._buckets_after(base_commit, n_rows)
        is_full_rewrite = superseded is None or superseded.seed is not None
        removed_folders = [] if is_full_rewrite else sorted(superseded.folders)
        unchanged_bytes = (
            0
            if is_full_rewrite
            else base_commit.size - sum(map(self._rows.size, removed_folders))
        )

        output_df = self._placed(rows, n_buckets, is_carried=False)
        if not is_laid_out:
            output_df = self._gathered(output_df, (n_rows or 0) * self.spec.row_bytes)
        # Count rows in the write stage, where retried tasks are not double-counted.
        output_df = output_df.observe(
            observation := Observation(), F.count("*").alias("rows")
        )
        if retained_df is not None:
            rewritten_df = self._placed(retained_df, n_buckets, is_carried=True)
            rewritten_df = self._gathered(
                rewritten_df, base_commit.size - unchanged_bytes
            )
            output_df = output_df.union(
                self._sorted(rewritten_df) if is_laid_out else rewritten_df
            )
        # Sort after the union: the writer would re-sort it even if both inputs were sorted.
        output_df = output_df if is_laid_out else self._sorted(output_df)
        commit_folder = layout.new_commit_folder(len(self._history), n_buckets)
        with (
            open_files(output_df.sparkSession, layout.OPEN_FILES)
            if is_laid_out
            else nullcontext()
        ):
            writer = output_df.write.partitionBy(*_PARTITION_COLUMNS)
            writer.parquet(
                f"{self.path}/rows/{commit_folder}", compression=_COMPRESSION
            )

        folders = self._rows.names(f"{commit_folder}/*/*/*")
        return self._commit(
            size=unchanged_bytes + self._rows.size(commit_folder),
            buckets=n_buckets,
            restarts=is_full_rewrite,
            tag=tag,
            rows=observation.get["rows"],
            added=[
                folder for folder in folders if not layout.holds_rewritten_rows(folder)
            ],
            swapped=removed_folders,
            carried=[
                folder for folder in folders if layout.holds_rewritten_rows(folder)
            ],
        )

    def _buckets_after(self, base_commit: Commit, n_rows: int | None) -> int:
        estimated_bytes = (
            base_commit.size + n_rows * self.spec.row_bytes
            if self.spec.bucketed_by
            else 0
        )
        return max(
            base_commit.buckets,
            layout.estimate_bucket_count(self.spark, estimated_bytes),
        )

    def _placed(self, rows: DataFrame, n_buckets: int, is_carried: bool) -> DataFrame:
        """Cast rows to the table schema and add the partition columns."""
        exprs = str(is_carried), *partition_sql(self.spec.bucketed_by, n_buckets)
        return self._typed(rows).selectExpr(
            "*", *map(" AS ".join, zip(exprs, _PARTITION_COLUMNS))
        )

    def _gathered(self, df: DataFrame, estimated_bytes: int) -> DataFrame:
        """Repartition a bucketed table's rows for writing, splitting large partitions over tasks."""
        if not self.spec.bucketed_by:
            return df
        if (
            n_ranges := layout.estimate_range_partitions(self.spark, estimated_bytes)
        ) <= 1:
            return df.hint("rebalance", *_PARTITION_COLUMNS)
        # The input partition ID is the final tiebreaker, so a skewed key can be split too.
        range_cols = *_PARTITION_COLUMNS, *self.spec.key, F.spark_partition_id()
        n_partitions = max(n_ranges, self.spark.sparkContext.defaultParallelism)
        return df.repartitionByRange(n_partitions, *range_cols)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*_PARTITION_COLUMNS, *self.spec.key)

    def _commit(self, **commit_fields) -> Commit:
        commit = Commit(len(self._history), **commit_fields)
        self._log.create_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        self._remember(commit)
        return commit

    def _remember(self, commit: Commit) -> None:
        self._history.append(commit)
        self._latest = self._latest.after(commit)


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
