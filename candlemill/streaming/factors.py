"""Update the built-in factors incrementally, at a cost proportional to the new bars.

A series' state at a bar holds its recurrence values and the start of the next bar's lookback
window. ``factor_states`` stores it for the last computed bar, so later bars only append factor
rows. ``factor_snapshots`` stores it every N bars, so a late bar rewinds its series only to the
preceding snapshot. A series is computed in full when first seen, and after another job modifies its
partition of the bar or factor table; the states of series in other partitions remain valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.factors.builtin import BUILTIN_INDICATORS, BUILTIN_NAMES, IS_BUILTIN
from candlemill.factors.compute import (
    ResumePoint,
    compute_indicators_in_blocks,
    combine_recurrences,
    to_long,
)
from candlemill.factors.indicators import Indicator, Lookback, Steps
from candlemill.operators.keys import KeySet
from candlemill.operators.recurrence import RunningTotal
from candlemill.operators.skew import measure_groups
from candlemill.plans.catalog import register_builtins
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    FACTOR_SNAPSHOTS,
    FACTOR_STATES,
    FACTOR_VALUES,
    PRICE_VOLUME,
    SERIES_KEY,
)
from candlemill.session import materialize, materialize_with_metrics
from candlemill.store import Commit, Store, Table

SNAPSHOT_BARS_SETTING = "spark.candlemill.snapshotBars"


class _LookbackTracker(Indicator):
    """Tracks each bar's number and the next bar's lookback start, which is null during warm-up."""

    reach = max(indicator.reach for indicator in BUILTIN_INDICATORS)
    recurrence = RunningTotal(("_one",), ("bar_no",))

    def steps(self, lookback: Lookback) -> Steps:
        return [
            {"context_from": lookback.lag("ts", self.reach - 1), "_one": F.lit(1.0)}
        ]


_INDICATORS = (*BUILTIN_INDICATORS, _LookbackTracker())
_RECURRENCE_STATE = combine_recurrences(_INDICATORS).state
_STATE_EXPR = "struct(context_from, last_ts, state)"


def update_factors_incrementally(
    store: Store, affected_series: DataFrame, insert_commit: Commit
) -> None:
    """Update the factors of the affected series after a micro-batch's tagged insert of bars.

    States are committed last, so a replay finds the same pending series and skips completed writes.
    """
    values_table, snapshots_table, states_table = map(
        store.table, (FACTOR_VALUES, FACTOR_SNAPSHOTS, FACTOR_STATES)
    )
    if states_table.find(tag := insert_commit.tag):
        return
    register_builtins(store)
    bars_table = store.table(PRICE_VOLUME)
    epoch = F.concat_ws(
        "/",
        _last_external_write_version(bars_table, tag),
        _last_external_write_version(values_table, tag),
    )
    pending = _find_pending_series(
        states_table, epoch, affected_series, bars_table.written_by(insert_commit)
    )
    if pending.totals["n_late"]:
        pending = _rewind_to_snapshots(pending, snapshots_table)

    is_snapshot = (
        f"bar_no % {int(store.spark.conf.get(SNAPSHOT_BARS_SETTING, '64'))} = 0"
    )
    factors, metrics = materialize_with_metrics(
        _compute_factors_from_state(
            bars_table.read(near=pending, as_of=insert_commit), pending, values_table
        ),
        n_bars="count(*)",
        n_snapshots=f"count_if({is_snapshot})",
    )
    recomputed_series = pending.rows.where("known IS NULL OR is_late")
    recomputed_series = KeySet.of(
        recomputed_series.selectExpr(*SERIES_KEY, "known.last_ts AS kept_until"),
        SERIES_KEY,
    )
    values_table.replace(
        to_long(factors.select(*BAR_KEY, *BUILTIN_NAMES)),
        recomputed_series,
        f"{IS_BUILTIN} AND (ts <= kept_until) IS NOT TRUE",
        tag,
        n_rows=metrics["n_bars"] * len(BUILTIN_NAMES),
        is_laid_out=True,
    )
    bar_states = factors.withColumns(
        {"last_ts": F.col("ts"), "state": F.array(*_RECURRENCE_STATE)}
    )
    if metrics["n_snapshots"] or recomputed_series.count:
        new_snapshots = bar_states.where(is_snapshot)
        is_stale = "(last_ts <= kept_until) IS NOT TRUE"
        snapshots_table.replace(
            new_snapshots, recomputed_series, is_stale, tag, metrics["n_snapshots"]
        )
    latest_states = _latest(bar_states).select(
        *SERIES_KEY, "known.*", epoch.alias("epoch")
    )
    states_table.upsert(latest_states, tag)


def _find_pending_series(
    states_table: Table, epoch: Column, affected_series: DataFrame, new_bars: DataFrame
) -> KeySet:
    """Return the series to update, with ``known`` state, ``first_new`` bar time and ``is_late``."""
    incoming = affected_series.select(SERIES_KEY).unionByName(
        new_bars, allowMissingColumns=True
    )
    series = KeySet.of(
        incoming.groupBy(*SERIES_KEY).agg(F.min("ts").alias("first_new")), SERIES_KEY
    )
    valid_states = series.narrow(states_table.read(near=series)).where(
        F.col("epoch") == epoch
    )
    return _build_key_set_with_metrics(
        series.rows.join(
            valid_states.selectExpr(*SERIES_KEY, f"{_STATE_EXPR} AS known"),
            SERIES_KEY,
            "left",
        )
        .where("known IS NULL OR first_new IS NOT NULL")
        .selectExpr("*", "(first_new < known.last_ts) IS TRUE AS is_late")
    )


def _rewind_to_snapshots(pending: KeySet, snapshots_table: Table) -> KeySet:
    """Rewind each series with a late bar to the last snapshot before it, or else to its start."""
    late_series = KeySet.of(pending.rows.where("is_late").drop("known"), SERIES_KEY)
    prior_snapshots = late_series.join(snapshots_table.read(near=late_series)).where(
        "last_ts < first_new"
    )
    rewound = late_series.rows.join(_latest(prior_snapshots), SERIES_KEY, "left")
    return _build_key_set_with_metrics(
        rewound.unionByName(pending.rows.where("NOT is_late"))
    )


def _build_key_set_with_metrics(pending: DataFrame) -> KeySet:
    earliest = "IF(every(known.context_from IS NOT NULL), string(min(known.context_from)), NULL)"
    return KeySet.of(pending, SERIES_KEY, n_late="count_if(is_late)", earliest=earliest)


def _latest(states: DataFrame) -> DataFrame:
    return states.groupBy(*SERIES_KEY).agg(
        F.expr(f"max_by({_STATE_EXPR}, last_ts) AS known")
    )


def _compute_factors_from_state(
    bars: DataFrame, pending: KeySet, values_table: Table
) -> DataFrame:
    """Compute factors and states for the pending series, from their ``known`` state or in full.

    The output is partitioned for writing to ``values_table``. Stored bars are read and joined once,
    then materialized for reuse in counting rows, splitting long series and computing the factors.
    """
    if start_ts := pending.totals["earliest"]:
        bars = bars.where(F.col("ts") >= F.lit(start_ts).cast("timestamp_ntz"))
    input_bars = pending.join(bars).where("(ts < known.context_from) IS NOT TRUE")
    input_bars = materialize(input_bars.select(*BAR_COLUMNS, "known"))
    group_sizes = measure_groups(input_bars, SERIES_KEY)
    n_partitions = values_table.writing_tasks(
        group_sizes.total * len(BUILTIN_NAMES), pending.count
    )
    resume_point = ResumePoint(F.col("known.last_ts"), F.col("known.state"))
    factors, _ = compute_indicators_in_blocks(
        input_bars, _INDICATORS, resume_point, group_sizes, n_partitions
    )
    return factors.select(
        *BAR_KEY, "context_from", *dict.fromkeys([*BUILTIN_NAMES, *_RECURRENCE_STATE])
    )


def _last_external_write_version(table: Table, tag: str) -> Column:
    """Return the last version before this batch in which another job wrote a series' partition."""
    stream_prefix = tag.rpartition(":")[0]
    batch_commit = table.find(tag)
    return table.last_touched(
        commit
        for commit in table.history()[: batch_commit.version if batch_commit else None]
        if not (commit.is_compaction or (commit.tag or "").startswith(stream_prefix))
    )
