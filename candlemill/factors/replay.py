"""Replay a catalog edit log in parallel across factor names, preserving sequential semantics.

Prunes are the only edits that affect multiple factors, and the prunes between two edits of a
factor reduce to their maximum threshold. Given that threshold, each factor's edits form an
independent recurrence.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import nan_to_null
from candlemill.operators.blocks import Blocks
from candlemill.operators.recurrence import with_states
from candlemill.schemas import FACTOR_MASTER
from candlemill.session import materialize

# A slice's prunes are sent to every task, so longer logs are replayed one slice at a time.
PRUNES_PER_SLICE = 100_000

_LOG_START, _LOG_END = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class ReplayedSlice:
    """The result of replaying a prefix of the edit log.

    Attributes:
        last_seq: Sequence number of the last edit replayed.
        catalog: The catalog after that edit.
        refused: The rejected registrations, with the reason in ``outcome``.
    """

    last_seq: int
    catalog: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class _ScoreState:
    """Recurrence that tracks a factor's score through its edits and the prunes following each.

    The score is NaN while the factor is absent, and infinite while it is unscored, so unscored
    factors are never pruned.
    """

    prune_seqs: np.ndarray
    thresholds: np.ndarray

    inputs = ("registers", "offered", "edit_seq", "next_seq")
    state = ("score", "applied")

    def advance(
        self, start_flags, seeds, register_flags, new_scores, seqs, next_seqs
    ) -> np.ndarray:
        max_thresholds = self._greatest_threshold(seqs, next_seqs)
        initial_scores = iter(seeds[:, 0].tolist())
        score = np.nan
        states = []
        columns = (
            column.tolist()
            for column in (start_flags, register_flags, new_scores, max_thresholds)
        )
        for is_first, is_register, new_score, threshold in zip(*columns, strict=True):
            if is_first:
                score = next(initial_scores)
            applied = is_register == math.isnan(score)
            if applied:
                score = new_score
            if score < threshold:
                score = np.nan
            states.append((score, applied))
        return np.array(states, float)

    def summarize(self, register_flags, new_scores, seqs, next_seqs) -> np.ndarray:
        """Summarize a block as a registrations-only flag, score breakpoints and final scores.

        The initial score only determines which prune removes the factor before the block sets a
        new score, so it is enough to simulate one score per increase in the maximum threshold.
        """
        max_thresholds = self._greatest_threshold(seqs, next_seqs)
        before_first_update = np.logical_and.accumulate(register_flags)
        breakpoints = np.unique(
            np.append(
                np.maximum.accumulate(max_thresholds[before_first_update]), -np.inf
            )
        )
        scores = np.append(np.nan, breakpoints)
        for is_register, new_score, threshold in zip(
            register_flags, new_scores, max_thresholds, strict=True
        ):
            scores[np.isnan(scores) == is_register] = new_score
            scores[scores < threshold] = np.nan
        return np.concatenate([[before_first_update[-1]], breakpoints, scores])

    def skip(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        only_registrations, breakpoints, final_scores = np.split(
            summary, [1, len(summary) // 2]
        )
        bucket = np.count_nonzero(breakpoints <= state[0])
        return (
            state
            if only_registrations and bucket == len(breakpoints)
            else np.array([final_scores[bucket], 0])
        )

    @cached_property
    def _maxima(self) -> np.ndarray:
        """Sparse table: entry (k, i) is the maximum of the 2**k thresholds starting at prune i."""
        rows = [np.append(self.thresholds, -np.inf)]
        for level in range(len(self.thresholds).bit_length()):
            rows.append(np.maximum(rows[-1], np.roll(rows[-1], -(1 << level))))
        return np.array(rows)

    def _greatest_threshold(
        self, start_seqs: np.ndarray, end_seqs: np.ndarray
    ) -> np.ndarray:
        start, end = np.searchsorted(self.prune_seqs, [start_seqs, end_seqs], "right")
        level = np.log2(np.maximum(end - start, 1)).astype(int)
        range_max = np.maximum(
            self._maxima[level, start], self._maxima[level, end - (1 << level)]
        )
        return np.where(end > start, range_max, -np.inf)


def replay_slice(
    catalog: DataFrame, edits: DataFrame, prunes_per_slice: int = PRUNES_PER_SLICE
) -> ReplayedSlice | None:
    """Replay edits up to the prune limit or the end of the log. Return None if the log is empty.

    ``register`` adds a factor unless its name is null or already exists. ``set_sharpe`` updates
    an existing factor's score. ``prune`` deletes all factors that score below its ``sharpe``.
    """
    edits = edits.withColumn("sharpe", nan_to_null("sharpe"))
    valid_prunes = edits.where("edit_kind = 'prune' AND sharpe IS NOT NULL")
    earliest_prunes = valid_prunes.orderBy("edit_seq").limit(prunes_per_slice)
    prunes = earliest_prunes.select("edit_seq", "sharpe").toArrow()
    if prunes.num_rows == prunes_per_slice:
        last_seq = prunes["edit_seq"][-1].as_py()
    elif (last_seq := edits.agg(F.max("edit_seq")).first()[0]) is None:
        return None
    edits = edits.where(F.col("edit_seq") <= last_seq)

    events = _build_factor_events(catalog, edits)
    blocks = Blocks.plan(events, ["factor_name"], ["edit_seq"], after=1)
    events_with_next_seq = blocks.assign(events).withColumn(
        "next_seq", F.lead("edit_seq", 1, _LOG_END).over(blocks.window)
    )
    recurrence = _ScoreState(prunes["edit_seq"].to_numpy(), prunes["sharpe"].to_numpy())
    outcomes = materialize(
        with_states(blocks.trim(events_with_next_seq), blocks, recurrence)
    )

    final_states = outcomes.groupBy("factor_name").agg(
        F.expr("max_by(score IS NOT NULL, edit_seq) AS present"),
        F.expr("max_by(entry, IF(registers AND applied = 1, edit_seq, NULL)) AS entry"),
        F.expr("max_by(sharpe, IF(applied = 1, edit_seq, NULL)) AS historical_sharpe"),
    )
    duplicates = outcomes.where("registers AND applied = 0").select(
        "edit_seq", "factor_name"
    )
    unnamed = edits.where("edit_kind = 'register' AND factor_name IS NULL").select(
        duplicates.columns
    )
    return ReplayedSlice(
        last_seq,
        final_states.where("present")
        .select("*", "entry.*")
        .select(*FACTOR_MASTER.columns),
        duplicates.union(unnamed).selectExpr(
            "*", "nvl2(factor_name, 'taken', 'no_name') AS outcome"
        ),
    )


def _build_factor_events(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Union the per-factor edits with the catalog's rows, treated as initial registrations."""
    catalog_events = catalog.select(
        F.lit(_LOG_START).alias("edit_seq"),
        F.lit("register").alias("edit_kind"),
        "factor_name",
        "factor_formula",
        F.col("generation_time").alias("edited_at"),
        nan_to_null("historical_sharpe").alias("sharpe"),
    )
    factor_edits = edits.where(
        "factor_name IS NOT NULL AND edit_kind IN ('register', 'set_sharpe')"
    )
    return catalog_events.unionByName(factor_edits).selectExpr(
        "factor_name",
        "edit_seq",
        "edit_kind = 'register' AS registers",
        "sharpe",
        "coalesce(sharpe, double('inf')) AS offered",
        "struct(factor_formula, edited_at AS generation_time) AS entry",
    )
