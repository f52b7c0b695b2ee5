"""Recurrences over ordered groups of any size.

In a recurrence, each row's state depends on the previous state, which window functions cannot
express. Hot groups are processed as a parallel prefix scan: each block is reduced to a small
summary, the summaries are scanned to find each block's initial state, and all blocks are then
computed in parallel from those states. Groups that are not split need only the last pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from candlemill.operators.blocks import BLOCK, Blocks, running_sum
from candlemill.operators.skew import broadcast_join

_DOUBLE_ARRAY_TYPE = ArrayType(DoubleType())


class Recurrence(Protocol):
    """A recurrence's state transitions. A state is a float vector, all NaN before a group starts.

    Attributes:
        inputs: Input column names. Each column is passed as an array after the named arguments.
        state: The output column name for each element of the state.
    """

    inputs: Sequence[str]
    state: Sequence[str]

    def advance(
        self, is_start: np.ndarray, seeds: np.ndarray, *inputs: np.ndarray
    ) -> np.ndarray:
        """Compute the state after each row for a batch of concatenated segments.

        ``is_start`` marks each segment's first row; ``seeds`` holds each segment's initial state.
        """

    def summarize(self, *inputs: np.ndarray) -> np.ndarray:
        """Reduce a block of rows to a state transition summary that :meth:`skip` can apply."""

    def skip(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        """Return a block's final state, given its initial state and its summary."""


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of one input, treating missing values as zero."""

    inputs: tuple[str]
    state: tuple[str]

    def advance(
        self, is_start: np.ndarray, seeds: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        increments = np.nan_to_num(values)
        increments[is_start] += np.nan_to_num(seeds[:, 0])
        segments = np.split(increments, np.flatnonzero(is_start)[1:])
        return np.concatenate([segment.cumsum() for segment in segments])[:, np.newaxis]

    def summarize(self, values: np.ndarray) -> np.ndarray:
        return np.nansum(values, keepdims=True)

    def skip(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        return np.nan_to_num(state) + summary


@dataclass(frozen=True)
class DecayingTotal:
    """A decayed sum over (decay, value) inputs: ``total = decay * total + value`` at each row."""

    inputs: tuple[str, str]
    state: tuple[str]

    def advance(
        self,
        is_start: np.ndarray,
        seeds: np.ndarray,
        decay: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        increments = values.copy()
        increments[is_start] += decay[is_start] * np.nan_to_num(seeds[:, 0])
        return solve_linear(np.where(is_start, 0, decay), increments)[:, np.newaxis]

    def summarize(self, decay: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.array([decay.prod(), solve_linear(decay.copy(), values.copy())[-1]])

    def skip(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        return np.nan_to_num(state) * summary[0] + summary[1]


def solve_linear(decay: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = decay[i] * y[i - 1] + increments[i]`` in place by recursive doubling."""
    stride = 1
    while decay[stride:].any():
        increments[stride:] += decay[stride:] * increments[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return increments


@dataclass(frozen=True)
class Jointly:
    """A composite of recurrences that share their passes. Columns are in the order of ``parts``."""

    parts: Sequence[Recurrence]
    inputs: Sequence[str]
    state: Sequence[str]

    @classmethod
    def of(cls, parts: Sequence[Recurrence]) -> "Jointly":
        """Combine recurrences, keeping their input and state column names."""
        inputs = [name for part in parts for name in part.inputs]
        return cls(parts, inputs, [name for part in parts for name in part.state])

    def advance(
        self, is_start: np.ndarray, seeds: np.ndarray, *inputs: np.ndarray
    ) -> np.ndarray:
        return np.hstack(
            [
                part.advance(is_start, seeds[:, state_idx], *inputs[input_idx])
                for part, input_idx, state_idx in self._shares()
            ]
        )

    def summarize(self, *inputs: np.ndarray) -> np.ndarray:
        summaries = [
            part.summarize(*inputs[input_idx]) for part, input_idx, _ in self._shares()
        ]
        return np.concatenate(
            [np.cumsum([len(summary) for summary in summaries]), *summaries]
        )

    def skip(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        end_offsets, flat_summaries = np.split(summary, [len(self.parts)])
        pairs = zip(self._shares(), np.split(flat_summaries, end_offsets.astype(int)))
        return np.concatenate(
            [
                part.skip(state[state_idx], part_summary)
                for (part, _, state_idx), part_summary in pairs
            ]
        )

    def _shares(self) -> Iterator[tuple[Recurrence, slice, slice]]:
        input_idx = state_idx = slice(0)
        for part in self.parts:
            input_idx = slice(input_idx.stop, input_idx.stop + len(part.inputs))
            state_idx = slice(state_idx.stop, state_idx.stop + len(part.state))
            yield part, input_idx, state_idx


def with_joint_states(
    df: DataFrame, blocks: Blocks, joint: Jointly, initial_state: Column | None = None
) -> DataFrame:
    """Like :func:`with_states`, but use a window, not a UDF, if all parts are unseeded running sums."""
    if initial_state is None and all(
        isinstance(part, RunningTotal) for part in joint.parts
    ):
        totals = (running_sum(F.coalesce(name, F.lit(0.0))) for name in joint.inputs)
        return (
            blocks.accumulate(df, **dict(zip(joint.state, totals)))
            if joint.parts
            else df
        )
    return with_states(df, blocks, joint, initial_state)


def with_states(
    df: DataFrame,
    blocks: Blocks,
    recurrence: Recurrence,
    initial_state: Column | None = None,
) -> DataFrame:
    """Add the state after each row as columns, converting NaN to null.

    Args:
        df: Rows assigned to ``blocks`` and trimmed.
        blocks: The plan for splitting groups into blocks.
        recurrence: The recurrence to evaluate.
        initial_state: Each group's state before these rows, as an array; null for a new group.
    """
    # An empty array means no seed: Spark's Arrow writer takes quadratic time on runs of null arrays.
    seed = F.array() if initial_state is None else F.coalesce(initial_state, F.array())
    is_start = F.row_number().over(blocks.window) == 1
    df = df.withColumns({"_seed": seed.cast(_DOUBLE_ARRAY_TYPE), "_opens": is_start})
    if blocks.is_split:
        start_states = _compute_block_start_states(
            blocks.split_rows(df), blocks, recurrence
        )
        df = broadcast_join(df, start_states, blocks.block_keys)
        df = df.withColumn("_seed", F.coalesce("_start", "_seed")).drop("_start")

    state_type = StructType(
        [StructField(name, DoubleType()) for name in recurrence.state]
    )

    @F.arrow_udf(state_type)
    def compute_states(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        last_state = None
        for block_seeds, *inputs in batches:
            is_start = _to_numpy(block_seeds.value_lengths()) > 0
            seeds = _to_numpy(block_seeds.flatten()).reshape(-1, len(recurrence.state))
            if not is_start[0]:
                is_start[0], seeds = True, np.vstack([last_state, seeds])
            states = recurrence.advance(is_start, seeds, *map(_to_numpy, inputs))
            last_state = states[-1]
            columns = [pa.array(values, from_pandas=True) for values in states.T]
            yield pa.StructArray.from_arrays(columns, names=recurrence.state)

    # Only the inputs are serialized to Python, regardless of row width. Marking the UDF as
    # nondeterministic keeps the optimizer from pushing down filters or dropping the sort below it.
    state = compute_states.asNondeterministic()("_seed", *recurrence.inputs)
    default_seed = F.array_repeat(F.lit(np.nan), len(recurrence.state))
    block_seed = (
        F.when(~F.col("_opens"), F.array())
        .when(F.size("_seed") == 0, default_seed)
        .otherwise(F.col("_seed"))
    )
    sorted_df = blocks.laid_out(df.withColumn("_seed", block_seed).drop("_opens"))
    return (
        sorted_df.withColumn("_state", state)
        .select("*", "_state.*")
        .drop("_seed", "_state")
    )


def _compute_block_start_states(
    df: DataFrame, blocks: Blocks, recurrence: Recurrence
) -> DataFrame:
    """Return one row per block of each split group, with its initial state as ``_start``."""
    block_keys = blocks.block_keys
    order = [(name, "ascending") for name in blocks.order]

    def summarize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(order)
        summary = recurrence.summarize(
            *(_to_numpy(block[name]) for name in recurrence.inputs)
        )
        first_row = block.select([*block_keys, "_seed"]).slice(0, 1)
        return first_row.append_column("_summary", pa.array([summary]))

    def scan_summaries(group: pa.Table) -> pa.Table:
        group = group.sort_by(BLOCK)
        states = [
            np.array(
                group["_seed"][0].as_py() or [np.nan] * len(recurrence.state), float
            )
        ]
        for summary in group["_summary"].to_pylist()[:-1]:
            states.append(recurrence.skip(states[-1], np.array(summary, float)))
        return group.select(block_keys).append_column("_start", pa.array(states))

    def build_schema(*array_columns: str) -> StructType:
        array_fields = [StructField(name, _DOUBLE_ARRAY_TYPE) for name in array_columns]
        return StructType([*df.select(block_keys).schema, *array_fields])

    return (
        df.select(
            *dict.fromkeys([*block_keys, *blocks.order, *recurrence.inputs, "_seed"])
        )
        .groupBy(*block_keys)
        .applyInArrow(summarize_block, build_schema("_seed", "_summary"))
        .groupBy(*blocks.keys)
        .applyInArrow(scan_summaries, build_schema("_start"))
    )


def _to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
