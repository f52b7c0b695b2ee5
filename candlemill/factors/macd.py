"""MACD, computed from three exponential moving averages (EMAs) over a series' full history.

Each EMA is initialized with the first non-null value and then updated as
``y = (w * y + a * x) / (w + a)``, with ``a = 2 / (span + 1)`` and ``w = (1 - a) ** k`` for a value
k bars after the previous non-null one. A null value leaves the EMA unchanged.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.blocks import Blocks
from candlemill.operators.recurrence import solve_linear, with_states


@dataclass(frozen=True)
class MacdMeans:
    """MACD recurrence, parameterized by the spans of the fast, slow and signal EMAs.

    The state holds the three EMAs and the number of missing closes since the last non-null one.
    """

    fast: int = 12
    slow: int = 26
    signal: int = 9

    inputs = ("close",)

    @property
    def state(self) -> tuple[str, ...]:
        return f"ema_{self.fast}", f"ema_{self.slow}", "_signal", "_idle"

    def advance(
        self, is_start: np.ndarray, seeds: np.ndarray, closes: np.ndarray
    ) -> np.ndarray:
        idx = np.arange(len(closes))
        run_id = np.cumsum(is_start) - 1
        run_start = idx[is_start][run_id]
        is_valid = ~np.isnan(closes)

        last_valid = np.maximum.accumulate(np.where(is_valid, idx, -1))
        gap_size = np.where(
            last_valid >= run_start,
            idx - last_valid,
            idx - run_start + 1 + seeds[run_id, 3],
        )
        elapsed_bars = np.roll(gap_size, 1) + 1
        elapsed_bars[is_start] = seeds[:, 3] + 1

        def compute_ema(
            values: np.ndarray, gain: np.ndarray, seed: np.ndarray
        ) -> np.ndarray:
            decay, offset = 1 - gain, gain * values
            offset[is_start] += decay[is_start] * np.nan_to_num(seed)
            decay[is_start] = 0
            return solve_linear(decay, offset)

        def compute_close_ema(span: int, seed: np.ndarray) -> np.ndarray:
            alpha = _smoothing_factor(span)
            gain = alpha / (np.nan_to_num((1 - alpha) ** elapsed_bars) + alpha)
            return compute_ema(
                np.where(is_valid, closes, 0), np.where(is_valid, gain, 0), seed
            )

        fast = compute_close_ema(self.fast, seeds[:, 0])
        slow = compute_close_ema(self.slow, seeds[:, 1])
        signal = compute_ema(
            fast - slow,
            np.full(len(closes), _smoothing_factor(self.signal)),
            seeds[:, 2],
        )
        states = np.column_stack([fast, slow, signal, gap_size])
        states[np.isnan(gap_size)] = np.nan
        return states

    def summarize(self, closes: np.ndarray) -> np.ndarray:
        """Return the leading NaN count, the first valid close and the affine map for the rest."""
        valid_indices = np.flatnonzero(~np.isnan(closes))
        if not len(valid_indices):
            return np.array([len(closes)], float)
        leading_nans = valid_indices[0]
        remaining_closes = closes[leading_nans + 1 :]
        offset = self._after(np.zeros(4), remaining_closes)
        coefficients = [
            self._after(basis, remaining_closes * 0)[:3] for basis in np.eye(4)[:3]
        ]
        return np.concatenate(
            [[leading_nans, closes[leading_nans]], offset, *coefficients]
        )

    def skip(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        fast, slow, signal, gap_size = state
        leading_nans, macd = summary[0], fast - slow
        signal = (
            macd
            + (signal - macd) * (1 - _smoothing_factor(self.signal)) ** leading_nans
        )
        state = np.array([fast, slow, signal, gap_size + leading_nans])
        if len(summary) == 1:
            return state
        emas = self._after(state, summary[1:2])[:3]
        return summary[2:6] + np.append(emas @ summary[6:].reshape(3, 3), 0)

    def _after(self, state: np.ndarray, closes: np.ndarray) -> np.ndarray:
        if not len(closes):
            return state
        return self.advance(np.arange(len(closes)) == 0, state[np.newaxis], closes)[-1]


def with_macd(
    df: DataFrame,
    blocks: Blocks,
    recurrence: MacdMeans,
    resume_from: Column | None = None,
) -> DataFrame:
    """Add the fast and slow EMAs of ``close``, plus ``macd``, ``macd_signal`` and ``macd_hist``."""
    return with_states(df, blocks, recurrence, resume_from).withColumns(
        macd_lines(recurrence)
    )


def macd_lines(recurrence: MacdMeans) -> dict[str, Column]:
    """Derive the MACD line, signal line and histogram from the state columns."""
    fast, slow, signal, _ = map(F.col, recurrence.state)
    return {
        "macd": fast - slow,
        "macd_signal": signal,
        "macd_hist": fast - slow - signal,
    }


def _smoothing_factor(span: int) -> float:
    return 2 / (span + 1)
