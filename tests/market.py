"""Small synthetic market dataset with known signals and edge cases for estimator and model tests."""

import math
from datetime import timedelta
from pathlib import Path

import numpy as np

from tests.helpers import at, write_tables

TICKERS, DAYS = 24, 200


def write_synthetic_market(folder: Path) -> str:
    """Write daily bars with per-ticker volatility and two factors that predict next-day returns."""
    rng = np.random.default_rng(11)
    bars, factor_rows = [], []
    for ticker_index in range(TICKERS):
        flow_tilt, crowd_heat, noise = rng.normal(size=(3, DAYS))
        volatility = 0.004 * 1.1**ticker_index
        closes = 50 * np.cumprod(
            1 + volatility * (0.5 * np.roll(flow_tilt - crowd_heat, 1) + noise)
        )
        for day, close in enumerate(closes.tolist()):
            key = (
                at("2026-01-30") - timedelta(days=DAYS - 1 - day),
                f"{ticker_index:03d}",
                "1day",
            )
            volume = int(rng.lognormal(10, 0.5))
            bars.append(
                [
                    *key,
                    close,
                    close * (1 + volatility),
                    close * (1 - volatility),
                    close,
                    volume,
                ]
            )
            factor_rows.append((*key, "flow_tilt_5", flow_tilt[day]))
            if day % 5:
                factor_rows.append(
                    (*key, "crowd_heat_10", 1e4 * math.exp(crowd_heat[day]))
                )

    for index, close in enumerate([None, math.nan, math.inf, 0.0, -4.0, 1e6]):
        bars[130 + 210 * index][6] = close
    for bar in bars[3030:3060]:
        bar[3:] = [7.0, 7.0, 7.0, 7.0, None]
    bars.append(
        [at("1999-12-31 23:59:59"), "LONE", "unknown", None, None, None, None, None]
    )
    factor_rows += [
        factor_rows[0],
        (*factor_rows[1][:4], math.inf),
        (*factor_rows[2][:4], 1e12),
        (None,) * 5,
    ]
    return write_tables(
        folder, price_volume=map(tuple, bars), factor_values=factor_rows
    )
