"""A hostile copy of the sample tables. Everything done to them here is made up for the tests.

It keeps what the tables promise (filled and unique keys) and little else: one ticker, article,
name or batch takes a third of the rows, and nulls, non-finite numbers and repeats turn up
wherever they may.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import ALL_TABLES, write_tables

_REQUEST_COLUMNS = ["request_id", "kind", "provider", "ticker", "start_ts", "end_ts"]
_NON_NULLABLE_COLUMNS = {
    "price_volume": ["ts", "ticker", "bar_interval"],
    "factor_master": ["factor_name"],
    "news_master": ["news_id"],
    "watchlist": ["entry_id", "kind", "entered_at"],
    "requests": _REQUEST_COLUMNS,
    "payloads": ["payload_seq", "fetched_at", *_REQUEST_COLUMNS],
    "raw_bars": ["seq", "batch_id"],
    "raw_articles": ["seq", "batch_id"],
    "impact_batches": ["batch_id"],
    "catalog_edits": ["edit_seq", "edit_kind"],
}
_SKEWED_COLUMNS = {
    "factor_values": ["factor_name", "bar_interval", "ts"],
    "news_master": ["full_text"],
    "news_impact": ["news_id"],
    "watchlist": ["ticker"],
    "requests": ["ticker"],
    "payloads": ["ticker", "request_id"],
    "raw_bars": ["ticker", "bar_interval"],
    "raw_articles": ["provider", "vendor_id", "url", "published", "title"],
    "impact_batches": ["batch_id"],
    "catalog_edits": ["factor_name"],
}
_KEYLESS_TABLES = ["factor_values", "news_impact", "impact_batches"]
_EDGE_CASE_FLOATS = [math.nan, math.inf, -math.inf, 0.0, -0.0, -1.5]


def write_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    rng, tables = random.Random(7), {}
    for spec in ALL_TABLES:
        rows = pq.read_table(f"{source_dir}/{spec.name}.parquet").to_pylist()
        skewed_columns = _SKEWED_COLUMNS.get(spec.name, [])
        hot_key_row = next(
            dict(row) for row in rows if all(row[name] for name in skewed_columns)
        )
        for row in rows:
            if rng.random() < 1 / 3:
                row.update({name: hot_key_row[name] for name in skewed_columns})
            for name, dtype in spec.columns.items():
                if rng.random() < 0.02:
                    non_nullable = name in _NON_NULLABLE_COLUMNS.get(spec.name, [])
                    row[name] = _corrupt_value(row[name], dtype, non_nullable, rng)
        if spec.name in _KEYLESS_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10)
        tables[spec.name] = rng.sample(rows, len(rows))
    return write_tables(target_dir, **tables)


def _corrupt_value(value, dtype: str, non_nullable: bool, rng: random.Random):
    if value is None or not non_nullable and rng.random() < 0.4:
        return None
    if dtype == "double":
        return rng.choice(_EDGE_CASE_FLOATS)
    if dtype == "timestamp_ntz":
        return value + timedelta(microseconds=rng.choice([1, 250_000]))
    if dtype == "string" and len(value) < 30:
        return rng.choice([value.swapcase(), f"{value} ", f"{value}é"])
    return value
