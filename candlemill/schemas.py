"""Schemas of every table that is read or written. All timestamps are timezone-naive."""

from collections.abc import Mapping
from dataclasses import dataclass, field

SERIES_KEY = ["ticker", "bar_interval"]
BAR_KEY = [*SERIES_KEY, "ts"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *OHLCV]
FACTOR_KEY = [*BAR_KEY, "factor_name"]
FACTOR_COLUMNS = [*FACTOR_KEY, "factor_value"]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        name: Table name used in paths and in SQL.
        columns: Column names and Spark types, in order.
        key: Columns that identify a row for idempotent inserts and upserts.
        enforce_key: Whether bulk loads require the key to be non-null and unique.
        checks: Named SQL check constraints; a row is rejected if any evaluates to false.
        defaults: Default values for columns missing from files written by older stores.
        provenance: Optional lineage columns that record a row's source.
        bucketed_by: Columns hashed to assign a row to a bucket. If they include the interval,
            the table is also partitioned by interval.
        row_bytes: Approximate stored row size, used to estimate the bucket count for new rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    enforce_key: bool = False
    checks: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    provenance: Mapping[str, str] = field(default_factory=dict)
    bucketed_by: tuple[str, ...] = ()
    row_bytes: int = 32


_BAR_KEY_FIELDS = {"ts": "timestamp_ntz", "ticker": "string", "bar_interval": "string"}
_OHLCV_FIELDS = {**dict.fromkeys(PRICE_COLUMNS, "double"), "volume": "bigint"}
_IMPACT_FIELDS = {"news_id": "string", "ticker": "string", "impact": "int"}
_INGEST_ORDER_FIELDS = {"seq": "bigint", "batch_id": "bigint"}
_REQUEST_FIELDS = dict.fromkeys(
    ["kind", "provider", "ticker", "bar_interval"], "string"
)

# The five core tables of a store.

PRICE_VOLUME = TableSpec(
    "price_volume",
    {**_BAR_KEY_FIELDS, **_OHLCV_FIELDS},
    key=tuple(BAR_KEY),
    defaults={"bar_interval": "unknown"},
    provenance={
        "origin": "string",
        "source_interval": "string",
        "batch_id": "bigint",
        "payload_seq": "bigint",
    },
    bucketed_by=tuple(SERIES_KEY),
)
FACTOR_VALUES = TableSpec(
    "factor_values",
    {**_BAR_KEY_FIELDS, "factor_name": "string", "factor_value": "double"},
    key=tuple(FACTOR_KEY),
    defaults={"bar_interval": "unknown"},
    bucketed_by=tuple(SERIES_KEY),
    row_bytes=10,
)
FACTOR_MASTER = TableSpec(
    "factor_master",
    {
        "factor_name": "string",
        "factor_formula": "string",
        "generation_time": "timestamp_ntz",
        "historical_sharpe": "double",
    },
    key=("factor_name",),
    enforce_key=True,
)
NEWS_MASTER = TableSpec(
    "news_master",
    {
        "news_id": "string",
        "ts": "timestamp_ntz",
        "summary": "string",
        "full_text": "string",
    },
    key=("news_id",),
    enforce_key=True,
    provenance={"batch_id": "bigint", "payload_seq": "bigint"},
    bucketed_by=("news_id",),
    row_bytes=512,
)
NEWS_IMPACT = TableSpec(
    "news_impact",
    _IMPACT_FIELDS,
    checks={"bad_impact": "impact IN (1, 0, -1)"},
    provenance={"batch_id": "bigint"},
)

STORE_TABLES = (PRICE_VOLUME, FACTOR_VALUES, FACTOR_MASTER, NEWS_MASTER, NEWS_IMPACT)

# Job input tables.

WATCHLIST = TableSpec(
    "watchlist",
    {
        "entry_id": "bigint",
        **_REQUEST_FIELDS,
        **dict.fromkeys(["start_text", "end_text", "limit_text"], "string"),
        "entered_at": "timestamp_ntz",
    },
)
REQUESTS = TableSpec(
    "requests",
    {
        "request_id": "bigint",
        **_REQUEST_FIELDS,
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "max_items": "int",
    },
)
PAYLOADS = TableSpec(
    "payloads",
    {
        "payload_seq": "bigint",
        **REQUESTS.columns,
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)
RAW_BARS = TableSpec(
    "raw_bars", {**_INGEST_ORDER_FIELDS, **dict.fromkeys(BAR_COLUMNS, "string")}
)
RAW_ARTICLES = TableSpec(
    "raw_articles",
    {
        **_INGEST_ORDER_FIELDS,
        **dict.fromkeys(
            ["provider", "vendor_id", "url", "published", "title", "source", "body"],
            "string",
        ),
    },
)
IMPACT_BATCHES = TableSpec("impact_batches", {"batch_id": "bigint", **_IMPACT_FIELDS})
CATALOG_EDITS = TableSpec(
    "catalog_edits",
    {
        "edit_seq": "bigint",
        **dict.fromkeys(["edit_kind", "factor_name", "factor_formula"], "string"),
        "edited_at": "timestamp_ntz",
        "sharpe": "double",
    },
)

INPUT_TABLES = (
    WATCHLIST,
    REQUESTS,
    PAYLOADS,
    RAW_BARS,
    RAW_ARTICLES,
    IMPACT_BATCHES,
    CATALOG_EDITS,
)

# Auxiliary job output tables: rejected records, API call manifests and reports.

REJECTED_PAYLOADS = TableSpec(
    "rejected_payloads",
    {
        "payload_seq": "bigint",
        "request_id": "bigint",
        **dict.fromkeys(["kind", "provider", "verdict", "detail"], "string"),
        "retry_compact": "boolean",
    },
    key=("payload_seq",),
    bucketed_by=("payload_seq",),
)
_REJECTED_ROW_COLUMNS = ("table_name", "reason", "row_json")
REJECTED_ROWS = TableSpec(
    "rejected_rows",
    dict.fromkeys(_REJECTED_ROW_COLUMNS, "string"),
    key=_REJECTED_ROW_COLUMNS,
)
REFUSED_EDITS = TableSpec(
    "refused_edits",
    {"edit_seq": "bigint", "factor_name": "string", "outcome": "string"},
    key=("edit_seq",),
)
PRICE_CALLS = TableSpec(
    "price_calls",
    {
        "request_id": "bigint",
        **dict.fromkeys(["side", "provider", "ticker", "bar_interval"], "string"),
        "range_start": "timestamp_ntz",
        "range_end": "timestamp_ntz",
        **dict.fromkeys(
            ["interval_code", "from_text", "to_text", "output_size", "call_options"],
            "string",
        ),
    },
    key=("request_id", "side", "range_start"),
    provenance={"planner": "string", "n_requests": "bigint"},
)
RETRY_CALLS = TableSpec("retry_calls", PRICE_CALLS.columns, key=PRICE_CALLS.key)
NEWS_CALLS = TableSpec(
    "news_calls",
    {
        "request_id": "bigint",
        **dict.fromkeys(["provider", "search_text", "from_text", "to_text"], "string"),
        "item_limit": "int",
        "call_options": "string",
    },
    key=("request_id",),
    provenance={"planner": "string"},
)
WATCHLIST_REQUESTS = TableSpec(
    "watchlist_requests", REQUESTS.columns, key=("request_id",)
)
ADJUSTED_BARS = TableSpec(
    "adjusted_bars",
    {
        **_BAR_KEY_FIELDS,
        **dict.fromkeys([*OHLCV, "split_ratio", "adjustment"], "double"),
    },
    key=tuple(BAR_KEY),
    bucketed_by=tuple(SERIES_KEY),
)
MODELS = TableSpec("models", {"name": "string", "folder": "string"}, key=("name",))
PRICE_RUNS = TableSpec(
    "price_runs",
    {
        **dict.fromkeys(["run_id", *SERIES_KEY], "string"),
        **dict.fromkeys(["derived", "inserted", "total_bars"], "bigint"),
        "refreshed": "boolean",
        "factor_rows": "bigint",
        "last_ema_26": "double",
    },
    key=("run_id", *SERIES_KEY),
)
RETIREMENTS = TableSpec(
    "retirements",
    {
        **dict.fromkeys(["run_id", "factor_name"], "string"),
        "historical_sharpe": "double",
        "n_dependents": "bigint",
        "outcome": "string",
        **dict.fromkeys(["rows_deleted", "rows_left"], "bigint"),
    },
    key=("run_id", "factor_name"),
)

# Streaming output tables.

FACTOR_SNAPSHOTS = TableSpec(
    "factor_snapshots",
    {
        **dict.fromkeys(SERIES_KEY, "string"),
        **dict.fromkeys(["context_from", "last_ts"], "timestamp_ntz"),
        "state": "array<double>",
    },
    key=(*SERIES_KEY, "last_ts"),
    bucketed_by=tuple(SERIES_KEY),
)
FACTOR_STATES = TableSpec(
    "factor_states",
    {**FACTOR_SNAPSHOTS.columns, "epoch": "string"},
    key=tuple(SERIES_KEY),
    bucketed_by=tuple(SERIES_KEY),
)
LIVE_BARS = TableSpec(
    "live_bars", PRICE_VOLUME.columns, key=tuple(BAR_KEY), bucketed_by=tuple(SERIES_KEY)
)
LIVE_DAILY_BARS = TableSpec(
    "live_daily_bars",
    {
        "ticker": "string",
        "source_interval": "string",
        "ts": "timestamp_ntz",
        **_OHLCV_FIELDS,
        "n_bars": "bigint",
    },
    key=("ticker", "source_interval", "ts"),
    bucketed_by=("ts",),
)
LIVE_MACD = TableSpec(
    "live_macd",
    {
        **dict.fromkeys(SERIES_KEY, "string"),
        "n_accepted": "bigint",
        "n_late": "bigint",
        "last_ts": "timestamp_ntz",
        **dict.fromkeys(["ema_12", "ema_26", "macd", "macd_signal"], "double"),
    },
    key=tuple(SERIES_KEY),
)
VENDOR_HEALTH = TableSpec(
    "vendor_health",
    {
        "provider": "string",
        "kind": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(["n_payloads", "n_failed", "n_http", "n_vendor"], "bigint"),
    },
    key=("provider", "kind", "hour_start"),
)

JOB_TABLES = (
    REJECTED_PAYLOADS,
    REJECTED_ROWS,
    REFUSED_EDITS,
    PRICE_CALLS,
    RETRY_CALLS,
    NEWS_CALLS,
    WATCHLIST_REQUESTS,
    ADJUSTED_BARS,
    MODELS,
    PRICE_RUNS,
    RETIREMENTS,
    FACTOR_SNAPSHOTS,
    FACTOR_STATES,
    LIVE_BARS,
    LIVE_DAILY_BARS,
    LIVE_MACD,
    VENDOR_HEALTH,
)
