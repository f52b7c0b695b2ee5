"""Validate vendor responses and classify failures.

A payload's verdict is the first that applies:

``http``    no response, or a status outside 200-299
``json``    the body is not strict JSON
``shape``   an unknown vendor, or a body whose structure doesn't match the request
``vendor``  the vendor reports an error, which most do with status 200
``ok``      anything else, including empty results
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions import json
from candlemill.functions.columns import first_match, with_columns_no_pushdown
from candlemill.intervals import DAILY, WEEKLY
from candlemill.schemas import to_ddl
from candlemill.sources import vendors

MAX_DETAIL_LENGTH = 300

# Alpha Vantage reports errors under these keys; the first one present holds the message.
_ALPHA_ERROR_KEYS = ("Error Message", "Note", "Information")
# The top-level keys in which any vendor reports errors.
_ENVELOPE_KEYS = (*_ALPHA_ERROR_KEYS, "status", "s", "error", "message")
_ENVELOPE_SCHEMA = to_ddl(dict.fromkeys(_ENVELOPE_KEYS, "string"))
_SERIES_KEY_SUFFIX_PATTERN = r'Time Series[^"\\]*+'

VERDICT_COLUMNS = ["verdict", "detail", "retry_compact"]


def with_verdict(payloads: DataFrame) -> DataFrame:
    """Return the price and news payloads with ``verdict``, ``detail`` and ``retry_compact``.

    ``detail`` is the start of an unreadable body or the vendor's error message. ``retry_compact``
    flags intraday requests that Alpha Vantage rejected only because of their output size.
    """
    return validate_payloads(
        payloads, (*vendors.PRICE_VENDORS, *vendors.NEWS_VENDORS)
    ).drop("series")


def validate_payloads(payloads: DataFrame, providers: tuple[str, ...]) -> DataFrame:
    """Like :func:`with_verdict`, but keep Alpha Vantage's time series JSON in a ``series`` column.

    ``providers`` must list every known vendor in the payloads; rules for others are not compiled.
    """
    body, provider = F.col("body"), F.col("provider")

    def is_provider(*names: str) -> Column:
        return (
            F.lit(False) if set(providers).isdisjoint(names) else provider.isin(*names)
        )

    is_price = F.col("kind") == "price"
    is_alpha = is_provider(vendors.ALPHA_VANTAGE)
    alpha_map = F.from_json(
        json.mark_strings(body, _SERIES_KEY_SUFFIX_PATTERN), "map<string, string>"
    )
    parsed = (
        payloads.where("kind IN ('price', 'news')")
        .withColumn("_parsed", json.parse_strict(body, _ENVELOPE_SCHEMA))
        .withColumns(
            {"_typed": _parse_typed_envelope(), "_alpha": F.when(is_alpha, alpha_map)}
        )
    )
    series = F.try_element_at("_alpha", _alpha_series_key())

    def build_outcome(verdict: str, detail: Column | None = None) -> Column:
        detail = F.lit(None).cast("string") if detail is None else detail
        return F.struct(F.lit(verdict).alias("verdict"), detail.alias("detail"))

    excerpt = F.substring(body, 1, MAX_DETAIL_LENGTH)
    is_object = json.starts_with_object(body)
    has_valid_shape = F.when(
        is_price,
        provider.isin(*vendors.PRICE_VENDORS) & is_object & F.isnotnull("bar_interval"),
    ).otherwise(
        provider.isin(*vendors.NEWS_VENDORS)
        & (is_object | (provider == vendors.FINNHUB))
    )
    is_series_missing = (
        is_price & is_alpha & ~json.starts_with_object(series).eqNullSafe(True)
    )
    error_rules = _build_vendor_error_rules(is_price, is_provider)
    outcome = first_match(
        [
            (
                F.expr("(http_status BETWEEN 200 AND 299) IS NOT TRUE"),
                build_outcome("http", excerpt),
            ),
            (~json.is_strict(body, F.col("_parsed")), build_outcome("json", excerpt)),
            (~has_valid_shape, build_outcome("shape")),
            *(
                (condition, build_outcome("vendor", message))
                for condition, message in error_rules
            ),
            (is_series_missing, build_outcome("shape")),
        ]
    ).otherwise(build_outcome("ok"))
    is_size_error = (
        f"kind = 'price' AND provider = '{vendors.ALPHA_VANTAGE}' AND _outcome.verdict = 'vendor'"
        " AND endswith(bar_interval, 'min') AND contains(_outcome.detail, 'outputsize=full')"
    )
    return with_columns_no_pushdown(parsed, _outcome=outcome, series=series).selectExpr(
        *payloads.columns,
        "_outcome.*",
        f"({is_size_error}) IS TRUE AS retry_compact",
        "series",
    )


def _parse_typed_envelope() -> Column:
    """Parse the envelope with strings marked, only for the few bodies that may report an error."""
    envelope = json.members(F.col("_parsed"))
    error_value = F.coalesce(
        *(envelope[key] for key in (*_ALPHA_ERROR_KEYS, "error", "message"))
    )
    marked_body = json.mark_strings(F.col("body"), f'"(?:{"|".join(_ENVELOPE_KEYS)})')
    return F.when(
        error_value.isNotNull() | (envelope["s"] != "ok"),
        F.from_json(marked_body, _ENVELOPE_SCHEMA),
    )


def _alpha_series_key() -> Column:
    return F.expr(
        f"CASE bar_interval WHEN '{DAILY}' THEN 'Time Series (Daily)'"
        f" WHEN '{WEEKLY}' THEN 'Weekly Time Series'"
        " ELSE concat('Time Series (', bar_interval, ')') END"
    )


def _build_vendor_error_rules(
    is_price: Column, is_provider: Callable[..., Column]
) -> list[tuple[Column, Column]]:
    """Return the ``(condition, message)`` pairs that detect vendor errors, in precedence order."""
    envelope = json.members(F.col("_parsed"))
    status = envelope["status"]
    typed_envelope = F.col("_typed")
    alpha_map = F.col("_alpha")
    finnhub_status, error, message = (
        json.string_value(typed_envelope[key]) for key in ("s", "error", "message")
    )
    alpha_messages = {
        key: json.string_value(typed_envelope[key]) for key in _ALPHA_ERROR_KEYS
    }
    present_keys = F.array_intersect(
        F.lit(["code", "message", "values"]), F.json_object_keys("body")
    )
    has_error_code = present_keys == F.lit(["code", "message"])
    is_finnhub_ok = F.coalesce(envelope["s"].isin("ok", "no_data"), F.lit(False))
    has_error_status = F.upper(status).isin("ERROR", "NOT_AUTHORIZED", "AUTH_ERROR")
    uses_error_key = is_provider(vendors.FINNHUB, vendors.POLYGON, vendors.MARKETAUX)
    return [
        *(
            (
                F.map_contains_key(alpha_map, key),
                F.substring(alpha_message, 1, MAX_DETAIL_LENGTH),
            )
            for key, alpha_message in alpha_messages.items()
        ),
        (
            is_provider(vendors.TWELVE_DATA, vendors.NEWSAPI) & (status == "error"),
            message,
        ),
        (is_provider(vendors.TWELVE_DATA) & has_error_code, message),
        (uses_error_key & json.is_truthy(typed_envelope["error"]), error),
        (is_provider(vendors.FINNHUB) & is_price & ~is_finnhub_ok, finnhub_status),
        (is_provider(vendors.POLYGON) & has_error_status, message),
    ]
