"""Bar intervals supported by the store."""

DAILY = "1day"
WEEKLY = "1week"

# Length of each interval in wall-clock seconds, finest first.
INTERVAL_SECONDS = {
    "1min": 60,
    "5min": 5 * 60,
    "15min": 15 * 60,
    "30min": 30 * 60,
    "60min": 60 * 60,
    DAILY: 24 * 60 * 60,
    WEEKLY: 7 * 24 * 60 * 60,
}
INTERVALS = list(INTERVAL_SECONDS)


def finer_than(interval: str) -> list[str]:
    """Return the intervals that can be rolled up to ``interval``, finest first."""
    return INTERVALS[: INTERVALS.index(interval)]


INTRADAY = finer_than(DAILY)
