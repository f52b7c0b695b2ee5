"""Supported data vendors."""

ALPHA_VANTAGE = "alpha_vantage"
TWELVE_DATA = "twelve_data"
FINNHUB = "finnhub"
POLYGON = "polygon"
MARKETAUX = "marketaux"
NEWSAPI = "newsapi"

PRICE_VENDORS = (ALPHA_VANTAGE, TWELVE_DATA, FINNHUB, POLYGON)
NEWS_VENDORS = (ALPHA_VANTAGE, FINNHUB, MARKETAUX, NEWSAPI)

# Number of articles per request when no limit is specified.
DEFAULT_NEWS_ITEMS = 20
