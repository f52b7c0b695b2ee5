"""Tests for payload validation and decoding. All bodies, even malformed ones, are synthetic."""

from candlemill.schemas import PAYLOADS
from candlemill.sources.news_payloads import decode_articles
from candlemill.sources.verdicts import with_verdict
from tests.helpers import at, make_df, make_payload, collect_sorted

MARKET_OPEN = at("2026-01-02 09:30")
MARKET_OPEN_EPOCH_SECONDS = 1767346200


def payloads(spark, bodies, **fields):
    rows = [
        make_payload(n, vendor, body, **fields)
        for n, (vendor, body) in enumerate(bodies)
    ]
    return make_df(spark, PAYLOADS, rows)


def assert_verdicts(spark, cases, **fields):
    validated = with_verdict(payloads(spark, [case[:2] for case in cases], **fields))
    actual = collect_sorted(validated, "payload_seq", "verdict", "detail")
    assert actual == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_rejects_malformed_json(spark):
    malformed = [
        "",
        " ",
        "<html>",
        '{"a":1} x',
        '{"a":1}{}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":[1,]}',
    ]
    malformed += [
        '{"a":01}',
        '{"a":{"b":"\\x"}}',
        '{"a":"x\ny"}',
        "1,2",
        '{},{"_seal":"1"}]',
        '{"a":',
    ]
    assert_verdicts(
        spark, [("polygon", body, "json", body) for body in [*malformed, None]]
    )


def test_price_verdicts(spark):
    cases = [
        ("polygon", "null", "shape", None),
        ("polygon", [1], "shape", None),
        ("newsapi", {}, "shape", None),
        ("alpha_vantage", {"Information": "b", "Note": "a" * 400}, "vendor", "a" * 300),
        ("alpha_vantage", {"Error Message": None, "Note": "a"}, "vendor", None),
        ("alpha_vantage", {"Time Series (5min)": {}, "note": "a"}, "shape", None),
        ("alpha_vantage", {"Time Series (1min)": []}, "shape", None),
        (
            "alpha_vantage",
            {"Time Series (1min)": {}, "Meta": {"Note": "a"}},
            "ok",
            None,
        ),
        ("twelve_data", {"code": 429, "message": "limit"}, "vendor", "limit"),
        ("twelve_data", {"code": None, "message": 5}, "vendor", None),
        ("twelve_data", {"code": 1, "message": "fine", "values": None}, "ok", None),
        ("twelve_data", {"status": "error", "values": []}, "vendor", None),
        ("finnhub", {"error": "denied", "s": "ok"}, "vendor", "denied"),
        ("finnhub", {"s": "busy"}, "vendor", "busy"),
        ("finnhub", {}, "vendor", None),
        ("finnhub", {"s": "no_data"}, "ok", None),
        ("polygon", {"status": "not_authorized", "message": "plan"}, "vendor", "plan"),
        ("polygon", {"error": "0"}, "vendor", "0"),
        ("polygon", {"error": [0]}, "vendor", None),
        ("polygon", {"error": "{}"}, "vendor", "{}"),
        ("polygon", {"error": '="error": "x'}, "vendor", '="error": "x'),
        ("polygon", '{"error":{"a":1,"a":2}}', "vendor", None),
        ("polygon", '{"message":{"x":{"a":1,"a":2},"error":"nested"}}', "ok", None),
        (
            "alpha_vantage",
            '{"Note":{"a":1,"a":2},"Time Series (1min)":{}}',
            "vendor",
            None,
        ),
        (
            "alpha_vantage",
            {"Time Series (1min)": '{"2026-01-02 09:30:00": {}}'},
            "shape",
            None,
        ),
        ("polygon", ' {"status":"ERROR","status":"OK"}\n', "ok", None),
        *(
            ("polygon", {"error": empty}, "ok", None)
            for empty in (None, False, 0, 0.0, "", [], {})
        ),
    ]
    assert_verdicts(spark, cases)


def test_news_verdicts(spark):
    cases = [
        ("finnhub", "7", "ok", None),
        ("finnhub", {"s": "busy"}, "ok", None),
        ("finnhub", [{"error": "nested"}], "ok", None),
        ("marketaux", [], "shape", None),
        ("polygon", {}, "shape", None),
        ("marketaux", {"error": {"code": "limit"}}, "vendor", None),
        ("marketaux", '{"error":{"code":"x","code":"y"}}', "vendor", None),
        ("newsapi", {"status": "error", "message": "denied"}, "vendor", "denied"),
        ("newsapi", {"status": "ERROR", "error": "ignored"}, "ok", None),
    ]
    assert_verdicts(spark, cases, kind="news")


def test_http_failures_and_compact_retries(spark):
    output_size_error = {"Information": "outputsize=full is not in this plan"}
    rows = [
        make_payload(1, "polygon", "é" * 301, http_status=503),
        make_payload(2, "polygon", None, http_status=None),
        make_payload(3, "alpha_vantage", output_size_error),
        make_payload(4, "alpha_vantage", output_size_error, bar_interval="1day"),
        make_payload(5, "polygon", {}, bar_interval=None),
        make_payload(6, "polygon", {}, kind="quote"),
    ]
    validated = with_verdict(make_df(spark, PAYLOADS, rows))
    assert collect_sorted(validated, "payload_seq", "verdict", "retry_compact") == [
        (1, "http", False),
        (2, "http", False),
        (3, "vendor", True),
        (4, "vendor", False),
        (5, "shape", False),
    ]
    assert validated.where("payload_seq = 1").first().detail == "é" * 300


def test_news_ids_and_texts_are_stable(spark):
    alpha = {
        "title": "Title A",
        "url": "https://example.com/a",
        "source": "Wire",
        "summary": "",
    }
    alpha |= {"time_published": "20260102T093000", "overall_sentiment_label": "Bullish"}
    finnhub = {
        "id": 0,
        "datetime": MARKET_OPEN_EPOCH_SECONDS,
        "headline": "Title B",
        "url": "https://example.com/b",
    }
    marketaux = {"uuid": "u-1", "title": "Title C", "url": "https://example.com/c"}
    marketaux |= {"published_at": "2026-01-02T09:30:00.000000Z", "snippet": "Body"}
    newsapi = {
        "title": None,
        "url": "https://example.com/d",
        "source": {"name": "Wire"},
    }
    newsapi |= {"publishedAt": "2026-01-02T09:30:00Z"}
    bodies = [
        ("alpha_vantage", {"feed": [{**alpha, "summary": "superseded"}, 3, alpha]}),
        ("finnhub", [finnhub]),
        ("marketaux", {"data": [marketaux]}),
        ("newsapi", {"articles": [newsapi, {**newsapi, "publishedAt": "just now"}]}),
        ("finnhub", finnhub),
    ]
    articles = collect_sorted(decode_articles(payloads(spark, bodies, kind="news")))
    assert [article[1:4] for article in articles] == [
        ("alpha_e9bb93622aa80b96bb18928a", MARKET_OPEN, ""),
        ("finnhub_da3f4a1ec080dbc1de44f298", MARKET_OPEN, ""),
        ("marketaux_ee0ef27853f02715442bb972", MARKET_OPEN, ""),
        ("newsapi_fabfb7eb8fcb66096dbe718d", MARKET_OPEN, ""),
    ]
    assert articles[0][4].endswith(
        "Source: Wire\nURL: https://example.com/a\n\nBullish"
    )
    assert (
        articles[3][4]
        == "Provider: NewsAPI\nTitle: \nSource: Wire\nURL: https://example.com/d"
    )


def test_finnhub_limit_applies_before_invalid_items_are_dropped(spark):
    items = [
        None,
        "x",
        *({"id": n, "datetime": MARKET_OPEN_EPOCH_SECONDS} for n in range(1, 30)),
    ]
    limits = {1: 3, 2: None, 3: 0, 4: -1, 5: 2**31 - 1}
    rows = [
        make_payload(n, "finnhub", items, kind="news", max_items=limits[n])
        for n in limits
    ]
    counts = (
        decode_articles(make_df(spark, PAYLOADS, rows)).groupBy("payload_seq").count()
    )
    assert collect_sorted(counts) == [(1, 1), (2, 18), (5, 29)]


def test_news_source_is_parsed_from_string_or_object(spark):
    sources = ['{"id":1,"id":2,"name":"Wire"}', '"Wire"', '"{\\"name\\":1}"']
    body_template = '{"articles":[{"source":%s,"publishedAt":"2026-01-02"}]}'
    bodies = [("newsapi", body_template % source) for source in sources]
    articles = decode_articles(payloads(spark, bodies, kind="news"))
    source_lines = [
        text.splitlines()[2]
        for _, text in collect_sorted(articles, "payload_seq", "full_text")
    ]
    assert source_lines == ["Source: Wire", "Source: Wire", 'Source: {"name":1}']
