"""Tests for news summarization. The articles defined here are synthetic."""

from candlemill.news.summaries import MAX_SENTENCE_CHARS
from candlemill.plans.news import fill_summaries
from candlemill.queries.news import summarize_news
from candlemill.schemas import NEWS_MASTER
from candlemill.sources.tables import read_table
from tests.helpers import assert_rows_equal, make_df, collect_sorted


def make_article(news_id, title, body, summary=""):
    text = f"Provider: P\nTitle: {title}\nSource: S\nURL: u\n\n{body}"
    return news_id, None, summary, text.strip()


def test_blank_summaries_are_filled_from_full_text(spark, store, either_path):
    boilerplate = " ".join(f"Subscribe today for offer {n}." for n in range(400))
    key_sentence = 'Zorb recalled 2.5 million "kettles."'
    rows = [
        make_article(
            "late",
            "Zorb recalls kettles",
            f"{boilerplate} {key_sentence} Zorb kettles may leak.",
        ),
        *(
            make_article(f"other{n}", "Notice", "Subscribe today for offer.")
            for n in range(30)
        ),
        make_article("kept", "Title", "Body.", summary="By an editor"),
        make_article("headline", "Only this?", "", summary=None),
        make_article("han", "", "公司利润增长。天气晴朗。公司利润创新高。"),
        make_article("unbroken", "", "x" * 5000),
        ("headless", None, " ", "No header here"),
        ("null", None, "", None),
    ]
    store.table(NEWS_MASTER).append(make_df(spark, NEWS_MASTER, rows))
    assert [fill_summaries(store).rows for _ in range(2)] == [len(rows) - 2, 0]
    summaries = dict(collect_sorted(store.read(NEWS_MASTER), "news_id", "summary"))
    assert len(summaries.pop("unbroken")) == MAX_SENTENCE_CHARS + 1
    assert {
        news_id: text
        for news_id, text in summaries.items()
        if not news_id.startswith("other")
    } == {
        "late": f"Zorb recalls kettles. {key_sentence} Zorb kettles may leak.",
        "kept": "By an editor",
        "headline": "Only this?",
        "han": "公司利润增长。 公司利润创新高。",
        "headless": "No header here",
        "null": "",
    }


def test_sample_summaries_are_short_and_other_columns_are_unchanged(spark, data_root):
    folder = f"{data_root}/sf0.01"
    summarized_df = summarize_news(spark, folder)
    assert_rows_equal(
        summarized_df.drop("summary"),
        read_table(spark, folder, NEWS_MASTER).drop("summary"),
    )
    articles_pdf = summarized_df.where("length(full_text) > 200").toPandas()
    assert articles_pdf.summary.str.len().between(1, 3 * MAX_SENTENCE_CHARS).all()
    assert (
        articles_pdf.summary.str.len() / articles_pdf.full_text.str.len()
    ).median() < 0.5
