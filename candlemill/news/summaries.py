"""Extractive summaries built from each article's most representative sentences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.text import null_to_empty, strip, words
from candlemill.news.articles import extract_body_text, extract_header_field
from candlemill.operators.skew import lookup_join
from candlemill.session import materialize

MAX_SENTENCE_CHARS = 300
# A term in the title counts as much as appearing in this many body sentences.
TITLE_WEIGHT = 2

_CLOSING_PUNCTUATION = "[\"'”’)」]*"
_SENTENCE_END = rf"(?:[.!?…]{_CLOSING_PUNCTUATION}(?=\s)|[。！？]{_CLOSING_PUNCTUATION}|(?=[\r\n])|\z)"
# Match up to the next sentence end. Split overlong sentences at whitespace, or else at the limit.
_SENTENCE_PATTERN = (
    rf"(?U)\S(?:[^\r\n]{{0,{MAX_SENTENCE_CHARS}}}?{_SENTENCE_END}"
    rf"|[^\r\n]{{0,{MAX_SENTENCE_CHARS}}}(?=\s)|[^\r\n]{{0,{MAX_SENTENCE_CHARS}}})"
)


def generate_missing_summaries(
    articles: DataFrame, max_sentences: int = 2
) -> DataFrame:
    """Return the articles whose summary is blank, with one generated from their full text.

    A summary is the headline followed by the top-ranked body sentences in their original order,
    limited to ``max_sentences`` and to half of the body's sentences, rounded up. Articles without
    text are dropped.
    """
    parsed = materialize(
        articles.withColumns(
            {
                "title": strip(extract_header_field("full_text", "Title: ")),
                "parts": _extract_sentences(
                    null_to_empty(extract_body_text("full_text"))
                ),
            }
        )
    )
    unsummarized = parsed.where(strip(null_to_empty("summary")) == "")
    ranked = unsummarized.join(
        _rank_sentences(unsummarized, _compute_idf(parsed)), "news_id", "left"
    )

    n_sentences = F.expr(f"least({max_sentences}, (size(parts) + 1) DIV 2)").cast("int")
    top_positions = F.sort_array(
        F.slice(F.coalesce("ranking", F.array(F.lit(1))), 1, n_sentences)
    )
    top_sentences = F.transform(
        top_positions, lambda pos: strip(F.element_at("parts", pos))
    )
    headline = F.regexp_replace("title", r"(?<![.!?…。！？]|^)\z", ".")
    lines = F.array_distinct(F.array_prepend(top_sentences, headline))
    summarized = ranked.withColumn("summary", strip(F.array_join(lines, " ")))
    return summarized.where("summary != ''").select(articles.columns)


def _extract_sentences(body: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(body, F.lit(_SENTENCE_PATTERN), 0))


def _compute_idf(articles: DataFrame) -> DataFrame:
    """Compute the inverse document frequency (IDF) of each hashed term."""
    vocabulary = F.array_distinct(words(F.concat_ws(" ", "title", "parts")))
    return materialize(
        articles.select(F.explode(vocabulary).alias("word"))
        .groupBy(F.xxhash64("word").alias("term"))
        .agg(F.ln((articles.count() + 1) / F.count("*")).alias("rarity"))
    )


def _rank_sentences(articles: DataFrame, idf: DataFrame) -> DataFrame:
    """Return each article's 1-based sentence positions as ``ranking``, highest score first.

    A sentence is scored on the terms it shares with the title and the other sentences. Terms are
    weighted by IDF, so boilerplate contributes little. The articles are shuffled once, before they
    are exploded; every later step operates within a single article.
    """
    sentences = F.posexplode(F.array_prepend("parts", F.col("title"))).alias(
        "place", "text"
    )
    sentence_terms = (
        articles.repartition("news_id")
        .select("news_id", sentences)
        .select(
            "news_id", "place", F.explode(F.array_distinct(words("text"))).alias("word")
        )
        .select("news_id", "place", F.xxhash64("word").alias("term"))
    )
    term_window = Window.partitionBy("news_id", "term")
    term_freq = F.expr(f"sum(IF(place = 0, {TITLE_WEIGHT}, 1))").over(term_window)
    return (
        lookup_join(
            sentence_terms.withColumn("echoes", term_freq).where("place > 0"),
            idf,
            ["term"],
        )
        .groupBy("news_id", "place")
        .agg(F.expr("-round(sum(ln(echoes) * rarity) / sqrt(count(*)), 6) AS demerit"))
        .groupBy("news_id")
        .agg(
            F.expr("sort_array(collect_list(struct(demerit, place))).place AS ranking")
        )
    )
