"""Learn lexicons of words and stems that indicate toxicity from labelled texts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import slice_texts
from candlemill.llm.toxicity_features import (
    ABUSIVE,
    INSULTS,
    LISTED,
    STEM_LENGTHS,
    SUSPECT,
    NormalizedWords,
)
from candlemill.session import write_scratch

Lexicon = dict[str, int]

# Per grade: the minimum toxic-to-clean frequency ratio, and the minimum log-likelihood ratio
# needed for significance given the large number of terms tested.
_GRADE_THRESHOLDS = {ABUSIVE: (30, 14), SUSPECT: (10, 8)}
_MIN_TOXIC_TEXTS = 2


def learn_lexicons(examples: DataFrame, n_folds: int, max_terms: int) -> list[Lexicon]:
    """Learn ``n_folds + 1`` lexicons from rows of ``example``, ``fold``, ``label`` and ``text``.

    Lexicon ``i`` holds out fold ``i``, so its features on that fold behave as on unseen texts.
    The last lexicon uses all folds. Each keeps its top ``max_terms`` terms by log-likelihood ratio.
    """
    tokenized = write_scratch(examples.withColumn("text", _words("text")), "words")
    held_out_fold = F.explode(F.sequence(F.lit(0), F.lit(n_folds))).alias("left_out")

    def sum_by_fold(value: Column) -> Column:
        sums = (
            F.sum(F.when(F.col("fold") == i, value).otherwise(0))
            for i in range(n_folds)
        )
        return F.array(*sums, F.lit(0))

    def sum_training_folds(name: str) -> Column:
        return F.expr(
            f"aggregate({name}, 0D, (a, b) -> a + b) - {name}[left_out]"
        ).alias(name)

    n_words, label = F.size("text"), F.col("label")
    totals = tokenized.agg(
        sum_by_fold(n_words * label), sum_by_fold(n_words * (1 - label))
    ).first()
    toxic_counts = (
        _count_toxic_occurrences(tokenized.where("label = 1"))
        .groupBy("term")
        .agg(
            sum_by_fold(F.col("count")).alias("toxic"),
            sum_by_fold(F.lit(1)).alias("texts"),
        )
        .where(f"aggregate(texts, 0L, (a, b) -> a + b) >= {_MIN_TOXIC_TEXTS}")
    )
    clean_counts = (
        tokenized.where("label = 0")
        .select("fold", F.explode("text").alias("word"))
        .groupBy("word")
        .agg(sum_by_fold(F.lit(1)).alias("uses"))
        .select("uses", _terms())
        .groupBy("term")
        .agg(
            F.array(*(F.sum(F.col("uses")[i]) for i in range(n_folds + 1))).alias(
                "clean"
            )
        )
    )
    counts = (
        toxic_counts.join(clean_counts, "term", "left")
        .withColumns({"toxic_words": F.lit(totals[0]), "clean_words": F.lit(totals[1])})
        .select("*", held_out_fold)
        .select(
            "term",
            "left_out",
            *map(
                sum_training_folds,
                ["texts", "toxic", "clean", "toxic_words", "clean_words"],
            ),
        )
        .fillna(0)
    )
    rank_window = Window.partitionBy("left_out").orderBy(F.desc("evidence"), "term")
    ranked = _grade_terms(counts).withColumn("place", F.row_number().over(rank_window))
    lexicons: list[Lexicon] = [{} for _ in range(n_folds + 1)]
    for row in ranked.where(F.col("place") <= max_terms).collect():
        lexicons[row.left_out][row.term] = row.grade
    return [lexicon | build_seed_lexicon() for lexicon in lexicons]


def build_seed_lexicon() -> Lexicon:
    """Build the initial lexicon from the predefined list of insults."""
    return {f"{word} ": LISTED for word in INSULTS}


def _words(text_col: str) -> Column:
    @F.arrow_udf("array<string>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                NormalizedWords(texts[chunk]).lists() for chunk in slice_texts(texts)
            )

    return tokenize(text_col)


def _terms() -> Column:
    padded_word = F.concat("word", F.lit(" "))
    stems = (F.substring(padded_word, 1, length) for length in STEM_LENGTHS)
    return F.explode(F.array_distinct(F.array(*stems, padded_word))).alias("term")


def _count_toxic_occurrences(tokenized: DataFrame) -> DataFrame:
    """Count occurrences per term and text, deduplicated across texts by word and adjacent words.

    Otherwise every rare word in a heavily duplicated toxic text would be classified as an insult.
    """
    with_context = (
        "(word, i) -> struct(word, xxhash64(get(text, i - 1), get(text, i + 1)))"
    )
    occurrences = tokenized.selectExpr(
        "example", "fold", f"inline(transform(text, {with_context})) AS (word, context)"
    )
    deduped = occurrences.groupBy("word", "context").agg(
        F.min("example").alias("example"), F.min_by("fold", "example").alias("fold")
    )
    return (
        deduped.select("example", "fold", _terms())
        .groupBy("term", "example", "fold")
        .count()
    )


def _grade_terms(counts: DataFrame) -> DataFrame:
    def build_llr_term(label: str) -> str:
        expected = f"(toxic + clean) * {label}_words / (toxic_words + clean_words)"
        return f"IF({label} > 0, {label} * ln({label} / ({expected})), 0)"

    when_clauses = " ".join(
        f"WHEN toxic * clean_words >= {min_ratio} * clean * toxic_words AND evidence >= {min_llr} "
        f"THEN {grade}"
        for grade, (min_ratio, min_llr) in _GRADE_THRESHOLDS.items()
    )
    return (
        counts.where(f"texts >= {_MIN_TOXIC_TEXTS}")
        .withColumn(
            "evidence", F.expr(f"{build_llr_term('toxic')} + {build_llr_term('clean')}")
        )
        .selectExpr("term", "left_out", "evidence", f"CASE {when_clauses} END AS grade")
        .where("grade IS NOT NULL")
    )
