"""Classify articles as bullish, neutral or bearish for a ticker, training on past judgements."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.text import words
from candlemill.news.articles import extract_body_text, extract_header_field
from candlemill.news.impact import deduplicate_judgements
from candlemill.operators.skew import salted_join
from candlemill.session import materialize

log = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 1 << 15
_MAX_ITERATIONS = 12
# Hyperparameter candidates: (terms column, regularization strength).
_PARAM_GRID = (("_by_role", 0.02), ("_by_role", 0.005), ("_terms", 0.02))
# One in this many articles is held out for validation.
_VALIDATION_STRIDE = 4


def build_labelled_examples(impacts: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the ``label``, ``ts`` and text of each (article, ticker) whose judgements agree."""
    labels = (
        deduplicate_judgements(impacts)
        .groupBy("news_id", "ticker")
        .agg(F.expr("IF(count(*) = 1, min(impact), NULL) AS label"))
        .where("label IS NOT NULL")
    )
    texts = articles.select("news_id", "ts", "full_text").dropna()
    return salted_join(labels, texts, ["news_id"])


@dataclass(frozen=True)
class ImpactModel:
    """Multinomial logistic regression on the hashed words of an article's title and body."""

    stages: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame) -> "ImpactModel | None":
        """Fit on rows with ``full_text``, ``ticker`` and ``label``. Return None if there are none.

        Hyperparameters are selected on a validation set, split by headline so that duplicate
        stories don't leak across the split. The best candidate is then refitted on all rows.
        """
        df = materialize(
            _with_terms(examples).select("label", "_part", "_terms", "_by_role")
        )
        if df.isEmpty():
            return None
        train_df = df.where("_part != 0")
        validation_df = df.where("_part = 0")

        def evaluate(params: tuple[str, float]) -> int:
            predictions = _fit(train_df, *params).transform(validation_df)
            return predictions.where("prediction - 1 = label").count()

        best_params = (
            _PARAM_GRID[0] if train_df.isEmpty() else max(_PARAM_GRID, key=evaluate)
        )
        return cls(_fit(df, *best_params))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_impact`` to rows with ``full_text`` and ``ticker``."""
        predictions = self.stages.transform(_with_terms(df))
        return predictions.selectExpr(
            *df.columns, "CAST(prediction - 1 AS int) AS predicted_impact"
        )

    def save(self, path: str) -> None:
        """Save the model to a path that does not exist yet."""
        self.stages.save(path)
        log.info("Saved the model to %s", path)

    @classmethod
    def load(cls, path: str) -> "ImpactModel":
        """Load a saved model."""
        return cls(PipelineModel.load(path))


def _fit(df: DataFrame, terms_column: str, penalty: float) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol=terms_column,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    # The L1 half of the elastic net penalty drops the many uninformative words, such as names.
    classifier = LogisticRegression(
        labelCol="_class",
        family="multinomial",
        regParam=penalty,
        elasticNetParam=0.5,
        maxIter=_MAX_ITERATIONS,
    )
    train_df = hashing_tf.transform(df).selectExpr("features", "label + 1 AS _class")
    return PipelineModel([hashing_tf, classifier.fit(train_df)])


def _with_terms(df: DataFrame) -> DataFrame:
    """Add title and body terms, copies prefixed with the ticker's role, and the split bucket.

    Good news for the company in the headline may not be good for one mentioned in passing.
    """
    title = extract_header_field("full_text", "Title: ")
    role = F.when(F.contains(title, "ticker"), "subject ").otherwise("bystander ")
    title_words = words(title)
    body_words = words(F.coalesce(extract_body_text("full_text"), F.lit("")))
    terms = F.concat(
        F.array_union(title_words, body_words),
        F.transform(
            F.array_distinct(title_words), lambda word: F.concat(F.lit("title "), word)
        ),
    )
    split_bucket = F.pmod(F.xxhash64(title), F.lit(_VALIDATION_STRIDE))
    return df.withColumns(
        {"_role": role, "_terms": terms, "_part": split_bucket}
    ).withColumn(
        "_by_role",
        F.expr(
            "concat(_terms, array(_role), transform(_terms, term -> _role || term))"
        ),
    )
