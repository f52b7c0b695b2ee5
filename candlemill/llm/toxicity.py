"""Toxicity scoring with gradient-boosted trees and isotonic calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.arrays import slice_texts
from candlemill.llm.corpus import doc_id, unwrap, text_or_empty
from candlemill.llm.lexicon import Lexicon, learn_lexicons, build_seed_lexicon
from candlemill.llm.toxicity_features import FEATURES, NormalizedWords
from candlemill.session import materialize, write_scratch

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
_MIN_CALIBRATION_EXAMPLES = 5
_EXAMPLES_PER_TASK = 10_000
_MIN_LEAF_SIZE_CAP = 20
# Isotonic calibration produces ties. Blend in the uncalibrated score at this weight to break them.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training size limits and hyperparameters.

    Attributes:
        most_examples: Maximum number of labelled documents, sampled by a hash of their id.
        most_terms: Maximum number of words and stems learned for the lexicon.
        trees: Number of boosting iterations.
        depth: Maximum tree depth.
    """

    most_examples: int = 20_000
    most_terms: int = 5_000
    trees: int = 20
    depth: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and the pipeline that maps dense features to a probability."""

    lexicon: Lexicon
    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Other labels are ignored, conflicting labels resolve to 1, and identical texts are
        deduplicated. The trees are trained on four folds and calibrated on the fifth; if either
        split is too small, both steps use all folds. Unless both classes are present, the model
        always predicts the only label seen, or 0 if there are no examples.
        """
        examples = write_scratch(
            _build_examples(docs, labels, config.most_examples), "examples"
        )
        label_counts = np.zeros((_NUM_FOLDS, 2), int)
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            label_counts[fold, label] = count
        if not label_counts.sum(axis=0).all():
            constant_sql = f"SELECT *, {int(label_counts[:, 1].any())}D AS calibrated FROM __THIS__"
            return cls(
                build_seed_lexicon(),
                PipelineModel([SQLTransformer(statement=constant_sql)]),
            )

        *out_of_fold_lexicons, lexicon = learn_lexicons(
            examples, _NUM_FOLDS, config.most_terms
        )
        train_df = calibration_df = materialize(
            examples.select(
                "example",
                "fold",
                "label",
                _build_feature_vector(out_of_fold_lexicons, F.col("fold")),
            )
            .repartition(int(label_counts.sum() // _EXAMPLES_PER_TASK) + 1)
            .sortWithinPartitions("example")
        )
        holdout_counts = label_counts[_CALIBRATION_FOLD]
        if (
            min(*holdout_counts, *(label_counts.sum(axis=0) - holdout_counts))
            >= _MIN_CALIBRATION_EXAMPLES
        ):
            is_holdout = F.col("fold") == _CALIBRATION_FOLD
            train_df = train_df.where(~is_holdout)
            calibration_df = calibration_df.where(is_holdout)
        gbt_model = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.depth,
            maxBins=128,
            minInstancesPerNode=int(
                np.clip(label_counts.sum(axis=0).min() // 4, 1, _MIN_LEAF_SIZE_CAP)
            ),
            seed=0,
        ).fit(train_df)
        calibration_model = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="calibrated"
        ).fit(gbt_model.transform(calibration_df))
        return cls(lexicon, PipelineModel([gbt_model, calibration_model]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 based only on each row's full text, without a shuffle.

        Null text is scored as an empty string. Every row is scored, including duplicates. An
        existing ``score`` column is overwritten, and empty input produces empty output.
        """
        features_df = docs.select(
            F.struct("*").alias("row"), _build_feature_vector([self.lexicon], F.lit(0))
        )
        scored_df = self.stages.transform(features_df)
        score = F.col("calibrated")
        if "probability" in scored_df.columns:
            score += _TIE_BREAK * (vector_to_array("probability")[1] - score)
        return unwrap(scored_df, score=score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        terms = spark.createDataFrame(
            list(self.lexicon.items()), "term string, grade int"
        )
        terms.coalesce(1).write.parquet(f"{path}/lexicon")
        self.stages.save(f"{path}/stages")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        lexicon = dict(spark.read.parquet(f"{path}/lexicon").collect())
        return cls(lexicon, PipelineModel.load(f"{path}/stages"))


def _build_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    sampled_labels = (
        labels.select(doc_id(), F.col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Keep one text per id so that the limit holds even if many rows share an id.
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return (
        deduplicated.groupBy(F.xxhash64("text").alias("example"))
        .agg(F.max("label").alias("label"), F.max("text").alias("text"))
        .withColumn("fold", F.pmod("example", F.lit(_NUM_FOLDS)))
    )


def _build_feature_vector(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    """Build each text's feature vector using the lexicon selected by ``lexicon_index``."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.empty((len(texts), len(FEATURES)))
        for chunk in slice_texts(texts):
            indices = lexicon_indices[chunk].to_numpy()
            for index in np.unique(indices):
                mask = indices == index
                features[chunk][mask] = NormalizedWords(
                    texts[chunk].filter(mask)
                ).features(lexicons[index])
        vectors = pa.FixedSizeListArray.from_arrays(features.ravel(), len(FEATURES))
        return vectors.cast(pa.list_(pa.float64()))

    # Marked non-deterministic only so that a filter on the score does not evaluate the UDF twice.
    features_udf = extract_features.asNondeterministic()
    return array_to_vector(features_udf(text_or_empty(), lexicon_index)).alias(
        "features"
    )
