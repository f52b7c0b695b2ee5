"""Ridge regression that is scored as a column expression and persisted as a small JSON file."""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.store.files import Folder

log = logging.getLogger(__name__)

_FILE = "linear_model.json"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature, where each feature is an SQL expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: list[str], target: str, penalty: float
    ) -> "LinearModel | None":
        """Solve the normal equations in one pass. Return None if there are no examples.

        Features and target must be finite. The coefficients are rounded so that predictions
        don't depend on task completion order.
        """
        if examples.isEmpty():
            return None
        train_df = examples.select(
            array_to_vector(F.array(*map(F.expr, features))).alias("features"),
            F.expr(target).alias("label"),
        )
        model = LinearRegression(solver="normal", regParam=penalty).fit(train_df)
        weights = map(_rounded, model.coefficients.toArray())
        return cls(_rounded(model.intercept), dict(zip(features, weights, strict=True)))

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        terms = (
            f" + {weight!r}D * ({feature})" for feature, weight in self.weights.items()
        )
        return F.expr(f"{self.intercept!r}D{''.join(terms)}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a folder that does not already contain one."""
        Folder(spark, path).create_text(_FILE, json.dumps(asdict(self), indent=2))
        log.info("Saved the model to %s", path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        return cls(**json.loads(Folder(spark, path).read_text(_FILE)))


def _rounded(number: float) -> float:
    return round(float(number), 9) + 0.0
