"""Linear models fitted with MLlib and scored as native column expressions."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

from sirenway.storage.location import Location
from sirenway.storage.scratch import materialize


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))

    def save(self, spark: SparkSession, model_dir: str, **settings) -> None:
        """Save the model to `model_dir`, along with any settings needed for scoring."""
        (Location(spark, model_dir) / "model.json").create_text(
            json.dumps({**asdict(self), "settings": settings})
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> tuple["LinearModel", dict]:
        payload = json.loads((Location(spark, model_dir) / "model.json").read_text())
        return cls(payload["intercept"], payload["weights"]), payload["settings"]


def fit_ridge(df: DataFrame, feature_cols: Sequence[str], label: Column) -> LinearModel:
    return _fit(
        GeneralizedLinearRegression(family="gaussian", regParam=1e-4),
        df,
        feature_cols,
        label,
    )


def fit_poisson(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    """Fit a Poisson regression. The model's score is the log of the expected count."""
    return _fit(
        GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-4),
        df,
        feature_cols,
        label,
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label: Column, stored: bool = False
) -> LinearModel:
    """Fit a logistic regression. Set `stored` if `df` is already materialized, to skip the copy to scratch space."""
    return _fit(
        LogisticRegression(regParam=1e-4, tol=1e-5), df, feature_cols, label, stored
    )


def _fit(
    estimator: Estimator,
    df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    stored: bool = False,
) -> LinearModel:
    """Fit the estimator on all rows. Empty input yields a model that always scores 0."""
    train_df = df.select(label.cast("double").alias("label"), *feature_cols)
    if not stored:
        train_df = materialize(train_df)
    if train_df.isEmpty():
        return LinearModel(0.0, {})
    feature_vector = array_to_vector(
        array(*[col(name).cast("double") for name in feature_cols])
    )
    model = estimator.fit(train_df.select("label", feature_vector.alias("features")))
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
