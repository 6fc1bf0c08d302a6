"""Linear models fitted with MLlib, stored as coefficients and scored as one column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.files import FileSystemClient

# Floating-point sums vary slightly with partitioning. Round the coefficients so that the same
# training data produces the same model.
_DECIMALS = 6
_MIN_EXAMPLES_PER_CLASS = 2


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and an intercept. If ``is_logistic``, the linear predictor is the log-odds."""

    weights: Mapping[str, float]
    intercept: float = 0.0
    is_logistic: bool = False

    def predict(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        raw_prediction = sum(terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-raw_prediction)) if self.is_logistic else raw_prediction

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystemClient(spark).write_json(path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**FileSystemClient(spark).read_json(path))


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    fitted = estimator.fit(assembler.transform(examples))
    weights = [
        round(float(weight), _DECIMALS) for weight in fitted.coefficients.toArray()
    ]
    return LinearModel(
        weights=dict(zip(features, weights)),
        intercept=round(fitted.intercept, _DECIMALS),
        is_logistic=isinstance(estimator, LogisticRegression),
    )


def count_classes(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the positive and negative row counts for the boolean ``label`` column."""
    return tuple(df.agg(F.count_if(label), F.count_if(~F.col(label))).first())


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ridge logistic regression, or use the smoothed base rate if either class is too small."""
    positives, negatives = count_classes(examples, label)
    if min(positives, negatives) < _MIN_EXAMPLES_PER_CLASS:
        return LinearModel(
            {}, math.log((positives + 1) / (negatives + 1)), is_logistic=True
        )
    labelled = examples.withColumn("label", F.col(label).cast("double"))
    return _fit(
        LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5), labelled, features
    )


def fit_median_regression(
    examples: DataFrame,
    initial_model: LinearModel,
    label: str,
    num_iterations: int = 3,
    min_residual: float = 0.25,
) -> LinearModel:
    """Minimize absolute error by iteratively reweighted least squares from ``initial_model``.

    Absolute residuals are clipped to at least ``min_residual`` to keep the sample weights finite.
    """
    model = initial_model
    if examples.filter(F.col(label) != 0).isEmpty():
        return model
    estimator = LinearRegression(
        labelCol=label, weightCol="weight", solver="normal", fitIntercept=False
    )
    for _ in range(num_iterations):
        residual = F.greatest(
            F.abs(F.col(label) - model.predict()), F.lit(min_residual)
        )
        model = _fit(
            estimator,
            examples.withColumn("weight", 1 / residual),
            list(initial_model.weights),
        )
    return model


def evaluate_ranking(
    predictions: DataFrame, score_col: str, label: str
) -> dict[str, float | None]:
    """Return the class counts and ROC AUC. The AUC is None if either class is empty."""
    positives, negatives = count_classes(predictions, label)
    auc = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        auc = evaluator.evaluate(
            predictions.withColumn("label", F.col(label).cast("double"))
        )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
