"""Fit and apply linear models on named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REGULARIZATION = 1e-4


def fit_classifier(
    examples: DataFrame,
    features: Sequence[str],
    rising: bool = False,
    weight: str | None = None,
) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label`` on the non-null ``features``.

    ``rising`` constrains the coefficients to be non-negative. ``weight`` names the sample weight column.
    """
    regression = LogisticRegression(regParam=_REGULARIZATION, maxIter=25, tol=1e-4)
    if rising:
        regression.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0.0] * len(features))
        )
    if weight:
        regression.setWeightCol(weight)
    return _fit(regression, examples, features, [0.0, 1.0])


def fit_regressor(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a Huber regression, without an intercept, of the numeric ``label`` on the non-null ``features``.

    The loss is linear rather than quadratic for large residuals, so outliers need not be removed.
    """
    regression = LinearRegression(
        loss="huber", regParam=_REGULARIZATION, fitIntercept=False, maxIter=40, tol=1e-6
    )
    return _fit(regression, examples, features, [-1.0, 1.0])


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    prior: list[float],
) -> PipelineModel:
    """Fit the pipeline, adding an all-zero feature row per ``prior`` label to handle empty or single-label input."""
    weights = [estimator.getWeightCol()] if estimator.isSet("weightCol") else []
    columns = [F.col(name).cast("double") for name in ("label", *features, *weights)]
    one_row = examples.sparkSession.range(1, numPartitions=1)
    smoothing = one_row.select(
        F.explode(F.lit(prior)),
        *[F.lit(0.0) for _ in features],
        *[F.lit(1.0) for _ in weights],
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            estimator,
        ]
    )
    return pipeline.fit(examples.select(columns).union(smoothing))


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability predicted by a model from `fit_classifier`.

    The coefficients are inlined in one column expression, which is far cheaper than building a vector per row.
    """
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    margin = sum(
        (F.col(feature) * weight for feature, weight in weights),
        F.lit(regression.intercept),
    )
    return df.withColumn(output_col, 1 / (1 + F.exp(-margin)))
