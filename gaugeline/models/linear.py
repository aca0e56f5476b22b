"""Train, save and apply the regularised linear models that the other models build on."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.groups import alias_columns

_PRIOR_WEIGHT = 1e-3


def fit_linear_model(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    path: str,
    family: str,
    penalty: float,
) -> None:
    """Fit a model that predicts ``label`` from the features and save it to a new ``path``.

    ``family`` is ``gaussian`` for linear and ``binomial`` for logistic regression. Iteratively
    reweighted least squares needs few passes over the data and does not depend on row order.
    """
    weighted_df = training_df.select(
        *feature_cols, F.col("label").cast("double"), F.lit(1.0).alias("weight")
    )
    # Two low-weight synthetic rows keep the fit defined if the input is empty or has only one label.
    prior_labels = [0.0, 1.0] if family == "binomial" else [-1.0, 1.0]
    prior_df = training_df.sparkSession.tvf.explode(F.lit(prior_labels)).select(
        *alias_columns(dict.fromkeys(feature_cols, F.lit(0.0))),
        "col",
        F.lit(_PRIOR_WEIGHT)
    )
    regression = GeneralizedLinearRegression(
        family=family, regParam=penalty, weightCol="weight", tol=1e-4
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    Pipeline(stages=[assembler, regression]).fit(weighted_df.union(prior_df)).save(path)


def with_prediction(df: DataFrame, path: str) -> DataFrame:
    """Load the model at ``path`` and add its ``prediction`` column to ``df``."""
    return PipelineModel.load(path).transform(df)
