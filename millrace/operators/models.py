"""Linear models over categorical and numeric features, trained and scored with Spark MLlib.

Categorical features are hashed, so no vocabulary is collected, and null or unseen values contribute
nothing to a prediction. Training rows with identical inputs are pre-aggregated into one weighted row,
so the optimizer iterates over the aggregated rows instead of the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from millrace.scratch import scratch_path
from millrace.sources.files import read_files, write_files

# Takes a DataFrame and an output column name, and returns the DataFrame with predictions in that column.
Predictor = Callable[[DataFrame, str], DataFrame]

_MLLIB_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "_weight",
    "predictionCol": "_prediction",
}
_OPTIMIZER_PARAMS = {"standardization": False, "maxIter": 50, "tol": 1e-4}


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features, defined as named column expressions.

    Numeric features must be finite, roughly unit-scale and centered on 0, since nulls are treated as 0.
    """

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)
    hash_buckets: int = 1 << 14

    def inputs(self) -> dict[str, Column]:
        """Return the feature expressions with the column names and types that the hasher expects."""
        return {
            **{
                f"_{name}": expr.cast("string")
                for name, expr in self.categories.items()
            },
            **{f"_{name}": expr.cast("double") for name, expr in self.numbers.items()},
        }

    def hashed(self, df: DataFrame) -> DataFrame:
        """Add the hashed feature vector to a DataFrame that has the columns from ``inputs()``."""
        hasher = FeatureHasher(
            inputCols=list(self.inputs()),
            outputCol="_features",
            numFeatures=self.hash_buckets,
        )
        return hasher.transform(df)


def _make_constant_predictor(value: float) -> Predictor:
    return lambda df, output_col: df.withColumn(output_col, lit(value))


def _make_predictor(model, features: FeatureSpec, prediction: Column) -> Predictor:
    def predict(df: DataFrame, output_col: str) -> DataFrame:
        scored = model.transform(features.hashed(df.withColumns(features.inputs())))
        return scored.select(*df.columns, prediction.alias(output_col))

    return predict


def _stage_for_training(weighted_df: DataFrame) -> DataFrame:
    """Write ``weighted_df`` to scratch storage and read it back in a new Spark session.

    A fitted model is serialized into every scoring task along with its training session, and a session
    that has used an ``Observation`` is not serializable.
    """
    path = scratch_path(weighted_df.sparkSession, "training")
    write_files(weighted_df, path)
    return read_files(
        weighted_df.sparkSession.newSession(), path, schema=weighted_df.schema
    )


def _get_label_stats(weighted_df: DataFrame) -> tuple[int, float, float]:
    """Return the training row count before aggregation, and the minimum and maximum label."""
    n_rows, min_label, max_label = weighted_df.agg(
        F.sum("_weight"), F.min("_label"), F.max("_label")
    ).first()
    return n_rows or 0, min_label or 0.0, max_label or 0.0


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: FeatureSpec, penalty: float
) -> Predictor:
    """Fit a logistic regression that predicts the probability of a boolean ``label``.

    ``penalty`` is the L2 regularization strength. It does not grow with the row count, so rare
    categories shrink toward the average while frequent ones are barely affected. Unless both classes
    are present, no model is fitted and every prediction is the Laplace-smoothed positive rate.
    """
    labelled = train_df.withColumns(
        {**features.inputs(), "_label": label.cast("double")}
    ).dropna(subset="_label")
    weighted_df = _stage_for_training(
        labelled.groupBy(*features.inputs(), "_label").agg(count("*").alias("_weight"))
    )
    n_rows, min_label, max_label = _get_label_stats(weighted_df)
    if min_label == max_label:
        return _make_constant_predictor((max_label * n_rows + 1) / (n_rows + 2))
    estimator = LogisticRegression(
        regParam=penalty / n_rows,
        probabilityCol="_probability",
        rawPredictionCol="_margin",
        **_MLLIB_COLUMNS,
        **_OPTIMIZER_PARAMS,
    )
    return _make_predictor(
        estimator.fit(features.hashed(weighted_df)),
        features,
        vector_to_array(col("_probability"))[1],
    )


def fit_linear_regression(
    train_df: DataFrame, label: Column, features: FeatureSpec, penalty: float
) -> Predictor:
    """Fit a least-squares regression on a finite ``label``, with ``penalty`` as in ``fit_logistic_regression``.

    If the training set is empty, every prediction is 0.
    """
    labelled = train_df.withColumns(
        {**features.inputs(), "_label": label.cast("double")}
    ).dropna(subset="_label")
    means = labelled.groupBy(*features.inputs()).agg(
        avg("_label").alias("_label"), count("*").alias("_weight")
    )
    weighted_df = _stage_for_training(means)
    n_rows, min_label, max_label = _get_label_stats(weighted_df)
    if min_label == max_label:
        return _make_constant_predictor(max_label)
    estimator = LinearRegression(
        regParam=penalty / n_rows,
        solver="l-bfgs",
        **_MLLIB_COLUMNS,
        **_OPTIMIZER_PARAMS,
    )
    return _make_predictor(
        estimator.fit(features.hashed(weighted_df)), features, col("_prediction")
    )
