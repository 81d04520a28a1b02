"""Ridge regression that is robust to the nulls and outliers in trending data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small enough for the normal equation solver, which needs only one pass over the training data.
NUM_HASH_FEATURES = 512
REGULARISATION = 0.003

_CLIP_AND_MEDIAN_QUANTILES = [0.01, 0.5, 0.99]


@dataclass(frozen=True)
class RobustRidge:
    """Ridge model that clips numeric features to their 1st and 99th training percentiles and median-imputes nulls."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    percentiles: Mapping[str, Sequence[float]]
    model: LinearRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> RobustRidge:
        """Fit the model to the ``label`` column. If the training set is empty, the model predicts 0."""
        percentile_exprs = (
            F.percentile_approx(name, _CLIP_AND_MEDIAN_QUANTILES).alias(name)
            for name in ["label", *numeric_cols]
        )
        percentiles = {
            name: values or [0.0] * 3
            for name, values in train_df.select(*percentile_exprs)
            .first()
            .asDict()
            .items()
        }
        unfitted = cls(numeric_cols, categorical_cols, percentiles)
        low, _, high = percentiles["label"]
        if low == high:
            return unfitted
        features_df = unfitted._with_features(train_df).select(
            "features", unfitted._tamed("label").alias("label")
        )
        model = LinearRegression(solver="normal", regParam=REGULARISATION).fit(
            features_df
        )
        return cls(numeric_cols, categorical_cols, percentiles, model)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a finite ``prediction`` column, clipped to stay within the range of the training labels."""
        if self.model is None:
            return df.withColumn(
                "prediction", F.lit(float(self.percentiles["label"][1]))
            )
        predictions = self.model.transform(self._with_features(df))
        return predictions.select(
            *df.columns, self._tamed("prediction", like="label").alias("prediction")
        )

    def _tamed(self, name: str, like: str | None = None) -> Column:
        low, median, high = (
            F.lit(float(value)) for value in self.percentiles[like or name]
        )
        return F.least(F.greatest(F.coalesce(name, median), low), high)

    def _with_features(self, df: DataFrame) -> DataFrame:
        clipped_cols = {f"tamed_{name}": self._tamed(name) for name in self.numeric}
        hasher = FeatureHasher(
            inputCols=[*clipped_cols, *self.categorical],
            categoricalCols=list(self.categorical),
            numFeatures=NUM_HASH_FEATURES,
            outputCol="features",
        )
        return hasher.transform(df.withColumns(clipped_cols))
