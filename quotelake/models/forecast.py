"""Next-hour volatility forecasts per pair, trained on data pooled across all pairs.

The model is a heterogeneous autoregression (Corsi 2009): a linear combination of the last hour's
volatility and its means over longer windows. It has no per-pair parameters, so it also applies to new pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from quotelake.functions.clock import HOUR, SLOTS_PER_HOUR, period_start
from quotelake.functions.columns import floor_div
from quotelake.models.saved import JsonPersistenceMixin

# Each feature is the mean volatility over this many hours before the forecast hour.
FEATURES = {"baseline": 1, "mean_4h": 4, "mean_24h": 24, "mean_week": 168}
FOLDS = 5


def build_forecast_features(returns: DataFrame) -> DataFrame:
    """Build features for each hour that follows a complete hour.

    ``actual`` is that hour's volatility. It is null if the hour is incomplete or in the future.
    """
    hour_window = Window.partitionBy("pair").orderBy("hour")

    def mean_volatility(start: int, end: int) -> Column:
        return avg("volatility").over(hour_window.rangeBetween(start, end))

    return (
        returns.groupBy("pair", floor_div("slot", SLOTS_PER_HOUR).alias("hour"))
        .agg(
            count("*").alias("n"),
            sqrt(F.sum(col("log_return") ** 2)).alias("volatility"),
        )
        .where(col("n") == SLOTS_PER_HOUR)
        .select(
            "pair",
            period_start(col("hour") + 1, HOUR).alias("hour_start"),
            mean_volatility(1, 1).alias("actual"),
            *(
                mean_volatility(1 - hours, 0).alias(name)
                for name, hours in FEATURES.items()
            ),
        )
    )


@dataclass(frozen=True)
class VolatilityModel(JsonPersistenceMixin):
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> VolatilityModel:
        """Fit by least squares, choosing the number of features by cross-validation grouped by pair.

        A single pass aggregates the cross-products of all columns for each fold. Every fit and
        validation error is derived from these small moment matrices.
        """
        terms = [lit(1.0), *map(col, FEATURES), col("actual")]
        product_sums = array(*(array(*(F.sum(a * b) for b in terms)) for a in terms))
        labelled = features.where(isnotnull("actual"))
        folds = labelled.groupBy(pmod(xxhash64("pair"), lit(FOLDS))).agg(
            product_sums.alias("sums")
        )
        fold_moments = [np.array(row.sums) for row in folds.collect()]
        if not fold_moments:
            return cls(0.0, {"baseline": 1.0})
        total_moments = sum(fold_moments)

        def compute_cv_error(n_terms: int) -> float:
            return sum(
                _squared_error(fold, _least_squares(total_moments - fold, n_terms))
                for fold in fold_moments
            )

        n_terms = min(range(2, len(FEATURES) + 2), key=compute_cv_error)
        intercept, *weights = _least_squares(total_moments, n_terms).tolist()
        return cls(intercept, dict(zip(FEATURES, weights)))

    def predict(self, features: DataFrame) -> DataFrame:
        prediction = self.intercept + sum(
            col(name) * weight for name, weight in self.weights.items()
        )
        return features.withColumn("predicted", greatest(prediction, lit(0.0)))


def _least_squares(moments: np.ndarray, n_terms: int) -> np.ndarray:
    """Solve for the coefficients of the first ``n_terms`` terms; the target is the last term."""
    return np.linalg.lstsq(moments[:n_terms, :n_terms], moments[:n_terms, -1])[0]


def _squared_error(moments: np.ndarray, coefficients: np.ndarray) -> float:
    residual_weights = np.zeros(len(moments))
    residual_weights[: len(coefficients)], residual_weights[-1] = -coefficients, 1.0
    return residual_weights @ moments @ residual_weights
