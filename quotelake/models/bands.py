"""Sigma-clipped return bands per pair, for data quality checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from quotelake.operators.returns import collect_return_series
from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_BAND_FIELDS = {
    "n_returns": "bigint",
    "n_rounds": "int",
    "n_kept": "bigint",
    "low_return": "double",
    "high_return": "double",
    "kept_stddev": "double",
}


def compute_sigma_clipped_bands(
    returns: DataFrame, sigmas: float = 4.0, min_returns: int = 24
) -> DataFrame:
    """Compute each pair's band by dropping returns beyond ``sigmas`` standard deviations until convergence.

    The number of iterations varies by pair and is not capped, so they run on the pair's array
    of slot returns within a single stage, instead of as one Spark job each.
    """

    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _BAND_FIELDS.items()))
    def compute_bands(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, sigmas) for values in series],
            columns=list(_BAND_FIELDS),
        )

    bands = collect_return_series(returns, min_returns).select(
        "pair", compute_bands("returns").alias("band")
    )
    return bands.select("pair", "band.*")


def _sigma_clip(values: np.ndarray, sigmas: float) -> tuple:
    inliers, n_iterations = values, 0
    while inliers.min() < inliers.max():
        stddev = inliers.std(ddof=1)
        is_inlier = np.abs(inliers - inliers.mean()) <= sigmas * stddev
        if is_inlier.all():
            return (
                len(values),
                n_iterations,
                len(inliers),
                inliers.min(),
                inliers.max(),
                stddev,
            )
        inliers = inliers[is_inlier]
        n_iterations = n_iterations + 1
    return len(values), n_iterations, len(inliers), inliers[0], inliers[0], 0.0
