"""Per-pair autoregressive models of momentum and mean reversion in returns."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lag, lit, sqrt

from quotelake.operators.returns import slot_window


def fit_autoregression(
    returns: DataFrame, order: int = 3, ridge: float = 1e-8, min_samples: int = 48
) -> DataFrame:
    """Fit a ridge regression of each return on those of the ``order`` immediately preceding slots.

    A single aggregation builds every pair's normal equations, and Gaussian elimination written as
    column expressions solves them all at once. The coefficients are ``b1`` (lag 1) and so on.
    """
    lags = range(1, order + 1)
    lagged = {f"r{k}": lag("log_return", k).over(slot_window()) for k in lags}
    samples = (
        returns.withColumns({"r0": F.col("log_return"), **lagged})
        .withColumn("span", F.col("slot") - lag("slot", order).over(slot_window()))
        .where(F.col("span") == order)
    )
    product_sums = [
        F.sum(F.col(f"r{i}") * F.col(f"r{j}")).alias(f"s{i}_{j}")
        for i, j in combinations_with_replacement(range(order + 1), 2)
    ]
    fits = samples.groupBy("pair").agg(count("*").alias("n_cases"), *product_sums)
    fits = _solve_normal_equations(
        fits.where(F.col("n_cases") >= min_samples), lags, ridge
    )
    # At the optimum, the residual sum of squares is y'y - b'X'y - ridge * b'b.
    explained = sum(
        F.col(f"b{k}") * (F.col(f"s0_{k}") + ridge * F.col(f"b{k}")) for k in lags
    )
    rmse = sqrt(greatest(F.col("s0_0") - explained, lit(0.0)) / F.col("n_cases"))
    return fits.select("pair", "n_cases", *(f"b{k}" for k in lags), rmse.alias("rmse"))


def _solve_normal_equations(df: DataFrame, lags: range, ridge: float) -> DataFrame:
    """Add the coefficient columns ``b{k}``. The system is positive definite, so it needs no pivoting."""

    def entry(row: int, col: int) -> Column:
        """Return an entry of the augmented matrix; column 0 is the right-hand side."""
        return F.col(f"a{row}_{col}")

    df = df.withColumns(
        {
            f"a{i}_{j}": F.col(f"s{min(i, j)}_{max(i, j)}") + (ridge if i == j else 0.0)
            for i in lags
            for j in (0, *lags)
        }
    )
    for k in lags:
        df = df.withColumns(
            {
                f"a{i}_{j}": entry(i, j) - entry(i, k) / entry(k, k) * entry(k, j)
                for i in lags[k:]
                for j in (0, *lags[k:])
            }
        )
    for k in reversed(lags):
        solved_terms = sum(entry(k, j) * F.col(f"b{j}") for j in lags[k:])
        df = df.withColumn(f"b{k}", (entry(k, 0) - solved_terms) / entry(k, k))
    return df
