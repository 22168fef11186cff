"""Detect calm and turbulent volatility regimes in each pair's history.

Each pair's slot returns are modeled by a two-state hidden Markov model (Hamilton 1989) with Laplace
emissions, fitted by expectation-maximization (EM). Zero returns are treated as missing observations;
otherwise the states of an illiquid pair would just mean "traded" and "not traded".
Spark builds the series and the episodes; only the recursion over time runs in NumPy, vectorized
across pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    pandas_udf,
    sqrt,
    when,
)

from quotelake.functions.clock import SLOT, period_start
from quotelake.operators.returns import slot_window, collect_return_series
from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A pair's fit has converged when an iteration changes no parameter by more than this.
TOLERANCE = 1e-8
CELLS_PER_FIT = 50_000  # pairs times slots in one NumPy array
# Self-transition prior: an expected regime duration of 50 slots, weighted as 100 pseudo-observations.
PRIOR_STAY, PRIOR_WEIGHT = 0.98, 100.0
MIN_RELATIVE_SCALE = 0.01


def detect_regime_episodes(
    returns: DataFrame, max_log_ratio: float = 2.5, tolerance: float = TOLERANCE
) -> DataFrame:
    """Segment each pair's returns into alternating 'calm' and 'turbulent' episodes.

    ``ended_at`` is the end of the last slot, ``volatility`` the root mean squared return, and
    ``confidence`` the mean probability of the assigned regime. A pair gets a single calm episode
    if the two-state model fits no better than a one-state model.

    ``max_log_ratio`` caps the log-likelihood ratio that one return adds to a state's log odds. The
    default prevents an isolated jump from forming a regime, and infinity gives the standard model.
    """

    @pandas_udf("array<double>")
    def turbulence_udf(series: pd.Series) -> pd.Series:
        return _estimate_turbulence_probabilities(
            series.to_list(), max_log_ratio, tolerance
        )

    is_turbulent = col("turbulence") > 0.5
    regime_changed = ~lag("regime").over(slot_window()).eqNullSafe(col("regime"))
    return (
        collect_return_series(returns, min_returns=1)
        .withColumn("turbulence", turbulence_udf("returns"))
        .select("pair", inline(arrays_zip("slots", "returns", "turbulence")))
        .withColumnRenamed("slots", "slot")
        .withColumn("regime", when(is_turbulent, "turbulent").otherwise("calm"))
        .withColumn("episode", count_if(regime_changed).over(slot_window()).cast("int"))
        .groupBy("pair", "episode", "regime")
        .agg(
            period_start(F.min("slot"), SLOT).alias("started_at"),
            period_start(F.max("slot") + 1, SLOT).alias("ended_at"),
            count("*").alias("n_returns"),
            sqrt(avg(col("returns") ** 2)).alias("volatility"),
            avg(greatest("turbulence", 1 - col("turbulence"))).alias("confidence"),
        )
    )


def _estimate_turbulence_probabilities(
    series: list[np.ndarray], max_log_ratio: float, tolerance: float
) -> pd.Series:
    """Return each series' turbulent-state probability per time step, batching series of similar length."""
    pending = sorted(range(len(series)), key=lambda index: -len(series[index]))
    results = [None] * len(series)
    while pending:
        max_length = len(series[pending[0]])
        n_similar_length = sum(2 * len(series[index]) > max_length for index in pending)
        batch_size = min(max(CELLS_PER_FIT // max_length, 1), n_similar_length)
        batch, pending = pending[:batch_size], pending[batch_size:]
        abs_returns = np.zeros((max_length, len(batch)))
        for column, index in enumerate(batch):
            abs_returns[: len(series[index]), column] = np.abs(series[index])
        probabilities = _fit(abs_returns, max_log_ratio, tolerance)
        for column, index in enumerate(batch):
            results[index] = probabilities[: len(series[index]), column].copy()
    return pd.Series(results)


def _fit(abs_returns: np.ndarray, max_log_ratio: float, tolerance: float) -> np.ndarray:
    """Fit one model per zero-padded column to convergence and return smoothed turbulence probabilities.

    Clipping the log-likelihood ratio can make a fit oscillate, so each reversal halves its step size.
    """
    n = np.maximum((abs_returns > 0).sum(axis=0), 1)
    abs_returns = abs_returns / np.maximum(abs_returns.sum(axis=0) / n, 1e-300)
    params = np.repeat([[0.7], [PRIOR_STAY], [2.0], [PRIOR_STAY]], len(n), axis=1)
    active = np.arange(len(n))
    damping = np.ones(len(n))
    last_step = np.zeros_like(params)
    while len(active):
        step = (
            _run_em_step(abs_returns[:, active], params[:, active], max_log_ratio)
            - params[:, active]
        )
        damping[active] /= 1 + ((step * last_step[:, active]).sum(axis=0) < 0)
        last_step[:, active] = step = step * damping[active]
        params[:, active] += step
        active = active[np.abs(step).max(axis=0) > tolerance]
    calm_scale, _, turb_scale, _ = params
    predicted, _, smoothed = _smooth(abs_returns, params, max_log_ratio)
    log_joint = _log_density(abs_returns, calm_scale) + np.log1p(
        -predicted
    ), _log_density(abs_returns, turb_scale) + np.log(predicted)
    # BIC test: a one-state model with unit scale has log-likelihood -n; a second state adds three parameters.
    has_regimes = (
        (np.logaddexp(*log_joint).sum(axis=0) + n > 1.5 * np.log(n))
        & (turb_scale > calm_scale)
        & (n > 1)
    )
    return smoothed * has_regimes


def _log_density(abs_returns: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return (abs_returns > 0) * (-np.log(scale) - abs_returns / scale)


def _run_em_step(
    abs_returns: np.ndarray, params: np.ndarray, max_log_ratio: float
) -> np.ndarray:
    """Run one EM iteration. ``params`` holds the scale and self-transition probability per state, calm first."""
    turb_probs = _smooth(abs_returns, params, max_log_ratio)
    observed = abs_returns > 0
    calm_params = _update_state_params(
        abs_returns, observed, *(1 - prob for prob in turb_probs), params[1]
    )
    return np.array(
        [
            *calm_params,
            *_update_state_params(abs_returns, observed, *turb_probs, params[3]),
        ]
    )


def _smooth(abs_returns: np.ndarray, params: np.ndarray, max_log_ratio: float) -> tuple:
    """Return the predicted, filtered and smoothed turbulent-state probabilities at each time step."""
    calm_scale, stay_calm, turb_scale, stay_turb = params
    log_ratio = np.clip(
        _log_density(abs_returns, turb_scale) - _log_density(abs_returns, calm_scale),
        -max_log_ratio,
        max_log_ratio,
    )
    lik_turb = 0.5 + 0.5 * np.tanh(log_ratio / 2)
    lik_calm = 1 - lik_turb
    coeffs = [
        stay_turb * lik_turb,
        (1 - stay_calm) * lik_calm,
        (1 - stay_turb) * lik_turb,
        stay_calm * lik_calm,
    ]
    odds = _solve_mobius_recurrence((1 - stay_calm) / (1 - stay_turb), *coeffs)
    predicted = odds / (1 + odds)
    filtered = odds * lik_turb / (odds * lik_turb + lik_calm)
    predicted_next = filtered * stay_turb + (1 - filtered) * (1 - stay_calm)
    given_turb = (filtered * stay_turb / predicted_next)[::-1]
    given_calm = (filtered * (1 - stay_turb) / (1 - predicted_next))[::-1]
    smoothed_next = _solve_mobius_recurrence(
        predicted_next[-1],
        given_turb - given_calm,
        given_calm,
        np.zeros_like(odds),
        np.ones_like(odds),
    )
    return (
        predicted,
        filtered,
        (given_calm + (given_turb - given_calm) * smoothed_next)[::-1],
    )


def _solve_mobius_recurrence(
    x0: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Solve x[t + 1] = (a[t] x[t] + b[t]) / (c[t] x[t] + d[t]) for all t, starting from ``x0``.

    Two steps compose into one of the same form, so recursive halving needs only O(log n) array operations.
    """
    if len(a) == 1:
        return x0[None]
    odd_rows = np.minimum(np.arange(1, len(a) + 1, 2), len(a) - 1)
    (a1, b1, c1, d1), (a2, b2, c2, d2) = (
        [coeff[rows] for coeff in (a, b, c, d)] for rows in (np.s_[::2], odd_rows)
    )
    composed = np.array(
        [a2 * a1 + b2 * c1, a2 * b1 + b2 * d1, c2 * a1 + d2 * c1, c2 * b1 + d2 * d1]
    )
    values = np.empty_like(a)
    values[::2] = even = _solve_mobius_recurrence(
        x0, *(composed / (composed[2] + composed[3]))
    )
    values[1::2] = ((a1 * even + b1) / (c1 * even + d1))[: len(a) // 2]
    return values


def _update_state_params(
    abs_returns, observed, predicted, filtered, smoothed, stay_prob
) -> tuple:
    """Re-estimate a state's scale and self-transition probability from its state probabilities (M-step)."""
    weight = smoothed * observed
    scale = (weight * abs_returns).sum(axis=0) / np.maximum(weight.sum(axis=0), 1e-12)
    self_transitions = (filtered[:-1] * stay_prob * weight[1:] / predicted[1:]).sum(
        axis=0
    )
    occupancy = (smoothed[:-1] * observed[1:]).sum(axis=0)
    stay_prob = (self_transitions + PRIOR_STAY * PRIOR_WEIGHT) / (
        occupancy + PRIOR_WEIGHT
    )
    return np.maximum(scale, MIN_RELATIVE_SCALE), stay_prob
