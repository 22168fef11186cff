"""Queries that train models on the quote history and return per-pair results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from quotelake.models import anomalies
from quotelake.models.autoregression import fit_autoregression
from quotelake.models.clusters import BehaviourClusters, compute_behaviour_features
from quotelake.models.forecast import VolatilityModel, build_forecast_features
from quotelake.models.neighbours import find_comoving_pairs
from quotelake.models.regimes import detect_regime_episodes
from quotelake.operators.returns import compute_slot_returns
from quotelake.plans.defaults import TRAINING_CUTOFF
from quotelake.runtime import materialize, new_folder
from quotelake.sources.inputs import read_history, read_table


def volatility_forecast(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on the hours before the ``clock`` cutoff, save the model, and evaluate it on the remaining hours."""
    output = output or new_folder(spark, "volatility-model")
    features = materialize(
        build_forecast_features(compute_slot_returns(read_history(spark, tables)))
    )
    is_train = col("hour_start") < lit(clock)
    VolatilityModel.fit(features.where(is_train)).save(spark, output)
    forecasts = VolatilityModel.load(spark, output).predict(
        features.where(~is_train & isnotnull("actual"))
    )
    return forecasts.select("pair", "hour_start", "actual", "baseline", "predicted")


def pair_autoregression(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an AR(3) model to each pair's returns to measure momentum or mean reversion."""
    return fit_autoregression(compute_slot_returns(read_history(spark, tables)))


def pair_behaviour_clusters(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster pairs by price behaviour and save the model so that new pairs can be assigned."""
    output = output or new_folder(spark, "behaviour-clusters")
    features = materialize(
        compute_behaviour_features(compute_slot_returns(read_history(spark, tables)))
    )
    BehaviourClusters.fit(features).save(spark, output)
    return BehaviourClusters.load(spark, output).assign(features)


def approx_comoving_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find up to five approximate nearest neighbours for each pair by similarity of returns."""
    return find_comoving_pairs(compute_slot_returns(read_history(spark, tables)))


def volatility_regimes(spark: SparkSession, tables: str) -> DataFrame:
    """Segment each pair's history into low- and high-volatility episodes."""
    return detect_regime_episodes(compute_slot_returns(read_history(spark, tables)))


def quote_anomaly_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save a baseline quote profile for each pair, then score pending Silver rows against it."""
    quotes = read_table(spark, tables, "silver_quotes")
    history = read_history(spark, tables)
    return anomalies.score_quotes(
        quotes, history, materialize(anomalies.fit_profiles(history, quotes), output)
    )
