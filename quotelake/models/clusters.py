"""Groups of pairs that move alike, such as calm, jumpy or rarely traded ones."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    from_json,
    lit,
    stddev_pop,
    transform,
    when,
)

from quotelake.functions.columns import named_struct
from quotelake.models.saved import JsonPersistenceMixin
from quotelake.operators.series import with_position

FEATURES = ("mean_abs_return", "zero_share", "jump_share")
JUMP_THRESHOLD = 0.01


def compute_behaviour_features(returns: DataFrame, min_returns: int = 24) -> DataFrame:
    abs_return = F.abs("log_return")
    return (
        returns.groupBy("pair")
        .agg(
            count("*").alias("n"),
            avg(abs_return).alias("mean_abs_return"),
            avg((abs_return == 0).cast("int")).alias("zero_share"),
            avg((abs_return > JUMP_THRESHOLD).cast("int")).alias("jump_share"),
        )
        .where(col("n") >= min_returns)
        .drop("n")
    )


@dataclass(frozen=True)
class BehaviourClusters(JsonPersistenceMixin):
    """Centroids in the original feature units, and the scale factors that standardize distances."""

    scales: list[float]
    means: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, k: int = 4, tolerance: float = 0.01
    ) -> BehaviourClusters:
        """Run k-means until the fraction of pairs that would change cluster is at most ``tolerance``.

        Centroids are initialized from equal-sized groups ranked by mean absolute return, so the fit is
        deterministic. No iteration increases the cost, so the result is at least as compact as those groups.
        ``features`` is read once per iteration and should be materialized or cached.
        """
        stddev_exprs = [
            when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES
        ]
        n_pairs, *stddevs = features.agg(count("*"), *stddev_exprs).first()
        scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
        if n_pairs == 0:
            return cls(scales, [[0.0] * len(FEATURES)])
        prev_model = None
        model = cls(scales, _init_centroids(features, n_pairs, k))
        while True:
            clusters = _summarize_clusters(
                features, model._nearest(), (prev_model or model)._nearest()
            )
            if (
                prev_model
                and sum(row.n_moved for row in clusters) <= tolerance * n_pairs
            ):
                return prev_model
            centroids = dict(enumerate(model.means)) | {
                row.cluster: row.mean for row in clusters
            }
            prev_model = model
            model = replace(model, means=list(centroids.values()))

    def assign(self, features: DataFrame) -> DataFrame:
        return features.withColumn("cluster_id", self._nearest())

    def _nearest(self) -> Column:
        # Pass the centroids as one array literal so they can change without Spark recompiling the plan.
        centroids = from_json(lit(json.dumps(self.means)), "array<array<double>>")

        def score_centroid(centroid: Column, cluster_id: Column) -> Column:
            diffs = [
                (col(name) - centroid[i]) * self.scales[i]
                for i, name in enumerate(FEATURES)
            ]
            return named_struct(
                distance=sum(diff * diff for diff in diffs), id=cluster_id
            )

        return array_min(transform(centroids, score_centroid))["id"]


def _init_centroids(features: DataFrame, n_pairs: int, k: int) -> list[list[float]]:
    group_size, remainder = divmod(n_pairs, k)
    group_ends = [i * group_size + min(i, remainder) for i in range(1, k + 1)]
    group_id = sum((col("position") > end).cast("int") for end in group_ends)
    ranked = with_position(features, ["mean_abs_return", "pair"])
    return [row.mean for row in _summarize_clusters(ranked, group_id, group_id)]


def _summarize_clusters(
    features: DataFrame, cluster_id: Column, prev_cluster_id: Column
) -> list:
    """Collect one row per cluster, with its centroid and the number of pairs reassigned to it."""
    clusters = features.groupBy(cluster_id.alias("cluster")).agg(
        array(*map(avg, FEATURES)).alias("mean"),
        count_if(cluster_id != prev_cluster_id).alias("n_moved"),
    )
    return sorted(clusters.collect())
