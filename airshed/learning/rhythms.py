"""Cluster cities by their diurnal PM2.5 profiles."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.literals import typed_literal
from airshed.functions.times import hour_of_day
from airshed.session import materialize

HOURS = 24
MAX_ITERATIONS = 1000

# A trial has converged once every centroid coordinate changes by less than this.
CONVERGENCE_TOLERANCE = 1e-9

_CENTROIDS_TYPE = "array<array<double>>"


def compute_diurnal_profiles(history_df: DataFrame) -> DataFrame:
    """Compute each city's mean PM2.5 per solar hour, normalised by the profile mean. Requires all 24 hours."""
    solar_hour = F.pmod(
        F.floor(hour_of_day("observed_at") + F.col("longitude") / 15 + 0.5),
        F.lit(HOURS),
    )
    return (
        history_df.dropna(subset=["pm2_5", "longitude"])
        .groupBy("city", solar_hour.alias("hour"))
        .agg(F.avg("pm2_5").alias("level"))
        .groupBy("city")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "level"))).alias("hours"),
            F.avg("level").alias("mean"),
        )
        .filter((F.size("hours") == HOURS) & (F.col("mean") > 0))
        .select(
            "city",
            F.transform("hours", lambda hour: hour["level"] / F.col("mean")).alias(
                "profile"
            ),
        )
    )


def _nearest_centroid(centroids: Column | np.ndarray) -> Column:
    """Return a struct with the ``squared`` distance and ``cluster`` index of the centroid nearest to ``profile``."""
    if isinstance(centroids, np.ndarray):
        centroids = typed_literal(centroids.tolist(), _CENTROIDS_TYPE)

    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("squared"), index.alias("cluster"))

    return F.array_min(F.transform(centroids, score_centroid))


def _assign_clusters(
    profiles_df: DataFrame, trial_centroids: dict[int, np.ndarray]
) -> DataFrame:
    """Assign each profile to its nearest centroid, returning one row per profile and trial."""
    trial_records = [
        {"trial": trial, "centres": centroids.tolist()}
        for trial, centroids in trial_centroids.items()
    ]
    exploded_trials = F.inline(
        typed_literal(
            trial_records, f"array<struct<trial: int, centres: {_CENTROIDS_TYPE}>>"
        )
    )
    return profiles_df.select("*", exploded_trials).withColumn(
        "nearest", _nearest_centroid(F.col("centres"))
    )


def init_centroids(
    profiles_df: DataFrame, num_clusters: int, num_trials: int
) -> dict[int, np.ndarray]:
    """Initialise centroids with k-means++, sampling each subsequent one in proportion to its squared distance."""
    trial_centroids: dict[int, np.ndarray] = {}
    for cluster in range(num_clusters):
        if trial_centroids:
            candidates_df = _assign_clusters(profiles_df, trial_centroids).withColumn(
                "weight", F.col("nearest.squared")
            )
        else:
            exploded_trials = F.explode(F.sequence(F.lit(1), F.lit(num_trials)))
            candidates_df = profiles_df.select(
                "*", exploded_trials.alias("trial"), F.lit(1.0).alias("weight")
            )
        # Use hashes instead of random numbers so that sampling is deterministic across task retries.
        uniform = (
            F.pmod(F.xxhash64("city", "trial", F.lit(cluster)), F.lit(2**52)) + 0.5
        ) / 2**52
        sample = F.max_by("profile", F.col("weight") / -F.log(uniform))
        for trial, profile in (
            candidates_df.filter(F.col("weight") > 0)
            .groupBy("trial")
            .agg(sample)
            .collect()
        ):
            trial_centroids[trial] = np.array(
                [*trial_centroids.get(trial, []), profile]
            )
    return trial_centroids


def fit_centroids(
    profiles_df: DataFrame, trial_centroids: dict[int, np.ndarray]
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, sharing passes across trials, and return the lowest-cost centroids."""
    centroid = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS))})"
    ).alias("centre")
    active_trials, costs = dict(trial_centroids), {}
    for _ in range(MAX_ITERATIONS):
        by_cluster = _assign_clusters(profiles_df, active_trials).groupBy(
            "trial", "nearest.cluster"
        )
        cluster_stats = sorted(
            by_cluster.agg(centroid, F.sum("nearest.squared").alias("cost")).collect()
        )
        for trial, previous in list(active_trials.items()):
            costs[trial] = sum(row.cost for row in cluster_stats if row.trial == trial)
            means = np.array(
                [row.centre for row in cluster_stats if row.trial == trial]
            )
            trial_centroids[trial] = active_trials[trial] = _reseed_empty_clusters(
                profiles_df, means, len(previous)
            )
            if np.abs(trial_centroids[trial] - previous).max() < CONVERGENCE_TOLERANCE:
                del active_trials[trial]
        if not active_trials:
            return trial_centroids[min(costs, key=costs.get)]
    raise ArithmeticError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _reseed_empty_clusters(
    profiles_df: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Reseed empty clusters with the profiles furthest from the remaining centroids."""
    while len(centroids) < num_clusters:
        furthest_profile = profiles_df.agg(
            F.max_by("profile", _nearest_centroid(centroids)["squared"])
        ).first()[0]
        centroids = np.vstack([centroids, furthest_profile])
    return centroids


def cluster_diurnal_profiles(
    history_df: DataFrame, num_clusters: int = 4, num_trials: int = 4
) -> DataFrame:
    """Return each city's profile, its k-means ``cluster`` and its ``distance`` from the cluster centroid.

    No cluster is empty unless there are fewer distinct profiles than clusters, and iteration continues until
    the assignments stop changing. MLlib's k-means guarantees neither.
    """
    profiles_df = materialize(compute_diurnal_profiles(history_df))
    initial_centroids = init_centroids(profiles_df, num_clusters, num_trials)
    centroids = (
        fit_centroids(profiles_df, initial_centroids)
        if initial_centroids
        else np.zeros((1, HOURS))
    )
    return profiles_df.withColumn("nearest", _nearest_centroid(centroids)).select(
        "city",
        "profile",
        "nearest.cluster",
        F.sqrt("nearest.squared").alias("distance"),
    )
