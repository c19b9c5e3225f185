"""K-means clustering of pickup zones and daily weather."""

import operator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from mobility.functions.dates import HOURS_PER_DAY, all_hours
from mobility.functions.numbers import finite_or_null
from mobility.functions.readings import clean_non_negative_reading
from mobility.operators.trips import count_trips, filter_has_pickup_zone
from mobility.operators.weather_days import get_latest_daily_records
from mobility.session import materialize

_MAX_ITERATIONS = 1000
_MAX_INIT_ATTEMPTS = 20

# Convergence tolerances for centroid movement. There are few zones, so they can converge fully.
_STRICT_TOLERANCE = 1e-10
_LOOSE_TOLERANCE = 0.01


def assign_clusters(
    points_df: DataFrame, k: int, tolerance: float, seed: int
) -> DataFrame:
    """Run k-means on the ``point`` array column and add a ``label`` from 0 to ``k - 1``.

    Iterates until no centroid moves by more than ``tolerance``. Retries with a new initialization
    if any cluster is empty, unless there are fewer distinct points than clusters.
    """
    vectors_df = points_df.withColumn("vector", array_to_vector("point"))
    if points_df.isEmpty() or k == 1:
        return points_df.withColumn("label", lit(0))
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            featuresCol="vector",
            predictionCol="label",
            k=k,
            initSteps=2 + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=tolerance,
            seed=seed + attempt,
        ).fit(vectors_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"the clusters did not settle in {_MAX_ITERATIONS} iterations"
            )
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_non_empty == k
            or num_non_empty == points_df.select("point").distinct().count()
        ):
            return model.transform(vectors_df).drop("vector")
    raise RuntimeError(f"no start out of {_MAX_INIT_ATTEMPTS} filled all {k} clusters")


def cluster_zone_profiles(
    trips: DataFrame, k: int, min_trips: int, seed: int
) -> DataFrame:
    """Cluster zones by hourly pickup share and compute each zone's distance to its centroid.

    Clusters are numbered from 1 in order of their lowest zone id.
    """
    hourly_counts = map_from_entries(collect_list(struct("hour", "trip_count")))
    hourly_shares = transform(
        all_hours(),
        lambda hour: coalesce(try_element_at("hourly", hour), lit(0))
        / col("trip_count"),
    )
    profiles_df = (
        count_trips(filter_has_pickup_zone(trips), "pulocationid", "hour")
        .groupBy("pulocationid")
        .agg(hourly_counts.alias("hourly"), F.sum("trip_count").alias("trip_count"))
        .filter(col("trip_count") >= min_trips)
        .select("pulocationid", "trip_count", hourly_shares.alias("point"))
        .sortWithinPartitions("pulocationid")
    )
    clustered_df = assign_clusters(materialize(profiles_df), k, _STRICT_TOLERANCE, seed)

    centroid = array([avg(get("point", hour)) for hour in range(HOURS_PER_DAY)])
    centroids_df = clustered_df.groupBy("label").agg(
        F.min("pulocationid").alias("first_zone"), centroid.alias("centre")
    )
    min_zone_ids = sorted(
        row.first_zone for row in centroids_df.select("first_zone").collect()
    )
    cluster_id = array_position(
        lit(min_zone_ids).cast("array<bigint>"), col("first_zone")
    )
    squared_diffs = zip_with(
        "point", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), operator.add))
    # Broadcast the centroids, since there is only one row per cluster.
    return clustered_df.join(broadcast(centroids_df), "label").select(
        "pulocationid",
        "trip_count",
        cluster_id.cast("int").alias("cluster"),
        distance.alias("distance"),
    )


def cluster_weather_days(location_weather: DataFrame, k: int, seed: int) -> DataFrame:
    """Cluster daily weather by standardized temperature, sunshine, rain and wind.

    Returns a 1-based ``day_type`` per location and date.
    """
    features = {
        "temperature": finite_or_null(col("temperature_2m_mean")),
        "sunshine": clean_non_negative_reading("sunshine_duration"),
        "rain": clean_non_negative_reading("precipitation_sum"),
        "wind": clean_non_negative_reading("wind_speed_10m_max"),
    }
    feature_cols = [
        value.cast("double").alias(name) for name, value in features.items()
    ]
    daily_df = get_latest_daily_records(location_weather, "location_id").select(
        "location_id", "date", *feature_cols
    )
    daily_df = materialize(daily_df.dropna())
    stats = daily_df.agg(
        *[struct(avg(name), stddev_pop(name)) for name in features]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, stats)
    ]
    points_df = daily_df.select(
        "location_id", "date", array(scaled_features).alias("point")
    )
    clustered_df = assign_clusters(points_df, k, _LOOSE_TOLERANCE, seed)
    return clustered_df.select(
        "location_id", "date", (col("label") + 1).alias("day_type")
    )
