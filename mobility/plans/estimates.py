"""Jobs that compute approximate results from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mobility.functions.dates import format_hour
from mobility.functions.money import mean_fare
from mobility.operators import estimates
from mobility.operators import requests as rq
from mobility.operators.trips import get_in_month_trips, filter_has_fare
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per pickup zone and hour of day.

    Each estimate is an observed fare with a rank error of at most 0.1% of the group size.
    """
    return estimates.estimate_fare_quantiles(InputTables(spark, data_dir).trips())


def approx_fare_cube_size(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct routes and fare cube cells per day, per month and overall.

    The estimates come from ``fare_cube_sketches``, which are stored per day and can be merged
    over any other date range.
    """
    trips = InputTables(spark, data_dir).trips()
    warehouse = Warehouse(spark, warehouse_dir)
    sketches = estimates.build_daily_cube_sketches(trips)
    stored_sketches = warehouse.save_months("fare_cube_sketches", sketches, trips)
    return estimates.estimate_cube_size_per_period(stored_sketches)


def approx_frequent_requests(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find the most frequently requested days and routes, to decide which results to precompute.

    Returns those making up at least ``1 / one_in`` of valid requests. Date-only requests use zone 0.
    """
    return estimates.find_frequent_queries(
        rq.validate(InputTables(spark, data_dir).requests()), one_in
    )


def sampled_hourly_fares(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    seed: int = 0,
    one_in: int = 10,
) -> DataFrame:
    """Estimate mean fares per month and hour from a stratified sample of trips with a fare.

    The sampling fraction is ``1 / one_in``. Sampled trips are written to ``trip_sample`` with all
    columns and the population size of their month and hour stratum. The sample is deterministic
    for the same seed and rows, regardless of file layout.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    trips = inputs.for_storing().trips()
    eligible_trips = filter_has_fare(get_in_month_trips(trips))
    strata = ["file_month", "hour"]
    sample = estimates.stratified_sample(
        eligible_trips, trips.columns, strata, one_in, seed
    )
    sample = sample.select(*trips.columns, "population")
    stored_sample = warehouse.save_months("trip_sample", sample, trips, rebalance=False)
    return (
        get_in_month_trips(stored_sample)
        .groupBy("file_month", format_hour("hour").alias("hour"))
        .agg(
            F.max("population").alias("fare_count"),
            count("*").alias("sample_count"),
            mean_fare(F.sum("cents"), count("*")).alias("estimated_fare"),
        )
    )
