"""Jobs that analyse fares and find the cheapest hours to travel.

A fare is the total amount paid, to the cent. Reversals count as negative fares, while null and
non-finite amounts count as missing. Means are compared exactly, and ties go to the earliest hour.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mobility.functions.dates import format_hour
from mobility.functions.money import mean_fare, to_dollars
from mobility.operators import chains, fare_cube, fare_statistics, fares, trip_store
from mobility.operators.trip_weather import classify_wet_days
from mobility.schemas import ROUTE_KEYS
from mobility.sources.inputs import InputTables
from mobility.sources.warehouse import Warehouse


def route_hourly_fares(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``fare_cube`` and return trip count, fare sum and mean per day, route and hour."""
    trips = InputTables(spark, data_dir).trips()
    cube = fare_cube.open_cube(Warehouse(spark, warehouse_dir))
    cube.rebuild(fare_cube.build_cube_cells(trips), source=trips)
    return cube.read().select(
        "pickup_date",
        *ROUTE_KEYS,
        format_hour("hour").alias("hour"),
        "trip_count",
        "fare_count",
        to_dollars("fare_cents").alias("fare_sum"),
        mean_fare().alias("average_fare"),
    )


def fare_cube_refresh(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh ``fare_cube`` from new and redelivered files, and roll it up by month and route.

    Months missing from the cube are built from the trips table. Then only the delivered months are
    overwritten, each from its latest delivery, which gives the same result as a full rebuild.
    """
    inputs = InputTables(spark, data_dir)
    cube = fare_cube.open_cube(Warehouse(spark, warehouse_dir))
    cube.add_missing(fare_cube.build_cube_cells(inputs.trips()))
    deliveries = inputs.trip_deliveries()
    latest_versions = trip_store.newest_issues(deliveries)
    cube.replace(
        fare_cube.build_cube_cells(trip_store.only_issues(deliveries, latest_versions)),
        covering=latest_versions,
    )
    return fare_cube.compute_monthly_route_fares(cube.read())


def route_cheapest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest hour and its mean fare per route and day."""
    return fares.find_cheapest_hour_per_day(InputTables(spark, data_dir).trips())


def route_weekday_cheapest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's cheapest and most expensive hour per weekday (1 = Monday) over all weeks."""
    return fares.find_cheapest_hour_per_weekday(InputTables(spark, data_dir).trips())


def route_fares_by_distance_cap(
    spark: SparkSession, data_dir: str, *, caps: Sequence[int] = (1, 2, 3, 5, 10, 20)
) -> DataFrame:
    """Compute each route's mean fare and cheapest hour for each distance cap, in miles."""
    return fares.find_cheapest_hour_per_cap(InputTables(spark, data_dir).trips(), caps)


def route_fares_wet_dry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's fares and cheapest hour between wet and dry days."""
    inputs = InputTables(spark, data_dir)
    return fares.compare_wet_and_dry_fares(
        inputs.trips(), classify_wet_days(inputs.daily_weather())
    )


def hourly_fare_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each hour's mean fare into metered fare, extras and tips."""
    return fares.compute_hourly_charges(InputTables(spark, data_dir).trips())


def cheapest_hour_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each route's cheapest hour of one month against the following month.

    Per month, ``promised_saving`` is the saving of the recommended hours in the month used to select
    them, and ``realised_saving`` is their saving in the test month. Both are averaged over routes.
    """
    return fares.backtest_cheapest_hour(InputTables(spark, data_dir).trips())


def top_routes_by_month(
    spark: SparkSession, data_dir: str, *, places: int = 20
) -> DataFrame:
    """Rank each month's busiest routes, with their mean fare and previous month's rank."""
    return fares.rank_busiest_routes(InputTables(spark, data_dir).trips(), places)


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip count, mean and exact median fare by month, pickup district and zone."""
    inputs = InputTables(spark, data_dir)
    return fare_statistics.compute_fare_rollup(inputs.trips(), inputs.zones())


def refund_netted_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net reversals against the trips they refund and report their effect on each hour's fares.

    A reversal offsets one row with the opposite fare and the same vendor, timestamps and zones.
    """
    return fare_statistics.compute_fares_net_of_refunds(
        InputTables(spark, data_dir).trips()
    )


def route_fare_outliers(
    spark: SparkSession, data_dir: str, *, min_fares: int = 20, fence: float = 3.0
) -> DataFrame:
    """List fare outliers per route, since a single outlier can change the cheapest hour.

    An outlier is more than ``fence`` interquartile ranges below Q1 or above Q3. Routes with fewer
    than ``min_fares`` fares are skipped.
    """
    return fare_statistics.find_outliers(
        InputTables(spark, data_dir).trips(), min_fares, fence
    )


def route_clipped_mean_fares(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute each route's mean fare after removing outliers by sigma clipping.

    Fares more than ``deviations`` sample standard deviations from the mean are removed iteratively
    until convergence. ``rounds`` counts the iterations that removed at least one fare.
    """
    return fare_statistics.compute_clipped_means(
        InputTables(spark, data_dir).trips(), deviations
    )


def cheapest_zone_chains(
    spark: SparkSession, data_dir: str, *, min_trips: int = 3
) -> DataFrame:
    """Price zone pairs with few or no direct trips using the cheapest path over known routes.

    Each route with at least ``min_trips`` paid trips is an edge weighted by its mean fare in whole
    cents.
    """
    return chains.find_cheapest_paths(
        chains.compute_leg_prices(InputTables(spark, data_dir).trips(), min_trips)
    )
