"""Streaming jobs that ingest trip files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    max_by,
    unix_date,
    when,
    zip_with,
)

from mobility.functions.dates import HOURS_PER_DAY, format_hour, extract_month_key
from mobility.functions.money import mean_fare
from mobility.functions.rows import fingerprint
from mobility.operators import trip_store
from mobility.operators.joins import fits_broadcast
from mobility.operators.trips import (
    count_trips,
    get_in_month_trips,
    is_in_file_month,
    pickup_date,
    get_trips_with_route,
    filter_has_fare,
)
from mobility.schemas import (
    DAILY_WEATHER,
    ROUTE_KEYS,
    TRIP_DELIVERIES,
    TRIPS,
    WEATHER_VARIABLES,
)
from mobility.session import materialize_and_observe, derive_sorting_session
from mobility.sources.month_files import with_source_file
from mobility.streaming import deliveries
from mobility.streaming.runner import StreamJob, add_batch_id


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Ingest trip files as they land and incrementally update the daily trip counts.

    Each incoming row is added to the trip store as part of its month's initial version, unless
    that month has since been redelivered or retired. The counts cover the entire stream and are
    stored in ``live_daily_counts``.
    """
    job = StreamJob(spark, data_dir, warehouse_dir)
    trips = trip_store.as_first_issue(
        with_source_file(job.feed("trips", TRIPS, landing_dir))
    )
    day_keys = ["file_month", "pickup_date"]
    counts = job.running_counts("live_daily_counts", count_trips(trips, *day_keys))
    store = trip_store.open_trip_store(job.warehouse)
    source_is_store = store.folder.is_at(landing_dir or job.inputs.path("trips"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not source_is_store:
            deliveries.apply_batch(store, batch)
        counts.add(count_trips(batch, *day_keys), batch_id)

    job.run("live_daily_counts", trips, write_batch)
    return counts.read()


def stream_hourly_counts_deduplicated(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Deduplicate a stream of trips and maintain hourly counts in ``live_hourly_counts``.

    Exact duplicates count once, however far apart they arrive. Tracking every trip would outgrow
    a state store, so row fingerprints are stored in the ``seen_trips`` table. Each batch is checked
    against the fingerprints for the hours it covers, and only new rows are counted.
    """
    job = StreamJob(spark, data_dir, warehouse_dir)
    hour_keys = ["file_month", "pickup_date", "hour"]
    trips = job.feed("trips", TRIPS, landing_dir)
    fingerprints = get_in_month_trips(trips).select(
        *hour_keys, *fingerprint(TRIPS.names)
    )

    def count_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(*hour_keys).agg(count("*").alias("trip_count"))

    seen = job.batch_log(
        "seen_trips", fingerprints.schema, "file_month", sort_by=hour_keys[1:]
    )
    counts = job.running_counts("live_hourly_counts", count_by_hour(fingerprints))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = seen.read().filter(col("batch_id") < batch_id)
        seen.replace(
            add_batch_id(_get_new_fingerprints(batch, earlier), batch_id),
            rebalance=False,
        )
        counts.add(
            count_by_hour(seen.read().filter(col("batch_id") == batch_id)), batch_id
        )

    job.run("live_hourly_counts", fingerprints, write_batch)
    return counts.read().select(
        "pickup_date", format_hour("hour").alias("hour"), "trip_count"
    )


def stream_route_cheapest_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain the cheapest hour of day per route and month in ``live_cheapest_hours``.

    Each route's state holds the fare sum and count for all 24 hours, because the new cheapest
    hour may be one that has no rows in the current batch.
    """
    job = StreamJob.with_state(spark, data_dir, warehouse_dir)
    keys = ["file_month", *ROUTE_KEYS]
    cents_by_hour = [
        expr(f"if(hour = {hour}, cents, null)") for hour in range(HOURS_PER_DAY)
    ]
    sums = array(*map(F.sum, cents_by_hour))
    counts = array(*map(count, cents_by_hour))
    mean_fares = zip_with(sums, counts, mean_fare)
    min_mean_fare = array_min("means")
    routes = (
        filter_has_fare(get_trips_with_route(job.feed("trips", TRIPS, landing_dir)))
        .groupBy(*keys)
        .agg(count("*").alias("fare_count"), mean_fares.alias("means"))
        .select(
            *keys,
            "fare_count",
            format_hour(array_position("means", min_mean_fare) - 1).alias(
                "cheapest_hour"
            ),
            min_mean_fare.alias("cheapest_fare"),
        )
    )
    return job.keep_current("live_cheapest_hours", routes, "file_month", keys)


def stream_month_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
    keep: int = trip_store.MONTHS_KEPT,
) -> DataFrame:
    """Apply monthly files to the trip store as they land, retaining only the latest months.

    The warehouse's trip store is bootstrapped from the latest months of the trips table. A newer
    version of a month overwrites it, further rows of the stored version are appended, and an older
    version is ignored. Returns the store's control totals per day.
    """
    job = StreamJob(derive_sorting_session(spark), data_dir, warehouse_dir)
    store = trip_store.open_trip_store(job.warehouse)
    deliveries.bootstrap_store(store, job.inputs.sourced_trips(), keep)
    stream = with_source_file(job.feed("trip_deliveries", TRIP_DELIVERIES, landing_dir))
    job.run(
        "trip_deliveries",
        stream,
        lambda batch, _: deliveries.apply_batch(store, batch, keep),
    )
    return trip_store.day_totals(store.read())


def stream_tripcount_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    weather_landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain ``live_tripcount_weather`` from a trip stream and a weather stream.

    The streams are unioned and aggregated by date instead of joined, so either side can arrive
    first and the state is one row per day. A day is published once it has weather data and its
    month has a trip file.
    """
    job = StreamJob.with_state(spark, data_dir, warehouse_dir)
    # An out-of-month trip is not counted on any date, but still shows that the month has a file.
    in_month_date = when(is_in_file_month(), pickup_date())
    trips = job.feed("trips", TRIPS, landing_dir).select(
        "file_month", in_month_date.alias("date")
    )
    weather = job.feed("daily_weather", DAILY_WEATHER, weather_landing_dir).dropna(
        subset="date"
    )
    daily_stats = (
        weather.withColumn("file_month", extract_month_key("date"))
        .unionByName(trips, allowMissingColumns=True)
        .groupBy("file_month", "date")
        .agg(
            F.sum(when(isnull("load_seq"), 1)).alias("trip_count"),
            F.max("load_seq").alias("load_seq"),
            *[max_by(name, "load_seq").alias(name) for name in WEATHER_VARIABLES],
        )
    )
    schema = daily_stats.drop("load_seq").schema
    table = job.warehouse.table(
        "live_tripcount_weather", schema, "file_month", sort_by=["date"]
    )

    def write_batch(snapshot: DataFrame, _: int) -> None:
        has_trip_file = count("trip_count").over(Window.partitionBy("file_month")) > 0
        flagged = snapshot.withColumn("is_ready", has_trip_file & isnotnull("load_seq"))
        table.replace(flagged.filter("is_ready"), rebalance=False)

    job.run("live_tripcount_weather", daily_stats, write_batch, mode="complete")
    return table.read().drop("file_month")


def _get_new_fingerprints(fingerprints: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the distinct ``fingerprints`` that are not in ``earlier``.

    Small batches are broadcast to avoid shuffling ``earlier``.
    """
    epoch_hour = unix_date("pickup_date") * HOURS_PER_DAY + col("hour")
    incoming, metrics = materialize_and_observe(
        fingerprints.distinct(),
        rows=count("*"),
        months=collect_set("file_month"),
        days=collect_set(col("pickup_date").cast("string")),
        first=F.min(epoch_hour),
        last=F.max(epoch_hour),
    )
    candidates = earlier.filter(
        col("file_month").isin(metrics["months"])
        & col("pickup_date").isin(metrics["days"])
        & epoch_hour.between(metrics["first"], metrics["last"])
    ).select(*incoming.columns)
    if not fits_broadcast(metrics["rows"], len(incoming.columns)):
        return incoming.join(candidates, incoming.columns, "left_anti")
    # Stored fingerprints are distinct, so the duplicates cannot outnumber the rows in the batch.
    duplicates = candidates.join(broadcast(incoming), incoming.columns, "left_semi")
    return incoming.join(broadcast(duplicates), incoming.columns, "left_anti")
