"""Streaming jobs over the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, size, window
from pyspark.sql.types import DoubleType, LongType, StringType

from mobility.functions.dates import extract_month_key
from mobility.operators import answers, questions
from mobility.operators import requests as rq
from mobility.schemas import REQUESTS, schema
from mobility.streaming.runner import StreamJob, add_batch_id

_ANSWERS_SCHEMA = schema(
    request_id=LongType(),
    hour=StringType(),
    status=StringType(),
    trip_count=LongType(),
    average_fare=DoubleType(),
)


def stream_request_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Answer each logged request exactly once and write the results to ``live_request_answers``.

    Each request produces one row per hour with matching trips, or else a single row with hour
    ``none`` and the reason in its status. Batches are served from ``trip_sums``, which
    pre-aggregates trips by day, route, hour and distance. A month is aggregated when first
    requested, and recomputed only if a later run finds that its source files have changed.
    """
    job = StreamJob(spark, data_dir, warehouse_dir)
    answers_table = job.batch_log("live_request_answers", _ANSWERS_SCHEMA)
    aggregates_df = questions.preaggregate_trips(job.inputs.trips())
    aggregates_table = job.warehouse.table(
        "trip_sums", aggregates_df.schema, "file_month", sort_by=["pickup_date"]
    )
    refreshed_months = set()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Avoid sorting by the constant batch ID on write. This only affects the stream's session.
        batch_df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
        requests_df = questions.parse_request_log(batch_df)
        scope = questions.QueryScope.of(requests_df)
        if pending_months := set(scope.months) - refreshed_months:
            aggregates_table.refresh(
                aggregates_df, job.inputs.trip_versions(pending_months)
            )
            refreshed_months.update(pending_months)
        filtered_df = aggregates_table.read().filter(
            col("pickup_date").isin(scope.days)
        )
        answers_df = answers.build_all_tables(
            requests_df, answers.compute_hourly_metrics(scope, filtered_df)
        )
        answers_table.replace(add_batch_id(answers_df, batch_id), rebalance=False)

    job.run(
        "live_request_answers",
        job.feed("requests", REQUESTS, landing_dir),
        process_batch,
    )
    return answers_table.read().drop("batch_id")


def stream_request_status_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count requests, rejections and distinct requested dates in sliding windows for monitoring.

    Windows are one hour long, slide every 15 minutes and are stored in ``live_request_windows``.
    The set of dates held per window is bounded by the range of valid request dates.
    """
    job = StreamJob.with_state(spark, data_dir, warehouse_dir)
    metrics = {
        "request_count": count("*"),
        "rejected_count": count_if(~rq.is_valid()),
        "distinct_dates": size(collect_set("trip_date")).cast("bigint"),
    }
    windowed_df = (
        rq.validate(job.feed("requests", REQUESTS, landing_dir))
        .groupBy(window("received_at", "60 minutes", "15 minutes"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(col("window.start").alias("window_start"), *metrics)
        .withColumn("log_month", extract_month_key("window_start"))
    )
    stored_df = job.keep_current(
        "live_request_windows", windowed_df, "log_month", ["window_start"]
    )
    return stored_df.drop("log_month")
