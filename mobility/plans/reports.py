"""Jobs that build reports for rider requests: hourly trip counts or hourly fares on a route.

Every request specifies a date. A *zone request* also has pickup and drop-off zones and returns mean
fares, optionally limited to a maximum trip distance. A *date-only* request has neither zone and
returns trip counts.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mobility.functions.dates import to_month_key
from mobility.operators import (
    answers,
    day_report,
    fallbacks,
    legacy,
    questions,
    trip_store,
)
from mobility.operators import requests as rq
from mobility.operators.nearest_zone import ZoneLocator
from mobility.operators.trips import filter_by_months
from mobility.schemas import REPORT_COLUMNS
from mobility.session import run_concurrently
from mobility.sources.files import Folder
from mobility.sources.inputs import InputTables
from mobility.sources.month_files import month_file_name, read_month_file
from mobility.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    requests_path: str | None = None,
    trips_path: str | None = None,
    first_date: dt.date = rq.PUBLISHED_DATE_BOUNDS.first,
    last_date: dt.date = rq.PUBLISHED_DATE_BOUNDS.last,
) -> DataFrame:
    """Validate and process the request log in a single pass over the requested months' trips.

    Returns each request's status, title, matching trip count and cheapest hour, saved as
    ``request_summaries``. Also writes ``rejected_requests`` (with a user-facing message),
    ``request_hourly_counts`` and ``request_hourly_fares``. A rerun overwrites all four tables.
    The two paths override the tables in ``data_dir``, and the dates set the allowed date range.
    """
    inputs = InputTables(spark, data_dir, requests=requests_path, trips=trips_path)
    warehouse = Warehouse(spark, warehouse_dir)
    bounds = rq.DateBounds(first_date, last_date)

    requests = questions.with_query_keys(rq.validate(inputs.requests(), bounds))
    metrics = _compute_hourly_metrics(requests, inputs.trips())
    counts = answers.build_count_tables(requests, metrics.lines)
    results = answers.summarize_requests(requests, metrics)
    summaries, *_ = run_concurrently(
        spark,
        lambda: warehouse.save(
            "request_summaries", results.select(*answers.SUMMARY_COLUMNS)
        ),
        lambda: warehouse.save(
            "rejected_requests", rq.get_rejected_requests(results, bounds)
        ),
        lambda: warehouse.save("request_hourly_counts", counts),
        lambda: warehouse.save(
            "request_hourly_fares", answers.build_fare_tables(requests, metrics)
        ),
    )
    return summaries


def answer_requests_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the request log against both current and legacy monthly files, to also cover 2009.

    Returns the same columns as ``answer_requests`` without writing any tables.
    """
    inputs = InputTables(spark, data_dir)
    requests = questions.with_query_keys(rq.validate(inputs.requests()))
    scope = questions.QueryScope.of(requests)
    trips = questions.get_per_trip_totals(_read_trips_all_layouts(inputs, scope.months))
    return answers.summarize_requests(
        requests, answers.compute_hourly_metrics(scope, trips)
    ).select(*answers.SUMMARY_COLUMNS)


def request_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: dt.date = rq.PUBLISHED_DATE_BOUNDS.first,
    last_date: dt.date = rq.PUBLISHED_DATE_BOUNDS.last,
) -> DataFrame:
    """Return each request's validation status and, if valid, its parsed parameters.

    Checks the date, then the zones, then the maximum distance. Malformed input never fails the job.
    """
    bounds = rq.DateBounds(first_date, last_date)
    validated = rq.validate(InputTables(spark, data_dir).requests(), bounds)
    return validated.select("request_id", "status", *rq.PARSED_COLUMNS)


def request_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip counts for each date-only request."""
    inputs = InputTables(spark, data_dir)
    requests = questions.parse_date_only_requests(inputs.requests())
    return answers.build_count_tables(
        requests, answers.compute_citywide_counts(requests, inputs.trips())
    )


def request_hourly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly mean fares for each zone request, applying its maximum distance."""
    inputs = InputTables(spark, data_dir)
    requests = questions.parse_zone_requests(inputs.requests())
    return answers.build_fare_tables(
        requests, _compute_hourly_metrics(requests, inputs.trips())
    )


def request_fallback_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For unmatched zone requests, return the fare from the latest prior day with matching trips.

    The lookback is unbounded. A request with no such day has no fallback date and no trips.
    """
    inputs = InputTables(spark, data_dir)
    requests = questions.parse_zone_requests(inputs.requests())
    return fallbacks.compute_fallback_fares(requests, inputs.trips())


def day_hourly_trip_count(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str | None,
    all_hours: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report hourly trip counts for one date, given as ``yyyyMMdd``.

    Hours without trips are omitted unless ``all_hours`` is set. An invalid date raises
    ``InvalidRequestError`` before any trips are read. With a warehouse, the month is read from its
    trip store or read-through cache. The title and status are in the ``hour`` column's metadata.
    """
    result = report(
        spark, data_dir, date=date, all_hours=all_hours, warehouse_dir=warehouse_dir
    )
    return _log_report(result)


def day_route_fare_report(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str | None,
    puid: str | None,
    doid: str | None,
    max_distance: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report hourly mean fares for one date and route, and flag the cheapest hour.

    Request parameters are raw strings. Invalid ones raise ``InvalidRequestError`` before any trips
    are read. The title and cheapest hour, or "No data", are logged and set as ``hour`` column
    metadata. With a warehouse, the month is read from its trip store or read-through cache.
    """
    if not puid and not doid:
        raise day_report.InvalidRequestError(
            "MISSING_ZONE", "A fare report needs both of its zones."
        )
    raw_params = {
        "date": date,
        "puid": puid,
        "doid": doid,
        "max_distance": max_distance,
    }
    return _log_report(
        report(spark, data_dir, **raw_params, warehouse_dir=warehouse_dir)
    )


def month_file_report(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str | None,
    puid: str | None = None,
    doid: str | None = None,
    max_distance: str | None = None,
    report_no: int = 1,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build and save the report for one request directly from its published monthly file.

    ``data_dir`` holds files such as ``trips_2024-03.parquet``; only the requested month is read.
    Invalid requests, ``NO_FILE`` and ``NO_DATA`` still produce a report, with a message and the
    single hour ``none``. Overwrites the ``report_no`` partition of ``month_file_reports``.
    """
    raw_params = {
        "date": date,
        "puid": puid,
        "doid": doid,
        "max_distance": max_distance,
    }
    try:
        request = day_report.Request.parse(
            spark, rq.PUBLISHED_DATE_BOUNDS, **raw_params
        )
        month = to_month_key(request.trip_date)
        file = Folder(spark, data_dir) / month_file_name(month)
        if file.exists():
            result = _build_report(read_month_file(spark, file.path, month), request)
        else:
            result = day_report.Report.failed(spark, rq.NO_FILE, month_file_name(month))
    except day_report.InvalidRequestError as error:
        result = day_report.Report.failed(spark, error.status, str(error))

    report_rows = result.as_table().select(lit(report_no).alias("report_no"), "*")
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(
        "month_file_reports", report_rows.schema, "report_no", sort_by=["hour"]
    )
    table.replace(report_rows.coalesce(1), rebalance=False)
    return table.read([report_no])


def report(
    spark: SparkSession,
    data_dir: str,
    *,
    all_hours: bool = False,
    warehouse_dir: str | None = None,
    bounds: rq.DateBounds = rq.PUBLISHED_DATE_BOUNDS,
    **typed: str | None,
) -> day_report.Report:
    """Build one report from ``date`` and optional ``puid``, ``doid`` and ``max_distance``."""
    request = day_report.Request.parse(spark, bounds, **typed)
    inputs = InputTables(spark, data_dir)
    if not warehouse_dir:
        return _build_report(inputs.trips(), request, all_hours)
    warehouse = Warehouse(spark, warehouse_dir)
    month = to_month_key(request.trip_date)
    trips = trip_store.read_through(warehouse, inputs.sourced_trips, month)
    return _build_report(trips, request, all_hours)


def _build_report(
    trips: DataFrame, request: day_report.Request, all_hours: bool = False
) -> day_report.Report:
    if request.pickup_id is None:
        return day_report.build_count_report(trips, request, all_hours)
    return day_report.build_fare_report(trips, request)


def _compute_hourly_metrics(
    requests: DataFrame, trips: DataFrame
) -> answers.ReportMetrics:
    return answers.compute_hourly_metrics(
        questions.QueryScope.of(requests), questions.get_per_trip_totals(trips)
    )


def _read_trips_all_layouts(inputs: InputTables, months: list[int]) -> DataFrame:
    """Read current and legacy trips. Filter pushdown limits legacy zone lookups to ``months``."""
    locator = ZoneLocator(inputs.zones(), legacy.ZONE_RADIUS)
    legacy_trips = legacy.to_current_layout(
        inputs.trips_legacy(), legacy.LAYOUT_2009, locator
    )
    all_trips = (
        inputs.trips()
        .select(*REPORT_COLUMNS)
        .union(legacy_trips.select(*REPORT_COLUMNS))
    )
    return filter_by_months(all_trips, months)


def _log_report(result: day_report.Report) -> DataFrame:
    log.info(result.title)
    if result.note:
        log.log(
            logging.INFO if result.status == rq.VALID else logging.WARNING, result.note
        )
    return result.hours.withMetadata("hour", {"heading": result.heading()})
