"""Quality checks for monthly files: out-of-month rows, duplicates, truncation and redelivery diffs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofmonth,
    isnull,
    last_day,
    least,
    lit,
    when,
)

from mobility.functions.dates import month_start_date, extract_month_key
from mobility.functions.numbers import is_finite
from mobility.functions.zones import is_valid_zone_id
from mobility.operators.trips import (
    DailyTripCounts,
    is_in_file_month,
    count_rows_per_month,
    pickup_date,
)
from mobility.schemas import PICKUP_TIME, TRIPS

_KEPT = "kept"
_PICKUP_CATEGORIES = (_KEPT, "before_month", "after_month", "no_time")


def compute_file_quality(trips: DataFrame) -> DataFrame:
    """Count each monthly file's rows by pickup category, and its in-month rows failing each check."""
    checks = {
        "bad_zone": is_valid_zone_id("pulocationid") & is_valid_zone_id("dolocationid"),
        "bad_distance": is_finite("trip_distance") & (col("trip_distance") > 0),
        "bad_amount": is_finite("total_amount") & (col("total_amount") >= 0),
    }
    failure_counts = [
        count_if(~is_valid).alias(name) for name, is_valid in checks.items()
    ]

    def sum_for_category(count_col: str, category: str) -> Column:
        in_category = _classify_pickup_date(col("pickup_date")) == category
        return F.sum(when(in_category, col(count_col)).otherwise(0))

    return (
        trips.groupBy("file_month", pickup_date().alias("pickup_date"))
        .agg(F.count("*").alias("rows"), *failure_counts)
        .groupBy("file_month")
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                sum_for_category("rows", category).alias(category)
                for category in _PICKUP_CATEGORIES
            ],
            *[
                sum_for_category(check_name, _KEPT).alias(check_name)
                for check_name in checks
            ],
        )
    )


def get_excluded_rows(trips: DataFrame) -> DataFrame:
    """Return the rows excluded from reports, with all their columns and a ``reason``."""
    excluded = trips.filter(isnull(PICKUP_TIME) | ~is_in_file_month())
    return excluded.withColumn("reason", _classify_pickup_date(pickup_date()))


def count_trips_by_source_file(trips: DataFrame) -> DataFrame:
    """Count each day's trips in its own month's file, in later files and in earlier files."""
    pickup_month = extract_month_key("pickup_date")
    file_month = col("file_month")
    source_conditions = {
        "in_own_file": file_month == pickup_month,
        "in_later_files": file_month > pickup_month,
        "in_earlier_files": file_month < pickup_month,
    }
    count = col("trip_count")
    daily_counts = DailyTripCounts(trips)
    source_aggs = [
        F.sum(when(cond, count).otherwise(0)).alias(name)
        for name, cond in source_conditions.items()
    ]
    by_date = daily_counts.rows.groupBy("pickup_date").agg(
        *source_aggs, F.sum(count).alias("corrected_count")
    )
    return by_date.join(daily_counts.months(), file_month == pickup_month, "left_semi")


def deduplicate_with_counts(trips: DataFrame) -> DataFrame:
    """Deduplicate on all columns, adding each row's number of occurrences as ``copies``."""
    return trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))


def count_duplicates_by_vendor(deduplicated_trips: DataFrame) -> DataFrame:
    return deduplicated_trips.groupBy("file_month", "vendorid").agg(
        F.sum("copies").alias("rows_before"),
        F.count("*").alias("rows_after"),
        count_if(col("copies") > 1).alias("repeated_trips"),
        F.max("copies").alias("most_copies"),
    )


def count_row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows from ``old`` to ``new``, per monthly file and day.

    Trips have no primary key, so the two versions are compared as multisets of whole rows.
    """
    versions = [
        df.selectExpr(*TRIPS.names).withColumn("is_new", lit(is_new))
        for df, is_new in ((old, False), (new, True))
    ]
    unchanged = least("before", "after")
    return (
        DataFrame.unionByName(*versions)
        .groupBy(*TRIPS.names)
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .groupBy("file_month", pickup_date().alias("pickup_date"))
        .agg(
            F.sum(unchanged).alias("unchanged"),
            F.sum(col("after") - unchanged).alias("added"),
            F.sum(col("before") - unchanged).alias("removed"),
        )
    )


def compute_delivery_completeness(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Join ``summarize_delivered_files`` with the ``published_rows`` of each month's first release."""
    published_counts = count_rows_per_month(trips).withColumnRenamed(
        "row_count", "published_rows"
    )
    return summarize_delivered_files(deliveries).join(
        published_counts, "file_month", "left"
    )


def summarize_delivered_files(deliveries: DataFrame) -> DataFrame:
    """Summarize each file's date coverage. ``is_chosen`` flags the latest that reaches month end."""
    file_keys = ["file_month", "delivery_no"]
    days_in_month = dayofmonth(last_day(month_start_date(col("file_month"))))
    truncated_days = days_in_month - coalesce(dayofmonth("last_date"), lit(0))
    month_window = Window.partitionBy("file_month")
    delivery_no = col("delivery_no")
    audit_columns = {
        "days_cut_off": truncated_days,
        "is_newest": delivery_no == F.max(delivery_no).over(month_window),
        "is_chosen": delivery_no.eqNullSafe(
            F.max(when(truncated_days == 0, delivery_no)).over(month_window)
        ),
    }
    return (
        deliveries.groupBy(
            *file_keys, when(is_in_file_month(), pickup_date()).alias("date")
        )
        .count()
        .groupBy(*file_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("date").cast("int").alias("days_with_trips"),
            F.max("date").alias("last_date"),
        )
        .withColumns(audit_columns)
    )


def _classify_pickup_date(date: Column) -> Column:
    return (
        when(date.isNull(), "no_time")
        .when(extract_month_key(date) < col("file_month"), "before_month")
        .when(extract_month_key(date) > col("file_month"), "after_month")
        .otherwise(_KEPT)
    )
