"""Trip counts over time at city, district and zone level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    lit,
    median,
    sequence,
    stack,
    struct,
    transform,
    trunc,
    unix_date,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from mobility.functions.dates import (
    HOURS_PER_DAY,
    all_hours,
    format_hour,
    extract_minute,
)
from mobility.operators.joins import bloom_semi_join
from mobility.operators.trips import (
    UNKNOWN_DISTRICT,
    DailyTripCounts,
    count_trips,
    get_in_month_trips,
    with_district,
    filter_has_pickup_zone,
)
from mobility.schemas import PICKUP_TIME

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3600
# The peak-hour search is partitioned into blocks of this many clock hours.
_HOURS_PER_BLOCK = 3
# Counts per ten-minute slot are used to prune clock hours before the search.
_SLOTS_PER_HOUR = 6


def hourly_counts_with_day_totals(trips: DataFrame) -> DataFrame:
    return (
        count_trips(trips, "file_month", "pickup_date", "hour")
        .withColumn("hour", format_hour("hour"))
        .withColumn(
            "day_count", F.sum("trip_count").over(Window.partitionBy("pickup_date"))
        )
    )


def dense_district_hours(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups per district and hour, zero-filling calendar hours with no pickups."""
    daily_counts = DailyTripCounts(with_district(trips, zones), "district", "hour")
    districts = zones.agg(array_union(collect_set("district"), lit([UNKNOWN_DISTRICT])))
    hour_spine = (
        daily_counts.calendar()
        .withColumn("districts", districts.scalar())
        .withColumn("district", explode("districts"))
        .select("district", "pickup_date", explode(all_hours()).alias("hour"))
    )
    return (
        hour_spine.join(daily_counts.counts(), hour_spine.columns, "left")
        .fillna({"trip_count": 0})
        .withColumn("hour", format_hour("hour"))
    )


def fill_missing_days(daily_zone_counts: DataFrame, days: DataFrame) -> DataFrame:
    """Add a zero ``trip_count`` row for each date in ``days`` that a zone is missing.

    Both arrays have one entry per ``pickup_date``, so their size is bounded by the number of dates.
    """
    zero_count_days = transform(
        array_except("days", "busy.pickup_date"),
        lambda day: struct(
            day.alias("pickup_date"), lit(0).cast("bigint").alias("trip_count")
        ),
    )
    return (
        daily_zone_counts.groupBy("pulocationid")
        .agg(collect_list(struct("pickup_date", "trip_count")).alias("busy"))
        .withColumn("days", days.agg(collect_set("pickup_date")).scalar())
        .select("pulocationid", inline(concat("busy", zero_count_days)))
    )


def compute_zone_trend(trips: DataFrame) -> DataFrame:
    """Return daily pickups per zone with rolling 7-day, week-over-week and month-to-date values."""
    date_window = Window.partitionBy("pulocationid").orderBy(unix_date("pickup_date"))
    month_window = Window.partitionBy("pulocationid", trunc("pickup_date", "month"))
    total = F.sum("trip_count")
    prior_week_count = total.over(date_window.rangeBetween(-7, -7))
    return count_trips(
        filter_has_pickup_zone(trips), "pulocationid", "pickup_date"
    ).select(
        "*",
        total.over(date_window.rangeBetween(-6, 0)).alias("trailing_week"),
        coalesce(prior_week_count, lit(0)).alias("week_before"),
        (col("trip_count") / prior_week_count).alias("week_ratio"),
        total.over(month_window.orderBy("pickup_date")).alias("month_to_date"),
    )


def find_outlier_days(trips: DataFrame, threshold: float) -> DataFrame:
    """Return the days on which a zone's pickup count is an outlier for that weekday.

    An outlier is more than ``threshold`` median absolute deviations (MAD) from the median. The MAD
    is floored at one trip.
    """
    daily_counts = DailyTripCounts(trips, "pulocationid")
    weekday_window = Window.partitionBy("pulocationid", weekday("pickup_date"))
    abs_deviation = F.abs(col("trip_count") - col("usual_count"))
    return (
        fill_missing_days(
            filter_has_pickup_zone(daily_counts.counts()), daily_counts.calendar()
        )
        .withColumn("usual_count", median("trip_count").over(weekday_window))
        .withColumn("spread", median(abs_deviation).over(weekday_window))
        .filter(abs_deviation > greatest("spread", lit(1.0)) * threshold)
    )


def find_peak_hours(trips: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window and the highest clock-hour count per zone and month.

    Only pickups near a candidate peak are shuffled. Each block of a few hours is searched
    independently, using its own pickups plus a copy of the following hour's. Even in the busiest
    zone, a window partition therefore spans only a few hours, with at most one row per second.
    """
    keys = ["file_month", "pulocationid"]
    current_block = floor(col("clock_hour") / _HOURS_PER_BLOCK)
    prev_hour_block = floor((col("clock_hour") - 1) / _HOURS_PER_BLOCK)
    per_second_counts = (
        _best_start_per_second(
            _filter_peak_candidates(filter_has_pickup_zone(trips), keys), keys
        )
        .withColumn("clock_hour", expr(f"second div {_SECONDS_PER_HOUR}"))
        .withColumn("block", explode(sequence(prev_hour_block, current_block)))
    )

    # Subtract two running sums, because Spark would recompute a sliding frame for every row.
    block_window = Window.partitionBy(*keys, "block").orderBy("second")
    pickups = F.sum("trip_count")
    start = Window.unboundedPreceding
    cumulative_at_end = pickups.over(
        block_window.rangeBetween(start, _SECONDS_PER_HOUR - 1)
    )
    cumulative_at_start = pickups.over(block_window.rowsBetween(start, 0)) - col(
        "trip_count"
    )
    peak_sort_key = struct((-col("in_window")).alias("rank"), PICKUP_TIME, "in_window")
    clock_hour_counts = [
        F.sum(when(col("clock_hour") % _HOURS_PER_BLOCK == offset, col("trip_count")))
        for offset in range(_HOURS_PER_BLOCK)
    ]
    return (
        per_second_counts.withColumn(
            "in_window", cumulative_at_end - cumulative_at_start - col("loss")
        )
        .filter(col("block") == current_block)
        .groupBy(*keys, "block")
        .agg(
            F.min(peak_sort_key).alias("peak"),
            greatest(*clock_hour_counts).alias("in_hour"),
        )
        .groupBy(*keys)
        .agg(F.min("peak").alias("peak"), F.max("in_hour").alias("clock_hour_trips"))
        .select(
            *keys,
            col(f"peak.{PICKUP_TIME}").alias("peak_start"),
            col("peak.in_window").alias("peak_trips"),
            "clock_hour_trips",
        )
    )


def _filter_peak_candidates(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Filter to in-month trips in each candidate clock hour and the hour after it.

    Bloom filter false positives are harmless: an incomplete window only falls further below
    the peak.
    """
    clock_hour = unix_date("pickup_date").cast("bigint") * HOURS_PER_DAY + col("hour")
    in_month_trips = get_in_month_trips(trips).withColumn("clock_hour", clock_hour)
    hour_and_next = explode(array("clock_hour", col("clock_hour") + 1))
    required_hours = _find_candidate_hours(in_month_trips, keys).withColumn(
        "clock_hour", hour_and_next
    )
    return bloom_semi_join(
        in_month_trips, required_hours, xxhash64(*keys, "clock_hour")
    )


def _find_candidate_hours(in_month_trips: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's busiest ``clock_hour`` and every hour in which its peak could start.

    Six consecutive slots fit in the window starting at their first pickup, so their total is a
    lower bound on the peak. A window overlaps at most seven slots, so it can be pruned if their
    total is below that bound.
    """
    slot = floor(extract_minute(PICKUP_TIME) * _SLOTS_PER_HOUR / 60)
    slot_indices = range(_SLOTS_PER_HOUR)
    hourly_slot_counts = in_month_trips.groupBy(*keys, "clock_hour").agg(
        *[count_if(slot == i).alias(f"slot_{i}") for i in slot_indices]
    )

    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("clock_hour")
    has_next_hour = lead("clock_hour").over(ordered_window) == col("clock_hour") + 1
    current_slots = [col(f"slot_{i}") for i in slot_indices]
    next_slots = {
        f"next_{i}": when(
            has_next_hour, lead(current_slots[i]).over(ordered_window)
        ).otherwise(0)
        for i in slot_indices
    }
    slots = [*current_slots, *map(col, next_slots)]
    lower_bound, upper_bound = (
        greatest(*[sum(slots[start : start + length]) for start in slot_indices])
        for length in (_SLOTS_PER_HOUR, _SLOTS_PER_HOUR + 1)
    )
    group_maxima = {
        "least_peak": F.max(lower_bound).over(group_window),
        "most_in_hour": F.max(sum(current_slots)).over(group_window),
    }
    return (
        hourly_slot_counts.withColumns(next_slots)
        .withColumns(group_maxima)
        .filter(
            (upper_bound >= col("least_peak"))
            | (sum(current_slots) == col("most_in_hour"))
        )
        .select(*keys, "clock_hour")
    )


def _best_start_per_second(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``trip_count`` and best one-hour window start for each ``second`` with pickups.

    A window that starts mid-second excludes that second's earlier pickups and includes those in
    the same fraction of a second an hour later; ``loss`` is the net difference. A partition has at
    most two rows per microsecond of a single second, regardless of trip volume.
    """
    micros_since_year_one = (
        f"({PICKUP_TIME} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL 1 MICROSECOND"
    )
    second = expr(f"moment div {_MICROS_PER_SECOND}")
    count = col("trip_count")
    boundary_deltas = stack(lit(2), second, count, second - _SECONDS_PER_HOUR, -count)
    subsecond_window = Window.partitionBy(*keys, "second").orderBy(
        col("moment") % _MICROS_PER_SECOND
    )
    net_loss = F.sum("lost").over(
        subsecond_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        count_trips(trips, *keys, PICKUP_TIME)
        .withColumn("moment", expr(micros_since_year_one))
        .select("*", boundary_deltas.alias("second", "lost"))
        .withColumn("loss", zeroifnull(net_loss))
        .filter("lost > 0")
        .groupBy(*keys, "second")
        .agg(
            F.sum("lost").alias("trip_count"),
            F.min(struct("loss", PICKUP_TIME)).alias("best"),
        )
        .select(*keys, "second", "trip_count", "best.*")
    )
