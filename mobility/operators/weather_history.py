"""Revision history of daily weather readings, and drift between stored and refetched values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from mobility.functions.dates import extract_month_key
from mobility.functions.readings import clean_reading
from mobility.operators.joins import broadcast_if_small
from mobility.operators.ordering import find_oversized_groups, assign_range_chunks
from mobility.operators.weather_days import get_latest_daily_records
from mobility.operators.weather_series import (
    FETCH_ORDER,
    LOCATION_DAY_KEYS,
    decode,
    explode_to_days,
    get_latest_readings,
    deduplicate_responses,
)
from mobility.schemas import WEATHER_VARIABLES
from mobility.session import materialize

TRACKED_VARIABLES = ("temperature_2m_mean", "precipitation_sum")


def build_revision_history(series: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``TRACKED_VARIABLES``, one row per location, day and version.

    Skewed locations with too many responses for one window partition are split into chunks by
    fetch time. Versions are computed independently per chunk and then merged.
    """
    responses = deduplicate_responses(decode(series, TRACKED_VARIABLES))
    skewed_keys = find_oversized_groups(series, ["location_id"])
    if skewed_keys.isEmpty():
        history = _build_versions(explode_to_days(responses), LOCATION_DAY_KEYS)
    else:
        responses = materialize(responses)
        skewed_keys = broadcast_if_small(materialize(skewed_keys))
        non_skewed = responses.join(skewed_keys, "location_id", "left_anti")
        skewed = responses.join(skewed_keys, "location_id", "left_semi")
        chunks = assign_range_chunks(skewed, ["location_id", *FETCH_ORDER])
        chunk_versions = materialize(
            _build_versions(explode_to_days(chunks), [*LOCATION_DAY_KEYS, "chunk"])
        )
        history = _build_versions(
            explode_to_days(non_skewed), LOCATION_DAY_KEYS
        ).unionByName(_merge_chunk_versions(chunk_versions))
    return history.select(
        *LOCATION_DAY_KEYS, "version", "values.*", "valid_from", "valid_to"
    )


def compute_reading_drift(stored: DataFrame, series: DataFrame) -> DataFrame:
    """Compare the latest fetched readings with the matching stored days, per month and variable.

    A value is revised if both sides have it and they differ, and filled if only the fetch has it.
    """

    def pack_readings(weather: DataFrame, output_column: str) -> DataFrame:
        values = array(
            [clean_reading(variable).cast("double") for variable in WEATHER_VARIABLES]
        )
        return weather.select(*LOCATION_DAY_KEYS, values.alias(output_column))

    old, new = col("old"), col("new")
    return (
        pack_readings(get_latest_daily_records(stored, "location_id"), "old")
        .join(
            pack_readings(get_latest_readings(decode(series)), "new"),
            list(LOCATION_DAY_KEYS),
        )
        .withColumns(
            {
                "weather_month": extract_month_key("date"),
                "variable": lit([*WEATHER_VARIABLES]),
            }
        )
        .select("weather_month", inline(arrays_zip("variable", "old", "new")))
        .groupBy("weather_month", "variable")
        .agg(
            count("*").alias("day_count"),
            count_if(old != new).alias("revised_days"),
            count_if(old.isNull() & new.isNotNull()).alias("filled_days"),
            avg(new - old).alias("mean_change"),
            F.max(F.abs(new - old)).alias("largest_change"),
        )
    )


def _build_versions(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Create a version for each fetch whose tracked values differ from the previous fetch."""
    fetch_window = Window.partitionBy(*keys).orderBy(*FETCH_ORDER)
    return (
        readings.withColumn("values", struct(*TRACKED_VARIABLES))
        .withColumn(
            "repeats", col("values").eqNullSafe(lag("values").over(fetch_window))
        )
        .filter(~col("repeats"))
        .select(
            *keys,
            row_number().over(fetch_window).alias("version"),
            "values",
            col("fetched_at").alias("valid_from"),
            lead("fetched_at").over(fetch_window).alias("valid_to"),
        )
    )


def _merge_chunk_versions(chunk_versions: DataFrame) -> DataFrame:
    """Renumber versions across consecutive chunks, merging those that span a chunk boundary."""
    chunk_keys = [*LOCATION_DAY_KEYS, "chunk"]
    chunk_window = Window.partitionBy(*LOCATION_DAY_KEYS).orderBy("chunk")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = chunk_window.orderBy(desc("chunk")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    is_continuation = col("runs_on")
    new_version_count = col("versions") - is_continuation.cast("int")
    prior_version_count = coalesce(
        F.sum(new_version_count).over(preceding_window), lit(0)
    )
    first_change = when(is_continuation, col("first.valid_to")).otherwise(
        col("first.valid_from")
    )
    chunk_boundaries = (
        chunk_versions.groupBy(*chunk_keys)
        .agg(
            count("*").alias("versions"),
            min_by(struct("values", "valid_from", "valid_to"), "version").alias(
                "first"
            ),
            max_by("values", "version").alias("last"),
        )
        .withColumn(
            "runs_on", col("first.values").eqNullSafe(lag("last").over(chunk_window))
        )
        .select(
            *chunk_keys,
            is_continuation,
            (prior_version_count - is_continuation.cast("int")).alias("shift"),
            F.min(first_change).over(following_window).alias("next_change"),
        )
    )
    return (
        chunk_versions.join(chunk_boundaries, chunk_keys)
        .filter(~(is_continuation & (col("version") == 1)))
        .select(
            *LOCATION_DAY_KEYS,
            (col("version") + col("shift")).cast("int").alias("version"),
            "values",
            "valid_from",
            coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )
