"""Column expressions for cleaning and interpreting weather readings.

Depending on the upstream job, a missing value is stored as null, NaN or the sentinel -1. Since -1
is also a valid temperature, it counts as missing only when all three temperatures in a row are -1.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from mobility.functions.numbers import is_finite, nan_to_null
from mobility.schemas import TEMPERATURE_VARIABLES, WEATHER_VARIABLES

MISSING_SENTINEL = -1.0
WET_DAY_MM = 1.0


def is_missing_sentinel(variable: str) -> Column:
    """Check whether ``variable`` holds the missing-value sentinel. Never returns null."""
    columns = (
        TEMPERATURE_VARIABLES if variable in TEMPERATURE_VARIABLES else (variable,)
    )
    return reduce(
        operator.and_, [col(name).eqNullSafe(MISSING_SENTINEL) for name in columns]
    )


def clean_reading(variable: str) -> Column:
    """Return the reading, or null if it is non-finite or the missing-value sentinel."""
    return when(is_finite(variable) & ~is_missing_sentinel(variable), col(variable))


def clean_non_negative_reading(variable: str) -> Column:
    """Return a reading such as precipitation, or null if it is negative or non-finite."""
    return when(is_finite(variable) & (col(variable) >= 0), col(variable))


def is_wet() -> Column:
    """Check whether precipitation is at least ``WET_DAY_MM``. Returns null if it is unknown."""
    return clean_non_negative_reading("precipitation_sum") >= WET_DAY_MM


def readings_without_nan() -> list[Column]:
    """Return the nine weather columns with NaN replaced by null."""
    return [nan_to_null(col(name)).alias(name) for name in WEATHER_VARIABLES]
