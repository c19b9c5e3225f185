"""Taxi zone ID validation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

# Inclusive range of the city's taxi zone IDs.
FIRST_ZONE, LAST_ZONE = 1, 265


def is_valid_zone_id(zone_col: str) -> Column:
    """Check whether a column holds a valid zone ID. Returns false for null."""
    return isnotnull(zone_col) & col(zone_col).between(FIRST_ZONE, LAST_ZONE)
