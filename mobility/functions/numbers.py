"""Guards against NaN and infinity, which Spark sorts and compares like ordinary numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnotnull, when


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)
