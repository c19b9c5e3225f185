"""Fare conversion to whole cents, and the additive aggregates used to compute mean fares.

Cents are stored as doubles. Integer-valued doubles sum exactly, in any order, up to 2**53 cents
(90 trillion dollars), so sums and ties do not depend on partitioning. Unlike a bigint, a double
cannot fail a job with an overflow error when a meter reports an extreme amount.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_number, lit, rint, try_divide

from mobility.functions.numbers import finite_or_null

FARE_TOTAL_COLUMNS = ("trip_count", "fare_count", "fare_cents")

# Slightly above 100 so that decimal half cents, such as 1.005, round away from zero. Spark's
# ``round`` gives the same result but converts every value through a decimal string.
_CENTS_PER_DOLLAR = 100 * (1 + 2**-51)


def to_cents(amount: Column) -> Column:
    """Convert dollars to whole cents, returning null for non-finite amounts."""
    # Adding zero normalizes -0.0 (from a reversed zero fare) to 0.0.
    return rint(finite_or_null(amount) * _CENTS_PER_DOLLAR) + 0.0


def to_dollars(cents: Column | str) -> Column:
    return try_divide(cents, lit(100))


def fare_total_aggs() -> list[Column]:
    """Return aggregates that compute ``FARE_TOTAL_COLUMNS`` from trips with a ``cents`` column."""
    return [
        F.count("*").alias("trip_count"),
        F.count("cents").alias("fare_count"),
        F.sum("cents").alias("fare_cents"),
    ]


def fare_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up ``FARE_TOTAL_COLUMNS`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in FARE_TOTAL_COLUMNS]


def mean_fare(cents: Column | None = None, count: Column | None = None) -> Column:
    """Return the mean fare in dollars, or null if there are no fares.

    Uses the row's ``FARE_TOTAL_COLUMNS`` by default. The result is a single division of two exact
    numbers, so equal means produce identical doubles.
    """
    cents = col("fare_cents") if cents is None else cents
    count = col("fare_count") if count is None else count
    return try_divide(cents, count * 100)


def format_money(dollars: Column | str) -> Column:
    """Format dollars with two decimals and thousands separators, e.g. ``1,234.50``."""
    return format_number(dollars, 2)
