"""All-pairs cheapest paths between zones.

Only valid zones are included, so every table has at most ``LAST_ZONE`` squared rows regardless
of trip volume. This bound makes the broadcasts safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, lit, zeroifnull

from mobility.functions.money import fare_total_aggs
from mobility.functions.zones import FIRST_ZONE, LAST_ZONE, is_valid_zone_id
from mobility.operators.trips import get_in_month_trips, filter_has_fare
from mobility.schemas import ROUTE_KEYS
from mobility.session import materialize, materialize_and_observe

# Path cost is packed as cents * _COST_PACKING_FACTOR + legs, so it is additive along a path and
# sorts by price, then by leg count. Every candidate path has fewer legs than this factor.
_COST_PACKING_FACTOR = 1024


def compute_leg_prices(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return mean fares in whole cents for routes between two valid zones with enough paid trips."""
    origin, destination = ROUTE_KEYS
    paid_trips = trips.filter(
        is_valid_zone_id(origin)
        & is_valid_zone_id(destination)
        & (col(origin) != col(destination))
        & (col("total_amount") >= 0.01)
    )
    return (
        filter_has_fare(get_in_month_trips(paid_trips))
        .groupBy(*ROUTE_KEYS)
        .agg(*fare_total_aggs())
        .filter(col("fare_count") >= min_trips)
        .select(
            *ROUTE_KEYS,
            floor(col("fare_cents") / col("fare_count")).alias("direct_cents"),
        )
    )


def find_cheapest_paths(legs: DataFrame) -> DataFrame:
    """Find the lowest total price for each pair of connected zones, breaking ties by fewest legs.

    Each iteration self-joins the current best paths, doubling the maximum path length. The search
    stops once no best path reaches that limit: if one more leg improves nothing, no longer path
    can either. This takes at most nine iterations. Prices that overflow a bigint are null.
    """
    legs, metrics = materialize_and_observe(
        legs, dearest=zeroifnull(F.max("direct_cents"))
    )
    # Decimals are slower, so use them only when a path cost could overflow a bigint.
    cost_type = (
        "bigint"
        if metrics["dearest"] * _COST_PACKING_FACTOR**2 < 2**62
        else "decimal(30, 0)"
    )
    paths = legs.select(
        *ROUTE_KEYS,
        (col("direct_cents").cast(cost_type) * _COST_PACKING_FACTOR + 1).alias("cost"),
    )
    leg_count = (col("cost") % _COST_PACKING_FACTOR).cast("int")
    leg_limit = max_leg_count = 1
    while max_leg_count == leg_limit:
        paths = materialize(_extend_paths(paths))
        leg_limit *= 2
        max_leg_count = paths.agg(F.max(leg_count)).first()[0]

    return paths.join(broadcast(legs), [*ROUTE_KEYS], "left").select(
        *ROUTE_KEYS,
        expr(
            f"if(cost < {2**63 * _COST_PACKING_FACTOR}, cost div {_COST_PACKING_FACTOR}, null)"
        ).alias("chain_cents"),
        leg_count.alias("legs"),
        "direct_cents",
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    origin, destination = ROUTE_KEYS
    # The input is small but the join fans out, so repartition to use all cores.
    num_partitions = min(paths.sparkSession.sparkContext.defaultParallelism, LAST_ZONE)
    prefixes = paths.repartition(num_partitions, origin).toDF(
        origin, "via", "head_cost"
    )
    self_loops = paths.sparkSession.range(
        FIRST_ZONE, LAST_ZONE + 1, numPartitions=1
    ).select("id", "id", lit(0))
    suffixes = paths.union(self_loops).toDF("via", destination, "tail_cost")
    return (
        prefixes.join(broadcast(suffixes), "via")
        .filter(col(origin) != col(destination))
        .groupBy(*ROUTE_KEYS)
        .agg(F.min(col("head_cost") + col("tail_cost")).alias("cost"))
    )
