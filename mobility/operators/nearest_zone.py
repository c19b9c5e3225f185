"""Map coordinates to the nearest zone centre within a radius, by Euclidean distance in degrees.

A spatial index of square grid cells lists, for each cell, the few centres that can be nearest to
some point in it. Each position then needs one lookup and a few distance calculations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_list,
    explode,
    get,
    lit,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_add,
    when,
    zip_with,
)

from mobility.functions.numbers import is_finite
from mobility.operators.joins import broadcast_if_small
from mobility.session import materialize

_CELLS_PER_RADIUS = 12
_CELL_KEYS = ["cell_row", "cell_column"]


class ZoneLocator:
    """Nearest-zone lookup. The constructor builds the grid index, so reuse the instance."""

    def __init__(self, zones: DataFrame, radius: float):
        if radius <= 0:
            raise ValueError("the radius must be positive")
        self._radius = radius
        self._cell_size = radius / _CELLS_PER_RADIUS
        self._cells = broadcast_if_small(materialize(self._candidates_by_cell(zones)))

    def locate(
        self, df: DataFrame, lat_col: str, lon_col: str, output_col: str
    ) -> DataFrame:
        """Add each row's nearest zone as ``output_col``, or null if no centre is within the radius.

        Ties are broken by the smallest ``zone_id``.
        """
        lat, lon = col(lat_col), col(lon_col)
        distances = zip_with(
            "centre_lats",
            "centre_lons",
            lambda zone_lat, zone_lon: _euclidean_norm(zone_lat - lat, zone_lon - lon),
        )
        min_distance = array_min("distances")
        nearest_zone = get(
            "centre_zones", (array_position("distances", min_distance) - 1).cast("int")
        )
        return (
            df.withColumns(
                {"cell_row": self._cell_of(lat), "cell_column": self._cell_of(lon)}
            )
            .join(self._cells, _CELL_KEYS, "left")
            .withColumn("distances", distances)
            .select(
                *df.drop(output_col).columns,
                when(min_distance <= self._radius, nearest_zone).alias(output_col)
            )
        )

    def _cell_of(self, degrees: Column) -> Column:
        """Return the cell index, or null if it does not fit an int. Cell n is centred on n * cell size."""
        return rint(degrees / self._cell_size).try_cast("int")

    def _candidates_by_cell(self, zones: DataFrame) -> DataFrame:
        lat = col("latitude")
        lon = col("longitude")
        cell_size = self._cell_size
        offsets = sequence(lit(-_CELLS_PER_RADIUS - 1), lit(_CELLS_PER_RADIUS + 1))
        midpoint_distance = _euclidean_norm(
            col("cell_row") * cell_size - lat, col("cell_column") * cell_size - lon
        )
        distance = col("distance")
        # Within a cell, distances differ from those at its midpoint by at most half a diagonal. Prune
        # centres whose distance exceeds the minimum by more than a diagonal: they are never nearest.
        diagonal = 1.42 * cell_size
        return (
            zones.filter(is_finite(lat) & is_finite(lon))
            .withColumn("row_step", explode(offsets))
            .withColumn("column_step", explode(offsets))
            .withColumn("cell_row", try_add(self._cell_of(lat), "row_step"))
            .withColumn("cell_column", try_add(self._cell_of(lon), "column_step"))
            .withColumn("distance", midpoint_distance)
            .filter(distance <= self._radius + diagonal / 2)
            .withColumn("best", F.min(distance).over(Window.partitionBy(*_CELL_KEYS)))
            .filter(distance <= col("best") + diagonal)
            .groupBy(*_CELL_KEYS)
            .agg(sort_array(collect_list(struct("zone_id", lat, lon))).alias("centres"))
            .select(
                *_CELL_KEYS, "centres.zone_id", "centres.latitude", "centres.longitude"
            )
            .toDF(*_CELL_KEYS, "centre_zones", "centre_lats", "centre_lons")
        )


def _euclidean_norm(delta_lat: Column, delta_lon: Column) -> Column:
    return sqrt(delta_lat * delta_lat + delta_lon * delta_lon)
