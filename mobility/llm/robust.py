"""Minimum covariance determinant (MCD) estimates for many groups at once, in built-in functions.

The estimate of a group is the mean and covariance of the share of its points whose covariance has
the least determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from
two deterministic starts. A floor under the variances keeps it invertible when most points agree in
a coordinate (Boudt et al., 2020).

Each step is one pass over all points. They are summed into thin shells of equal distance, and the
inner shells make the next subset, so no group is ever sorted, sampled or gathered.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, count, product, takewhile
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from mobility.operators.joins import fits_broadcast, look_up
from mobility.session import materialize

SUPPORT_FRACTION = 0.75
# Shells per unit of log(1 + squared distance).
DISTANCE_BINS = 32
# A start has converged once a step lowers the log determinant by less than this.
TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame, floors: Sequence[float], support: float = SUPPORT_FRACTION
) -> DataFrame:
    """Per ``key``: ``n`` points, their ``centre``, ``precision`` matrix by rows and ``log_det``.

    ``points`` has a ``key`` and a ``vector`` of finite numbers, neither null. ``floors`` gives the
    least standard deviation of each coordinate, and ``support`` the share of points in a subset.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0:
        raise ValueError(
            "the support must be from 0.5 to below 1, and all floors positive"
        )
    size = len(floors)
    # The covariance of a normal sample's inner share is too small by this factor.
    correction = support / chi_square_cdf(chi_square_quantile(support, size), size + 2)
    refitted = _estimate_from_moments(floors, correction)
    distance = squared_distance(size)
    moments = _moments(size)

    estimates = materialize(_initial_estimates(points, floors))
    small = fits_broadcast(moving := estimates.count(), (size + 3) ** 2)
    while moving:
        active = estimates.filter("moving")
        paired = (
            points.join(broadcast(active), "key")
            if small
            else look_up(points, active, ["key"], matches_per_key=2)
        )
        stepped = (
            _aggregate_support_moments(paired, distance, moments, support)
            .select(
                "key",
                "start",
                "n",
                col("log_det").alias("before"),
                refitted.alias("fit"),
            )
            .select("key", "start", "n", "before", "fit.*")
            .withColumn("moving", col("before") - col("log_det") >= TOLERANCE)
        )
        settled = estimates.filter("NOT moving")
        estimates = materialize(
            _compact_partitions(settled.unionByName(stepped.drop("before")), small)
        )
        moving = estimates.filter("moving").count()

    best = F.min(struct("log_det", "start", "n", "centre", "precision"))
    return (
        estimates.groupBy("key")
        .agg(best.alias("best"))
        .select("key", "best.*")
        .drop("start")
    )


def squared_distance(size: int) -> Column:
    """The squared Mahalanobis distance of ``vector`` from ``centre`` under ``precision``."""
    offset = [f"(vector[{i}] - centre[{i}])" for i in range(size)]
    terms = [
        f"{1 if i == j else 2} * precision[{i * size + j}] * {offset[i]} * {offset[j]}"
        for i, j in combinations_with_replacement(range(size), 2)
    ]
    return greatest(reduce(add, map(expr, terms)), lit(0.0))


def chi_square_cdf(value: float, degrees: int) -> float:
    """The series of the regularized lower incomplete gamma function."""
    half, shape = value / 2, degrees / 2
    powers = takewhile(lambda power: power < shape + 2 * half + 50, count(shape))
    return sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in powers)


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """The classical estimate, and a ball around the medians that is scaled by the quartiles.

    Quartiles are exact on a grid as fine as the floors, so a task sends only a short histogram.
    """
    size = len(floors)
    on_grid = [
        rint(col("vector")[i] / floor) * floor + 0.0 for i, floor in enumerate(floors)
    ]
    quartiles = [
        percentile(value, [0.25, 0.5, 0.75]).alias(f"quartiles_{i}")
        for i, value in enumerate(on_grid)
    ]
    sums = [F.sum(value).alias(name) for name, value in _moments(size).items()]
    medians = [f"quartiles_{i}[1]" for i in range(size)]
    spreads = [
        f"pow(quartiles_{i}[2] - quartiles_{i}[0], 2)" if i == j else "0D"
        for i, j in product(range(size), repeat=2)
    ]
    both = array(
        _estimate_from_moments(floors, 1.0), _build_estimate(medians, spreads, floors)
    )
    return (
        points.groupBy("key")
        .agg(F.count("*").alias("n"), *sums, *quartiles)
        .select("key", "n", posexplode(both).alias("start", "fit"))
        .select("key", "start", "n", "fit.*", lit(True).alias("moving"))
    )


def _aggregate_support_moments(
    paired: DataFrame, distance: Column, moments: dict[str, Column], support: float
) -> DataFrame:
    """The sums over the nearest points. The shell that completes the subset counts in part."""
    estimate = ["key", "start", "n", "log_det"]
    shells = paired.groupBy(
        *estimate, F.floor(log1p(distance) * DISTANCE_BINS).alias("shell")
    ).agg(*[F.sum(value).alias(name) for name, value in moments.items()])
    nearer = F.sum("weight").over(Window.partitionBy(*estimate).orderBy("shell")) - col(
        "weight"
    )
    share = least((ceil(col("n") * support) - nearer) / col("weight"), lit(1.0))
    return (
        shells.withColumn("share", share)
        .filter("share > 0")
        .groupBy(*estimate)
        .agg(*[expr(f"sum(share * {name}) AS {name}") for name in moments])
    )


def _moments(size: int) -> dict[str, Column]:
    pairs = combinations_with_replacement(range(size), 2)
    return {
        "weight": lit(1.0),
        **{f"sum_{i}": expr(f"vector[{i}]") for i in range(size)},
        **{f"sum_{i}_{j}": expr(f"vector[{i}] * vector[{j}]") for i, j in pairs},
    }


def _estimate_from_moments(floors: Sequence[float], correction: float) -> Column:
    """The estimate that the sums of ``_moments`` give."""
    means = [f"(sum_{i} / weight)" for i in range(len(floors))]
    covariance = [
        f"{correction}D * (sum_{min(i, j)}_{max(i, j)} / weight - {means[i]} * {means[j]})"
        for i, j in product(range(len(floors)), repeat=2)
    ]
    return _build_estimate(means, covariance, floors)


def _build_estimate(
    centre: list[str], covariance: list[str], floors: Sequence[float]
) -> Column:
    """Add the floors to a covariance matrix and invert it by sweeping each pivot in turn."""
    size = len(floors)
    cells = [expr(cell) for cell in covariance]
    for i, floor in enumerate(floors):
        cells[i * size + i] += floor**2

    def sweep(state: Column, k: Column) -> Column:
        matrix = state["matrix"]
        pivot = matrix[k * size + k]

        def swept(value: Column, cell: Column) -> Column:
            i, j = (cell / size).cast("int"), cell % size
            return (
                when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(value - matrix[i * size + k] * matrix[k * size + j] / pivot)
            )

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(matrix, swept).alias("matrix"), log_det.alias("log_det")
        )

    return aggregate(
        sequence(lit(0), lit(size - 1)),
        struct(array(*cells).alias("matrix"), lit(0.0).alias("log_det")),
        sweep,
        lambda state: struct(
            array(*map(expr, centre)).alias("centre"),
            transform(state["matrix"], lambda value: -value).alias("precision"),
            state["log_det"].alias("log_det"),
        ),
    )


def _compact_partitions(estimates: DataFrame, small: bool) -> DataFrame:
    """Keep the unions of successive steps from multiplying the partitions."""
    tasks = estimates.sparkSession.sparkContext.defaultParallelism
    return estimates.coalesce(tasks) if small else estimates.repartition("key")
