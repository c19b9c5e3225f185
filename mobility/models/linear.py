"""Linear models with few features, aggregated in Spark and solved on the driver with NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, covar_pop, lit, posexplode

# The loss is linear beyond twice the median error, which costs 5% efficiency on Gaussian data.
_HUBER_DELTA = 2.0
_MIN_ERROR = 1e-3
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of centred cross products)."""

    count: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute the moments of non-null columns. A constant column has exactly zero scatter."""
        num_columns = len(columns)
        # One group per column keeps the aggregation narrow enough for Spark's code generation.
        stacked = df.select(
            *columns, posexplode(array(*columns)).alias("place", "value")
        )
        covariances = [covar_pop("value", name) for name in columns]
        column_stats = stacked.groupBy("place").agg(
            F.count("*"), avg("value"), *covariances
        )
        count = 0
        means = np.zeros(num_columns)
        scatter = np.zeros((num_columns, num_columns))
        for position, count, mean, *covariance_row in column_stats.collect():
            means[position], scatter[position] = mean, np.multiply(
                covariance_row, count
            )
        return cls(count, means, scatter)


@dataclass(frozen=True)
class LinearModel:
    """Linear model over mean-centred features, with ``level`` as the intercept.

    Missing values are imputed with the feature's mean.
    """

    features: Sequence[str]
    means: Sequence[float]
    weights: Sequence[float]
    level: float

    @classmethod
    def fit_robustly(
        cls,
        features: Sequence[str],
        values: np.ndarray,
        target: np.ndarray,
        penalty: float,
    ) -> tuple[LinearModel, np.ndarray]:
        """Fit a Huber ridge regression in memory; return the model and sample weights in [0, 1].

        NaN marks a missing value. With a positive ``penalty``, constant features get zero weight.
        """
        is_present = ~np.isnan(values)
        sample_weights = np.ones(len(target))
        means = np.nansum(values, axis=0) / np.maximum(is_present.sum(axis=0), 1)
        design = np.column_stack(
            [sample_weights, np.where(is_present, values - means, 0)]
        )
        ridge = np.diag([1e-9] + [penalty] * len(features))
        coefs = np.zeros(len(ridge))
        threshold = np.inf
        max_change = np.inf
        while len(target) and max_change > _CONVERGENCE_TOLERANCE:
            weighted_design = design.T * sample_weights
            coefs = np.linalg.solve(
                weighted_design @ design + ridge, weighted_design @ target
            )
            errors = np.abs(target - design @ coefs)
            # The Huber threshold never increases, so the iteration cannot cycle.
            threshold = min(
                threshold, _HUBER_DELTA * max(np.median(errors), _MIN_ERROR)
            )
            new_weights = threshold / np.maximum(errors, threshold)
            sample_weights, max_change = (
                new_weights,
                np.abs(new_weights - sample_weights).max(),
            )
        return (
            cls(list(features), means.tolist(), coefs[1:].tolist(), float(coefs[0])),
            sample_weights,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        return cls(**table.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single-row DataFrame."""
        return spark.createDataFrame(pa.Table.from_pylist([vars(self)]))

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        effects = [
            coalesce(col(name) - float(mean), lit(0.0)) * float(weight)
            for name, mean, weight in zip(
                self.features, self.means, self.weights, strict=True
            )
        ]
        return sum(effects, lit(self.level))
