"""Compute the geometric median (the point minimizing total distance) for groups of any size.

A group's points are never collected into one task. They are aggregated into a polar grid around a
candidate centre, and the solver runs on the grid's bounded number of cells, thousands of groups at
a time. Replacing points with their cell's centroid cannot increase their total distance to any
centre, so the optimum for the cells is a lower bound on the optimum for the points. The candidate
is moved to the cells' optimum until it is provably within tolerance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    avg,
    col,
    collect_list,
    count,
    floor,
    hypot,
    log,
    struct,
)

from cartledger.operators.reshape import union_all
from cartledger.session import (
    delete_materialized,
    materialize,
    register_module_by_value,
)

register_module_by_value(__name__)

# A centre's total distance exceeds the optimum by at most the relative plus the absolute tolerance.
TOLERANCE = 1e-3
ABSOLUTE_TOLERANCE = 1e-7

# Chosen so that the combined polar grid and solver error is less than half the tolerance.
_SECTORS = 256
_RING_RATIO = 1.05
_SOLVER_TOLERANCE = TOLERANCE / 5
_SOLUTION_SCHEMA = "x double, y double, total_distance double, lower_bound double"


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return `point_count`, median `x`, `y` and `total_distance` per `key` of finite `x`, `y`."""
    points = materialize(points.select(key, "x", "y"))
    centroids = points.groupBy(key).agg(
        avg("x").alias("trial_x"), avg("y").alias("trial_y")
    )
    candidates, results = materialize(centroids), []
    while not results or not candidates.isEmpty():
        evaluated = materialize(
            _solve_cells(_aggregate_polar_cells(points.join(candidates, key), key), key)
        )
        has_converged = (
            col("total_distance")
            <= col("best.lower_bound") * (1 + TOLERANCE) + ABSOLUTE_TOLERANCE
        )
        results.append(
            evaluated.filter(has_converged).withColumnsRenamed(
                {"trial_x": "x", "trial_y": "y"}
            )
        )
        candidates = evaluated.filter(~has_converged).select(
            key, col("best.x").alias("trial_x"), col("best.y").alias("trial_y")
        )
    delete_materialized(points)
    return union_all(
        df.select(key, "point_count", "x", "y", "total_distance") for df in results
    )


def _aggregate_polar_cells(points: DataFrame, key: str) -> DataFrame:
    dx = col("x") - col("trial_x")
    dy = col("y") - col("trial_y")
    distance = hypot(dx, dy)
    ring = floor(log(distance) / math.log(_RING_RATIO))
    sector = floor(atan2(dy, dx) * _SECTORS / math.tau)
    return points.groupBy(key, "trial_x", "trial_y", ring, sector).agg(
        (col("trial_x") + avg(dx)).alias("x"),
        (col("trial_y") + avg(dy)).alias("y"),
        count("*").alias("weight"),
        F.sum(distance).alias("distance"),
    )


def _solve_cells(cells: DataFrame, key: str) -> DataFrame:
    """Return each group's `total_distance` to its candidate and the `best` centre for its cells."""
    group_cells = collect_list(struct("x", "y", "weight"))
    return cells.groupBy(key, "trial_x", "trial_y").agg(
        F.sum("weight").alias("point_count"),
        arrow_udf(_solve_weiszfeld, _SOLUTION_SCHEMA)(group_cells).alias("best"),
        F.sum("distance").alias("total_distance"),
    )


def _solve_weiszfeld(groups: pa.Array) -> pa.Array:
    """Run vectorized Weiszfeld iterations until each group's duality gap is within tolerance."""
    x, y, weight = (column.to_numpy() for column in groups.flatten().flatten())
    sizes = groups.value_lengths().to_numpy()
    # Represent positions as complex numbers, relative to their group's centroid.
    centroids = _segment_sums(weight * (x + 1j * y), sizes) / _segment_sums(
        weight, sizes
    )
    point = x + 1j * y - np.repeat(centroids, sizes)
    centres = np.zeros(len(sizes), complex)
    total_distances = np.zeros(len(sizes))
    lower_bounds = np.zeros(len(sizes))

    active = np.arange(len(sizes))
    while len(active):
        offset = point - np.repeat(centres[active], sizes)
        total_weight = _segment_sums(weight, sizes)
        total_distances[active] = _segment_sums(weight * np.abs(offset), sizes)
        # Clamp distances away from zero so the centre can leave, or converge to, an input point.
        min_distance = np.maximum(
            total_distances[active] / total_weight * _SOLVER_TOLERANCE, 1e-100
        )
        distance = np.maximum(np.abs(offset), np.repeat(min_distance, sizes))
        direction = offset / distance
        neg_gradient = _segment_sums(weight * direction, sizes)
        # The directions are dual feasible once shifted to sum to zero and scaled to norm <= 1.
        dual_objective = _segment_sums(
            weight * (direction.conjugate() * point).real, sizes
        )
        lower_bounds[active] = dual_objective / (
            1 + np.abs(neg_gradient) / total_weight
        )

        is_active = (
            total_distances[active]
            > lower_bounds[active] * (1 + _SOLVER_TOLERANCE) + ABSOLUTE_TOLERANCE / 10
        )
        centres[active] += np.where(
            is_active, neg_gradient / _segment_sums(weight / distance, sizes), 0
        )
        point_mask = np.repeat(is_active, sizes)
        point = point[point_mask]
        weight = weight[point_mask]
        sizes = sizes[is_active]
        active = active[is_active]

    centres += centroids
    return pa.StructArray.from_arrays(
        [centres.real, centres.imag, total_distances, lower_bounds],
        ["x", "y", "total_distance", "lower_bound"],
    )


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values`, with lengths given by `sizes`."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)
