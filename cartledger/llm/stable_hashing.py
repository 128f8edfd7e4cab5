"""LSH tables using 2-stable projections (Datar et al., 2004) with multi-probe (Lv et al., 2007).

Each table hashes a vector to the slots `floor((a.x + b) / w)` of several Gaussian directions `a`.
These hashes preserve distance, so vectors are first augmented with a component that equalises their
norms; a query's nearest neighbour is then the vector with the largest inner product.

Each query probes multiple buckets by perturbing each slot by -1, 0 or +1. Buckets are probed in
descending order of their probability of containing a neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Slot width, in standard deviations of the neighbours' projections onto a direction.
_SLOT_WIDTH = 2.0
_MAX_PROJECTIONS = 24
_ROWS_PER_BUCKET = 64


@dataclass(frozen=True)
class HashTables:
    """Hash functions and multi-probe parameters for a set of LSH tables."""

    directions: np.ndarray
    """Shape (tables, projections, components), already divided by the slot width."""
    offsets: np.ndarray
    mixers: np.ndarray
    """Random multipliers that combine a table's slots into one 64-bit bucket key."""
    radius: float
    """The maximum vector norm."""
    centre: np.ndarray
    pull: float
    """Regression slope: neighbours of a query with direction `q` lie around `centre + pull * q`."""
    probes: int

    @classmethod
    def exhaustive(cls, dimension: int, radius: float) -> HashTables:
        """Create one table with a single bucket, so each query is compared with every row."""
        directions = np.empty((1, 0, dimension + 1))
        empty = np.empty((1, 0), np.int64)
        return cls(directions, empty, empty, radius, np.zeros(dimension + 1), 1.0, 1)

    def slots(self, vectors: np.ndarray) -> np.ndarray:
        """Return the slot of each vector, by table and projection."""
        return np.floor(self._project(_lift_to_unit_sphere(vectors, self.radius)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._keys(self.slots(vectors))

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most probable first.

        Neighbours are normally distributed around their expected position, so a bucket's
        probability decreases with its centre's squared distance from that position. The distance
        is a sum over projections, so only the best candidates need to be kept after each one.
        """
        expected = self._project(self.centre + self.pull * _normalise_queries(queries))
        slots = np.floor(expected)
        perturbations = np.array([0, -1, 1])
        costs = ((slots + 0.5 - expected)[..., None] + perturbations) ** 2
        keys = self._keys(slots)[..., None]
        totals = np.zeros(keys.shape)
        for projection in range(slots.shape[2]):
            key_deltas = self.mixers[:, projection, None, None] * perturbations
            keys = (keys[..., None] + key_deltas).reshape(*slots.shape[:2], -1)
            totals = (totals[..., None] + costs[:, :, projection, None]).reshape(
                keys.shape
            )
            best = np.argsort(totals)[..., : self.probes]
            keys, totals = (
                np.take_along_axis(values, best, -1) for values in (keys, totals)
            )
        return keys

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.einsum("nd,tpd->ntp", points, self.directions) + self.offsets

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.mixers).sum(axis=2)

    def shortened(self, num_projections: int) -> HashTables:
        """Return a copy with only the first `num_projections` projections, for larger buckets."""
        arrays = {
            name: getattr(self, name) for name in ("directions", "offsets", "mixers")
        }
        return replace(
            self, **{name: array[:, :num_projections] for name, array in arrays.items()}
        )


@dataclass(frozen=True)
class TrainingSample:
    """Sampled rows and (query, true neighbour) pairs used to fit the tables."""

    rows: np.ndarray
    queries: np.ndarray
    neighbours: np.ndarray
    total_rows: int
    radius: float


def fit_tables(
    sample: TrainingSample,
    target_recall: float,
    num_tables: int,
    max_probes: int,
    seed: int = 0,
) -> tuple[HashTables, float]:
    """Fit tables to reach `target_recall` on the sample, and return them with their actual recall.

    Projections are dropped one at a time, enlarging the buckets, until `max_probes` is enough. The
    fallback is a single bucket containing all rows, so the target is always reached.
    """
    full_tables = _build_random_tables(sample, num_tables, max_probes, seed)
    queries, query_indices = np.unique(sample.queries, axis=0, return_inverse=True)
    for num_projections in range(
        _estimate_projection_count(full_tables, sample), 0, -1
    ):
        tables = full_tables.shortened(num_projections)
        hits = (
            tables.probe_sequences(queries)[query_indices]
            == tables.buckets(sample.neighbours)[..., None]
        )
        recalls = np.maximum.accumulate(hits.any(axis=1), axis=1).mean(axis=0)
        if recalls[-1] >= target_recall:
            last_probe = int(np.argmax(recalls >= target_recall))
            return replace(tables, probes=last_probe + 1), float(recalls[last_probe])
    return HashTables.exhaustive(sample.rows.shape[1], sample.radius), 1.0


def _build_random_tables(
    sample: TrainingSample, num_tables: int, probes: int, seed: int
) -> HashTables:
    """Build tables with a slot width scaled to the neighbours' least-squares residuals."""
    queries = _normalise_queries(sample.queries)
    neighbours = _lift_to_unit_sphere(sample.neighbours, sample.radius)
    centred = queries - queries.mean(axis=0)
    slope = float((centred * neighbours).sum() / max((centred**2).sum(), 1e-12))
    intercept = (neighbours - slope * queries).mean(axis=0)
    rmse = np.sqrt(((neighbours - slope * queries - intercept) ** 2).sum(axis=1).mean())
    rng = np.random.default_rng(seed)
    shape = (num_tables, _MAX_PROJECTIONS)
    directions = rng.normal(size=(*shape, len(intercept))) / (
        _SLOT_WIDTH * max(rmse, 1e-9)
    )
    multipliers = rng.integers(1 << 62, size=shape)
    return HashTables(
        directions,
        rng.random(shape),
        multipliers,
        sample.radius,
        intercept,
        slope,
        probes,
    )


def _estimate_projection_count(tables: HashTables, sample: TrainingSample) -> int:
    """Estimate the projections needed for small buckets from the sample's slot collision rate."""
    slots = tables.slots(sample.rows)
    collision_rate = (slots == np.roll(slots, 1, axis=0)).mean()
    bucket_rows = sample.total_rows * collision_rate ** np.arange(_MAX_PROJECTIONS)
    return int((bucket_rows > _ROWS_PER_BUCKET).sum())


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _normalise_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )
