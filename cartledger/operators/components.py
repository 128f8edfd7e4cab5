"""Connected components in a number of iterations that is logarithmic in component size.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
components in MapReduce and beyond" (2014). Before each iteration, every task also runs union-find
on its own edges, which resolves small components immediately and leaves fewer edges to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from cartledger.operators.joins import join_summary
from cartledger.session import (
    delete_materialized,
    materialize,
    register_module_by_value,
)

register_module_by_value(__name__)

# Maximum number of Arrow batches a task holds in memory: half a million edges by default.
_BATCHES_PER_RUN = 50


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, given edges between the ids `a` and `b`.

    The root is the component's minimum id and has no row of its own.
    """
    edges = _contract_edges(_orient_edges(input_edges, "a", "b"))
    while not _has_converged(edges):
        previous_edges = edges
        edges = _contract_edges(_small_star(_large_star(edges)))
        delete_materialized(previous_edges)
    return edges


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge a (2, n) array of `edges` into `roots` and return each node's minimum reachable id."""
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInPandas(_merge_locally, edges.schema).distinct())


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`; drop self-loops and duplicates."""
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return oriented.where("node != root").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_summary(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined = join_summary(edges, _min_neighbours(edges), "node")
    members = joined.select(explode(array("node", "root")).alias("member"), "least")
    return _orient_edges(members, "member", "least")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("lowest_end"), count("*").alias("uses")
    )
    return degrees.where("lowest_end = 0 AND uses > 1").isEmpty()


def _merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each chunk of edges with one star per component, rooted at its minimum id."""
    while chunk := list(islice(batches, _BATCHES_PER_RUN)):
        edges = pd.concat(chunk)
        codes, ids = pd.factorize(pd.concat([edges["node"], edges["root"]]), sort=True)
        roots = union_components(np.arange(len(ids)), codes.reshape(2, -1))
        is_child = roots != np.arange(len(ids))
        yield pd.DataFrame({"node": ids[is_child], "root": ids[roots[is_child]]})
