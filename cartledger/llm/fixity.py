"""Integrity checks for WARC file replicas using Merkle trees.

Each replica of a file has its own tree. Leaves are the SHA-256 digests of the records, and each
parent hashes, in order, the child nodes that start in one offset range. Matching roots prove that
a file is intact. Otherwise the audit traverses only the mismatched nodes to find corrupt records.
Records are hashed map-side, so only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from cartledger.llm.warc import header
from cartledger.operators.ordered import SlicedWindow, running_sum
from cartledger.operators.reshape import union_all
from cartledger.session import delete_materialized, materialize

# Successive levels cover 64 KiB, 2 MiB and 64 MiB per node; the root covers the whole file.
_BITS_TO_PARENT = (16, 5, 5, 37)
_ROOT_LEVEL = len(_BITS_TO_PARENT)
_REPLICA_KEYS = ["replica", "archive"]


def audit_replicas(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Build Merkle trees from `records` and compare them across the given `replicas`."""
    return compare_trees(build_merkle_trees(records), replicas)


def build_merkle_trees(records: DataFrame) -> DataFrame:
    """Build a Merkle tree per `replica` and `archive` from raw `record`s ordered by `position`.

    Each row holds one node's `level`, `node` and `digest`, plus its subtree's `records` and `bytes`
    totals. At level 0, `node` is the record's byte offset and `record_id` is set. A tree depends
    only on its own file, so it can be persisted and used as a replica in later audits.

    Null and empty records occupy no bytes and get no leaf; all others get one, regardless of size.
    Null archive and replica names become empty strings. Null positions sort first, and ties are
    broken by digest. Empty input returns no rows; other columns are ignored.
    """
    hashed = materialize(
        records.filter(length("record") > 0).select(
            *(coalesce(name, lit("")).alias(name) for name in _REPLICA_KEYS),
            "position",
            sha2("record", 256).alias("digest"),
            monotonically_increasing_id().alias("tiebreak"),
            octet_length("record").cast("long").alias("bytes"),
            header("record", "WARC-Record-ID").alias("record_id"),
        )
    )
    window = SlicedWindow(_REPLICA_KEYS, ["position", "digest", "tiebreak"])
    sliced = window.slice(hashed)
    leaves = window.apply(sliced, end=running_sum("bytes")).select(
        *_REPLICA_KEYS,
        (col("end") - col("bytes")).alias("node"),
        "digest",
        lit(1).cast("long").alias("records"),
        "bytes",
        "record_id",
    )
    levels = [materialize(leaves)]
    delete_materialized(hashed, sliced)
    for bits in _BITS_TO_PARENT:
        levels.append(materialize(_build_parent_nodes(levels[-1], bits)))
    return union_all(
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    )


def compare_trees(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Report discrepancies per `replica` and `archive`, treating the majority version as correct.

    Each row contains the replica's `root` digest and one `finding`:

    - `intact`: the replica has no discrepancies; this is its only row for the archive.
    - `altered`, `missing`, `unexpected`: the record at `offset` differs from the majority version,
      is absent where the majority has one, or is present where the majority has none.
    - `moved`: the record expected at `offset` is intact but located at `found_offset`.
    - `disputed`: no version of the record at `offset` has a majority, e.g. with two replicas.

    `record_id`, `bytes` and `expected_digest` describe the correct record if it is known, and
    `repair_from` names a replica that has it. If a replica lacks the file, all records are missing.
    """
    replicas = sorted(set(replicas))
    trees = trees.filter(col("replica").isin(replicas))
    roots = nodes = trees.filter(col("level") == _ROOT_LEVEL)
    for level in reversed(range(_ROOT_LEVEL)):
        divergent_parents = materialize(
            _find_divergent_nodes(nodes, replicas).selectExpr("archive", "node AS up")
        )
        children = trees.filter(col("level") == level)
        children = children.withColumn("up", shiftright("node", _BITS_TO_PARENT[level]))
        nodes = children.join(divergent_parents, ["archive", "up"], "left_semi")
    findings = _classify_mismatches(
        materialize(
            _find_leaf_mismatches(_find_divergent_nodes(nodes, replicas), replicas)
        )
    )

    copies = (
        roots.select("archive").distinct().withColumn("replica", explode(lit(replicas)))
    )
    copies = copies.join(
        roots.select(*_REPLICA_KEYS, col("digest").alias("root")), _REPLICA_KEYS, "left"
    )
    copies = materialize(copies)
    findings = materialize(findings)
    intact = copies.join(
        findings.select(_REPLICA_KEYS).distinct(), _REPLICA_KEYS, "left_anti"
    )
    return copies.join(findings, _REPLICA_KEYS).unionByName(
        intact.withColumn("finding", lit("intact")), allowMissingColumns=True
    )


def _build_parent_nodes(nodes: DataFrame, bits: int) -> DataFrame:
    children = sort_array(collect_list(struct("node", "digest")))
    child_entries = transform(
        children, lambda child: concat_ws(":", child.node, child.digest)
    )
    parents = nodes.groupBy(
        *_REPLICA_KEYS, shiftright("node", bits).alias("parent")
    ).agg(
        sha2(array_join(child_entries, ","), 256).alias("digest"),
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
        lit(None).cast("string").alias("record_id"),
    )
    return parents.withColumnRenamed("parent", "node")


def _find_divergent_nodes(nodes: DataFrame, replicas: list[str]) -> DataFrame:
    """Return nodes that differ across replicas, with `held` mapping each replica to its version."""
    entry = struct("replica", struct("digest", "bytes", "record_id"))
    is_divergent = (F.min("digest") != F.max("digest")) | (count("*") < len(replicas))
    compared = nodes.groupBy("archive", "node").agg(
        map_from_entries(collect_list(entry)).alias("held"),
        is_divergent.alias("differs"),
    )
    return compared.filter("differs")


def _find_leaf_mismatches(leaves: DataFrame, replicas: list[str]) -> DataFrame:
    """Return each replica and offset where `found` differs from `expected` or no majority exists."""

    def get_version(replica: Column) -> Column:
        return try_element_at("held", replica)

    def has_majority(replica: Column) -> Column:
        votes = F.filter(
            lit(replicas),
            lambda other: get_version(replica).eqNullSafe(get_version(other)),
        )
        return 2 * size(votes) > len(replicas)

    with_majority = leaves.withColumn(
        "witness", get(F.filter(lit(replicas), has_majority), 0)
    )
    return (
        with_majority.withColumn("replica", explode(lit(replicas)))
        .select(
            *_REPLICA_KEYS,
            col("node").alias("offset"),
            "witness",
            get_version(col("witness")).alias("expected"),
            get_version(col("replica")).alias("found"),
        )
        .filter("witness IS NULL OR NOT expected <=> found")
    )


def _classify_mismatches(mismatches: DataFrame) -> DataFrame:
    """Classify each mismatch. A record missing at one offset but found at another is `moved`."""

    def build_join_side(side: str) -> DataFrame:
        side_df = mismatches.filter(col(side).isNotNull()).select(
            *_REPLICA_KEYS,
            f"{side}.digest",
            struct("offset", "witness", f"{side}.*").alias(side),
        )
        digest_window = Window.partitionBy(*_REPLICA_KEYS, "digest").orderBy(
            f"{side}.offset"
        )
        return side_df.withColumn("copy", row_number().over(digest_window))

    def coalesce_field(field: str) -> Column:
        return coalesce(f"expected.{field}", f"found.{field}").alias(field)

    is_moved = (isnotnull("expected") & isnotnull("found")).alias("moved")
    mismatches_by_offset = (
        build_join_side("expected")
        .join(build_join_side("found"), [*_REPLICA_KEYS, "digest", "copy"], "full")
        .groupBy(*_REPLICA_KEYS, coalesce_field("offset"), is_moved)
        .agg(F.max("expected").alias("expected"), F.max("found").alias("found"))
    )
    finding = (
        when(col("moved"), "moved")
        .when(isnull("found"), "missing")
        .when(isnull("found.witness"), "disputed")
        .when(isnull("expected"), "unexpected")
        .otherwise("altered")
    )
    return mismatches_by_offset.select(
        *_REPLICA_KEYS,
        finding.alias("finding"),
        "offset",
        col("found.offset").alias("found_offset"),
        coalesce_field("record_id"),
        coalesce_field("bytes"),
        col("expected.digest").alias("expected_digest"),
        col("found.digest").alias("found_digest"),
        col("expected.witness").alias("repair_from"),
    )
