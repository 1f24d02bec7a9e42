"""Fixity audits for web archives: compare two replicas and locate any differences.

Each file has a Merkle tree whose leaves are its records. A parent node hashes, in order, the
children that start in its offset range. The ranges are fixed, so the trees of two replicas stay
aligned even if either has changed. Trees are small and can be persisted, so a replica can be
audited without rereading the original.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillcast.llm.frames import materialise

# A node of level 1, 2 or 3 covers 64 KiB, 4 MiB or 256 MiB; the root above them covers any size.
RANGE_BITS = (0, 16, 22, 28, 63)
ROOT = len(RANGE_BITS) - 1
_LOCATION_COLUMNS = ["file", "offset"]


class AuditResult(NamedTuple):
    """The result of `audit_replica`.

    ``mismatches`` has the ``level``, ``file`` and start ``offset`` of every node that differs;
    only these nodes' children were compared. ``faults`` has one row per original record that is
    ``altered`` (different bytes at its offset), ``moved`` (intact, but elsewhere in the same
    file) or ``missing``, and one per ``extra`` byte range in the replica.
    """

    mismatches: DataFrame
    faults: DataFrame


def build_merkle_trees(records: DataFrame) -> DataFrame:
    """Build and materialise the Merkle tree nodes for the records from `read_archive`.

    Each node has a ``level``, ``file``, start ``offset``, ``length`` and ``sha256``. Level 0 nodes
    are the records, with their ``record_id`` and ``url``. Each aggregation group is limited to one
    node's children.
    """
    nodes = [
        materialise(
            records.select(*_LOCATION_COLUMNS, "length", "sha256", "record_id", "url"),
            "leaves",
        )
    ]
    for level in range(1, ROOT + 1):
        children = sort_array(collect_list(struct("offset", "length", "sha256")))
        serialised = transform(children, _serialise_node)
        parents = (
            nodes[-1]
            .groupBy("file", _range_start(level).alias("start"))
            .agg(
                F.sum("length").alias("length"),
                unhex(sha2(concat_ws("\n", lit(level), serialised), 256)).alias(
                    "sha256"
                ),
            )
        )
        nodes.append(parents.withColumnRenamed("start", "offset"))
    levels = (
        df.select(lit(level).alias("level"), "*") for level, df in enumerate(nodes)
    )
    return materialise(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels), "trees"
    )


def audit_replica(original: DataFrame, replica: DataFrame) -> AuditResult:
    """Compare two `build_merkle_trees` outputs top-down, visiting only subtrees that differ.

    If a file exists on only one side, all its records are reported. Two empty archives match.
    """
    mismatches, parents = [], None
    for level in range(ROOT, -1, -1):
        expected, actual = (
            _select_children(trees, level, parents) for trees in (original, replica)
        )
        details = struct("length", "sha256", "record_id", "url")
        actual = actual.select(*_LOCATION_COLUMNS, details.alias("found"))
        diff = expected.join(actual, _LOCATION_COLUMNS, "full").filter(
            "NOT sha256 <=> found.sha256"
        )
        parents = materialise(diff, "mismatches")
        mismatches.append(parents.select(lit(level).alias("level"), *_LOCATION_COLUMNS))
    return AuditResult(reduce(DataFrame.union, mismatches), _classify_faults(parents))


def build_record_report(original: DataFrame, audit: AuditResult) -> DataFrame:
    """Return the audit's faults plus all remaining original records, marked ``intact``."""
    records = original.filter("level = 0").join(
        audit.faults, _LOCATION_COLUMNS, "left_anti"
    )
    intact = records.select(
        *_LOCATION_COLUMNS, "length", "record_id", "url", lit("intact").alias("status")
    )
    return intact.unionByName(audit.faults)


def _serialise_node(child: Column) -> Column:
    return concat_ws(" ", child["offset"], child["length"], F.hex(child["sha256"]))


def _range_start(level: int) -> Column:
    return shiftleft(shiftright("offset", RANGE_BITS[level]), RANGE_BITS[level])


def _select_children(
    trees: DataFrame, level: int, parents: DataFrame | None
) -> DataFrame:
    nodes = trees.filter(col("level") == level).drop("level")
    if parents is None:
        return nodes
    parent_keys = parents.select("file", col("offset").alias("parent"))
    with_parent = nodes.withColumn("parent", _range_start(level + 1))
    return with_parent.join(parent_keys, ["file", "parent"], "left_semi").drop("parent")


def _classify_faults(diff: DataFrame) -> DataFrame:
    """Classify each mismatched leaf as moved, missing, altered or extra."""
    content_keys = ["file", "sha256"]
    expected = diff.filter("sha256 IS NOT NULL")
    replica_hashes = (
        diff.filter("found IS NOT NULL").select("file", "found.sha256").distinct()
    )
    # A record does not count as altered if another original record has moved to its offset.
    original_hashes = expected.select(
        "file", col("sha256").alias("occupant")
    ).distinct()
    status = (
        when(col("is_elsewhere"), "moved")
        .when(col("found").isNull() | col("is_displaced"), "missing")
        .otherwise("altered")
    )
    flagged = (
        expected.withColumn("occupant", col("found.sha256"))
        .join(
            replica_hashes.withColumn("is_elsewhere", lit(True)), content_keys, "left"
        )
        .join(
            original_hashes.withColumn("is_displaced", lit(True)),
            ["file", "occupant"],
            "left",
        )
    )
    unexpected = diff.filter("sha256 IS NULL").select(*_LOCATION_COLUMNS, "found.*")
    extra = unexpected.join(expected, content_keys, "left_anti")
    output_cols = [*_LOCATION_COLUMNS, "length", "record_id", "url"]
    return flagged.select(*output_cols, status.alias("status")).union(
        extra.select(*output_cols, lit("extra"))
    )
