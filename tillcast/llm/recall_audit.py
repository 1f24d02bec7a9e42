"""Estimate the recall of a nearest-neighbour search by stratified sampling.

Dense groups miss very few links and oversized buckets miss the most, so an overall mean would hide
poor recall.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tillcast.llm.frames import materialise
from tillcast.llm.neighbour_graph import NNDescentSettings
from tillcast.llm.vector_tiles import count_probe_links

SCATTERED, CROWDED, DENSE = range(3)
_SAMPLING_BUCKETS = 2**52
# Bounds on the sample growth factor per round, and a safety margin on the estimated factor.
_MIN_GROWTH, _MAX_GROWTH, _MARGIN = 2, 16, 1.25


def with_strata(
    points: DataFrame, oversized_members: DataFrame, dense_nodes: DataFrame
) -> DataFrame:
    """Add each point's ``stratum`` and ``draw``, a hash-based sampling value in [0, 1)."""
    labels = oversized_members.select("node", lit(CROWDED).alias("stratum")).union(
        dense_nodes.select("node", lit(DENSE))
    )
    strata = labels.groupBy("node").agg(F.max("stratum").alias("stratum"))
    stratified = points.join(strata, "node", "left").fillna({"stratum": SCATTERED})
    sample_key = (
        pmod(xxhash64("space", "vector"), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    )
    return materialise(stratified.withColumn("draw", sample_key), "strata")


def sample_true_links(strata: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Return the ``stratum`` and exact link count (``true_links``) of each sampled node with links.

    Each stratum's sample grows until ``audit_linked`` nodes have links or the stratum is exhausted.
    """
    sizes = strata.groupBy("stratum").count().collect()
    sample_ranges = {
        stratum: (0.0, settings.audit_rows / size) for stratum, size in sizes
    }
    linked_counts = dict.fromkeys(sample_ranges, 0)
    samples = []
    while sample_ranges or not samples:
        is_probe = lit(False)
        for stratum, (start, end) in sample_ranges.items():
            in_range = (col("draw") >= start) & (col("draw") < end)
            is_probe |= (col("stratum") == stratum) & in_range
        flagged = strata.withColumn("is_probe", is_probe).drop("stratum", "draw")
        probe_links = count_probe_links(flagged, settings).join(
            strata.select("node", "stratum"), "node"
        )
        samples.append(
            materialise(probe_links.withColumnRenamed("links", "true_links"), "audit")
        )
        for stratum, node_count in samples[-1].groupBy("stratum").count().collect():
            linked_counts[stratum] += node_count
        sample_ranges = {
            stratum: (
                end,
                end
                * _sample_growth_factor(linked_counts[stratum], settings.audit_linked),
            )
            for stratum, (_, end) in sample_ranges.items()
            if end < 1 and linked_counts[stratum] < settings.audit_linked
        }
    return reduce(DataFrame.union, samples)


def estimate_recall_by_stratum(
    true_links: DataFrame, found_counts: DataFrame
) -> dict[int, float]:
    """Return the mean recall of the sampled nodes for each stratum that has links."""
    by_stratum = true_links.join(found_counts, "node", "left").groupBy("stratum")
    return dict(by_stratum.agg(expr("avg(zeroifnull(links) / true_links)")).collect())


def _sample_growth_factor(linked_count: int, target_count: int) -> float:
    return min(
        max(_MARGIN * target_count / max(linked_count, 1), _MIN_GROWTH), _MAX_GROWTH
    )
