"""An exact Hamming-distance self-join of 64-bit fingerprints.

Based on the general pigeonhole principle (Qin et al., 2018). Split the bits into m parts, and
give each a threshold of at least -1 so that the thresholds sum to ``max_distance - m + 1``. Two
fingerprints within ``max_distance`` are then within the threshold in at least one part. Any such
allocation finds all matching pairs, so each fingerprint uses the one with the lowest estimated cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillcast.llm.arrays import run_boundaries
from tillcast.llm.frames import map_cells, materialise, sum_counts
from tillcast.llm.graph import spanning_stars

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 32
_HISTOGRAM_BITS = 16


def hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    cell_rows: int = 512,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all matching pairs.

    ``fingerprints`` is a materialised table of distinct longs named ``fingerprint``. Each task
    reduces its verified pairs to a spanning forest, so a dense group never emits all its pairs. A
    bucket with more than ``cell_rows`` entries or probes is split into tiles for separate tasks.
    Neither ``cell_rows`` nor ``num_parts`` (chosen by cost by default) affects the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    plan = plan_probes(fingerprints, max_distance, num_parts)
    entries = fingerprints.mapInArrow(
        plan.entries, "part long, key long, fingerprint long, is_probe boolean"
    )
    cells = _assign_cells(materialise(entries, "hamming-entries"), cell_rows)
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_cells(
        cells, ["is_probe", "fingerprint"], verify, "node long, other long"
    )


@dataclass(frozen=True)
class ProbePlan:
    """The bit positions of each part, and fixed-size value histograms over all fingerprints."""

    max_distance: int
    rows: int
    parts: list[np.ndarray]
    histograms: np.ndarray

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Return estimated costs, indexed by part, threshold plus one, and fingerprint.

        A part too wide for one histogram uses several, which are assumed to be independent.
        """
        distances = range(self.max_distance + 1)
        costs = np.zeros((len(self.parts), len(distances) + 1, len(values)))
        histograms = iter(self.histograms)
        for part_costs, bits in zip(costs, self.parts):
            expected_hits = np.zeros((len(distances), len(values)))
            expected_hits[0] = self.rows
            for chunk in _split_histogram_bits(bits):
                frequencies = next(histograms)[: 1 << len(chunk)] / self.rows
                mass = _histogram_mass_by_distance(frequencies, self.max_distance)[
                    :, _extract_bits(values, chunk)
                ]
                expected_hits = np.array(
                    [(expected_hits[: d + 1] * mass[d::-1]).sum(0) for d in distances]
                )
            probe_counts = np.array([[comb(len(bits), d)] for d in distances], float)
            part_costs[1:] = np.cumsum(
                expected_hits + PROBE_COST * probe_counts, axis=0
            )
        return costs

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per fingerprint and part, and a probe per key within its threshold."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(self.costs(values))
            for part, (bits, threshold) in enumerate(zip(self.parts, thresholds)):
                yield _make_entry_batch(part, values & _bit_mask(bits), values, False)
                for distance in range(threshold.max(initial=-1) + 1):
                    probe_values = values[threshold >= distance]
                    flip_masks = np.array(
                        [_bit_mask(subset) for subset in combinations(bits, distance)]
                    )
                    keys = (probe_values[:, None] & _bit_mask(bits)) ^ flip_masks
                    yield _make_entry_batch(
                        part, keys.ravel(), probe_values.repeat(len(flip_masks)), True
                    )


def plan_probes(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None = None
) -> ProbePlan:
    """Build a probe plan from the fingerprints' bit correlations and per-part value histograms."""
    num_rows = fingerprints.count()
    cooccurrence = sum_counts(
        fingerprints, _bit_cooccurrence, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    groups = group_correlated_bits(
        cooccurrence, num_rows, num_parts or _optimal_part_count(num_rows, max_distance)
    )
    chunks = [chunk for bits in groups for chunk in _split_histogram_bits(bits)]
    num_bins = 1 << _HISTOGRAM_BITS

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        values = batch["fingerprint"].to_numpy()
        return np.array(
            [
                np.bincount(_extract_bits(values, chunk), minlength=num_bins)
                for chunk in chunks
            ]
        )

    histograms = sum_counts(fingerprints, count_values, (len(chunks), num_bins))
    return ProbePlan(max_distance, num_rows, groups, histograms.astype(np.float32))


def group_correlated_bits(
    cooccurrence: np.ndarray, num_rows: int, num_parts: int
) -> list[np.ndarray]:
    """Build evenly sized parts by greedily adding the unassigned bit most correlated with each.

    This concentrates the skew in a few parts, which a fingerprint in a hot bucket can then skip.
    """
    mean = np.diag(cooccurrence) / max(num_rows, 1)
    std = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = np.abs(
        cooccurrence / max(num_rows, 1) - np.outer(mean, mean)
    ) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(unassigned, num_parts)):
        group = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(group or unassigned, unassigned)].sum(0).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per part and fingerprint by dynamic programming.

    ``costs[part, units]`` is the cost of the threshold ``units - 1``. The total budget of units
    across all parts equals the maximum for a single part.
    """
    num_parts, num_choices, num_rows = costs.shape
    min_costs, best_units = costs[0], np.zeros(costs.shape, int)
    best_units[0] = np.arange(num_choices)[:, None]
    for part in range(1, num_parts):
        options = [
            costs[part, : units + 1] + min_costs[units::-1]
            for units in range(num_choices)
        ]
        best_units[part] = [option.argmin(0) for option in options]
        min_costs = np.array([option.min(0) for option in options])
    remaining = np.full(num_rows, num_choices - 1)
    units = np.zeros((num_parts, num_rows), int)
    for part in reversed(range(num_parts)):
        units[part] = best_units[part, remaining, np.arange(num_rows)]
        remaining -= units[part]
    return units - 1


def _optimal_part_count(num_rows: int, max_distance: int) -> int:
    """Return the cheapest part count for uniform fingerprints. More rows favour wider parts."""

    def estimate_cost(num_parts: int) -> float:
        allocation = np.array_split(range(max_distance + 1), num_parts)
        num_probes = sum(
            comb(FINGERPRINT_BITS // num_parts, d)
            for units in allocation
            for d in range(len(units))
        )
        return num_probes * (
            PROBE_COST + num_rows / 2 ** (FINGERPRINT_BITS // num_parts)
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _assign_cells(entries: DataFrame, cell_rows: int) -> DataFrame:
    """Salt oversized buckets so that each probe-entry pair of a bucket is in exactly one cell."""
    tile_counts = entries.groupBy("part", "key").agg(
        ceil(count_if(~col("is_probe")) / cell_rows).alias("across"),
        ceil(count_if("is_probe") / cell_rows).alias("down"),
    )
    oversized_buckets = materialise(
        tile_counts.filter("across * down > 1"), "hamming-crowded"
    )

    def explode_salts(count_col: str, is_salted_side):
        max_salt = coalesce(count_col, lit(1)) - 1
        hashed_salt = array(pmod(xxhash64("fingerprint"), max_salt + 1))
        return explode(
            when(is_salted_side, hashed_salt).otherwise(sequence(lit(0), max_salt))
        )

    return (
        entries.join(oversized_buckets, ["part", "key"], "left")
        .withColumn("x", explode_salts("across", ~col("is_probe")))
        .withColumn("y", explode_salts("down", col("is_probe")))
        .select(
            xxhash64("part", "key", "x", "y").alias("cell"), "fingerprint", "is_probe"
        )
    )


def _verify_candidates(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare probes with each entry of their cell and yield a spanning forest of the matches."""
    values = batch["fingerprint"].to_numpy()
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    bounds = run_boundaries(batch["cell"].to_numpy())
    nodes, node_idx = np.unique(values, return_inverse=True)
    probe_idx = np.flatnonzero(is_probe)
    entry_idx = np.repeat(bounds[:-1], np.diff(bounds))[probe_idx]
    edges = [np.zeros((2, 0), np.int32)]
    while (is_entry := ~is_probe[entry_idx]).any():
        probe_idx = probe_idx[is_entry]
        entry_idx = entry_idx[is_entry]
        distance = np.bitwise_count(
            (values[probe_idx] ^ values[entry_idx]).view(np.uint64)
        )
        is_match = (distance <= max_distance) & (values[entry_idx] < values[probe_idx])
        edges.append(
            np.array(
                [node_idx[probe_idx[is_match]], node_idx[entry_idx[is_match]]], np.int32
            )
        )
        entry_idx = entry_idx + 1
    members, roots = spanning_stars(*np.hstack(edges), len(nodes))
    yield pa.record_batch({"node": nodes[members], "other": nodes[roots]})


def _bit_cooccurrence(batch: pa.RecordBatch) -> np.ndarray:
    bits = (
        batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
    ).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _histogram_mass_by_distance(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance from each value."""
    mass = np.zeros((max_distance + 1, len(frequencies)), frequencies.dtype)
    mass[0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        halves = mass.reshape(max_distance + 1, -1, 2, 1 << bit)
        halves[1:] += halves[:-1, :, ::-1].copy()
    return mass


def _split_histogram_bits(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (values[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _bit_mask(bits) -> np.int64:
    return np.bitwise_or.reduce(1 << np.array(bits, np.int64))


def _make_entry_batch(
    part: int, keys: np.ndarray, values: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    columns = [np.full(len(keys), part), keys, values, np.full(len(keys), is_probe)]
    return pa.record_batch(columns, names=["part", "key", "fingerprint", "is_probe"])
