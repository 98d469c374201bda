"""An exact self-join of 64-bit fingerprints by Hamming distance.

Follows Qin et al., "GPH: Similarity Search in Hamming Space" (2018). If the bits are split into
m partitions whose thresholds sum to d - m + 1, two fingerprints within d bits are within the
threshold of at least one partition. A threshold of -1 skips a partition. Each fingerprint is
assigned the thresholds with the lowest estimated cost, which avoids probing skewed buckets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_count, col, lit, posexplode

from offerloom.operators.joins import tiled_join
from offerloom.session import materialize

BITS = 64
HISTOGRAM_BITS = 11
PROBE_COST = (
    30  # approximate cost of shuffling one probe, relative to verifying one candidate
)


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions and, per slice, the fraction of fingerprints at each small distance from each value."""

    bits: list[int]
    shares: list[np.ndarray]

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the partition's bits."""
        subsets = (
            subset
            for count in range(threshold + 1)
            for subset in itertools.combinations(self.bits, count)
        )
        return np.array([_bitmask(subset) for subset in subsets], np.int64)

    def costs(self, fingerprints: np.ndarray, total: int) -> np.ndarray:
        """Estimate the cost per fingerprint (row) and threshold (column, from -1), assuming independent slices."""
        num_distances = self.shares[0].shape[1]
        pmf = np.eye(1, num_distances)
        for bits, frequencies in zip(_split_bits(self.bits), self.shares):
            slice_pmf = frequencies[_pack_bits(fingerprints, bits)]
            pmf = np.stack(
                [
                    (pmf[:, : d + 1] * slice_pmf[:, d::-1]).sum(1)
                    for d in range(num_distances)
                ],
                axis=1,
            )
        probe_counts = np.array(
            [math.comb(len(self.bits), distance) for distance in range(num_distances)]
        )
        return np.pad(
            np.cumsum(total * pmf + PROBE_COST * probe_counts, axis=1), ((0, 0), (1, 0))
        )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, partition_count: int | None = None
) -> DataFrame:
    """Return all pairs of a ``fingerprint`` and a smaller ``other`` within ``max_distance`` bits. Pairs may repeat.

    ``fingerprints`` must be materialized and deduplicated. The fixed-size statistics cover all rows and
    affect only the search cost, not the result. Any remaining bucket skew is handled by a tiled join.
    """
    fingerprints = fingerprints.select("fingerprint")
    total = max(fingerprints.count(), 2)
    # Partitions of log2(total) bits hold about one fingerprint per bucket.
    num_groups = partition_count or min(
        max(round(BITS / math.log2(total)), 2), max_distance + 1
    )
    groups = group_correlated_bits(
        _sum_counts(fingerprints, _count_bit_pairs, BITS**2).reshape(BITS, BITS)
        / total,
        num_groups,
    )
    partitions = _build_partition_histograms(fingerprints, groups, total, max_distance)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(
                [partition.costs(values, total) for partition in partitions]
            )
            for part_id, partition in enumerate(partitions):
                for threshold in sorted(set(thresholds[part_id].tolist()) - {-1}):
                    queries = values[thresholds[part_id] == threshold]
                    masks = partition.flips(threshold)
                    keys = (
                        (queries[:, None] & _bitmask(partition.bits)) ^ masks
                    ).ravel()
                    part_ids = np.full(len(keys), part_id, np.int32)
                    yield pa.record_batch(
                        {
                            "part": part_ids,
                            "key": keys,
                            "fingerprint": np.repeat(queries, len(masks)),
                        }
                    )

    probes = materialize(
        fingerprints.mapInArrow(
            generate_probes, "part int, key bigint, fingerprint bigint"
        )
    )
    keys = array(
        *(
            col("fingerprint").bitwiseAND(lit(_bitmask(bits)).cast("long"))
            for bits in groups
        )
    )
    index = fingerprints.select(
        posexplode(keys).alias("part", "key"), col("fingerprint").alias("other")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    is_match = (col("other") < col("fingerprint")) & (distance <= max_distance)
    return (
        tiled_join(probes, index, ["part", "key"])
        .where(is_match)
        .select("fingerprint", "other")
    )


def group_correlated_bits(cooccurrence: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into ``num_groups`` balanced groups, given the fraction of fingerprints with each bit pair set.

    Grouping correlated bits confines skewed buckets to a few partitions, which can then be skipped.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_groups, 0, -1):
        group, size = [], len(unassigned) // remaining
        while len(group) < size:
            affinity = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(affinity.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> list[np.ndarray]:
    """Find the per-partition thresholds that minimise each fingerprint's total cost, using dynamic programming.

    ``costs[p][f, t + 1]`` is the cost of threshold ``t``. The values ``t + 1`` must sum to the last column index.
    """
    budget = costs[0].shape[1] - 1
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : allocated + 1] + min_costs[:, allocated::-1]
            for allocated in range(budget + 1)
        ]
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
        backpointers.append(
            np.stack([option.argmin(axis=1) for option in options], axis=1)
        )

    remaining = np.full(len(min_costs), budget)
    thresholds = []
    for backpointer in reversed(backpointers):
        allocated = backpointer[np.arange(len(remaining)), remaining]
        thresholds.append(allocated - 1)
        remaining = remaining - allocated
    return [remaining - 1, *reversed(thresholds)]


def _build_partition_histograms(
    fingerprints: DataFrame, groups: list[list[int]], total: int, max_distance: int
) -> list[BitPartition]:
    slices = [bits for group in groups for bits in _split_bits(group)]
    num_bins = 2**HISTOGRAM_BITS

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_pack_bits(values, bits), minlength=num_bins)
                for bits in slices
            ]
        )

    frequencies = (
        _sum_counts(fingerprints, compute_histograms, len(slices) * num_bins).reshape(
            len(slices), num_bins
        )
        / total
    )
    values = np.arange(num_bins, dtype=np.uint16)
    distances = np.bitwise_count(values[:, None] ^ values)
    slice_pmfs = iter(
        np.stack(
            [
                frequencies @ (distances == distance)
                for distance in range(max_distance + 1)
            ],
            axis=2,
        )
    )
    return [
        BitPartition(group, [next(slice_pmfs) for _ in _split_bits(group)])
        for group in groups
    ]


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-size count vectors returned by ``count_fn`` over all fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    sums = (
        fingerprints.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(size)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = ((values[:, None] >> np.arange(BITS)) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _split_bits(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(np.array(bits), math.ceil(len(bits) / HISTOGRAM_BITS))


def _pack_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return ((fingerprints[:, None] >> bits) & 1) @ (1 << np.arange(len(bits)))


def _bitmask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in bits)
