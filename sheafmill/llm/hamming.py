"""Hamming distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m partitions and assign thresholds, each at least -1, that sum to
max_distance - m + 1. Any two fingerprints within max_distance are then within the threshold on at
least one partition (Qin et al., ICDE 2018). Correlated bits are grouped so that some partitions
are highly selective for a given fingerprint, and thresholds are chosen per fingerprint to minimise
cost. The estimates affect only performance; the result is exact.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_count, col, posexplode

from sheafmill.operators.skew import join_by_key
from sheafmill.session import Materializer

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 2**18
_PROBE_SCHEMA = "part int, key bigint, fingerprint bigint"


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, with histograms for estimating candidate counts.

    For each slice of the bits, `fractions[value, d]` is the fraction of all fingerprints that
    differ from `value` in exactly d bits of the slice. Slices are assumed to be independent.
    """

    bits: Sequence[int]
    slices: Sequence[tuple[Sequence[int], np.ndarray]]
    total: int

    def costs(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate, per fingerprint, the cost of the thresholds -1, 0, ..., `max_distance`."""
        num_distances = max_distance + 1
        candidate_counts = np.tile(
            np.eye(1, num_distances) * self.total, (len(fingerprints), 1)
        )
        for bits, fractions in self.slices:
            distribution = fractions[_project_bits(fingerprints, bits)]
            convolved = [
                (candidate_counts[:, : d + 1] * distribution[:, d::-1]).sum(1)
                for d in range(num_distances)
            ]
            candidate_counts = np.stack(convolved, axis=1)
        probe_counts = np.array(
            [math.comb(len(self.bits), d) for d in range(num_distances)]
        )
        return np.pad(
            (candidate_counts + _PROBE_COST * probe_counts).cumsum(1), ((0, 0), (1, 0))
        )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    store: Materializer,
    num_partitions: int | None = None,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Return all fingerprint pairs a < b that differ in at most `max_distance` bits.

    The input must be materialized, with distinct `fingerprint` values. The output may contain
    duplicate pairs. `num_partitions` defaults to the cheapest bit partition count for the table's
    size. Buckets larger than `skew_threshold` are never scanned. They use a meet-in-the-middle join
    on bit-flipped variants instead, whose cost per fingerprint is independent of bucket size.
    """
    partitions = _fit_partitions(fingerprints, max_distance, num_partitions)
    keys = array(
        *(col("fingerprint").bitwiseAND(_bit_mask(part.bits)) for part in partitions)
    )
    entries = fingerprints.select(posexplode(keys).alias("part", "key"), "fingerprint")
    probes = _generate_probes(fingerprints, partitions, max_distance)

    entry_radius = max_distance // 2
    probe_radius = max_distance - max_distance // 2
    max_bucket_size = (
        _PROBE_COST * _hamming_ball_size(BITS, probe_radius)
        if skew_threshold is None
        else skew_threshold
    )
    bucket_keys = ["part", "key"]
    skewed_buckets = store(
        entries.groupBy(bucket_keys)
        .count()
        .filter(col("count") > max_bucket_size)
        .select(bucket_keys)
    )
    if skewed_buckets.isEmpty():
        return _verify_candidates(probes, entries, max_distance)

    def expand_skewed_rows(df: DataFrame, radius: int) -> DataFrame:
        skewed_df = (
            join_by_key(df, skewed_buckets, bucket_keys, "semi")
            .select("fingerprint")
            .distinct()
        )
        return _generate_variants(skewed_df, radius)

    unskewed_dfs = (
        join_by_key(df, skewed_buckets, bucket_keys, "anti") for df in (probes, entries)
    )
    skewed_pairs = _verify_candidates(
        expand_skewed_rows(probes, probe_radius),
        expand_skewed_rows(entries, entry_radius),
        max_distance,
    )
    return _verify_candidates(*unskewed_dfs, max_distance).union(skewed_pairs)


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's minimum-cost thresholds, one per partition, that still find every pair.

    `costs[p][row, u]` is the cost of threshold u - 1 on partition p. Dynamic programming allocates
    a budget of max_distance + 1 units across the partitions.
    """
    rows = np.arange(len(costs[0]))
    budget = costs[0].shape[1] - 1
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(1) for option in options], axis=1))
        min_costs = np.stack([option.min(1) for option in options], axis=1)
    remaining = np.full(len(rows), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[rows, remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1) - 1


def group_correlated_bits(
    cooccurrence: np.ndarray, row_count: int, num_groups: int
) -> list[list[int]]:
    """Build evenly sized groups by greedily adding the most correlated unassigned bit.

    `cooccurrence[i, j]` is the number of fingerprints with both bits i and j set.
    """
    joint_probs = cooccurrence / max(row_count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_groups)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)].sum(1).argmax()
                )
            )
        groups.append(group)
    return groups


def choose_partition_count(row_count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but keep buckets small, which benefits large tables.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        allocations = np.array_split(range(max_distance + 1), num_partitions)
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1) for units in allocations
        )
        return num_probes * (_PROBE_COST + row_count / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _fit_partitions(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None
) -> list[BitPartition]:
    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = ((values[:, None] >> np.arange(BITS)) & 1).astype(np.float64)
        return bits.T @ bits

    row_count = fingerprints.count()
    cooccurrence = _aggregate_counts(fingerprints, count_bit_pairs, (BITS, BITS))
    num_partitions = num_partitions or choose_partition_count(row_count, max_distance)
    groups = group_correlated_bits(cooccurrence, row_count, num_partitions)
    slices_by_group = [
        np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS)) for bits in groups
    ]
    slices = [bits for group_slices in slices_by_group for bits in group_slices]

    def count_values(values: np.ndarray) -> np.ndarray:
        projections = (_project_bits(values, bits) for bits in slices)
        return np.stack(
            [
                np.bincount(projection, minlength=2**_HISTOGRAM_BITS)
                for projection in projections
            ]
        )

    def sum_by_distance(width: int, histogram: np.ndarray) -> np.ndarray:
        values = np.arange(2**width)
        flip_masks = _flip_masks(range(width), max_distance)
        masks_by_distance = (
            flip_masks[np.bitwise_count(flip_masks) == d]
            for d in range(max_distance + 1)
        )
        return np.stack(
            [histogram[values[:, None] ^ masks].sum(1) for masks in masks_by_distance],
            axis=1,
        )

    counts = _aggregate_counts(
        fingerprints, count_values, (len(slices), 2**_HISTOGRAM_BITS)
    )
    fractions = map(sum_by_distance, map(len, slices), counts / max(row_count, 1))
    return [
        BitPartition(
            bits,
            [(slice_bits, next(fractions)) for slice_bits in group_slices],
            row_count,
        )
        for bits, group_slices in zip(groups, slices_by_group)
    ]


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the fixed-shape count matrices."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch[0].to_numpy()) for batch in batches), np.zeros(shape)
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = fingerprints.mapInArrow(
        compute_partial_counts, "cell bigint, count double"
    )
    cells, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
    return np.bincount(cells.to_numpy(), sums.to_numpy(), math.prod(shape)).reshape(
        shape
    )


def _generate_probes(
    fingerprints: DataFrame, partitions: Sequence[BitPartition], max_distance: int
) -> DataFrame:
    """Generate the bucket keys to probe for each fingerprint, given its allocated thresholds."""

    def iter_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[0].to_numpy()
            thresholds = allocate_thresholds(
                [part.costs(values, max_distance) for part in partitions]
            )
            for part_id, (part, part_thresholds) in enumerate(
                zip(partitions, thresholds.T)
            ):
                for threshold in np.unique(part_thresholds[part_thresholds >= 0]):
                    yield from _iter_keys_within_radius(
                        values[part_thresholds == threshold],
                        part_id,
                        part.bits,
                        threshold,
                    )

    return fingerprints.mapInArrow(iter_probe_batches, _PROBE_SCHEMA)


def _generate_variants(fingerprints: DataFrame, radius: int) -> DataFrame:
    def iter_variant_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_keys_within_radius(
                batch[0].to_numpy(), 0, range(BITS), radius
            )

    return fingerprints.mapInArrow(iter_variant_batches, _PROBE_SCHEMA)


def _iter_keys_within_radius(
    values: np.ndarray, part_id: int, bits: Sequence[int], radius: int
) -> Iterator[pa.RecordBatch]:
    flip_masks = _flip_masks(bits, radius)
    for chunk in np.array_split(
        values, 1 + len(values) * len(flip_masks) // _PROBES_PER_BATCH
    ):
        keys = ((chunk[:, None] ^ flip_masks) & _bit_mask(bits)).ravel()
        part_ids = np.full(len(keys), part_id, np.int32)
        yield pa.record_batch(
            {
                "part": part_ids,
                "key": keys,
                "fingerprint": chunk.repeat(len(flip_masks)),
            }
        )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    a, b = col("a"), col("b")
    return (
        probes.withColumnRenamed("fingerprint", "a")
        .join(
            entries.withColumnRenamed("fingerprint", "b").hint("merge"), ["part", "key"]
        )
        .filter((a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance))
        .select(a, b)
    )


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with exactly the given bits set."""
    mask = sum(1 << int(bit) for bit in bits)
    return mask - (mask >> (BITS - 1) << BITS)


def _flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.fromiter(map(_bit_mask, subsets), np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _project_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(((values >> bit) & 1) << position for position, bit in enumerate(bits))
