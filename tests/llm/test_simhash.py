import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from sheafmill.llm.hamming import (
    allocate_thresholds,
    choose_partition_count,
    find_close_pairs,
    group_correlated_bits,
)
from sheafmill.llm.simhash import drop_near_duplicates, simhash_groups
from sheafmill.session import materialize, settings
from tests import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_simhash_groups_match_brute_force(table):
    rng, texts = random.Random(0), [
        *EDGE_CASE_TEXTS,
        "ONE",
        "x " * 40_000,
        "X " * 70_000,
    ]
    for _ in range(15):
        words = random_words(rng, 300)
        for _ in range(8):
            words[rng.randrange(300)] = "changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = product(enumerate(fingerprints), repeat=2)
    components = brute_force.components(
        [(a, b) for (a, x), (b, y) in pairs if hamming_distance(x, y) <= 2]
    )
    assert len(set(fingerprints)) > len(set(components.values())) > 20

    rows = simhash_groups(
        with_conflicting_columns(table(DOCUMENTS_SCHEMA, *enumerate(texts)))
    ).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ]
    assert_rows_equal(
        unsigned_rows,
        [(i, fingerprint, components[i]) for i, fingerprint in enumerate(fingerprints)],
    )


@pytest.mark.parametrize(
    ("limit", "partitions", "crowded_above"),
    [
        (0, None, None),
        (2, None, None),
        (2, 2, None),
        (2, 4, None),
        (2, None, 10),
        (3, None, 40),
    ],
)
def test_close_pairs_match_brute_force_on_skewed_bits(
    table, limit, partitions, crowded_above
):
    rng, fingerprints = random.Random(limit), {0, -1, -(2**63), 2**63 - 1}
    for cluster_size in [150, 20, 20] + [2] * 60:
        centre, variable_bits = rng.getrandbits(64) & rng.getrandbits(64), rng.sample(
            range(64), 12
        )
        flips = (
            rng.sample(variable_bits, rng.randint(0, 3)) for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips
        }
    fingerprints_df = materialize(table("fingerprint bigint", *zip(fingerprints)))
    pairs_df = find_close_pairs(
        fingerprints_df, limit, materialize, partitions, crowded_above
    ).distinct()
    assert_rows_equal(
        pairs_df,
        [
            p
            for p in combinations(sorted(fingerprints), 2)
            if hamming_distance(*p) <= limit
        ],
    )


def test_allocated_thresholds_minimize_cost_without_false_negatives():
    costs = [
        np.random.default_rng(seed).random((50, 5)).cumsum(axis=1) for seed in range(3)
    ]
    candidates = [
        thresholds
        for thresholds in product(range(-1, 4), repeat=3)
        if sum(thresholds) == 3 - 3 + 1
    ]
    for row, actual in enumerate(allocate_thresholds(costs)):
        totals = {
            thresholds: sum(c[row, t + 1] for c, t in zip(costs, thresholds))
            for thresholds in candidates
        }
        assert tuple(actual) == min(totals, key=totals.get)


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(0).integers(0, 2, (500, 2)), 32).astype(float)
    groups = group_correlated_bits(bits.T @ bits, len(bits), 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_bit_partition_count_decreases_as_row_count_grows():
    assert [
        choose_partition_count(num_rows, 2) for num_rows in (10**5, 3 * 10**10)
    ] == [3, 2]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_deduplication_keeps_exactly_one_row_per_group(spark, table, broadcast_bytes):
    expected = [(1, "a b c"), (2, None), (4, "twice"), (4, "same id"), (None, "alone")]
    duplicates = [(7, "A  b C"), (None, "a b c"), (3, ""), (4, "twice")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        deduped_df = drop_near_duplicates(
            with_conflicting_columns(table(DOCUMENTS_SCHEMA, *duplicates, *expected))
        )
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_null_ids_duplicate_rows_and_empty_input(table):
    groups_df = simhash_groups(
        table(DOCUMENTS_SCHEMA, (None, "a"), (5, "a"), (5, "a"), (None, "b"))
    )
    assert_rows_equal(
        groups_df.drop("fingerprint"), [(None, 5), (5, 5), (5, 5), (None, None)]
    )
    assert simhash_groups(table(DOCUMENTS_SCHEMA)).collect() == []
