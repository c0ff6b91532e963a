import math
import random
from collections import Counter

import pytest

from sheafmill.llm.mixing import MixBudget, plan_mix, repeat_copies
from sheafmill.llm.queries import rotating_weights
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

DOCUMENT_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes, weights, budget):
    targets, remaining = {}, budget.share * sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        caps = {source: budget.max_copies * sizes[source] for source in uncapped}
        capped = {source: cap for source, cap in caps.items() if shares[source] > cap}
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


@pytest.mark.parametrize(
    "budget", [MixBudget(), MixBudget(share=0.4, max_copies=2, seed=5)]
)
def test_sampling_rates_and_copy_counts_meet_capped_targets(table, budget):
    rng = random.Random(0)
    counts = {"hot": 1500, "tiny": 3, "small": 150, None: 300, "mid": 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, int(rng.lognormvariate(5, 1))) for i, source in enumerate(sources)
    ]
    weights = {"hot": 1, "tiny": 5, "small": 3, None: 2, "mid": 2}
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size

    plan_rows = plan_mix(
        table(DOCUMENT_SIZES_SCHEMA, *rows),
        table(WEIGHTS_SCHEMA, *weights.items()),
        budget,
    ).collect()
    for source, target in compute_capped_targets(sizes, weights, budget).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        uncapped = [row for row in source_rows if row.rate < budget.max_copies]
        tilts = [math.log(row.rate / budget.share) / row.size for row in uncapped]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert all(abs(row.copies - row.rate) < 1 for row in plan_rows)
    assert max(row.copies for row in plan_rows) == budget.max_copies

    reordered_df = table(DOCUMENT_SIZES_SCHEMA, *reversed(rows)).repartition(5)
    replanned_df = plan_mix(
        reordered_df, table(WEIGHTS_SCHEMA, *weights.items()), budget
    )
    assert_rows_equal(
        replanned_df.select("doc_id", "copies"),
        [(row.doc_id, row.copies) for row in plan_rows],
    )


def test_plans_and_repeats_edge_case_rows(table):
    rows = [(1, "a", 10), (1, "a", 10), (None, "a", 5), (2, "a", 0), (3, "a", None)]
    rows += [(4, "empty", 0), (5, "unweighted", 10**7), (6, "zero", 7)]
    weights_df = table(
        WEIGHTS_SCHEMA, ("a", 1), ("empty", 9), ("zero", 0), ("absent", 4)
    )
    plan_df = plan_mix(
        with_conflicting_columns(table(DOCUMENT_SIZES_SCHEMA, *rows)), weights_df
    )
    expected = [(1, 75, 3), (1, 75, 3), (None, 75, 3), (2, 75, 0), (3, 75, 0)]
    expected += [(4, 0, 0), (5, 0, 0), (6, 0, 0)]
    assert_rows_equal(plan_df.select("doc_id", "target", "copies"), expected)
    expected_copies = [(doc_id, copy) for doc_id in (1, 1, None) for copy in range(3)]
    assert_rows_equal(repeat_copies(plan_df).select("doc_id", "copy"), expected_copies)
    assert_conflicting_columns_preserved(plan_df)


def test_newton_solver_converges_on_skewed_document_sizes(table):
    rows = [
        (i, source, size) for source in "ab" for i, size in enumerate([1, 2, 30, 10**6])
    ]
    plan_rows = plan_mix(
        table(DOCUMENT_SIZES_SCHEMA, *rows),
        table(WEIGHTS_SCHEMA, ("a", 1), ("b", 10**5)),
    ).collect()
    for source in "ab":
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-4
        )


def test_empty_input_returns_no_rows(table):
    assert (
        plan_mix(
            table(DOCUMENT_SIZES_SCHEMA), table(WEIGHTS_SCHEMA, ("a", 1))
        ).collect()
        == []
    )


def test_weights_rotate_over_sources_by_code_point_with_null_last(table):
    sources = ["", "B", "a", "\uffff", "🙂", None]
    weights_df = rotating_weights(table("source string", *zip(sources[::-1] * 2)))
    assert_rows_equal(weights_df, zip(sources, [5, 2, 1, 5, 2, 1]))
