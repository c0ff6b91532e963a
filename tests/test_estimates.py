import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from sheafmill.operators.durations import DurationModel
from sheafmill.operators.estimates import (
    find_heavy_hitters,
    approx_running_distinct_counts,
)
from sheafmill.queries import estimates
from sheafmill.queries.events import predict_event_durations
from tests.support import assert_rows_equal, read_input_rows

DURATIONS_SCHEMA = "action string, department string, duration_seconds bigint"


def get_department(event: dict) -> str | None:
    return event["user_info"] and event["user_info"]["department"]


def test_length_percentiles_are_within_rank_error(spark, tables_dir):
    lengths_by_load = defaultdict(list)
    for row in read_input_rows(tables_dir, "pdf_chunks"):
        if row["text"] is not None:
            lengths_by_load[row["load_no"]].append(len(row["text"]))
    actual = sorted(estimates.approx_length_quantiles(spark, tables_dir).collect())
    assert [row[:2] for row in actual] == sorted(
        product(lengths_by_load, estimates.PERCENTS)
    )
    assert actual == sorted(actual, key=lambda row: (row.load_no, row.text_length))
    for load_no, percent, count, length in actual:
        sorted_lengths = sorted(lengths_by_load[load_no])
        rank = count * percent / 100
        tolerance = 0.005 * count + 1
        assert count == len(sorted_lengths) and length in sorted_lengths
        assert bisect_left(sorted_lengths, length) <= rank + tolerance
        assert bisect_right(sorted_lengths, length) >= rank - tolerance


def test_distinct_user_estimates_are_within_tolerance(spark, tables_dir):
    user_ids = defaultdict(list)
    for event in read_input_rows(tables_dir, "activity_events"):
        event_date = event["event_time"] and event["event_time"].date()
        user_ids[get_department(event), event_date].append(
            event["user_info"] and event["user_info"]["id"]
        )
    actual = estimates.approx_distinct_users(spark, tables_dir).collect()
    assert {row[:2]: row.event_count for row in actual} == {
        k: len(v) for k, v in user_ids.items()
    }
    for row in actual:
        exact_count = len(set(user_ids[row[:2]]) - {None})
        assert row.user_estimate == pytest.approx(exact_count, rel=0.05)


def test_running_distinct_key_estimates_are_within_tolerance(spark, tables_dir):
    chunks = read_input_rows(tables_dir, "pdf_chunks")
    actual = estimates.approx_chunk_key_counts(spark, tables_dir).collect()
    assert sorted(row.load_no for row in actual) == sorted(
        {row["load_no"] for row in chunks}
    )
    for load_no, row_count, source_estimate, key_estimate in actual:
        seen_keys = [
            (row["source"], row["chunk_id"])
            for row in chunks
            if row["load_no"] <= load_no
        ]
        assert row_count == len(seen_keys)
        assert source_estimate == pytest.approx(
            len({source for source, _ in seen_keys} - {None}), rel=0.03
        )
        assert key_estimate == pytest.approx(
            len({key for key in seen_keys if None not in key}), rel=0.03
        )


def test_finds_heavy_hitter_sources(spark, tables_dir):
    counts = Counter(row["source"] for row in read_input_rows(tables_dir, "pdf_chunks"))
    del counts[None]
    tolerance = counts.total() / 200
    actual = dict(estimates.approx_heavy_sources(spark, tables_dir).collect())
    assert {
        source for source, count in counts.items() if count > 2 * tolerance
    } <= actual.keys()
    assert all(
        counts[s] >= tolerance and abs(n - counts[s]) <= tolerance
        for s, n in actual.items()
    )


@pytest.mark.parametrize(
    "bytes_per_merge", [2**20, 2**40], ids=["in two steps", "at once"]
)
def test_estimates_stay_accurate_beyond_sketch_capacity(
    spark, monkeypatch, bytes_per_merge
):
    monkeypatch.setattr(
        "sheafmill.operators.estimates.BYTES_PER_MERGE", bytes_per_merge
    )
    row_id = col("id")
    value = when(row_id % 99 == 0, -1).when(row_id < 2400, -2).otherwise(row_id)
    df = spark.range(500_000).select(value.alias("value"), (row_id % 2).alias("step"))
    [(heavy_hitter, estimate)] = find_heavy_hitters(df, "value").collect()
    assert heavy_hitter == -1 and abs(estimate - 5051) <= 1250
    assert find_heavy_hitters(df.filter("value = -3"), "value").isEmpty()
    final_counts = (
        approx_running_distinct_counts(df, "step", {"values": ["value"]})
        .filter("step = 1")
        .first()
    )
    assert final_counts["values"] == pytest.approx(
        df.select("value").distinct().count(), rel=0.03
    )


def test_duration_model_is_as_accurate_as_group_mean_baseline_on_holdout(
    spark, tables_dir
):
    events = read_input_rows(tables_dir, "activity_events")
    train_labels = defaultdict(list)
    for event in events:
        if event["load_no"] <= 10 and event["duration_seconds"] in range(86_401):
            train_labels[event["action"], get_department(event)].append(
                math.log1p(event["duration_seconds"])
            )
    global_mean = fmean(value for values in train_labels.values() for value in values)

    actual = predict_event_durations(spark, tables_dir).collect()
    holdout = [e for e in events if e["load_no"] > 10]
    expected = [
        (e["event_id"], e["action"], get_department(e), e["duration_seconds"])
        for e in holdout
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert all(0 <= row.expected_seconds < math.inf for row in actual)

    valid_rows = [row for row in actual if row.duration_seconds in range(86_401)]
    labels = [math.log1p(row.duration_seconds) for row in valid_rows]
    predictions = [math.log1p(row.expected_seconds) for row in valid_rows]
    baseline = [fmean(train_labels.get(row[1:3], [global_mean])) for row in valid_rows]
    assert math.dist(predictions, labels) <= 1.05 * math.dist(baseline, labels)


def test_unseen_pairs_fall_back_to_action_mean_then_global_mean(table):
    train_rows = [("slow", "a", 99), (None, None, 0)] * 1000 + [
        ("slow", "a", -5),
        ("new", "a", 90_000),
    ]
    test_rows = [("slow", "a", 1), (None, None, 1), ("slow", "b", 1), ("new", "a", 1)]
    actual = (
        DurationModel.fit(table(DURATIONS_SCHEMA, *train_rows))
        .predict(table(DURATIONS_SCHEMA, *test_rows))
        .collect()
    )
    predictions = {row[:3]: row.expected_seconds for row in actual}
    assert [predictions[row] for row in test_rows] == pytest.approx(
        [99, 0, 88.6, 9], abs=0.1
    )


def test_predicts_zero_without_training_rows(table):
    model = DurationModel.fit(table(DURATIONS_SCHEMA))
    assert_rows_equal(
        model.predict(table(DURATIONS_SCHEMA, ("a", "b", 5))), [("a", "b", 5, 0.0)]
    )
