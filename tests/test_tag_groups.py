import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations_with_replacement

import pytest

from sheafmill.operators.components import connected_components
from sheafmill.operators.cooccurrence import find_linked_pairs
from sheafmill.operators.tags import COOCCURRENCE_RULE, group_tags
from tests import brute_force
from tests.support import assert_rows_equal

EVENTS_SCHEMA = "event_id bigint, tags array<string>"


def make_clustered_tag_events() -> list[tuple[int, list[str]]]:
    """Generate events with disjoint tags per team and many pairs near the link threshold."""
    rng, events = random.Random(3), []
    for team in range(150):
        tags = [f"{team}-{i}" for i in range(rng.choice([6, 12, 20]))]
        for _ in range(rng.randint(2, 12)):
            events.append(rng.sample(tags, rng.choice([2, 2, 3, 4, 5])))
        events += [
            [tag] for tag in tags for _ in range(rng.choice([0, 0, 4, 9, 18, 30]))
        ]
    return list(enumerate(events))


def make_dense_tag_events(tag_count: int) -> list[tuple[int, list[str]]]:
    """Generate a few events with many tags each, so that most tag pairs are linked."""
    rng = random.Random(tag_count)
    tags = [str(i) for i in range(tag_count)]
    return [(event_id, rng.sample(tags, tag_count // 2)) for event_id in range(16)]


def brute_force_groups(events: list[tuple[int, list[str]]]) -> list[tuple]:
    event_ids_by_tag = defaultdict(set)
    for event_id, tags in events:
        for tag in tags:
            event_ids_by_tag[tag].add(event_id)
    links = [
        (a, b)
        for (a, a_ids), (b, b_ids) in combinations_with_replacement(
            event_ids_by_tag.items(), 2
        )
        if a == b
        or (len(a_ids & b_ids) >= 2 and 10 * len(a_ids & b_ids) >= len(a_ids | b_ids))
    ]
    groups = brute_force.components(links)
    sizes = Counter(groups.values())
    return [(tag, group, sizes[group]) for tag, group in groups.items()]


@pytest.mark.parametrize("crowded_above", [0, 2, 3, 100])
def test_groups_match_brute_force_across_large_event_thresholds(table, crowded_above):
    events = make_clustered_tag_events()
    rule = replace(COOCCURRENCE_RULE, crowded_above=crowded_above)
    assert_rows_equal(
        group_tags(table(EVENTS_SCHEMA, *events), rule), brute_force_groups(events)
    )


def test_groups_match_brute_force_for_overlapping_large_events(table):
    rng = random.Random(0)
    events = make_dense_tag_events(500)
    # Single-tag events lower Jaccard similarity, leaving some tags with few or no links.
    single_tag_events = [
        [str(tag)] for tag in range(60) for _ in range(rng.randrange(100))
    ]
    events += enumerate(single_tag_events, 16)
    assert_rows_equal(
        group_tags(table(EVENTS_SCHEMA, *events)), brute_force_groups(events)
    )


def test_link_count_is_linear_in_tags_for_overlapping_large_events(table, monkeypatch):
    link_counts = []

    def components_spy(links, store):
        link_counts.append(links.count())
        return connected_components(links, store=store)

    monkeypatch.setattr(
        "sheafmill.operators.cooccurrence.connected_components", components_spy
    )
    _, links = find_linked_pairs(
        table(EVENTS_SCHEMA, *make_dense_tag_events(4000)), COOCCURRENCE_RULE
    )
    assert sum(link_counts) + links.count() < 30 * 4000


def test_very_large_events_produce_one_link_per_tag(table):
    tags = [str(i) for i in range(30_000)]
    _, links = find_linked_pairs(
        table(EVENTS_SCHEMA, (1, tags), (2, tags), (2, tags)), COOCCURRENCE_RULE
    )
    assert links.count() == len(tags) - 1


def test_single_event_with_all_tags_adds_no_candidate_pairs(table):
    # Pairing each of that event's tags with one tag per team would produce three billion rows.
    teams = [[f"{team}-{i}" for i in range(30)] for team in range(10_000)]
    events = table(EVENTS_SCHEMA, *enumerate(teams), *((-1, tags) for tags in teams))
    _, links = find_linked_pairs(events, COOCCURRENCE_RULE)
    assert links.count() == 29 * len(teams)


@pytest.mark.parametrize("max_edges_per_task", [0, 20, 1000])
def test_connected_components_of_chain_star_and_random_edges(table, max_edges_per_task):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 200)]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(50)]
    actual = connected_components(table("a int, b int", *edges), max_edges_per_task)
    assert_rows_equal(actual, brute_force.components(edges).items())
