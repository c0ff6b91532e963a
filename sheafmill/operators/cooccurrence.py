"""Link tags by event co-occurrence without generating all tag pairs of large events.

Two linked tags must share an event early in any fixed ordering of their events (the prefix filter
of Chaudhuri, Ganti and Kaushik, ICDE 2006). Small events, with a bounded number of tags, are
ordered first, and only they are expanded into all pairs. Large events add to the counts of those
candidate pairs. Tags that could be linked by large events alone are first compared with a small
sample of candidates, and only those still disconnected are compared with more.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sheafmill.operators.components import connected_components
from sheafmill.operators.skew import join_by_key, join_in_blocks
from sheafmill.session import (
    MaterializedTable,
    Materializer,
    materialize,
    materialize_with_stats,
)

# Each pass targets this many candidate pairs per tag occurrence, and grows the sample fraction by
# at least this factor over the previous pass.
_PASS_FACTOR = 8
_EVENT_JOIN_KEYS = ["event_id", "seat"]


@dataclass(frozen=True)
class LinkRule:
    """Link thresholds: `min_shared` common events and a Jaccard similarity of `min_share`.

    Events with more than `crowded_above` tags count as large. This affects cost, not results.
    """

    min_shared: int
    min_share: Fraction
    crowded_above: int = 24

    def __post_init__(self) -> None:
        if self.min_shared < 2:
            raise ValueError(
                "Linking on a single shared event would need all of its pairs"
            )

    def holds(self, overlap: Column, count_a: Column, count_b: Column) -> Column:
        union_size = count_a + count_b - overlap
        is_similar = (
            overlap * self.min_share.denominator
            >= union_size * self.min_share.numerator
        )
        return (overlap >= self.min_shared) & is_similar


def find_linked_pairs(
    events: DataFrame, rule: LinkRule, store: Materializer = materialize
) -> tuple[MaterializedTable, DataFrame]:
    """Return a profile per `tag` and edges (a, b) between tags, given rows of (event_id, tags).

    An event may span several rows. The edges give the same connected components as all links would.
    """
    sizes = events.groupBy("event_id").agg(F.sum(array_size("tags")).alias("size"))
    large_sizes = materialize_with_stats(
        sizes.filter(col("size") > rule.crowded_above), store
    )
    small_events, large_events = (
        join_by_key(events, large_sizes.rows, ["event_id"], how, large_sizes.is_small)
        for how in ("anti", "inner")
    )
    pairs = store(_count_pairs(small_events))
    large_event_tags = store(
        large_events.select("event_id", explode("tags").alias("tag"), "size").distinct()
    )

    large_event_count = col("crowded_events")
    is_eligible = rule.holds(large_event_count, col("events"), large_event_count)
    tags = materialize_with_stats(
        _build_tag_profiles(pairs, large_event_tags), store, counting=is_eligible
    )
    large_event_tags = large_event_tags.drop("size")
    links = _find_small_event_links(pairs, large_event_tags, tags, rule, store)
    if tags.row_count > 1:
        eligible = tags._replace(rows=tags.rows.filter(is_eligible))
        links = links.union(
            _find_large_event_links(large_event_tags, eligible, rule, store)
        )
    return tags, links


def _count_pairs(small_events: DataFrame) -> DataFrame:
    """Count the small events `shared` by each tag pair a <= b; a = b gives the tag's own count."""
    return (
        small_events.filter(array_size("tags") > 0)
        .groupBy("event_id")
        .agg(sort_array(array_distinct(flatten(collect_list("tags")))).alias("tags"))
        .select("tags", posexplode("tags").alias("index", "b"))
        .select(explode(F.slice("tags", 1, col("index") + 1)).alias("a"), "b")
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
    )


def _build_tag_profiles(pairs: DataFrame, large_event_tags: DataFrame) -> DataFrame:
    """Return each tag's event counts, plus the largest and a 128-bit hash of its large events."""
    small_counts = pairs.filter(col("a") == col("b")).select(
        col("a").alias("tag"), "shared"
    )
    hash_halves = (xxhash64(lit(seed), "event_id") for seed in (1, 2))
    hashed = large_event_tags.withColumns(
        {"shared": lit(1), "hash": array(*hash_halves)}
    )
    return (
        small_counts.unionByName(hashed, allowMissingColumns=True)
        .groupBy("tag")
        .agg(
            F.sum("shared").alias("events"),
            count("hash").alias("crowded_events"),
            F.max(struct("size", "event_id"))["event_id"].alias("largest"),
            array(*(bit_xor(col("hash")[i]) for i in (0, 1))).alias("fingerprint"),
        )
    )


def _find_small_event_links(
    pairs: DataFrame,
    large_event_tags: DataFrame,
    tags: MaterializedTable,
    rule: LinkRule,
    store: Materializer,
) -> DataFrame:
    """Return all links between tags that share at least one small event."""
    pairs = pairs.filter(col("a") != col("b"))
    profile = tags.rows.select("tag", "events", "crowded_events")
    for side in "ab":
        side_profile = profile.toDF(side, f"events_{side}", f"crowded_{side}")
        pairs = join_by_key(pairs, side_profile, [side], is_small=tags.is_small)

    overlap = col("shared")
    event_counts = (col("events_a"), col("events_b"))
    is_linked = rule.holds(overlap, *event_counts)
    is_candidate = rule.holds(overlap + least("crowded_a", "crowded_b"), *event_counts)
    pairs, unresolved_count, _ = materialize_with_stats(
        pairs.filter(is_candidate), store, counting=~is_linked
    )
    links = pairs.filter(is_linked).select("a", "b")
    if not unresolved_count:
        return links
    # Start from the tag with fewer large events to minimize lookups.
    a_first = col("crowded_a") <= col("crowded_b")
    ordered_pair = when(a_first, array("a", "b")).otherwise(array("b", "a"))
    unresolved = pairs.filter(~is_linked).withColumns(
        {"start": ordered_pair[0], "other": ordered_pair[1]}
    )
    lookups = join_in_blocks(
        unresolved, large_event_tags.toDF("event_id", "start"), ["start"], store
    )
    confirmed = (
        lookups.join(large_event_tags.toDF("event_id", "other"), ["event_id", "other"])
        .groupBy("a", "b", overlap, *event_counts)
        .count()
        .filter(rule.holds(overlap + col("count"), *event_counts))
    )
    return links.union(confirmed.select("a", "b"))


def _find_large_event_links(
    large_event_tags: DataFrame,
    eligible: MaterializedTable,
    rule: LinkRule,
    store: Materializer,
) -> DataFrame:
    """Return a sparse set of edges connecting all tags that are linked by large events alone.

    Among tags with the same large events, the leader is the one with the fewest events overall.
    It has every such link that any of the others has, so only leaders are used as join candidates,
    and a tag linked to its own leader needs no further comparison.
    """
    leader = F.min(struct("events", "tag")).alias("leader")
    leaders = eligible.rows.groupBy("fingerprint").agg(leader)
    with_leader = join_by_key(
        eligible.rows, leaders, ["fingerprint"], is_small=eligible.is_small
    )
    is_leader = col("tag") == col("leader.tag")
    linked_to_leader = ~is_leader & rule.holds(
        col("crowded_events"), col("events"), col("leader.events")
    )
    unresolved = with_leader.filter(~linked_to_leader).select(
        "tag", "events", "largest", is_leader.alias("leads")
    )
    occurrences = materialize_with_stats(
        join_by_key(large_event_tags, unresolved, ["tag"], is_small=eligible.is_small),
        store,
    )
    return (
        with_leader.filter(linked_to_leader)
        .select("tag", "leader.tag")
        .union(_connect_groups(occurrences, rule, store))
    )


def _connect_groups(
    occurrences: MaterializedTable, rule: LinkRule, store: Materializer
) -> DataFrame:
    """Merge tag groups iteratively, sampling more leaders in each pass until all are included."""
    active = grouped = occurrences.rows.withColumn("group", col("tag"))
    groups = grouped.select("tag", "group").limit(0)
    sample_fraction = 0.0
    while True:
        probes = _assign_join_buckets(active, "a", in_largest=[1], elsewhere=[0])
        candidates = _assign_join_buckets(
            grouped.filter("leads"), "b", in_largest=[0], elsewhere=[0, 1]
        )
        if not (pair_count := _count_candidate_pairs(probes, candidates)):
            return groups
        sample_fraction = _PASS_FACTOR * max(
            sample_fraction, occurrences.row_count / pair_count
        )
        sampled = candidates.filter(
            pmod(xxhash64("b"), lit(2**40)) < sample_fraction * 2**40
        )
        links = groups.union(
            _find_linked_groups(
                join_in_blocks(probes, sampled, _EVENT_JOIN_KEYS, store), rule
            )
        )
        if sample_fraction >= 1:
            return links
        groups = connected_components(links, store=store).toDF("tag", "group")
        labeled = join_by_key(occurrences.rows, groups, ["tag"], "left")
        grouped = store(labeled.withColumn("group", coalesce("group", "tag")))
        active = store(_filter_active_leaders(grouped, store))


def _filter_active_leaders(occurrences: DataFrame, store: Materializer) -> DataFrame:
    """Drop the leaders that are in the largest group of each of their events.

    Any remaining link to such a tag is found by probing from the other tag.
    """
    sizes = occurrences.groupBy("event_id", "group").count()
    largest_groups = store(
        sizes.groupBy("event_id").agg(F.max(struct("count", "group")).alias("main"))
    )
    is_active = ~col("leads") | (col("group") != col("main.group"))
    active_tags = store(
        join_by_key(occurrences, largest_groups, ["event_id"])
        .filter(is_active)
        .select("tag")
        .distinct()
    )
    return join_by_key(occurrences, active_tags, ["tag"], "semi")


def _assign_join_buckets(
    occurrences: DataFrame, side: str, in_largest: list[int], elsewhere: list[int]
) -> DataFrame:
    """Bucket one join side so two tags match once per event, unless it is the largest of both.

    A link needs at least two shared events, so the largest need not generate candidate pairs.
    """
    is_largest = col("event_id") == col("largest")
    bucket = explode(when(is_largest, lit(in_largest)).otherwise(lit(elsewhere)))
    tag_columns = ("group", "events", "largest")
    bucketed = occurrences.select("event_id", bucket, "tag", *tag_columns)
    return bucketed.toDF(
        *_EVENT_JOIN_KEYS, side, *(f"{name}_{side}" for name in tag_columns)
    )


def _count_candidate_pairs(probes: DataFrame, candidates: DataFrame) -> float:
    probe_counts, candidate_counts = (
        df.groupBy(_EVENT_JOIN_KEYS).count() for df in (probes, candidates)
    )
    joined = probe_counts.join(
        candidate_counts.toDF(*_EVENT_JOIN_KEYS, "partners"), _EVENT_JOIN_KEYS
    )
    return (
        joined.select(F.sum(col("count").cast("double") * col("partners"))).first()[0]
        or 0
    )


def _find_linked_groups(candidate_pairs: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the distinct pairs of different groups connected by a linked pair of tags."""
    event_counts = (col("events_a"), col("events_b"))
    group_columns = ("group_a", "group_b")
    skipped = (col("largest_a") == col("largest_b")).cast("int").alias("skipped")
    return (
        candidate_pairs.filter(
            (col("group_a") != col("group_b"))
            & rule.holds(least(*event_counts), *event_counts)
        )
        .groupBy("a", "b", *group_columns, *event_counts, skipped)
        .count()
        .filter(rule.holds(col("count") + col("skipped"), *event_counts))
        .select(least(*group_columns), greatest(*group_columns))
        .distinct()
    )
