"""Explode and rank event tags, and group them by co-occurrence."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc, explode, lit

from sheafmill.operators.components import connected_components
from sheafmill.operators.cooccurrence import LinkRule, find_linked_pairs
from sheafmill.operators.groups import first_rows_per_key
from sheafmill.operators.quality import count_by
from sheafmill.operators.skew import join_by_key
from sheafmill.session import interim_tables, materialize

COOCCURRENCE_RULE = LinkRule(min_shared=2, min_share=Fraction(1, 10))


def explode_tags(events: DataFrame) -> DataFrame:
    """Return (event_id, action, tag) for each element of `tags`, including nulls and duplicates."""
    return events.select("event_id", "action", explode("tags").alias("tag"))


def rank_tags_per_action(events: DataFrame, n: int = 5) -> DataFrame:
    """Rank the top `n` tags per action by number of distinct events."""
    tags = explode_tags(events).filter(col("tag") != "")
    counts = tags.groupBy("action", "tag").agg(
        count_distinct("event_id").alias("event_count")
    )
    ranked = first_rows_per_key(counts, ["action"], [desc("event_count"), "tag"], n)
    return ranked.select("action", "row_no", "tag", "event_count")


def group_tags(events: DataFrame, rule: LinkRule = COOCCURRENCE_RULE) -> DataFrame:
    """Group tags into the connected components of the co-occurrence graph defined by `rule`.

    Returns (tag, group_tag, group_size). Each group is identified by its minimum tag, and an
    isolated tag forms its own group.
    """
    event_tags = events.select(
        "event_id", F.filter("tags", lambda tag: tag != "").alias("tags")
    )
    with interim_tables(events.sparkSession) as store:
        tags, edges = find_linked_pairs(event_tags, rule, store)
        members = connected_components(edges, store=store).toDF("tag", "group_tag")
        group_sizes = count_by(members, "group_tag", name="group_size")
        members_with_size = join_by_key(
            members, group_sizes, ["group_tag"], is_small=tags.is_small
        )
        return materialize(
            tags.rows.join(members_with_size, "tag", "left").select(
                "tag",
                coalesce("group_tag", "tag").alias("group_tag"),
                coalesce("group_size", lit(1)).alias("group_size"),
            )
        )
