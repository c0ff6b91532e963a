"""Web page main text extraction by maximum-scoring subsequence (Pasternack and Roth, WWW 2009).

Words get positive scores and tags negative ones, weighted by how often similar tokens occur in the
article on labelled pages. A single pass then finds the contiguous region with the highest total.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, make_valid_utf8

from sheafmill.llm.markup import Token, tokenize
from sheafmill.llm.rows import bounded_sample, map_rows, uniform

# (is_tag, zone, name of the tag or of the block enclosing the words)
Feature = tuple[bool, str, str]

# Prior probability, by zone, that a tag or word is inside the article. An inset is boilerplate
# embedded in an article, which the extracted region must be able to span.
_TAG_PRIORS = {"plain": 0.6, "link": 0.6, "inset": 0.95, "furniture": 0.02}
_WORD_PRIORS = {"plain": 0.9, "link": 0.3, "inset": 0.02, "furniture": 0.02}
_PRIOR_WEIGHT = 4


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring weights, stored as (in-article count, total count) per feature."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Score text as word count times in-article probability, and a tag as log probability."""
        is_tag, zone, _ = feature = _token_feature(token)
        article_count, total_count = self.counts.get(feature, (0, 0))
        prior = (_TAG_PRIORS if is_tag else _WORD_PRIORS)[zone]
        probability = (article_count + _PRIOR_WEIGHT * prior) / (
            total_count + _PRIOR_WEIGHT
        )
        return (
            math.log(probability) if is_tag else probability * len(token.text.split())
        )


def fit_token_weights(
    pages: DataFrame, max_pages: int = 2000, max_features: int = 10_000
) -> TokenWeights:
    """Fit token weights on at most `max_pages` labelled rows of (page_id, html).

    A page is labelled if its author or an annotator wrapped its main text in an <article> element.
    Features of ordinary tags and words do not encode article membership, so the weights generalise
    to pages without that element. Unlabelled rows are ignored. Features outside the `max_features`
    most frequent fall back to their priors, as do all features if no page is labelled.
    """
    labelled_df = pages.select("page_id", "html").filter(
        col("html").rlike(r"(?i)<article[\s>]")
    )
    sample_df = bounded_sample(
        labelled_df, max_pages, uniform(0, "page_id"), labelled_df.count()
    )

    def count_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        article_counts = Counter()
        total_counts = Counter()
        for (html,) in rows:
            tokens = tokenize(html)
            article_indices = [
                i for i, token in enumerate(tokens) if _is_article_text(token)
            ]
            for i, token in enumerate(tokens if article_indices else ()):
                feature, weight = _token_feature(token), (
                    1 if token.tag else len(token.text.split())
                )
                in_article = (
                    article_indices[0] < i < article_indices[-1]
                    if token.tag
                    else _is_article_text(token)
                )
                total_counts[feature] += weight
                article_counts[feature] += weight * in_article
        yield from (
            (*feature, article_counts[feature], count)
            for feature, count in total_counts.items()
        )

    repartitioned_df = sample_df.select("html").repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    schema = "is_tag boolean, zone string, name string, inside bigint, total bigint"
    counts = (
        map_rows(repartitioned_df, count_features, schema)
        .groupBy("is_tag", "zone", "name")
        .agg(F.sum("inside"), F.sum("total").alias("total"))
        .orderBy(desc("total"), "is_tag", "zone", "name")
    )
    return TokenWeights({row[:3]: row[3:] for row in counts.take(max_features)})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a `text` column with the main text extracted from `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Hidden elements and markup-declared boilerplate within
    the region, such as an advert between paragraphs, are dropped. Null, empty and textless pages
    produce "". Unclosed and unmatched tags are tolerated, pages are never truncated, and duplicate
    rows get the same text.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "", weights) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract(make_valid_utf8("html")))


def main_text(html: str, weights: TokenWeights) -> str:
    """Return the text of a page's highest-scoring region."""
    tokens = tokenize(html)
    region = tokens[find_best_region(map(weights.score, tokens))]
    blocks = (
        _render_block(block)
        for _, block in groupby(region, lambda token: token.breaks_block)
    )
    return "\n\n".join(filter(None, blocks))


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no score is positive."""
    best_region, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
    return best_region


def _render_block(block: Sequence[Token]) -> str:
    return " ".join(
        "".join(token.text for token in block if not token.place.furniture).split()
    )


def _is_article_text(token: Token) -> bool:
    return (
        token.place.in_article
        and not token.place.furniture
        and bool(token.text.strip())
    )


def _token_feature(token: Token) -> Feature:
    context = token.place
    if context.furniture:
        zone = "inset" if context.in_article else "furniture"
    else:
        zone = "link" if context.in_link else "plain"
    if token.tag is None:
        return False, zone, context.block
    return (
        True,
        zone,
        token.tag if token.breaks_block else f"{context.block} {token.tag}",
    )
