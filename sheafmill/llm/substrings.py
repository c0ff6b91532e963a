"""Substring deduplication using matching statistics over suffix automata.

The reference holds one copy of every repeated passage in the corpus, split into size-bounded
shards with the most frequent passages first. Each candidate segment of a document is streamed
through the suffix automata of the shards that share an anchor with it, and every maximal match
that meets the length threshold is removed.

The automata of the first shards are broadcast, so text matched against hot passages is not
shuffled. The reference grows with the corpus, so the remaining automata are instead built in the
tasks that receive their segments. Both paths match on the actual words rather than on hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    inline,
    isnull,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sheafmill.llm.passages import (
    compute_anchor_runs,
    collect_ranges,
    hash_windows,
    merge_ranges,
    find_repeated_passages,
    find_consecutive_runs,
    find_candidate_segments,
    windows_text,
)
from sheafmill.llm.rows import (
    attach_sparse,
    to_record_batches,
    map_rows,
    cogroup_with_salting,
    iter_tuples,
    with_prefix_sum,
)
from sheafmill.llm.suffix_automaton import SuffixAutomaton
from sheafmill.llm.words import to_utf8, word_bounds
from sheafmill.operators.skew import join_by_key
from sheafmill.session import Materializer, interim_tables, materialize

_DOCUMENT_KEYS = ["doc", "text_hash"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_BLOCKS_PER_FREQUENCY = 256

# A part of a distinct segment is keyed by the segment's digest and the part's word offset.
_PART_KEYS = ["digest", "offset"]
_MATCH_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()}
)


@dataclass(frozen=True)
class ReferenceShardConfig:
    """Memory limits for reference shards. These never affect the result.

    A shard holds about `shard_bytes` of text, and its automaton is roughly 50 times larger. Up to
    `broadcast` shards, averaging at most `shard_bytes`, are broadcast. For other shards, each task
    processes about `stream_bytes` of input, so heavily used shards are built in multiple tasks.
    """

    shard_bytes: int = 2**19
    broadcast: int = 2
    stream_bytes: int = 2**24


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 35,
    shard_config: ReferenceShardConfig = ReferenceShardConfig(),
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that also occurs at another position.

    All occurrences are removed, including repeats within a document, based on the original input.
    Adds `n_removed` and `removed_spans`, the maximal (start, end) word ranges, zero-based and
    end-exclusive. Remaining text keeps its whitespace; null texts and texts without repeats are
    unchanged. Each row is a separate document, even if its `doc_id` is null or duplicated. Texts
    are never truncated, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("A span needs at least one word")
    spark = documents.sparkSession
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(-1))
    keys = dict(zip(_DOCUMENT_KEYS, (doc_id, xxhash64("text"))))
    texts = documents.select(*keys.values(), to_utf8("text")).toDF(
        *_DOCUMENT_KEYS, "words"
    )
    with interim_tables(spark) as store:
        with interim_tables(spark) as temp_store:
            segments = store(
                find_candidate_segments(texts, min_words, temp_store).select(
                    "*", _digest()
                )
            )
        segment_counts = segments.groupBy("digest", "words").agg(
            count("*").alias("copies")
        )
        distinct_segments = store(
            segment_counts.withColumn("number", monotonically_increasing_id())
        )
        with interim_tables(spark) as temp_store:
            passages = temp_store(find_repeated_passages(distinct_segments, min_words))
            reference = store(_assign_shards(passages, shard_config.shard_bytes))

        parts = _route_to_shards(distinct_segments, reference, min_words, store)
        is_hot = col("shard") < shard_config.broadcast
        matches = _match_broadcast(
            parts.where(is_hot), reference.where(is_hot), min_words
        ).union(
            _match_joined(
                parts.where(~is_hot),
                reference,
                min_words,
                shard_config.stream_bytes,
                store,
            )
        )
        spans = materialize(
            _merge_document_spans(segments, store(collect_ranges(matches, ["digest"])))
        )

    spans_col = col("removed_spans")
    n_removed = aggregate(
        spans_col, lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return (
        attach_sparse(documents, spans, keys)
        .withColumn("text", coalesce(_text_without_spans(spans_col), "text"))
        .withColumn("removed_spans", coalesce(spans_col, array().cast(_SPANS_TYPE)))
        .withColumn("n_removed", n_removed)
    )


def _digest() -> Column:
    return unhex(sha2("words", 256)).substr(1, 16).alias("digest")


def _assign_shards(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Return (shard, digest, words), assigned by end offset so the first shards stay in budget."""
    passage_hash = xxhash64("words")
    frequency_bucket = floor(log2("copies"))
    block = (
        pmod(passage_hash, lit(_BLOCKS_PER_FREQUENCY))
        - frequency_bucket * _BLOCKS_PER_FREQUENCY
    )
    sized = passages.withColumn("bytes", length("words") + 1)
    shard = floor((col("before") + col("bytes")) / shard_bytes).alias("shard")
    return with_prefix_sum(sized, [], block, [passage_hash], "bytes").select(
        shard, _digest(), "words"
    )


def _route_to_shards(
    segments: DataFrame, reference: DataFrame, width: int, store: Materializer
) -> DataFrame:
    """Return (digest, offset, words, shard) for the segment parts that may match each shard.

    Windows are routed by anchor to one or two shards. If an anchor occurs more than twice in the
    reference and spans multiple shards, its windows are routed by window hash to limit fan-out.
    """
    anchors = store(
        compute_anchor_runs(reference, width).select("anchor", "shard", "digest")
    )
    min_shard = F.min("shard")
    max_shard = F.max("shard")
    target_shards = when(
        (count("*") <= 2) | (min_shard == max_shard), array(min_shard, max_shard)
    )
    anchor_shards = store(
        anchors.groupBy("anchor").agg(array_distinct(target_shards).alias("shards"))
    )
    full_segments = segments.select("digest", lit(0).alias("offset"), "words")
    routes = join_by_key(
        store(compute_anchor_runs(full_segments, width)), anchor_shards, ["anchor"]
    )
    parts = store(
        _split_parts_by_shard(
            full_segments, routes.withColumn("shard", explode_outer("shards")), width
        )
    )

    unrouted = parts.where(isnull("shard")).drop("shard")
    if unrouted.isEmpty():
        return parts
    frequent_anchors = join_by_key(
        anchors, anchor_shards.where(isnull("shards")), ["anchor"], "semi"
    )
    candidate_passages = reference.join(frequent_anchors, "digest", "semi").select(
        "shard", "words"
    )
    windows, reference_windows = (
        store(hash_windows(df, width)) for df in (unrouted, candidate_passages)
    )
    routes = join_by_key(windows, reference_windows.drop("start"), ["high", "low"])
    hash_routed = store(
        _split_parts_by_shard(
            unrouted, routes.withColumn("end", col("start") + 1), width
        )
    )
    return parts.dropna(subset="shard").union(hash_routed)


def _split_parts_by_shard(parts: DataFrame, routes: DataFrame, width: int) -> DataFrame:
    """Split each part into runs of windows routed to the same `shard`, which may be null."""

    def split_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for digest, offset, text, starts, ends, shards in rows:
            words = text.split()
            for shard in set(shards.tolist()):
                for start, end in merge_ranges(
                    starts[shards == shard], ends[shards == shard]
                ):
                    part = windows_text(words, start, end, width)
                    yield digest, offset + start, part, shard if shard >= 0 else None

    routed = parts.join(
        collect_ranges(routes.fillna({"shard": -1}), _PART_KEYS, "shard"), _PART_KEYS
    )
    return map_rows(
        routed, split_parts, "digest binary, offset int, words binary, shard bigint"
    )


def _build_automaton(passages: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(words.split() for words in passages["words"].to_pylist())


def _find_long_matches(
    automaton: SuffixAutomaton, part: tuple, width: int
) -> Iterator[tuple]:
    """Yield (digest, start, end) for each maximal span of matches of at least `width` words."""
    digest, offset, text = part
    match_lengths = np.array(automaton.matching_statistics(text.split()))
    for start, end in find_consecutive_runs(np.flatnonzero(match_lengths >= width)):
        yield digest, offset + start - width + 1, offset + end


def _match_broadcast(parts: DataFrame, reference: DataFrame, width: int) -> DataFrame:
    def build_shard(passages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": passages["shard"][:1],
                "data": [_build_automaton(passages).to_bytes()],
            }
        )

    serialized = (
        reference.groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, data binary")
        .toArrow()
    )
    broadcast_automata = parts.sparkSession.sparkContext.broadcast(
        dict(iter_tuples([serialized]))
    )

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        automata = {}
        for *part, shard in rows:
            if shard not in automata:
                automata[shard] = SuffixAutomaton.from_bytes(
                    broadcast_automata.value[shard]
                )
            yield from _find_long_matches(automata[shard], part, width)

    return map_rows(parts, match_partition, from_arrow_schema(_MATCH_SCHEMA).toDDL())


def _match_joined(
    parts: DataFrame,
    reference: DataFrame,
    width: int,
    stream_bytes: int,
    store: Materializer,
) -> DataFrame:
    def match_group(group_parts: pa.Table, passages: pa.Table) -> pa.Table:
        automaton = _build_automaton(passages)
        rows = iter_tuples([group_parts.select([*_PART_KEYS, "words"])])
        matches = (
            match
            for part in rows
            for match in _find_long_matches(automaton, part, width)
        )
        return pa.Table.from_batches(
            to_record_batches(matches, _MATCH_SCHEMA), _MATCH_SCHEMA
        )

    cogrouped = cogroup_with_salting(
        parts,
        reference.drop("digest"),
        "shard",
        length("words") / stream_bytes,
        _PART_KEYS,
        store,
    )
    return cogrouped.applyInArrow(match_group, from_arrow_schema(_MATCH_SCHEMA))


def _merge_document_spans(segments: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each distinct segment's matches to all its occurrences and merge them per document."""

    def merge_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *document_key, starts, ends in rows:
            yield *document_key, merge_ranges(starts, ends)

    occurrences = segments.select(
        *_DOCUMENT_KEYS, "digest", col("start").alias("offset")
    )
    spans = (
        join_by_key(occurrences, matches, ["digest"])
        .select(*_DOCUMENT_KEYS, "offset", inline(arrays_zip("start", "end")))
        .withColumns({bound: col(bound) + col("offset") for bound in ("start", "end")})
    )
    schema = f"doc bigint, text_hash bigint, removed_spans {_SPANS_TYPE}"
    return map_rows(collect_ranges(spans, _DOCUMENT_KEYS), merge_spans, schema)


def _text_without_spans(spans: Column) -> Column:
    """Remove each span and its trailing whitespace; rows without spans short-circuit to null."""

    def remove_spans(text: bytes, ranges: list[dict]) -> bytes:
        offsets = np.append(word_bounds(text)[0], len(text))
        bounds = [
            0,
            *(offsets[span[bound]] for span in ranges for bound in ("start", "end")),
            len(text),
        ]
        remaining = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return remaining.rstrip() if bounds[-2] == len(text) else remaining

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = iter_tuples([pa.table({"text": texts, "ranges": ranges})])
        return pa.array(
            [row_spans and remove_spans(text, row_spans) for text, row_spans in pairs],
            pa.binary(),
        )

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it a second time.
    return remove_spans_udf.asNondeterministic()(
        when(spans.isNotNull(), to_utf8("text")), spans
    ).cast("string")
