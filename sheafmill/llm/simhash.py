"""Near-duplicate document detection with SimHash (Charikar, STOC 2002) over word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from sheafmill.llm.hamming import BITS, find_close_pairs
from sheafmill.llm.rows import attach, attach_sparse
from sheafmill.llm.words import to_utf8
from sheafmill.operators.components import connected_components
from sheafmill.operators.skew import join_by_key
from sheafmill.session import Materializer, interim_tables, materialize
from sheafmill.sources.names import unique_column_name

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a signed integer: the bits set in over half the XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than
    `shingle_words` is treated as one shingle. Null text and text with no words hash to 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(to_utf8(text))


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of (doc_id, text).

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum doc_id in the connected component. Texts with no words share fingerprint 0 and therefore
    a component. Duplicate rows are preserved. Rows with a null doc_id are grouped as usual, but
    `component_id` is null only if every id in the component is null.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    with interim_tables(documents.sparkSession) as store:
        groups = materialize(
            _label_components(fingerprints, col("doc_id"), max_distance, store)
        )
    labelled = join_by_key(fingerprints, groups, ["fingerprint"])
    return labelled.select("doc_id", "fingerprint", col("least").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum doc_id per `simhash_groups` group.

    Null ids sort last. Rows with the same doc_id and text are reduced to one.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    columns = row_key.alias("row"), fingerprint("text", shingle_words).alias(
        "fingerprint"
    )
    with interim_tables(documents.sparkSession) as store:
        fingerprints = store(
            documents.select(*columns).groupBy("row", "fingerprint").count()
        )
        groups = store(_label_components(fingerprints, col("row"), max_distance, store))
        is_canonical = col("row") == col("least")
        keep_col = unique_column_name("stays", documents)
        # Include only the rows to drop or deduplicate, which keeps this table small.
        changes = materialize(
            join_by_key(fingerprints, groups, ["fingerprint"])
            .filter(~is_canonical | (col("count") > 1))
            .select("row", is_canonical.alias(keep_col))
        )
    unchanged = attach_sparse(
        documents, changes.select("row"), {"row": row_key}, "anti"
    )
    duplicate_keys = changes.filter(col(keep_col)).select("row")
    if duplicate_keys.isEmpty():
        return unchanged
    exact_duplicates = attach(documents, duplicate_keys, {"row": row_key}, "semi")
    return unchanged.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _label_components(
    fingerprints: DataFrame, row_key: Column, max_distance: int, store: Materializer
) -> DataFrame:
    """Deduplicate fingerprints and label each with its component's minimum `row_key` as `least`."""
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min(row_key).alias("own"))
    )
    edges = find_close_pairs(distinct.select("fingerprint"), max_distance, store)
    components = connected_components(edges, store=store).toDF(
        "fingerprint", "component"
    )
    labelled = store(distinct.join(components, "fingerprint", "left"))
    connected = labelled.filter(col("component").isNotNull())
    min_keys = store(connected.groupBy("component").agg(F.min("own").alias("least")))
    singletons = labelled.filter(col("component").isNull()).select("fingerprint", "own")
    return (
        join_by_key(connected, min_keys, ["component"])
        .select("fingerprint", "least")
        .union(singletons)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    votes = np.zeros(BITS, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)
