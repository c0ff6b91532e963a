import random
from collections import Counter

import pytest

import corpus_pipeline
from sheafmill.session import materialize, settings
from tests.llm.test_language import random_sentence
from tests.llm.test_packing import assert_contiguous_packing
from tests.support import assert_rows_equal

# The last three column names collide with output columns of the operators used by the stages.
CORPUS_SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint,
    score string, size string, document string"""


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["small", "nothing broadcast"]
)
def test_each_stage_transforms_previous_stage_output(spark, table, broadcast_bytes):
    rng = random.Random(0)
    langs = dict(enumerate(["aa", "bb"] * 45))
    texts = {doc_id: random_sentence(rng, lang, 80) for doc_id, lang in langs.items()}
    clean_texts = dict(texts)
    passage = f"opening {random_sentence(rng, 'aa', 60)}"
    texts |= {
        doc_id: f"{clean_texts[doc_id]} w{doc_id}\n{passage}" for doc_id in (10, 12)
    }
    texts |= {
        100: None,
        101: "12 34",
        102: texts[2],
        103: texts[4].upper(),
        104: passage,
    }

    def make_rows(texts_by_id):
        for doc_id, text in texts_by_id.items():
            yield doc_id, text, langs.get(doc_id), ["a", "b", None][
                doc_id % 3
            ], text and len(text), *"xyz"

    results = [table(CORPUS_SCHEMA, *make_rows(texts))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        for _, stage in corpus_pipeline.STAGES:
            results.append(materialize(stage(spark, results[-1], "unused")))
    raw, identified, deduplicated, trimmed, mixed, packed = results

    assert all(result.dtypes == raw.dtypes for result in results[:-1])
    assert_rows_equal(identified, raw.filter("doc_id NOT IN (100, 101)"))
    assert_rows_equal(deduplicated, identified.filter("doc_id NOT IN (102, 103)"))
    assert_rows_equal(
        trimmed,
        make_rows(
            clean_texts
            | {doc_id: f"{clean_texts[doc_id]} w{doc_id}" for doc_id in (10, 12)}
        ),
    )
    assert mixed.distinct().exceptAll(trimmed).isEmpty()
    source_counts = Counter(row.source for row in mixed.collect())
    assert all(
        abs(source_counts[source] - 90 * weight / 8) <= 1
        for source, weight in {"a": 5, "b": 2, None: 1}.items()
    )
    assert_rows_equal(
        packed.filter("piece = 0").select("doc_id"), mixed.select("doc_id")
    )
    assert_contiguous_packing(packed.collect(), 1024)


def test_empty_corpus_produces_no_sequences(spark, table, tmp_path):
    table(CORPUS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
