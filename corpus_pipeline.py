"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages but the last preserve their input columns, regardless of column names. Texts are never
truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from sheafmill.llm import queries as production
from sheafmill.llm.language import identify_languages, train_language_model
from sheafmill.llm.mixing import plan_mix, repeat_copies
from sheafmill.llm.packing import assemble_sequences, pack
from sheafmill.llm.simhash import drop_near_duplicates
from sheafmill.llm.substrings import remove_repeated_spans
from sheafmill.llm.words import word_count
from sheafmill.session import build_session, interim_tables, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is uncertain or whose text is null or has no letters.

    Rows with a null `lang` or `doc_id` are classified but excluded from training. Duplicate rows
    are either all kept or all dropped.
    """
    model = train_language_model(docs.filter(~production.is_held_out()))
    classified_df = identify_languages(_wrap_as_document_struct(docs, "text"), model)
    return classified_df.filter(~col("rejected")).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null ids sort last, texts without words form one group, and identical rows are deduplicated.
    """
    return drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_BIT_DISTANCE
    )


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long repeated spans from the texts and drop documents that become empty.

    Documents without repeated spans, including null and empty ones, are unchanged. Text in
    duplicate rows counts as repeated.
    """
    cleaned_df = remove_repeated_spans(
        _wrap_as_document_struct(docs, "doc_id", "text"), production.MIN_REPEAT_WORDS
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
    updated_doc = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = cleaned_df.filter(is_unchanged | (col("text") != ""))
    return filtered_df.select(updated_doc.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; copies keep the original id.

    A null source is treated as its own source, texts without words are dropped, and duplicate rows
    are counted separately.
    """
    sized_df = _wrap_as_document_struct(
        docs, "doc_id", "source", word_count("text").alias("size")
    )
    mix_plan_df = plan_mix(
        sized_df, production.rotating_weights(docs), production.MIX_BUDGET
    )
    return repeat_copies(mix_plan_df).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence.

    Null or empty text yields only the end token. Each copy of a document is packed independently.
    """
    packed_df = pack(production.token_pieces(docs), production.SEQUENCE_TOKENS)
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_spans),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to Parquet between stages."""
    docs = production.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with interim_tables(spark) as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_as_document_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a `document` struct so output columns cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"), *columns)


def main() -> None:
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="a new folder, which gets one row per sequence"
    )
    options = parser.parse_args()
    pieces_df = run(build_session("corpus-pipeline"), options.data_dir)
    assemble_sequences(pieces_df).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
