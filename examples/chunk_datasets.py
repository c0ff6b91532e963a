"""Example datasets derived from an ingested `pdf_chunks` table.

python -m sheafmill --root WAREHOUSE ingest-pdfs DROP_FOLDER pdf_chunks
python -m sheafmill --root WAREHOUSE refresh examples/chunk_datasets.py
"""

from pyspark import pipelines as dp
from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp

from sheafmill.operators.chunks import KEY, prepare_for_retrieval, summarise_sources
from sheafmill.operators.quality import build_key_report

spark = SparkSession.active()


@dp.temporary_view
def traceable_chunks():
    return spark.table("pdf_chunks").dropna(subset=list(KEY))


@dp.materialized_view(
    comment="Chunks that are long enough to retrieve", cluster_by=list(KEY)
)
def retrieval_chunks():
    return prepare_for_retrieval(spark.table("traceable_chunks"))


@dp.table
def source_sizes():
    return summarise_sources(spark.table("retrieval_chunks"))


dp.create_streaming_table(
    "key_reports", comment="One row for every refresh", format="json"
)


@dp.append_flow(target="key_reports")
def check_keys():
    report_df = build_key_report(spark.table("retrieval_chunks"), KEY)
    return report_df.withColumn("checked_at", current_timestamp())
