from pathlib import Path

import pytest
from pyspark import pipelines as dp

from sheafmill.cli import main
from sheafmill.plans.declarations import DeclarationError, declare, load_declarations
from sheafmill.plans.refresh import FlowFailedError, refresh
from sheafmill.sources.warehouse import Warehouse
from tests.pdf_builder import build_text_pdf
from tests.support import assert_rows_equal, simulate_restart

EXAMPLE_PATH = Path(__file__).parent.parent / "examples" / "chunk_datasets.py"


def test_all_declaration_errors_are_reported_before_any_write(spark, warehouse):
    def rows():
        return spark.range(1)

    with declare() as datasets:
        dp.materialized_view(name="sound")(rows)
        dp.append_flow(target="sound", name="extra")(rows)
        dp.create_streaming_table("twice")
        dp.create_streaming_table(f"{warehouse.schema}.Twice")
        dp.append_flow(target="twice")(rows)
        dp.append_flow(target="twice")(rows)
        dp.append_flow(target="nowhere")(rows)
        dp.create_sink("outside", "console")

    with pytest.raises(DeclarationError) as exc_info:
        refresh(warehouse, datasets)
    for message in (
        "takes no append",
        "declared twice",
        "two flows",
        "never declared",
        "sinks",
    ):
        assert message in str(exc_info.value)
    assert not warehouse.exists("sound")


def test_rejects_sql_declaration_files(spark, warehouse, tmp_path):
    (tmp_path / "views.sql").write_text("CREATE MATERIALIZED VIEW one AS SELECT 1")
    with pytest.raises(DeclarationError, match="views.sql"):
        refresh(warehouse, load_declarations(spark, [tmp_path / "views.sql"]))


def test_materialized_view_must_return_batch_dataframe(spark, warehouse):
    for result, message in [
        ([1], "list"),
        (spark.readStream.format("rate").load(), "stream"),
    ]:
        with declare() as datasets:
            dp.materialized_view(name="view")(lambda result=result: result)
        with pytest.raises(DeclarationError, match=message):
            refresh(warehouse, datasets)


def test_flow_failure_stops_refresh_and_restores_session(spark, warehouse):
    flow_conf = {"spark.sql.session.timeZone": "+09:00", "team.flag": "on"}
    with declare() as datasets:
        dp.materialized_view(name="first")(lambda: spark.range(1))
        dp.materialized_view(name="broken", spark_conf=flow_conf)(
            lambda: spark.table("absent")
        )
        dp.materialized_view(name="last")(lambda: spark.range(1))

    with pytest.raises(FlowFailedError, match="broken"):
        refresh(warehouse, datasets)
    assert [warehouse.exists(name) for name in ("first", "broken", "last")] == [
        True,
        False,
        False,
    ]
    assert [spark.conf.get(key, None) for key in flow_conf] == ["UTC", None]
    assert spark.catalog.currentDatabase() == "default"


def test_declared_schema_format_clustering_and_properties_are_applied(
    spark, warehouse, table
):
    with declare() as datasets:

        @dp.materialized_view(
            schema="n bigint, note string",
            format="orc",
            cluster_by=["n"],
            comment="it's sorted",
            table_properties={"team": "docs"},
        )
        def numbers():
            return table("n int", (2,), (1,)).coalesce(1)

        dp.create_streaming_table("never_fed")

    assert refresh(warehouse, datasets) == (2, 1)
    name = str(warehouse.qualify("numbers"))
    assert spark.table(name).dtypes == [("n", "bigint"), ("note", "string")]
    assert spark.table(name).collect() == [(1, None), (2, None)]
    assert spark.table(name).inputFiles()[0].endswith(".orc")
    assert spark.catalog.getTable(name).description == "it's sorted"
    assert ("team", "docs") in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    assert not warehouse.exists("never_fed")


def test_chained_streams_resume_from_checkpoint_after_restart(
    spark, warehouse, tmp_path
):
    (tmp_path / "chain.py").write_text(
        "from pyspark import pipelines as dp\n"
        "dp.create_streaming_table('raw')\n"
        "dp.append_flow(target='raw', name='feed')(lambda: spark.range(3))\n"
        "dp.temporary_view(name='odd')(lambda: spark.readStream.table('raw').where('id = 1'))\n"
        "dp.table(name='kept')(lambda: spark.readStream.table('odd'))\n"
    )
    checkpoint_dir = tmp_path / "progress"
    for _ in range(2):
        run_warehouse = Warehouse(
            spark,
            warehouse.root,
            warehouse.catalog,
            warehouse.schema,
            str(checkpoint_dir),
        )
        refresh(run_warehouse, load_declarations(spark, [tmp_path / "chain.py"]))
        warehouse = simulate_restart(warehouse)
    assert_rows_equal(warehouse.read("kept"), [(1,), (1,)])
    assert (
        checkpoint_dir
        / "spark_catalog"
        / warehouse.schema
        / "kept"
        / "kept"
        / "commits"
    ).exists()


def test_cli_end_to_end(warehouse, tmp_path, capsys):
    def run_cli(*args) -> str:
        simulate_restart(warehouse)
        main(["--root", warehouse.root, "--schema", warehouse.schema, *map(str, args)])
        return capsys.readouterr().out

    (tmp_path / "guide.pdf").write_bytes(
        build_text_pdf("A short guide to Spark tables")
    )
    (tmp_path / "broken.pdf").write_bytes(b"")
    log_path = tmp_path / "log.json"
    log_path.write_text('{"event_id": 1}\ncut {\n')
    assert (
        run_cli("ingest-pdfs", tmp_path, "pdf_chunks")
        == "1 chunks written, 1 files unreadable\n"
    )
    assert (
        run_cli("load-events", log_path, "log")
        == "1 events written, 1 lines rejected\n"
    )
    assert run_cli("refresh", EXAMPLE_PATH) == "4 datasets refreshed by 4 flows\n"
    assert "guide.pdf:0" in run_cli("search", "pdf_chunks", "SPARK")
    assert "append" in run_cli("history", "key_reports")
    assert run_cli("unused", "pdf_chunks") == ""
    assert "guide.pdf" in run_cli("sql", "SELECT source FROM source_sizes")
