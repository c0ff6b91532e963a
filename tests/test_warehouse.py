from contextlib import suppress
from datetime import UTC, datetime
from decimal import Decimal
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from sheafmill.jobs.events import publish_by_day_and_action
from sheafmill.queries.tables import (
    FILE_FORMATS,
    describe_columns,
    overwrite_folder,
    write_partitioned_events,
)
from sheafmill.session import settings
from sheafmill.sources.catalog import create_schema
from sheafmill.sources.evolution import LossyWriteError, evolve_schema
from sheafmill.sources.filesystem import FileSystem
from sheafmill.sources.folders import Layout, read_folder
from sheafmill.sources.inputs import create_literal_df
from sheafmill.sources.names import QualifiedName
from sheafmill.sources.warehouse import Warehouse
from tests.odd_tables import START, write_tables
from tests.support import (
    assert_rows_equal,
    to_local_path,
    simulate_restart,
    get_physical_plan,
)

DAILY_LAYOUT = Layout(partition_by=["day"])


@pytest.fixture
def crash_after(monkeypatch):
    """Run a write and simulate a crash if it attempts more than `steps` file moves or writes."""

    def run(steps: int, write_fn) -> None:
        remaining_steps = iter(range(steps))

        def inject_crash(operation):
            def wrapper(*args):
                if next(remaining_steps, None) is None:
                    raise KeyboardInterrupt
                operation(*args)

            return wrapper

        with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
            for name in ("move", "write_text"):
                patch.setattr(FileSystem, name, inject_crash(getattr(FileSystem, name)))
            write_fn()

    return run


def get_write_history(warehouse: Warehouse, table_name: str):
    return warehouse.history(table_name).select("version", "write_mode", "rows_written")


def test_qualified_name_uses_defaults_for_missing_parts():
    names = [QualifiedName.parse(text, "c", "s") for text in ("T", "s.`t`", "C.S.t")]
    assert names == [("c", "s", "t")] * 3


@pytest.mark.parametrize(
    "text", ["", "a..b", "a.b.c.d", "../up", "a b", "x`; DROP TABLE y"]
)
def test_qualified_name_rejects_malformed_or_unsafe_names(text):
    with pytest.raises(ValueError):
        QualifiedName.parse(text)


def test_create_literal_df_infers_schema(spark):
    df = create_literal_df(spark, [{"text": "a", "chunk_id": 0}, {"chunk_id": 1}])
    assert df.schema.simpleString() == "struct<chunk_id:bigint,text:string>"
    assert_rows_equal(df, [(0, "a"), (1, None)])


def test_describe_columns_reports_stored_schema(spark, tables_dir):
    columns = describe_columns(spark, tables_dir).collect()
    assert len(columns) == 15
    assert (
        "activity_events",
        2,
        "user_info",
        "struct<id:string,department:string>",
    ) in columns
    assert ("pdf_files", 3, "modified_at", "timestamp") in columns


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_data_types_round_trip_in_every_format(warehouse, table, file_format):
    timestamp = datetime(2025, 3, 3, 1, 2, 3, 456789, UTC)
    df = table(
        "t timestamp, d date, m map<string,int>, n decimal(20,4), b binary, `a b` array<double>",
        (timestamp, timestamp.date(), {"k": 1}, Decimal(5), b"\xff", []),
        (None,) * 6,
    )
    warehouse.publish(df, "typed", Layout(file_format))
    assert warehouse.read("typed").schema == df.schema
    assert_rows_equal(warehouse.read("typed"), df)


def test_missing_table_has_location_but_read_and_history_raise(warehouse):
    assert warehouse.location("absent") == f"{warehouse.root}/{warehouse.schema}/absent"
    for lookup_fn in (warehouse.read, warehouse.history):
        with pytest.raises(LookupError):
            lookup_fn("absent")


def test_rejects_invalid_or_unavailable_formats(spark, warehouse):
    with pytest.raises(ValueError, match="format"):
        Layout("csv; DROP TABLE x")
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        warehouse.publish(spark.range(1), "numbers", Layout("papyrus"))
    assert not warehouse.exists("numbers")


def test_csv_round_trips_edge_case_strings_and_supports_new_columns(warehouse, table):
    texts = ["\ufeff#", None, "", " a ", '"', "\\", "\\N", "NULL", 'a,"b"\\"']
    texts += ["\r", "a\r\nb\n", "\0"]
    warehouse.publish(
        table("text string", *zip(texts)).coalesce(1), "notes", Layout("csv")
    )
    warehouse.append(table("at timestamp", (START,)), "notes")
    assert_rows_equal(
        simulate_restart(warehouse).read("notes"),
        [*((text, None) for text in texts), (None, START)],
    )


def test_table_location_is_stable_across_restarts_and_overwrites(
    spark, warehouse, tmp_path
):
    locations = {"usual": warehouse.location("usual"), "chosen": str(tmp_path / "mine")}
    warehouse.publish(spark.range(1), "usual")
    warehouse.create("chosen", "id bigint", folder=locations["chosen"])
    for name, folder in locations.items():
        simulate_restart(warehouse).publish(spark.range(5, 7), name)
        simulate_restart(warehouse).append(spark.range(1), name)
        assert_rows_equal(spark.read.parquet(folder), [(5,), (6,), (0,)])


def test_rejects_custom_location_with_unrelated_files(spark, warehouse, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(ValueError, match="holds files"):
        warehouse.publish(spark.range(1), "numbers", folder=str(tmp_path))


def test_overwrite_preserves_catalog_entry_of_partitioned_table(
    spark, warehouse, table
):
    warehouse.publish(table("n int, day int", (1, 1)), "log", DAILY_LAYOUT)
    name = warehouse.qualify("log").sql
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('set' = 'by hand')")
    new_warehouse = Warehouse(spark, warehouse.root, schema=warehouse.schema)
    new_warehouse.publish(table("n int, day int", (2, 2)), "log", DAILY_LAYOUT)
    assert ("set", "by hand") in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    assert_rows_equal(spark.sql(f"SHOW PARTITIONS {name}"), [("day=2",)])


def test_failed_overwrite_leaves_table_and_history_unchanged(spark, warehouse):
    warehouse.publish(spark.range(2), "numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.publish(spark.range(8).select((1 / col("id")).alias("x")), "numbers")
    assert_rows_equal(warehouse.read("numbers"), [(0,), (1,)])
    assert_rows_equal(get_write_history(warehouse, "numbers"), [(0, "overwrite", 2)])


def test_overwrite_can_change_format_and_partitioning(warehouse, table):
    for layout in (
        DAILY_LAYOUT,
        DAILY_LAYOUT,
        Layout("orc"),
        Layout("json", ["day"], gather=True),
    ):
        warehouse.publish(
            table("day string, n int", ("007", 1), (None, 2)), "days", layout
        )
        assert_rows_equal(
            warehouse.read("days").select("day", "n"), [("007", 1), (None, 2)]
        )
    [previous_folder] = warehouse.unused_folders("days")
    assert read_folder(warehouse.spark, previous_folder, file_format="orc").count() == 2
    assert warehouse.purge_unused("days") == warehouse.unused_folders("days") == []


@pytest.mark.parametrize("gather", [False, True])
def test_rows_are_sorted_within_each_partition_file(spark, warehouse, gather):
    day = (col("id") % 3).cast("string")
    df = spark.range(300, 0, -1, numPartitions=2).withColumn("day", day)
    warehouse.publish(
        df, "sorted", Layout(partition_by=["day"], gather=gather, sort_by=["id"])
    )
    files = list(to_local_path(warehouse.location("sorted")).glob("day=*/*.parquet"))
    assert len(files) == (3 if gather else 6)
    for file in files:
        ids = pq.read_table(file)["id"].to_pylist()
        assert ids == sorted(ids)


def test_path_unsafe_partition_values_round_trip(spark, tmp_path):
    actions = [
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
        "%" * 64,
        "a\0b",
        "(other)",
        "a:*{b}\n",
    ]
    events = [
        (i, None, action, None, None, None, 1) for i, action in enumerate(actions)
    ]
    stored_df = write_partitioned_events(
        spark, write_tables(tmp_path, {"activity_events": events})
    )
    assert_rows_equal(stored_df.select("event_id", "action"), enumerate(actions))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(stored_df.filter("action = '(other)'"))
    assert (
        "(other)" in plan.partition("PartitionFilters")[2] and "DataFilters: []" in plan
    )


def test_long_actions_get_distinct_partitions_and_round_trip_via_catalog(
    spark, warehouse, table
):
    within_limit = ["a" * 65, "b" * 200, "\u8a9e" * 22, "c" * 248, "/" * 82]
    actions = [
        *within_limit,
        "c" * 249,
        "/" * 83,
        "${env:HOME}'" * 30,
        "a\0b",
        "~" + "0" * 64,
    ]
    df = table(
        "action string, event_time timestamp", *((action, START) for action in actions)
    )
    for writer in (warehouse, warehouse):
        publish_by_day_and_action(writer, df, "events")
    restarted = simulate_restart(warehouse)
    restarted.append(df.withColumn("event_date", lit(START.date())), "events")
    assert_rows_equal(
        spark.table(str(restarted.qualify("events"))).select("action"), zip(actions * 2)
    )
    folders = [
        path.name
        for path in to_local_path(restarted.location("events")).glob("*/action=*")
    ]
    assert len(folders) == len(actions)
    assert sum(not name.startswith("action=~") for name in folders) == len(within_limit)


def test_empty_overwrite_clears_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    folder = write_tables(tmp_path, {"pdf_chunks": [("a", 0, "first week only", 1)]})
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert overwrite_folder(spark, folder).isEmpty()


def test_appends_add_partitions_columns_and_nested_fields(spark, warehouse, table):
    warehouse.append(
        table("day int, who struct<id:string>", (1, {"id": "a"})), "log", DAILY_LAYOUT
    )
    warehouse.append(table("n bigint, DAY int", (5, 2)), "log")
    warehouse.append(
        table("who struct<team:string>, n int, day int", ({"team": "x"}, 6, 1)), "log"
    )
    expected = [(("a", None), None, 1), (None, 5, 2), ((None, "x"), 6, 1)]
    assert_rows_equal(warehouse.read("log"), expected)
    assert set(read_folder(spark, warehouse.location("log")).columns) == {
        "who",
        "n",
        "day",
    }


def test_created_table_accepts_sql_inserts_and_dataframe_appends(
    spark, warehouse, table
):
    warehouse.create("steps", "id int, topic varchar(20) COMMENT 'what is studied'")
    spark.sql(f"INSERT INTO {warehouse.qualify('steps').sql} VALUES (1, 'sql')")
    warehouse.append(table("topic string, id int", ("code", 2)), "steps")
    assert_rows_equal(warehouse.read("steps"), [(1, "sql"), (2, "code")])


def test_append_rejects_incompatible_types_and_partitioning(warehouse, table):
    warehouse.create("log", "n int, day int")
    with pytest.raises(LossyWriteError):
        warehouse.append(table("n string", ("one",)), "log")
    with pytest.raises(LossyWriteError):
        warehouse.append(table("n bigint", (2**31,)), "log")
    with pytest.raises(ValueError, match="partitions"):
        warehouse.append(table("n int, day int", (1, 1)), "log", DAILY_LAYOUT)
    assert_rows_equal(get_write_history(warehouse, "log"), [(0, "create", 0)])


@pytest.mark.parametrize(
    "offered, column",
    [
        ("n double", "n"),
        ("day timestamp", "day"),
        ("detail struct<sizes: array<double>>", "detail.sizes.element"),
    ],
)
def test_lossy_append_is_rejected_before_writing_files(
    warehouse, table, offered, column
):
    warehouse.create("typed", "n int, day date, detail struct<sizes: array<bigint>>")
    files_before = sorted(to_local_path(warehouse.root).rglob("*"))
    with pytest.raises(LossyWriteError, match=f"Column {column} is"):
        warehouse.append(table(offered, (None,)), "typed")
    assert sorted(to_local_path(warehouse.root).rglob("*")) == files_before


def test_evolve_schema_allows_upcasts_and_rejects_downcasts(spark):
    for wide, narrow in [
        ("bigint", "int"),
        ("double", "int"),
        ("decimal(12,2)", "int"),
        ("decimal(9,3)", "decimal(8,2)"),
        ("decimal(9,2)", "decimal(8,2)"),
        ("map<bigint,string>", "map<int,date>"),
    ]:
        wide = DataType.fromDDL(wide)
        narrow = DataType.fromDDL(narrow)
        assert evolve_schema(wide, narrow) == wide
        with pytest.raises(LossyWriteError):
            evolve_schema(narrow, wide)


@pytest.mark.parametrize("steps", range(5))
def test_append_with_write_id_is_idempotent_after_crash(
    warehouse, table, crash_after, steps
):
    warehouse.publish(table("n int, day int", (0, 1)), "log", DAILY_LAYOUT)
    df = table("n int, day int", (1, 1), (2, 2), (3, 3))
    crash_after(steps, lambda: warehouse.append(df, "log", write_id="delivery-1"))

    restarted = simulate_restart(warehouse)
    restarted.append(df, "log", write_id="delivery-1")
    assert_rows_equal(restarted.read("log"), [(0, 1), (1, 1), (2, 2), (3, 3)])
    assert_rows_equal(
        get_write_history(restarted, "log"), [(0, "overwrite", 1), (1, "append", 3)]
    )


def test_task_output_from_crashed_append_is_never_published(
    spark, warehouse, crash_after
):
    warehouse.publish(spark.range(1), "numbers")
    crash_after(1, lambda: warehouse.append(spark.range(1, 2), "numbers"))
    task_folder = f"{warehouse.location('numbers')}/_temporary/0/task_1_0001_m_000000"
    spark.range(1, 2).write.parquet(task_folder)
    simulate_restart(warehouse).append(spark.range(1, 2), "numbers")
    assert_rows_equal(warehouse.read("numbers"), [(0,), (1,)])


@pytest.mark.parametrize("steps", [1, 2, 4, 6])
def test_next_writer_completes_interrupted_partition_swap(
    warehouse, table, crash_after, steps
):
    warehouse.publish(
        table("n int, day int", (0, 1), (0, 2), (0, 9)), "log", DAILY_LAYOUT
    )
    df = table("n int, day int", (1, 1), (1, None))
    crash_after(steps, lambda: warehouse.replace_partitions(df, "log", [1, 2]))

    restarted = simulate_restart(warehouse)
    assert not any(".new_" in folder for folder in restarted.unused_folders("log"))
    assert_rows_equal(restarted.read_for_update("log"), [(1, 1), (1, None), (0, 9)])
    assert_rows_equal(
        get_write_history(restarted, "log"), [(0, "overwrite", 3), (1, "merge", 2)]
    )


def test_append_skips_file_listing_and_renames_only_commit_record(
    spark, warehouse, monkeypatch
):
    df = spark.range(12).withColumn("day", col("id") % 3)
    calls = []
    warehouse.publish(df.limit(1), "log", DAILY_LAYOUT)
    fs_call, sql = FileSystem._call, spark.sql
    monkeypatch.setattr(
        FileSystem, "_call", lambda *args: calls.append(args[1]) or fs_call(*args)
    )
    monkeypatch.setattr(
        spark, "sql", lambda query: calls.append(query.split()[0]) or sql(query)
    )
    warehouse.append(df, "log", write_id="batch-1")
    assert calls.count("rename") == 1 and not {"globStatus", "REPAIR"} & set(calls)
    assert warehouse.read("log").count() == 13


@pytest.mark.parametrize("purge", [False, True])
def test_table_recreated_after_drop_excludes_old_rows(spark, warehouse, purge):
    folder = warehouse.publish(spark.range(3), "numbers").contents.folder
    assert warehouse.drop("numbers", purge) == ([] if purge else [folder])
    assert to_local_path(folder).exists() != purge
    with pytest.raises(LookupError):
        warehouse.read("numbers")
    warehouse.append(spark.range(7, 8), "numbers")
    assert_rows_equal(warehouse.read("numbers"), [(7,)])
    expected = [(0, "overwrite", 3), (1, "drop", 0), (2, "append", 1)]
    assert_rows_equal(get_write_history(warehouse, "numbers"), expected)


def test_purge_reports_but_retains_files_from_previous_runs(spark, warehouse):
    warehouse.publish(spark.range(1), "numbers")
    simulate_restart(warehouse).publish(spark.range(2), "numbers")
    retained_folders = simulate_restart(warehouse).drop("numbers", purge=True)
    assert not to_local_path(warehouse.location("numbers")).exists()
    assert sorted(
        read_folder(spark, folder).count() for folder in retained_folders
    ) == [1, 2]


def test_purge_retains_folder_appended_to_by_another_run(spark, warehouse):
    warehouse.publish(spark.range(1), "numbers")
    simulate_restart(warehouse).append(spark.range(2), "numbers")
    [retained_folder] = warehouse.drop("numbers", purge=True)
    assert read_folder(spark, retained_folder).count() == 3


def test_copied_warehouse_uses_its_own_files(spark, warehouse, tmp_path):
    warehouse.publish(spark.range(1), "numbers")
    copytree(to_local_path(simulate_restart(warehouse).root), tmp_path / "copy")
    copy = Warehouse(spark, str(tmp_path / "copy"), schema=warehouse.schema)
    copy.append(spark.range(1), "numbers")
    assert (copy.read("numbers").count(), copy.unused_folders("numbers")) == (2, [])
    assert simulate_restart(warehouse).read("numbers").count() == 1


def test_attached_files_are_never_modified_or_deleted(spark, warehouse, tmp_path):
    folder = str(tmp_path / "theirs")
    spark.range(2).write.parquet(folder)
    warehouse.attach(folder, "theirs", "id bigint")
    with pytest.raises(ValueError, match="taken"):
        warehouse.append(spark.range(1), "theirs")
    warehouse.drop("theirs", purge=True)
    assert read_folder(spark, folder).count() == 2


def test_publish_and_drop_reject_managed_tables(spark, warehouse):
    create_schema(spark, warehouse.catalog, warehouse.schema)
    spark.range(2).write.saveAsTable(str(warehouse.qualify("managed")))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish(spark.range(1), "managed")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.drop("managed")
    assert warehouse.read("managed").count() == 2


def test_register_all_restores_catalog_without_dropped_tables(spark, warehouse, table):
    warehouse.publish(table("n int, day int", (1, 2)), "kept", DAILY_LAYOUT)
    warehouse.publish(spark.range(1), "dropped")
    warehouse.drop("dropped")
    simulate_restart(warehouse).register_all()
    with warehouse.as_default():
        assert_rows_equal(spark.table("kept"), [(1, 2)])
        assert not spark.catalog.tableExists("dropped")
