"""Command-line interface: `python -m sheafmill --root WAREHOUSE COMMAND ...`."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from sheafmill.functions.pdf import read_plain_pdf, read_with_pypdf
from sheafmill.functions.splitter import DEFAULT_CHUNK_SIZE, ChunkSize
from sheafmill.jobs.documents import ingest_pdfs
from sheafmill.jobs.events import load_events
from sheafmill.operators.chunks import prepare_for_retrieval
from sheafmill.operators.search import search
from sheafmill.plans.declarations import load_declarations
from sheafmill.plans.refresh import refresh
from sheafmill.session import build_session
from sheafmill.sources.catalog import list_tables
from sheafmill.sources.json_lines import read_lines, list_skipped_logs
from sheafmill.sources.names import DEFAULT_CATALOG, DEFAULT_SCHEMA
from sheafmill.sources.warehouse import Warehouse

_READERS = {"plain": read_plain_pdf, "pypdf": read_with_pypdf}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    warehouse = Warehouse(
        build_session(),
        options.root,
        options.catalog,
        options.schema,
        options.checkpoint_root,
    )
    warehouse.register_all()
    options.run(warehouse, options)


def _ingest_pdfs(warehouse: Warehouse, options: Namespace) -> None:
    """Replace a table with the chunks of the PDF files in a folder."""
    limits = ChunkSize(options.size, options.overlap)
    result = ingest_pdfs(
        warehouse, options.folder, options.table, limits, _READERS[options.reader]
    )
    print(f"{result.chunks} chunks written, {result.unreadable_files} files unreadable")
    _print_paths("left by an earlier run", result.folders_left)


def _load_events(warehouse: Warehouse, options: Namespace) -> None:
    """Replace a table with the flat events of the JSON logs in a folder."""
    result = load_events(
        warehouse, read_lines(warehouse.spark, options.folder), options.table
    )
    rejected_count = warehouse.read(f"{options.table}_rejected").count()
    print(f"{result.rows_written} events written, {rejected_count} lines rejected")
    _print_paths(
        "skipped for its name", list_skipped_logs(warehouse.spark, options.folder)
    )


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Refresh the datasets that Python files declare."""
    report = refresh(warehouse, load_declarations(warehouse.spark, options.files))
    print(f"{report.datasets} datasets refreshed by {report.flows} flows")


def _search(warehouse: Warehouse, options: Namespace) -> None:
    """Show chunks of a table that mention a keyword."""
    matches_df = search(
        prepare_for_retrieval(warehouse.read(options.table)), options.keyword
    )
    matches_df.show(options.rows, truncate=False)


def _history(warehouse: Warehouse, options: Namespace) -> None:
    """Show a table's writes, the latest first."""
    history_df = warehouse.history(options.table).orderBy("version", ascending=False)
    history_df.show(options.rows, truncate=False)


def _show_tables(warehouse: Warehouse, options: Namespace) -> None:
    """Show the catalog's schemas and tables, with their row counts."""
    list_tables(warehouse.spark, catalog=warehouse.catalog).show(
        options.rows, truncate=False
    )


def _list_unused_folders(warehouse: Warehouse, options: Namespace) -> None:
    """List the folders that earlier runs left for a table and that can be cleared."""
    for folder in warehouse.unused_folders(options.table):
        print(folder)


def _drop_table(warehouse: Warehouse, options: Namespace) -> None:
    """Drop a table, clear its folder, and list where its files now lie."""
    _print_paths("left by an earlier run", warehouse.drop(options.table, purge=True))


def _print_paths(reason: str, paths: Sequence[str]) -> None:
    for path in paths:
        print(f"{reason}: {path}")


def _run_sql(warehouse: Warehouse, options: Namespace) -> None:
    """Show the result of a SQL query on the warehouse's tables."""
    with warehouse.as_default():
        warehouse.spark.sql(options.query).show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sheafmill")
    parser.add_argument(
        "--root", required=True, help="folder or URI that holds the tables"
    )
    parser.add_argument(
        "--catalog", default=DEFAULT_CATALOG, help="for names without a catalog"
    )
    parser.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="for names without a schema"
    )
    parser.add_argument(
        "--checkpoint-root", help="streaming progress; by default below the root"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    ingest_parser = add_command("ingest-pdfs", _ingest_pdfs, "folder", "table")
    ingest_parser.add_argument("--size", type=int, default=DEFAULT_CHUNK_SIZE.size)
    ingest_parser.add_argument(
        "--overlap", type=int, default=DEFAULT_CHUNK_SIZE.overlap
    )
    ingest_parser.add_argument("--reader", choices=_READERS, default="plain")
    add_command("load-events", _load_events, "folder", "table")
    add_command("refresh", _refresh).add_argument("files", nargs="+")
    add_command("search", _search, "table", "keyword")
    add_command("history", _history, "table")
    add_command("tables", _show_tables)
    add_command("unused", _list_unused_folders, "table")
    add_command("drop", _drop_table, "table")
    add_command("sql", _run_sql, "query")
    return parser
