"""Publish DataFrames as external tables with stable storage locations."""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheafmill.session import new_scratch_path
from sheafmill.sources.catalog import (
    bind,
    create_schema,
    get_external_table_metadata,
    sync_table_metadata,
    drop_external_table,
)
from sheafmill.sources.evolution import evolve_schema
from sheafmill.sources.filesystem import FileSystem
from sheafmill.sources.folders import (
    NULL_PARTITION,
    DEFAULT_LAYOUT,
    Contents,
    Layout,
    Partition,
    append_files,
)
from sheafmill.sources.history import History, WriteRecord
from sheafmill.sources.inputs import BATCH_BYTES, create_empty_df
from sheafmill.sources.names import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    QualifiedName,
    quote_name,
    unique_name,
)


class Warehouse:
    """Manages external tables stored at `<root>/<schema>/<table>` or at a custom location.

    A table is a plain folder of files that any Spark reader can load. An overwrite writes to a
    sibling staging folder and then swaps it in, so a failed write leaves the old rows readable and
    a query can overwrite the table it reads. Each table supports one writer at a time, which first
    recovers from any interrupted write.

    Replaced files are kept next to the table as `<folder>.old_*`. Only those created by this
    instance are ever deleted, on the next overwrite or purge. `unused_folders` reports the rest
    for the storage owner to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str = DEFAULT_CATALOG,
        schema: str = DEFAULT_SCHEMA,
        checkpoint_root: str | None = None,
    ):
        self.spark = spark
        self.catalog = catalog
        self.schema = schema
        self._files = FileSystem(spark)
        self._own_versions: dict[QualifiedName, int] = {}
        self.root = self._files.qualify(root)
        self.checkpoint_root = checkpoint_root or f"{self.root}/stream-checkpoints"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in shared scratch storage, with a unique default schema."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), schema=unique_name("scratch")
        )

    def qualify(self, name: str) -> QualifiedName:
        """Fully qualify a name using the default catalog and schema."""
        return QualifiedName.parse(name, self.catalog, self.schema)

    def checkpoint_folder(self, name: str, flow: str) -> str:
        """Return the checkpoint location of a flow into a table; a drop gives it a new one."""
        escaped = re.sub(r"[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", flow)
        if (last_write := self._history(name).latest()) and last_write.since:
            escaped += f".since_{last_write.since}"
        return "/".join([self.checkpoint_root, *self.qualify(name), escaped])

    def exists(self, name: str) -> bool:
        """Return whether the table exists in this warehouse, regardless of catalog state."""
        return _table_exists(self._history(name).latest())

    def location(self, name: str) -> str:
        """Return the table's location, or the one it would get by default if created."""
        return self._folder(name, self._history(name).latest())

    def read(self, name: str) -> DataFrame:
        """Read a table by its name in the catalog."""
        return self.spark.table(self.register(name))

    def read_for_update(self, name: str) -> DataFrame | None:
        """Recover from any interrupted write, then return the table, or None if it is missing."""
        return self.read(name) if _table_exists(self._settle(name)) else None

    def read_stream(self, name: str) -> DataFrame:
        """Read the rows appended to a table as a stream."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        return reader.table(self.register(name))

    def history(self, name: str) -> DataFrame:
        """List the table's writes: version, write_mode, rows_written, written_at, write_id."""
        return self._history(name).read(self.spark)

    def unused_folders(self, name: str) -> list[str]:
        """List a table's sibling folders of replaced files and orphaned staging data."""
        pending = self._history(name).announced()
        candidates = self._files.matches(self.location(name), ".{old,new}_*")
        pending_folder = (
            pending and pending.draft and pending.contents.folder + pending.draft
        )
        return [folder for folder in candidates if folder != pending_folder]

    def purge_unused(self, name: str) -> list[str]:
        """Delete the unused folders created by this instance and return the remaining ones."""
        return [
            folder
            for folder in self.unused_folders(name)
            if not self._files.discard(folder)
        ]

    def register(self, name: str) -> str:
        """Register a stored table in the catalog if missing, and return its quoted full name."""
        table = self.qualify(name)
        if not self.spark.catalog.tableExists(table.sql):
            if not _table_exists(last_write := self._history(name).latest()):
                raise LookupError(f"No table {table} below {self.root}")
            bind(self.spark, table, last_write.contents)
        return table.sql

    def register_all(self) -> list[str]:
        """Discover tables from the logs under the root, register them, and return their names."""
        history_paths = self._files.matches(
            f"{self.root}/table-logs/{self.catalog}", "/*/*/history"
        )
        names = list(
            filter(
                self.exists,
                (".".join(path.split("/")[-4:-1]) for path in history_paths),
            )
        )
        for name in names:
            self.register(name)
        return names

    @contextmanager
    def as_default(self) -> Iterator[None]:
        """Temporarily resolve unqualified table names against the default catalog and schema."""
        previous_namespace = (
            self.spark.catalog.currentCatalog(),
            self.spark.catalog.currentDatabase(),
        )
        create_schema(self.spark, self.catalog, self.schema)
        self.spark.sql(f"USE {quote_name(self.catalog, self.schema)}")
        try:
            yield
        finally:
            self.spark.sql(f"USE {quote_name(*previous_namespace)}")

    def attach(
        self, path: str, name: str, schema: str, layout: Layout = DEFAULT_LAYOUT
    ) -> None:
        """Register externally written files as a table so that jobs can read them by name."""
        if self.exists(name):
            raise ValueError(
                f"{self.qualify(name)} already names a table of this warehouse"
            )
        contents = Contents(
            self._files.qualify(path), StructType.fromDDL(schema), layout
        )
        bind(self.spark, self.qualify(name), contents)

    def create(
        self,
        name: str,
        schema: str,
        layout: Layout = DEFAULT_LAYOUT,
        folder: str | None = None,
    ) -> WriteRecord:
        """Create an empty table from a DDL schema, at `folder` if one is given."""
        last_write = self._require_free(name, self._settle(name))
        contents = Contents(
            self._folder(name, last_write, folder), StructType.fromDDL(schema), layout
        )
        return self._replace(
            create_empty_df(self.spark, contents.schema),
            name,
            last_write,
            "create",
            contents,
        )

    def publish(
        self,
        df: DataFrame,
        name: str,
        layout: Layout = DEFAULT_LAYOUT,
        folder: str | None = None,
    ) -> WriteRecord:
        """Overwrite the table's data and schema with `df`; a new table is created at `folder`."""
        if not _table_exists(last_write := self._settle(name)):
            # Fail before writing anything if the name belongs to a managed table or a view.
            get_external_table_metadata(self.spark, self.qualify(name))
        contents = Contents(self._folder(name, last_write, folder), df.schema, layout)
        return self._replace(df, name, last_write, "overwrite", contents)

    def replace_partitions(
        self, df: DataFrame, name: str, values: Collection[int | date | None]
    ) -> WriteRecord:
        """Overwrite the partitions present in `df` and truncate any others listed in `values`.

        The table must have exactly one partition column. All other partitions are left untouched.
        """
        last_write = self._settle(name)
        if (
            not _table_exists(last_write)
            or len(last_write.contents.layout.partition_by) != 1
        ):
            raise ValueError(f"{name} is not a table with one partition column")
        if not all(isinstance(value, int | date | None) for value in values):
            raise ValueError("Partitions are replaced by whole numbers or dates")
        [column] = last_write.contents.layout.partition_by
        partitions = [
            f"{column}={NULL_PARTITION if value is None else value}" for value in values
        ]
        contents = replace(
            last_write.contents,
            schema=evolve_schema(last_write.contents.schema, df.schema),
        )
        return self._replace(
            df.to(contents.schema), name, last_write, "merge", contents, partitions
        )

    def append(
        self,
        df: DataFrame,
        name: str,
        layout: Layout | None = None,
        write_id: str | None = None,
    ) -> WriteRecord:
        """Append `df` to the table, creating it with `layout` if it does not exist.

        Columns are matched by name. New ones are added to the schema and missing ones read as
        null. Incompatible types are rejected before anything is written. Appends with the same
        `write_id` are idempotent, regardless of where an earlier attempt failed.
        """
        if write_id is not None and not re.fullmatch(r"[\w-]+", write_id):
            raise ValueError(
                f"A write id holds only letters, digits, _ and -: {write_id!r}"
            )
        last_write = self._settle(name)
        history = self._history(name)
        if not _table_exists(last_write):
            self._require_free(name, last_write)
            contents = Contents(
                self._folder(name, last_write), df.schema, layout or DEFAULT_LAYOUT
            )
            return self._replace(
                df, name, last_write, "append", contents, write_id=write_id
            )
        existing = last_write.contents
        if write_id and (committed_write := history.with_id(write_id)):
            # A streaming query only commits its state if the micro-batch is evaluated.
            df.write.format("noop").mode("append").save()
            bind(self.spark, self.qualify(name), existing)
            return committed_write
        layout = layout or existing.layout
        if not layout.shares_folder_with(existing.layout):
            raise ValueError(
                f"Appending cannot change the format or partitions of {name}"
            )
        contents = replace(
            existing, schema=evolve_schema(existing.schema, df.schema), layout=layout
        )
        history.begin()
        row_count, added = append_files(
            df.to(contents.schema),
            existing.folder,
            layout,
            _next_append_prefix(last_write),
        )
        write = WriteRecord.after(
            last_write,
            "append",
            row_count,
            contents.including(added),
            write_id=write_id,
        )
        return self._commit(name, last_write, write, added)

    def drop(self, name: str, purge: bool = False) -> list[str]:
        """Drop the table if it exists, and return the folders that still contain its files.

        `purge` clears the table's location, and deletes the files if this instance created them.
        Either way, a table recreated under the same name has none of the old rows.
        """
        last_write = self._settle(name)
        history = self._history(name)
        drop_external_table(self.spark, self.qualify(name))
        if last_write is None:
            return []
        if _table_exists(last_write):
            history.announce(
                drop_record := WriteRecord.after(
                    last_write, "drop", 0, last_write.contents
                )
            )
            self._carry_out(name, drop_record)
        if purge:
            self._retire(last_write.contents.folder, last_write.contents.folder)
            return self.purge_unused(name)
        return self._files.matches(
            last_write.contents.folder, ""
        ) + self.unused_folders(name)

    def _replace(
        self,
        df: DataFrame,
        name: str,
        last_write: WriteRecord | None,
        mode: str,
        contents: Contents,
        partitions: Sequence[str] = (),
        write_id: str | None = None,
    ) -> WriteRecord:
        staging_folder = self._files.new_folder(f"{contents.folder}.new")
        try:
            row_count, added = append_files(df, staging_folder, contents.layout)
        except Exception:
            self._files.discard(staging_folder)
            raise
        for partition in partitions:
            self._files.ensure_folder(f"{staging_folder}/{partition}")
        contents = replace(contents, schema=df.schema.toNullable()).including(added)
        suffix = staging_folder.removeprefix(contents.folder)
        write = WriteRecord.after(
            last_write, mode, row_count, contents, write_id=write_id, draft=suffix
        )
        return self._commit(name, last_write, write, added if mode == "merge" else None)

    def _commit(
        self,
        name: str,
        last_write: WriteRecord | None,
        write: WriteRecord,
        added: Sequence[Partition] | None,
    ) -> WriteRecord:
        """Commit a write whose data files are complete; `added=None` means all partitions."""
        table = self.qualify(name)
        is_catalog_current = (
            _table_exists(last_write)
            and self._own_versions.get(table) == last_write.version
        )
        self._history(name).announce(write)
        self._carry_out(name, write)
        if is_catalog_current and _same_catalog_entry(
            last_write.contents, write.contents
        ):
            self.register(name)
            sync_table_metadata(self.spark, table, write.contents, added)
        else:
            bind(self.spark, table, write.contents, added)
        return write

    def _carry_out(self, name: str, write: WriteRecord) -> None:
        """Apply a pending write by swapping in its staged table or partitions. Idempotent."""
        folder = write.contents.folder
        if write.draft and self._files.exists(staging_folder := folder + write.draft):
            self.purge_unused(name)
            for partition in (
                self._files.matches(staging_folder, "/*=*")
                if write.write_mode == "merge"
                else [""]
            ):
                subpath = partition and f"/{basename(partition)}"
                self._retire(folder + subpath, folder)
                self._files.move(staging_folder + subpath, folder + subpath)
            self._files.discard(staging_folder)
        self._history(name).confirm(write)
        self._own_versions[self.qualify(name)] = write.version

    def _settle(self, name: str) -> WriteRecord | None:
        """Complete or roll back any interrupted write, then return the latest write."""
        table = self.qualify(name)
        history = self._history(name)
        last_write = history.latest()
        is_interrupted = history.is_interrupted()
        if last_write and (
            is_interrupted or self._own_versions.get(table) != last_write.version
        ):
            self._files.disown(last_write.contents.folder)
        if is_interrupted and (pending := history.announced()):
            self._carry_out(name, pending)
            if _table_exists(pending):
                bind(self.spark, table, pending.contents)
            return pending
        if is_interrupted and _table_exists(last_write):
            folder = last_write.contents.folder
            depth = len(last_write.contents.layout.partition_by)
            orphan_files = self._files.matches(
                folder, f"{'/*' * depth}/{_next_append_prefix(last_write)}-*"
            )
            # Spark would otherwise commit the crashed job's completed tasks with the next job.
            for path in [*orphan_files, f"{folder}/_temporary"]:
                self._retire(path, folder)
            bind(self.spark, table, last_write.contents)
        return last_write

    def _retire(self, path: str, folder: str) -> None:
        if self._files.exists(path):
            self._files.move(path, unique_name(f"{folder}.old"))

    def _folder(
        self,
        name: str,
        last_write: WriteRecord | None,
        requested_folder: str | None = None,
    ) -> str:
        catalog, schema, table = self.qualify(name)
        parent = schema if catalog == DEFAULT_CATALOG else f"{catalog}.{schema}"
        default_folder = (
            last_write.contents.folder
            if last_write
            else f"{self.root}/{parent}/{table}"
        )
        folder = (
            self._files.qualify(requested_folder)
            if requested_folder
            else default_folder
        )
        if folder != default_folder and _table_exists(last_write):
            raise ValueError(
                f"{name} lies at {default_folder}; drop it before choosing another folder"
            )
        if (folder != default_folder or last_write is None) and self._files.matches(
            folder, "/*"
        ):
            raise ValueError(f"{folder} holds files that are not those of {name}")
        return folder

    def _history(self, name: str) -> History:
        log_folder = "/".join([self.root, "table-logs", *self.qualify(name)])
        return History(self._files, log_folder, self.root)

    def _require_free(
        self, name: str, last_write: WriteRecord | None
    ) -> WriteRecord | None:
        table = self.qualify(name)
        if _table_exists(last_write) or self.spark.catalog.tableExists(table.sql):
            raise ValueError(f"The name {table} is taken")
        return last_write


def _table_exists(last_write: WriteRecord | None) -> bool:
    return last_write is not None and last_write.write_mode != "drop"


def _next_append_prefix(last_write: WriteRecord) -> str:
    """Return the next append's file name prefix, used to find orphan files after a crash."""
    return f"v{last_write.version + 1}"


def _same_catalog_entry(before: Contents, after: Contents) -> bool:
    return (
        before.schema == after.schema
        and before.layout.properties == after.layout.properties
        and before.layout.shares_folder_with(after.layout)
    )
