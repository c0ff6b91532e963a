"""A table's audit log, stored as one small JSON file per committed write."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheafmill.sources.filesystem import FileSystem
from sheafmill.sources.folders import Contents, Layout, Partition

HISTORY_SCHEMA = "version bigint, write_mode string, rows_written bigint, written_at timestamp, write_id string"


@dataclass(frozen=True)
class WriteRecord:
    """Metadata for a single write and the resulting table state.

    `since` is the version of the most recent drop. `draft` is the name suffix of the staging
    folder written next to the table's folder, if any.
    """

    version: int
    write_mode: str
    rows_written: int
    written_at: str
    contents: Contents
    since: int
    write_id: str | None = None
    draft: str | None = None

    @classmethod
    def after(
        cls,
        previous: Self | None,
        mode: str,
        row_count: int,
        contents: Contents,
        **kwargs,
    ) -> Self:
        """Create the next version's record, with a timestamp no earlier than the previous one."""
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        if previous is None:
            return cls(0, mode, row_count, now, contents, 0, **kwargs)
        since = previous.version + 1 if mode == "drop" else previous.since
        return cls(
            previous.version + 1,
            mode,
            row_count,
            max(now, previous.written_at),
            contents,
            since,
            **kwargs,
        )


class History:
    """A table's write log, stored as `<metadata_folder>/history/<version>.json`.

    Lookups never list the whole log. Folders under `root` are stored as relative paths so that a
    copy of the root is self-contained.
    """

    def __init__(self, files: FileSystem, metadata_folder: str, root: str):
        self._files = files
        self._home = metadata_folder
        self._root = f"{root}/"
        self._pending = f"{metadata_folder}/pending.json"

    def latest(self) -> WriteRecord | None:
        upper_bound = 0
        while not self._is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        count = bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=self._is_missing
        )
        return self._load(self._record(count - 1)) if count else None

    def with_id(self, write_id: str) -> WriteRecord | None:
        version = self._files.read_text(f"{self._home}/ids/{write_id}")
        record = self._load(self._record(int(version))) if version else None
        return record if record and record.write_id == write_id else None

    def is_interrupted(self) -> bool:
        """Return whether a write started modifying the table but was not committed."""
        return self._files.exists(self._pending)

    def announced(self) -> WriteRecord | None:
        """Return the uncommitted write's record if all its rows were written, otherwise None."""
        return self._load(self._pending)

    def begin(self) -> None:
        self._files.write_text(self._pending, "")

    def announce(self, record: WriteRecord) -> None:
        if record.write_id:
            self._files.write_text(
                f"{self._home}/ids/{record.write_id}", str(record.version)
            )
        fields = asdict(record)
        fields["contents"]["folder"] = record.contents.folder.replace(
            self._root, "./", 1
        )
        self._files.write_text(
            self._pending, json.dumps(fields, default=StructType.jsonValue)
        )

    def confirm(self, record: WriteRecord) -> None:
        self._files.move(self._pending, self._record(record.version))

    def read(self, spark: SparkSession) -> DataFrame:
        if self._is_missing(0):
            raise LookupError(f"No write is recorded in {self._home}")
        return spark.read.schema(HISTORY_SCHEMA).json(f"{self._home}/history")

    def _record(self, version: int) -> str:
        return f"{self._home}/history/{version:010d}.json"

    def _is_missing(self, version: int) -> bool:
        return not self._files.exists(self._record(version))

    def _load(self, path: str) -> WriteRecord | None:
        if not (text := self._files.read_text(path)):
            return None
        fields = json.loads(text)
        folder, schema, layout, aliased = fields["contents"].values()
        fields["contents"] = Contents(
            self._root + folder[2:] if folder.startswith("./") else folder,
            StructType.fromJson(schema),
            Layout(**layout),
            [Partition(*map(tuple, partition)) for partition in aliased],
        )
        return WriteRecord(**fields)
