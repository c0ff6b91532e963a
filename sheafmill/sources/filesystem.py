"""File operations that DataFrame writers do not provide, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

from sheafmill.sources.names import unique_name


class FileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration.

    An instance can delete only folders it owns: those allocated by `new_folder` and their
    subfolders. Ownership is preserved when the instance moves them.
    """

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._call("makeQualified", path).toString()

    def resolve(self, path: str) -> str:
        """Resolve an existing path to its physical location, following any mount table."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        return self._call("resolvePath", self.qualify(path)).toString()

    def exists(self, path: str) -> bool:
        return self._call("exists", path)

    def ensure_folder(self, path: str) -> None:
        self._call("mkdirs", path)

    def matches(self, prefix: str, pattern: str) -> list[str]:
        """Return the sorted paths matching the literal `prefix` followed by a glob pattern."""
        statuses = self._call(
            "globStatus", re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", prefix) + pattern
        )
        return [status.getPath().toString() for status in statuses or ()]

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder to a path that does not exist yet."""
        if self.exists(destination):
            raise FileExistsError(destination)
        self.ensure_folder(destination.rpartition("/")[0])
        if not self._call("rename", source, self._path(destination)):
            raise OSError(f"Could not move {source} to {destination}")
        if any(
            _is_within_folder(source, owned_folder)
            for owned_folder in self._own_folders
        ):
            self._own_folders.add(destination)
        self.disown(source)

    def new_folder(self, prefix: str) -> str:
        """Return a unique path starting with `prefix` and mark it as owned by this instance."""
        folder = unique_name(prefix)
        self._own_folders.add(folder)
        return folder

    def disown(self, folder: str) -> None:
        """Release ownership of a folder and its subfolders so that `discard` skips them."""
        self._own_folders = {
            path for path in self._own_folders if not _is_within_folder(path, folder)
        }

    def discard(self, folder: str) -> bool:
        """Delete a folder if this instance owns it, and return whether it was owned."""
        if is_owned := folder in self._own_folders:
            self.disown(folder)
            self._call("delete", folder, True)
        return is_owned

    def read_text(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._call("open", path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._call("create", path)) as stream:
            stream.write(text.encode())

    def _call(self, method: str, path: str, *args):
        hadoop_path = self._path(path)
        return getattr(hadoop_path.getFileSystem(self._configuration), method)(
            hadoop_path, *args
        )


def _is_within_folder(path: str, folder: str) -> bool:
    return f"{path}/".startswith(f"{folder}/")
