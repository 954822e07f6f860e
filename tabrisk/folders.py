"""Directory operations on any Hadoop-compatible file system."""

import json
from contextlib import closing

from pyspark.sql import SparkSession


def require_path(path: str) -> str:
    """Return ``path``, raising ``ValueError`` if it is blank."""
    if not path or not path.strip():
        raise ValueError("The path must not be empty")
    return path


def join_path(path: str, *parts: str) -> str:
    """Append ``parts`` to ``path``. Unlike ``pathlib``, this preserves the URI scheme."""
    return "/".join([require_path(path).rstrip("/"), *parts])


class Folder:
    """A directory on the Hadoop file system resolved from its path. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = require_path(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, *parts: str):
        return self._hadoop_path(join_path(self.path, *parts))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._entry())

    def contains(self, *parts: str) -> bool:
        """Return whether the relative path formed by ``parts`` exists in this directory."""
        return self._fs.exists(self._entry(*parts))

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, matching how Spark reports input files."""
        return self._fs.makeQualified(self._entry()).toUri().toString()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding marker and hidden files."""
        statuses = self._fs.listStatus(self._entry()) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._entry())

    def mark(self, *parts: str) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._fs.createNewFile(self._entry(*parts))

    def write_json(self, name: str, document: dict) -> None:
        """Write a small JSON file, failing if it already exists."""
        with closing(self._fs.create(self._entry(name), False)) as file:
            file.write(json.dumps(document).encode())

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        with closing(self._fs.open(self._entry(name))) as file:
            return json.loads(file.readAllBytes())

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move an entry to a directory on the same file system, optionally renaming it."""
        if not self._fs.rename(self._entry(name), target._entry(new_name or name)):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only delete entries they created in the current run."""
        self._fs.delete(self._entry(name), True)
