"""Versioned storage with atomic publishing.

Each version is written to its own folder and then published by creating an empty marker file. Nothing is
renamed or overwritten, so this is safe on object stores, and a new version can be computed from the previous
one. Versions from earlier runs are never deleted; expire them with a storage lifecycle policy.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabrisk.events import log_event
from tabrisk.folders import Folder, join_path

_CLAIMED, _PUBLISHED = "_CLAIMED", "_PUBLISHED"
_DOCUMENT_FILE = "document.json"
_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")


def _format_version(version: int) -> str:
    return f"v{version:06d}"


class VersionedFolder:
    """A folder that stores numbered versions of arbitrary content."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._published_here: list[int] = []

    def _claimed(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self._folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def _is_published(self, version: int) -> bool:
        return self._folder.contains(_format_version(version), _PUBLISHED)

    def _content_path(self, version: int) -> str:
        return join_path(self._folder.path, _format_version(version), "content")

    def latest(self) -> int | None:
        """Return the latest published version number, or None if nothing has been published."""
        return next(filter(self._is_published, reversed(self._claimed())), None)

    def path_of(self, version: int | None = None) -> str:
        """Return the content path of a published version (the latest by default)."""
        resolved_version = self.latest() if version is None else version
        if resolved_version is None or not self._is_published(resolved_version):
            raise FileNotFoundError(
                f"{self._folder.path} has no published version {version or 'yet'}"
            )
        return self._content_path(resolved_version)

    def publish(self, write_fn: Callable[[str], None]) -> int:
        """Call ``write_fn`` with a new path and, if it succeeds, publish the output as the latest version.

        A failed attempt's version number is never reused, so its straggler tasks cannot corrupt a later version.
        """
        version = max(self._claimed(), default=0) + 1
        while not self._folder.mark(_format_version(version), _CLAIMED):
            version += 1
        write_fn(self._content_path(version))
        self._folder.mark(_format_version(version), _PUBLISHED)
        self._published_here.append(version)
        log_event("version_published", path=self._folder.path, version=version)
        return version

    def retire_own_versions(self, keep: int) -> None:
        """Delete versions published by this instance, retaining the latest ``keep`` (at least one)."""
        while len(self._published_here) > max(keep, 1):
            self._folder.remove(_format_version(self._published_here.pop(0)))


class VersionedTable(VersionedFolder):
    """A versioned Parquet table with snapshot isolation for readers."""

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table (the latest by default)."""
        return self.spark.read.parquet(self.path_of(version))

    def replace(self, rows: DataFrame) -> int:
        """Publish ``rows`` as a new version. It is safe to derive ``rows`` from this table."""
        return self.publish(rows.write.parquet)


class VersionedDocument(VersionedFolder):
    """A small JSON document with version history."""

    def read(self, version: int | None = None) -> dict:
        """Read a version of the document (the latest by default)."""
        return Folder(self.spark, self.path_of(version)).read_json(_DOCUMENT_FILE)

    def replace(self, document: dict) -> int:
        """Publish ``document`` as a new version."""
        return self.publish(
            lambda path: Folder(self.spark, path).write_json(_DOCUMENT_FILE, document)
        )

    def update(self, changes: dict) -> int:
        """Merge ``changes`` into the latest document, if any, and publish the result as a new version."""
        return self.replace((self.read() if self.latest() else {}) | changes)
