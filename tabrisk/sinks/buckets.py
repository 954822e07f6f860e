"""A versioned Parquet table, hash-bucketed by key so that updates rewrite only the affected buckets.

Each version's folder contains the buckets it rewrote and a small manifest that maps every bucket to the
version storing its current files. Readers resolve a single manifest, so they always see a consistent snapshot.
A version's folder can be expired once no retained manifest references it.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.folders import Folder, join_path
from tabrisk.functions.columns import column
from tabrisk.session import shuffle_partitions
from tabrisk.sinks.versions import VersionedFolder

_CONTENTS, _BUCKET = "contents.json", "key_bucket"


def _bucket_id(manifest: dict) -> Column:
    """Return the bucket ID. The key is cast to string because equal int and bigint values hash differently."""
    return F.pmod(
        F.xxhash64(column(manifest["key"]).cast("string")), manifest["buckets"]
    ).alias(_BUCKET)


class BucketedTable(VersionedFolder):
    """A table with one row per key and snapshot isolation for readers. Assumes a single writer."""

    def _contents(self, version: int | None = None) -> dict:
        """Load a version's manifest: ``key``, ``buckets``, ``schema`` and ``holds`` (bucket -> version storing it)."""
        version = self.latest() if version is None else version
        manifest = Folder(self.spark, self.path_of(version)).read_json(_CONTENTS)
        return manifest | {
            "holds": {
                int(bucket): data_version or version
                for bucket, data_version in manifest["holds"].items()
            }
        }

    def read(
        self, version: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default). If ``buckets`` is given, scan only those buckets."""
        manifest = self._contents(version)
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            join_path(self._content_path(data_version), "rows", f"{_BUCKET}={bucket}")
            for bucket, data_version in manifest["holds"].items()
            if buckets is None or bucket in buckets
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``df`` hash to."""
        return {
            row[0]
            for row in df.select(_bucket_id(self._contents())).distinct().collect()
        }

    def create(self, df: DataFrame, key_col: str, buckets: int | None = None) -> int:
        """Create or replace the table with ``df``. The bucket count defaults to the number of shuffle partitions.

        Set ``buckets`` high enough to keep each bucket within a few hundred megabytes.
        """
        buckets = buckets or shuffle_partitions(self.spark)
        return self._publish_buckets(
            df, {"key": key_col, "buckets": buckets, "holds": {}}
        )

    def replace_buckets(self, buckets: Collection[int], df: DataFrame) -> int:
        """Replace only the given ``buckets`` with ``df``. Every key in ``df`` must hash to one of them."""
        manifest = self._contents()
        unchanged = {
            bucket: version
            for bucket, version in manifest["holds"].items()
            if bucket not in buckets
        }
        return self._publish_buckets(df, manifest | {"holds": unchanged})

    def _publish_buckets(self, df: DataFrame, manifest: dict) -> int:
        def write_version(path: str) -> None:
            data_dir = Folder(self.spark, join_path(path, "rows"))
            df.select("*", _bucket_id(manifest)).hint(
                "rebalance", _BUCKET
            ).write.parquet(data_dir.path, None, _BUCKET)
            # The new version number is not known here, so it is stored as null and resolved on read.
            written_buckets = dict.fromkeys(
                int(name.removeprefix(f"{_BUCKET}=")) for name in data_dir.names()
            )
            if written_buckets.keys() & manifest["holds"].keys():
                raise ValueError(
                    "Some rows belong to buckets that are not being replaced"
                )
            updates = {
                "schema": df.schema.jsonValue(),
                "holds": manifest["holds"] | written_buckets,
            }
            Folder(self.spark, path).write_json(_CONTENTS, manifest | updates)

        return self.publish(write_version)
