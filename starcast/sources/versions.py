"""Versioned storage that persists results between runs as numbered, immutable subdirectories.

A version is committed only once its marker file exists, and the marker is written last. Partial
output from a failed job is therefore invisible to readers, and no write ever deletes earlier data.
Concurrent writers to the same directory are not supported.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starcast.operators.skew import lookup
from starcast.session import get_shuffle_partitions
from starcast.sources.storage import exists, list_directory, read_text, write_text

_COMMIT_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{9})-(.+)")

# Stored tables are mostly IDs, which do not shrink under codecs that lack entropy coding.
_COMPRESSION = "zstd"


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def exists(self) -> bool:
        return any(self.complete())

    def complete(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (
            version
            for version in self._begun()
            if exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")
        )

    def newest(self) -> Version:
        for version in self.complete():
            return version
        raise FileNotFoundError(f"nothing has been finished in {self.folder}")

    def note(self, version: Version) -> str:
        return read_text(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    @contextmanager
    def writing(self, label: str, metadata: str = "") -> Iterator[str]:
        """Yield the path of a new version, and commit it with ``metadata`` if the block succeeds."""
        path = self._next_path(label)
        yield path
        write_text(self.spark, f"{path}/{_COMMIT_MARKER}", metadata)

    def record(self, label: str, metadata: str) -> None:
        """Commit a metadata-only version."""
        write_text(self.spark, f"{self._next_path(label)}/{_COMMIT_MARKER}", metadata)

    def _next_path(self, label: str) -> str:
        number = max((version.number for version in self._begun()), default=0) + 1
        return f"{self.folder}/v{number:09d}-{label}"

    def _begun(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch,
                reversed(list_directory(self.spark, self.folder)),
            ),
        )
        return [
            Version(int(match[1]), match[2], f"{self.folder}/{match[0]}")
            for match in matches
        ]


class SnapshotTable(VersionStore):
    """A Parquet table in which each write is a full snapshot."""

    def replace(self, df: DataFrame) -> None:
        self._write(df, "whole")

    def read(self) -> DataFrame:
        return self._scan(self.newest())

    def _write(self, df: DataFrame, label: str) -> None:
        with self.writing(label, df.schema.json()) as path:
            df.write.option("compression", _COMPRESSION).parquet(path)

    def _scan(self, version: Version) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(json.loads(self.note(version)))
        ).parquet(version.path)


class _BucketedTable(SnapshotTable, ABC):
    """A full snapshot bucketed by ``key``, plus the small delta versions written after it.

    After ``max_changes`` deltas, the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, folder)
        self.key = list(key)
        self._max_changes = max_changes

    def replace(self, df: DataFrame) -> None:
        n_buckets = get_shuffle_partitions(self.spark)
        bucketed_df = df.withColumn("_bucket", self._bucket(n_buckets)).hint(
            "rebalance", "_bucket"
        )
        with self.writing(
            "whole",
            json.dumps(bucketed_df.schema.jsonValue() | {"n_buckets": n_buckets}),
        ) as path:
            bucketed_df.write.option("compression", _COMPRESSION).partitionBy(
                "_bucket"
            ).parquet(path)

    def read(self) -> DataFrame:
        return self._combined(
            {version: self._scan(version).drop("_bucket") for version in self._live()}
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return stored rows whose key is in ``keys_df``, with bucket pruning. ``keys_df`` should be cheap to scan."""
        return lookup(
            self.buckets_of(keys_df),
            keys_df.select(*self.key).distinct(),
            self.key,
            "left_semi",
        )

    def buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Return a bucket-pruned superset of :meth:`matching`, for callers that join it to ``keys_df`` anyway."""
        scans = {version: self._scan(version) for version in self._live()}
        base_version = min(scans)
        if n_buckets := json.loads(self.note(base_version)).get("n_buckets"):
            bucket_ids = [
                bucket
                for (bucket,) in keys_df.select(self._bucket(n_buckets))
                .distinct()
                .collect()
            ]
            scans[base_version] = (
                scans[base_version]
                .filter(col("_bucket").isin(bucket_ids))
                .drop("_bucket")
            )
        return self._combined(scans)

    @abstractmethod
    def _combined(self, scans: dict[Version, DataFrame]) -> DataFrame:
        """Merge the scans of the live versions, given newest first, into the table's current rows."""

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(n_buckets)).cast("int")

    def _live(self) -> list[Version]:
        """Return the committed versions back to and including the latest snapshot, newest first."""
        live_versions = []
        for version in self.complete():
            live_versions.append(version)
            if version.label == "whole":
                break
        return live_versions or [self.newest()]


class BatchLog(_BucketedTable):
    """An append-only streaming sink. A replayed micro-batch supersedes its previous attempt."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        live_versions = self._live() if self.exists() else []
        # Compact only when a new batch arrives, since until then the previous one may still be replayed.
        if (
            len(live_versions) > self._max_changes
            and live_versions[0].label != f"batch-{batch_id}"
        ):
            self.replace(self.read())
        self._write(df, f"batch-{batch_id}")

    def _combined(self, scans: dict[Version, DataFrame]) -> DataFrame:
        latest_attempts = {version.label: scans[version] for version in reversed(scans)}
        return reduce(DataFrame.unionByName, latest_attempts.values())


class KeyedTable(_BucketedTable):
    """A merge-on-read table: upserted rows replace all stored rows with the same key, which must not be null.

    An upsert writes only the given rows, and reads merge them with the latest snapshot.
    """

    def replace_unshuffled(self, df: DataFrame) -> None:
        """Write a snapshot with its existing partitioning. This avoids a shuffle but prevents bucket pruning."""
        self._write(df, "whole")

    def upsert(self, df: DataFrame) -> None:
        n_live_versions = len(self._live()) if self.exists() else 0
        self._write(df, "changes" if n_live_versions else "whole")
        if n_live_versions >= self._max_changes:
            self.replace(self.read())

    def _combined(self, scans: dict[Version, DataFrame]) -> DataFrame:
        *deltas, snapshot_df = (
            scan.withColumn("_version", lit(version.number))
            for version, scan in scans.items()
        )
        if not deltas:
            return snapshot_df.drop("_version")
        changes_df = reduce(DataFrame.unionByName, deltas)
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_newest")
        )
        joined_df = lookup(
            snapshot_df.unionByName(changes_df), latest_versions_df, self.key
        )
        return (
            joined_df.filter("_newest IS NULL OR _version = _newest")
            .select(*snapshot_df.columns)
            .drop("_version")
        )
