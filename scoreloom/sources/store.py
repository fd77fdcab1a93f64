"""Versioned storage for named outputs, with atomic commits.

Each change to an output is written as Parquet to a new directory ``<root>/<name>/v<number>``. A small
manifest, written last, commits the version and lists the directories that now make up the output.
Readers use the latest manifest, so they never see partial writes from an interrupted job. Previous
versions are never deleted and serve as an audit trail. Each output supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.sources.csv_tables import write_csv_table
from scoreloom.sources.folder import Folder
from scoreloom.sources.workspace import new_scratch_path

MAX_UNMERGED_UPSERTS = 16
APPENDS_PER_MERGE = 16

_SMALL_WRITERS = 8
_MANIFEST = "_manifest.json"
_VERSION_NAME = "v{:09d}"
_VERSION_PATTERN = re.compile(r"v[0-9]{9}")


class MissingInputError(RuntimeError):
    """Raised when a job's input does not exist or is empty."""


@dataclass
class _Manifest:
    schema: dict | None = None
    versions: list[str] = field(default_factory=list)
    partitions: dict[str, str] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    appends: int = 0


def _count_folders_to_compact(appends: int) -> int:
    """Return how many of the latest version directories to compact after ``appends`` appends.

    Compaction cascades when merging one tier fills the next.
    """
    folder_count = 1
    while appends and appends % APPENDS_PER_MERGE == 0:
        folder_count = folder_count + APPENDS_PER_MERGE - 1
        appends = appends // APPENDS_PER_MERGE
    return folder_count


class Store:
    """A collection of versioned outputs under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._last_seen: dict[str, int] = {}

    @classmethod
    def for_job(cls, spark: SparkSession, output_dir: str | None, job: str) -> Store:
        """Return a store rooted at ``output_dir``, defaulting to a new scratch path."""
        return cls(spark, output_dir or new_scratch_path(spark, job))

    def __truediv__(self, name: str) -> Store:
        return Store(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root.path}/{name}"

    def version(self, name: str) -> str | None:
        """Return the latest committed version of an output, or ``None`` if there is none."""
        versions_desc = map(
            _VERSION_NAME.format, range(self._last_started(name), 0, -1)
        )
        return next(
            (
                version
                for version in versions_desc
                if (self.root / f"{name}/{version}/{_MANIFEST}").exists()
            ),
            None,
        )

    def has(self, name: str) -> bool:
        return self.version(name) is not None

    def notes(self, name: str) -> dict:
        """Return the metadata committed with an output, or an empty dict if the output does not exist."""
        return self._current(name).notes

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table, using the schema recorded in its manifest."""
        manifest = self._current(name)
        if manifest.schema is None:
            raise MissingInputError(f"No table is published at {self.path(name)}")
        return self._rows(name, manifest)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        small: bool = False,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files.

        Partitioned writes are rebalanced across tasks by size. A ``small`` table is instead repartitioned
        across a fixed number of tasks, because file creation dominates its write time.
        """
        version = self._write_files(name, df, partition_by, small)
        manifest = _Manifest(df.schema.jsonValue(), [version])
        if partition_by:
            manifest.partitions = self._partitions(name, version)
        self._publish(name, version, manifest)
        return self._rows(name, manifest)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        version = self._write_files(name, df, partition_by)
        partition_versions = self._current(name).partitions | self._partitions(
            name, version
        )
        versions = sorted({version, *partition_versions.values()})
        self._publish(
            name,
            version,
            _Manifest(df.schema.jsonValue(), versions, partition_versions),
        )

    def append(self, name: str, df: DataFrame, notes: dict) -> None:
        """Append rows to a table, committing them atomically with the ``notes`` metadata.

        Tiered compaction merges directories that hold the same number of appends, so both the number of
        directories read and the write amplification grow only logarithmically with the number of appends.
        """
        manifest = self._current(name)
        base_versions = manifest.versions
        num_to_compact = _count_folders_to_compact(manifest.appends)
        if num_to_compact > 1:
            recent_df = self._rows(
                name, _Manifest(manifest.schema, base_versions[-num_to_compact:])
            )
            base_versions = [
                *base_versions[:-num_to_compact],
                self._write_files(name, recent_df),
            ]
        self._extend(name, df, base_versions, notes=notes, appends=manifest.appends + 1)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], notes: dict
    ) -> None:
        """Upsert rows, replacing existing rows that have the same ``keys``.

        Only the changed rows are written (merge-on-read). Once ``MAX_UNMERGED_UPSERTS`` versions
        accumulate, they are compacted to keep reads cheap.
        """
        manifest = self._current(name)
        base_versions = manifest.versions
        if len(base_versions) >= MAX_UNMERGED_UPSERTS:
            base_versions = [self._write_files(name, self._rows(name, manifest))]
        self._extend(name, df, base_versions, keys=list(keys), notes=notes)

    def write_notes(self, name: str, notes: dict) -> None:
        """Commit a metadata-only output, such as fitted parameters."""
        self._publish(name, self._next_version(name), _Manifest(notes=notes))

    def export_csv(self, name: str) -> str:
        """Export a table's current snapshot to a new directory of CSV files and return its path."""
        with self.publishing(
            f"csv/{name}", {"version": self.version(name)}
        ) as export_dir:
            write_csv_table(self.read(name), export_dir)
        return export_dir

    @contextmanager
    def publishing(self, name: str, notes: dict) -> Iterator[str]:
        """Yield a new version's path for the caller to write to, and commit the version on success."""
        version = self._next_version(name)
        yield self.path(f"{name}/{version}")
        self._publish(name, version, _Manifest(notes=notes))

    def _extend(
        self, name: str, df: DataFrame, base_versions: list[str], **manifest_fields
    ) -> None:
        version = self._write_files(name, df)
        self._publish(
            name,
            version,
            _Manifest(
                df.schema.jsonValue(), [*base_versions, version], **manifest_fields
            ),
        )

    def _last_started(self, name: str) -> int:
        """Return the highest version number in use, committed or not.

        The directory is listed only once, because a streaming job adds a version for every micro-batch.
        """
        max_version = self._last_seen.get(name)
        if max_version is None:
            max_version = max(
                (
                    int(entry[1:])
                    for entry in (self.root / name).names()
                    if _VERSION_PATTERN.fullmatch(entry)
                ),
                default=0,
            )
        while (self.root / f"{name}/{_VERSION_NAME.format(max_version + 1)}").exists():
            max_version += 1
        self._last_seen[name] = max_version
        return max_version

    def _next_version(self, name: str) -> str:
        return _VERSION_NAME.format(self._last_started(name) + 1)

    def _current(self, name: str) -> _Manifest:
        version = self.version(name)
        if version is None:
            return _Manifest()
        return _Manifest(
            **json.loads(self.root.read_text(f"{name}/{version}/{_MANIFEST}"))
        )

    def _publish(self, name: str, version: str, manifest: _Manifest) -> None:
        self.root.write_text(
            f"{name}/{version}/{_MANIFEST}", json.dumps(asdict(manifest))
        )

    def _write_files(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        small: bool = False,
    ) -> str:
        version = self._next_version(name)
        if partition_by:
            df = (
                df.repartition(_SMALL_WRITERS, partition_by)
                if small
                else df.hint("rebalance", partition_by)
            )
        df.write.parquet(self.path(f"{name}/{version}"), partitionBy=partition_by)
        return version

    def _partitions(self, name: str, version: str) -> dict[str, str]:
        return {
            entry: version
            for entry in (self.root / f"{name}/{version}").names()
            if "=" in entry
        }

    def _rows(self, name: str, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if manifest.partitions and len(manifest.versions) > 1:
            return self._partition_rows(name, manifest.partitions, schema)
        df = self.spark.read.schema(schema).parquet(
            *[self.path(f"{name}/{version}") for version in manifest.versions]
        )
        if manifest.keys and len(manifest.versions) > 1:
            dedup_window = Window.partitionBy(*manifest.keys).orderBy(F.desc("_file"))
            df = df.withColumn("_file", F.col("_metadata.file_path"))
            return (
                df.withColumn("_age", F.row_number().over(dedup_window))
                .filter("_age = 1")
                .drop("_file", "_age")
            )
        return df.select(*schema.names) if manifest.partitions else df

    def _partition_rows(
        self, name: str, partition_versions: dict[str, str], schema: StructType
    ) -> DataFrame:
        version_dfs = []
        for version in sorted(set(partition_versions.values())):
            base_path = self.path(f"{name}/{version}")
            paths = [
                f"{base_path}/{partition}"
                for partition, active_version in partition_versions.items()
                if active_version == version
            ]
            version_dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        return reduce(DataFrame.unionByName, version_dfs).select(*schema.names)
