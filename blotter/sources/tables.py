"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes before it writes, so a job that fails midway loses both the old
and the new data. Here every write goes to a new directory, and is then committed by a small numbered
manifest that lists the directories making up the table. A job that fails before the commit leaves the
table unchanged, and a job can read the table it is overwriting. The catalog entry is derived from the
manifest, so tables survive across sessions even without a persistent metastore.

Concurrent writers are not supported. Writes never delete files; see `Table.unused_paths` and `Table.expire`.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.session import new_scratch_path, get_shuffle_partitions
from blotter.sources import catalog
from blotter.sources.files import Folder
from blotter.sources.layouts import PLAIN, Layout, write_parquet

# Unless this is set, Spark starts one task per partition just to list a table's files.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# How long superseded files are retained for jobs still reading an earlier version.
RETENTION = timedelta(days=30)


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    `parts` maps each partition path ('' if unpartitioned) to its data directory. `note` holds
    writer-defined commit metadata, such as job progress, and is committed atomically with the data.
    """

    number: int
    schema: dict[str, Any]
    layout: Layout
    parts: dict[str, str]
    note: dict[str, Any]

    def partition_values(self, column: str) -> dict[str, str | None]:
        """Map each partition path to its string value for the partition `column`."""
        return {
            partition: catalog.partition_values(partition)[column]
            for partition in self.parts
        }

    def parts_without(self, column: str, values: Iterable[Any]) -> dict[str, str]:
        """Return `parts`, excluding partitions whose `column` value is in `values`."""
        excluded = {None if value is None else str(value) for value in values}
        value_by_path = self.partition_values(column)
        return {
            path: data_dir
            for path, data_dir in self.parts.items()
            if value_by_path[path] not in excluded
        }

    def only_adds_to(self, previous: Version) -> bool:
        """Return whether `previous` is non-empty and this version preserves its schema and all its partitions."""
        return (
            bool(previous.parts)
            and previous.schema == self.schema
            and previous.parts.items() <= self.parts.items()
        )


def _version_file(version_number: int) -> str:
    return f"{version_number:010d}.json"


class Table:
    """A versioned Parquet table registered as `name` and stored at `location`."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self._versions = Folder(spark, f"{location}/_versions")
        self.location = self._versions.uri.removesuffix("/_versions")
        self._latest: Version | None = None
        self._written: set[str] = set()

    def companion(self, suffix: str) -> Table:
        """Return a sibling table for a job's quarantined records or state."""
        return Table(self.spark, f"{self.name}_{suffix}", f"{self.location}_{suffix}")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if the table has never been written."""
        cached_version = self._latest.number if self._latest else 0
        is_latest = self._versions.has(
            _version_file(cached_version)
        ) and not self._versions.has(_version_file(cached_version + 1))
        if not is_latest and (manifests := self._versions.glob("*.json")):
            self._latest = self._read_version(manifests[-1])
        return self._latest

    def note(self) -> dict[str, Any]:
        """Return the latest version's commit metadata, or an empty dict if there is none."""
        version = self.current()
        return version.note if version else {}

    def data_folder(self) -> str:
        """Return the current Parquet data directory of an unpartitioned table."""
        return f"{self.location}/{self._existing().parts['']}"

    def register(self) -> str:
        """Register the latest version in the catalog if needed, and return the table's catalog name."""
        version = self._existing()
        if not self._is_registered(version):
            self._register(version)
        return self.name

    def read(self) -> DataFrame:
        """Read the latest version through the catalog."""
        return catalog.read_table(self.spark, self.register())

    def replace(
        self,
        df: DataFrame,
        layout: Layout = PLAIN,
        note: Mapping[str, Any] | None = None,
        audit: Callable[[], Mapping[str, Any]] | None = None,
    ) -> None:
        """Atomically overwrite the table with `df`.

        `audit` runs between the write and the commit. It can raise to abort the commit; otherwise
        its result is merged into the commit metadata, `note`.
        """
        previous = self.current()
        partitions = self._write(df, layout)
        audit_results = audit() if audit else {}
        self._commit(
            previous, df.schema, layout, partitions, {**(note or {}), **audit_results}
        )

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        values: Iterable[Any],
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions whose `column` value is in `values`, dropping any with no rows in `df`.

        Files in all other partitions are untouched. `df` may add new columns to the schema, which
        read as null from older files.
        """
        previous = self._existing()
        new_parts = self._write(df, previous.layout)
        self._extend(
            previous,
            previous.parts_without(column, values),
            new_parts,
            df.schema,
            previous.layout,
            note,
        )

    def rewrite_partitions(
        self, df: DataFrame, column: str, values: Iterable[Any]
    ) -> None:
        """Like `replace_partitions`, but for compaction: `df` must already be partitioned into the target files.

        The resulting data directories are listed under `compacted` in the commit metadata.
        """
        previous = self._existing()
        retained_parts = previous.parts_without(column, values)
        new_parts = self._write(df, previous.layout, rebalance=False)
        compacted = (
            set(retained_parts.values())
            .intersection(previous.note.get("compacted", ()))
            .union(new_parts.values())
        )
        self._extend(
            previous,
            retained_parts,
            new_parts,
            df.schema,
            previous.layout,
            {"compacted": sorted(compacted)},
        )

    def append(
        self, df: DataFrame, layout: Layout, note: Mapping[str, Any] | None = None
    ) -> None:
        """Append `df` as new partitions. `layout` must therefore also partition by a run or batch number."""
        previous = self.current()
        if previous and list(previous.layout.partition_by) != list(layout.partition_by):
            raise ValueError(
                f"{self.name} is not partitioned by {', '.join(layout.partition_by)}"
            )
        self._extend(
            previous,
            previous.parts if previous else {},
            self._write(df, layout),
            df.schema,
            layout,
            note,
        )

    def unused_paths(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List paths unreferenced for `retention`, including failed writes. No job may run longer than `retention`."""
        self._existing()
        root = Folder(self.spark, self.location)
        cutoff = time.time() - retention.total_seconds()
        manifests = self._versions.glob("*.json")
        expired_manifests = manifests[
            : max(len(self._versions.glob("*.json", older_than=cutoff)) - 1, 0)
        ]
        retained_versions = [
            self._read_version(name) for name in manifests[len(expired_manifests) :]
        ]
        layouts = {
            data_dir: version.layout
            for version in retained_versions
            for data_dir in version.parts.values()
        }
        referenced = {
            f"{data_dir}/{partition}".rstrip("/")
            for version in retained_versions
            for partition, data_dir in version.parts.items()
        }
        unused = [
            data_dir
            for data_dir in root.glob("data-*", older_than=cutoff)
            if data_dir not in layouts
        ]
        for data_dir, layout in layouts.items():
            pattern = "/".join(
                [data_dir, *(f"{column}=*" for column in layout.partition_by)]
            )
            unused += [path for path in root.glob(pattern) if path not in referenced]
        return [
            f"{self.location}/{path}"
            for path in [*unused, *(f"_versions/{name}" for name in expired_manifests)]
        ]

    def expire(self, retention: timedelta = RETENTION) -> list[str]:
        """Delete the `unused_paths` written by this instance, and return the rest for manual cleanup."""
        unused = self.unused_paths(retention)
        for path in self._written.intersection(unused):
            Folder(self.spark, path).remove()
        return [path for path in unused if path not in self._written]

    def _read_version(self, name: str) -> Version:
        fields = json.loads(self._versions.read_text(name))
        return Version(**{**fields, "layout": Layout(**fields["layout"])})

    def _existing(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(
                f"{self.name} has not been written to {self.location} yet"
            )
        return version

    def _write(
        self, df: DataFrame, layout: Layout, rebalance: bool = True
    ) -> dict[str, str]:
        data_dir = f"data-{uuid.uuid4().hex}"
        location = f"{self.location}/{data_dir}"
        write_parquet(df, location, layout, rebalance=rebalance)
        partitions = catalog.find_partitions(self.spark, location, layout.partition_by)
        self._written.update([location, *partitions.values()])
        return dict.fromkeys(partitions if layout.partition_by else [""], data_dir)

    def _extend(
        self,
        previous: Version | None,
        retained_parts: Mapping[str, str],
        new_parts: Mapping[str, str],
        new_schema: StructType,
        layout: Layout,
        note: Mapping[str, Any] | None,
    ) -> None:
        if conflicts := sorted(retained_parts.keys() & new_parts.keys()):
            raise ValueError(
                f"New rows of {self.name} would hide stored ones in {conflicts}"
            )
        old_schema = StructType.fromJson(previous.schema) if previous else StructType()
        merged_schema = StructType(
            [
                *old_schema,
                *(field for field in new_schema if field.name not in old_schema.names),
            ]
        )
        note = {**(previous.note if previous else {}), **(note or {})}
        self._commit(
            previous, merged_schema, layout, {**retained_parts, **new_parts}, note
        )

    def _commit(
        self,
        previous: Version | None,
        schema: StructType,
        layout: Layout,
        partitions: dict[str, str],
        note: dict[str, Any],
    ) -> None:
        version = Version(
            previous.number + 1 if previous else 1,
            schema.jsonValue(),
            layout,
            partitions,
            note,
        )
        self._versions.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._latest = version
        self._register(version, previous)

    def _label(self, version: Version) -> str:
        return f"Version {version.number} of {self.location}"

    def _is_registered(self, version: Version) -> bool:
        name = catalog.quote_name(self.name)
        spark_catalog = self.spark.catalog
        return spark_catalog.tableExists(name) and spark_catalog.getTable(
            name
        ).description == self._label(version)

    def _register(self, version: Version, previous: Version | None = None) -> None:
        """Register `version` in the catalog. Appends add partitions; any other change replaces the entry."""
        locations = {
            partition: f"{self.location}/{data_dir}/{partition}"
            for partition, data_dir in version.parts.items()
        }
        if (
            previous
            and version.only_adds_to(previous)
            and self._is_registered(previous)
        ):
            new_locations = {
                partition: location
                for partition, location in locations.items()
                if partition not in previous.parts
            }
            catalog.add_partitions(self.spark, self.name, new_locations)
            catalog.set_comment(self.spark, self.name, self._label(version))
            return
        catalog.create_external_table(
            self.spark,
            self.name,
            locations.pop("", self.location),
            StructType.fromJson(version.schema),
            version.layout.partition_by,
            locations,
            self._label(version),
        )


class Warehouse:
    """A database whose tables are stored in subdirectories of `root`.

    Creating an instance sets `LISTING_PARALLELISM_KEY` for the session if it is not already set.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "blotter"):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.database = database
        if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(
                LISTING_PARALLELISM_KEY,
                max(
                    spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
                ),
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {catalog.quote_name(database)} "
            f"LOCATION {catalog.quote_sql_string(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory for a one-off run."""
        return cls(spark, new_scratch_path(spark), f"scratch_{uuid.uuid4().hex}")

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of the table `name`."""
        return f"{self.database}.{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the table `name`, which need not exist yet."""
        return Table(self.spark, self.qualified(name), f"{self.root}/{name}")

    def tables(self) -> list[Table]:
        """List all tables that have a committed version."""
        names = [
            path.partition("/")[0]
            for path in Folder(self.spark, self.root).glob("*/_versions")
        ]
        return [table for table in map(self.table, names) if table.current()]
