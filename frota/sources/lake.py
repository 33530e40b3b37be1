"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so a failed job leaves nothing
to read. Here every write goes to a new directory and is then committed by publishing a manifest
that lists the table's current directories::

    <root>/<namespace>/<table>/_data/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/<namespace>/<table>/_versions/<number>.json

Readers see either the old version or the new one, never a mix, and data is never deleted. Each
table supports one writer at a time. Every version is also registered in the Spark catalog under
the table's name. Spark readers skip ``_data``, so reading the table directory directly fails
instead of mixing versions.
"""

import dataclasses
import json
import re
import uuid
from collections.abc import Iterable, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frota.sources import catalog
from frota.sources.filesystem import FileSystem, escape_glob
from frota.sources.scratch import new_scratch_path, create_small_dataframe

CommitMarkers = Mapping[str, str | int | list[int]]


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """The manifest of a committed table version.

    ``marks`` holds commit markers that track a writer's progress, such as the last micro-batch.
    They are committed atomically with the data, so the two stay consistent after a crash.
    """

    number: int
    schema: dict
    partition_by: str | None
    folders: list[str]
    marks: dict

    def folders_of(self, values: Iterable[date | int | str]) -> list[str]:
        """Return the directories for the given partition values."""
        partition_names = {f"{self.partition_by}={value}" for value in values}
        return [
            folder
            for folder in self.folders
            if folder.partition("/")[2] in partition_names
        ]


class Lake:
    """A collection of tables under one root directory, addressed as ``namespace.table``."""

    def __init__(self, spark: SparkSession, root: str, in_catalog: bool = True):
        self.spark, self.in_catalog = spark, in_catalog
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    @classmethod
    def open(cls, spark: SparkSession, location: "Lake | str | None") -> "Lake":
        """Open the lake at ``location``, defaulting to a scratch lake outside the catalog."""
        if isinstance(location, Lake):
            return location
        return cls(
            spark,
            location or new_scratch_path(spark, "lake"),
            in_catalog=bool(location),
        )

    def path(self, name: str) -> str:
        """Return the directory of a namespace or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def create_namespaces(self, *namespaces: str) -> None:
        for namespace in namespaces:
            self.files.make_folder(self.path(namespace))

    def tables(self) -> list[str]:
        """Return the names of all tables with a committed version."""
        names = (
            f"{namespace}.{table}"
            for namespace in self.files.children(self.root)
            for table in self.files.children(self.path(namespace))
        )
        return sorted(filter(self.exists, names))

    def version(self, table: str) -> TableVersion | None:
        """Return the latest version, or None if the table does not exist.

        Version numbers are contiguous, so an exponential search avoids a directory listing.
        """
        number, step = 0, 1
        while step:
            if self.files.exists(self._listing(table, number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return None
        return TableVersion(
            **json.loads(self.files.read_text(self._listing(table, number)))
        )

    def exists(self, table: str) -> bool:
        return self.version(table) is not None

    def marks(self, table: str) -> CommitMarkers:
        """Return the latest commit markers, or an empty mapping if the table does not exist."""
        version = self.version(table)
        return version.marks if version else {}

    def has_marks(self, table: str, marks: CommitMarkers) -> bool:
        """Return whether the write identified by these markers has been committed."""
        return marks.items() <= self.marks(table).items()

    def read(self, table: str) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        return self._scan(table, self._published(table))

    def read_partitions(
        self, table: str, values: Iterable[date | int | str]
    ) -> DataFrame:
        """Read the given partitions without listing any other directories."""
        version = self._published(table)
        return self._scan(
            table, dataclasses.replace(version, folders=version.folders_of(values))
        )

    def read_last_partition(self, table: str) -> DataFrame:
        """Read the latest partition of a date-partitioned table."""
        dates = {folder.rpartition("=")[2] for folder in self._published(table).folders}
        return self.read_partitions(
            table, sorted(dates - {catalog.NULL_PARTITION})[-1:]
        )

    def stored_bytes(self, table: str) -> int:
        """Return the current version's size on disk, or 0 if the table does not exist."""
        version = self.version(table)
        folders = version.folders if version else []
        return sum(
            self.files.size(f"{self._data(table)}/{folder}") for folder in folders
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        marks: CommitMarkers | None = None,
        *,
        shuffle: bool = True,
    ) -> DataFrame:
        """Overwrite the data, schema, partitioning and commit markers; return the stored table.

        With ``shuffle=False``, each task writes a file to every partition it has rows for.
        """
        df = _rebalance(df, partition_by) if shuffle else df
        return self._publish(
            table, self.version(table), df, partition_by, [], dict(marks or {})
        )

    def append(
        self, table: str, df: DataFrame, marks: CommitMarkers | None = None
    ) -> DataFrame:
        """Append rows to an unpartitioned table, creating it if it does not exist."""
        return self.replace_partitions(table, df, None, [], marks)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        values: Iterable[date | int],
        marks: CommitMarkers | None = None,
        *,
        shuffle: bool = True,
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``, leaving all other files untouched."""
        current = self.version(table)
        if current is None:
            return self.replace(table, df, partition_by, marks, shuffle=shuffle)
        table_schema = StructType.fromJson(current.schema).simpleString()
        if (table_schema, current.partition_by) != (
            df.schema.simpleString(),
            partition_by,
        ):
            raise ValueError(
                f"{table} holds {table_schema}, partitioned by {current.partition_by}"
            )
        retained_folders = sorted(
            set(current.folders) - set(current.folders_of(values))
        )
        df = _rebalance(df, partition_by) if shuffle else df
        marks = current.marks | dict(marks or {})
        return self._publish(table, current, df, partition_by, retained_folders, marks)

    def superseded_folders(self, table: str) -> list[str]:
        """List directories that a retention policy may expire, excluding in-progress writes."""
        version = self._published(table)
        root = self._data(table)
        write_dirs = [
            name
            for name in self.files.children(root)
            if (match := re.match(r"write=v(\d+)-", name))
            and int(match[1]) <= version.number
        ]
        active_parents = {
            folder.rpartition("/")[0] for folder in version.folders if "/" in folder
        }
        partitions = [
            p
            for parent in active_parents
            for p in self._partition_folders(table, parent)
        ]
        unreferenced = (
            {*write_dirs, *partitions} - active_parents - set(version.folders)
        )
        return [f"{root}/{folder}" for folder in sorted(unreferenced)]

    def register(self, table: str) -> None:
        """Register the table's current version in the session catalog."""
        version = self._published(table)
        location = unquote(self.files.qualified(self._data(table)))
        layout = (StructType.fromJson(version.schema), version.partition_by, location)
        self._register_namespace(table)
        catalog.register_table_version(
            self.spark, table, version.number, *layout, version.folders
        )

    def define_view(self, name: str, query: str, table: str) -> None:
        """Create or replace a catalog view. ``{table}`` in the query refers to the lake table."""
        if self.in_catalog:
            self.register(table)
            self._register_namespace(name)
            query = query.format(table=catalog.sql_name(self.spark, table))
            catalog.define_view(self.spark, name, query)

    def _register_namespace(self, table: str) -> None:
        namespace = table.partition(".")[0]
        location = unquote(self.files.qualified(self.path(namespace)))
        catalog.create_namespace(self.spark, namespace, location)

    def _data(self, table: str) -> str:
        return f"{self.path(table)}/_data"

    def _partition_folders(self, table: str, write_dir: str) -> list[str]:
        names = self.files.children(f"{self._data(table)}/{write_dir}")
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _published(self, table: str) -> TableVersion:
        version = self.version(table)
        if version is None:
            raise FileNotFoundError(
                f"no table {table} has been published in {self.root}"
            )
        return version

    def _publish(
        self,
        table: str,
        current: TableVersion | None,
        df: DataFrame,
        partition_by: str | None,
        retained: list[str],
        marks: dict,
    ) -> DataFrame:
        number = current.number + 1 if current else 1
        write_dir = f"write=v{number}-{uuid.uuid4().hex[:12]}"
        output_path = f"{self._data(table)}/{write_dir}"
        if partition_by:
            df.write.partitionBy(partition_by).parquet(output_path)
            added = self._partition_folders(table, write_dir)
        else:
            df.write.parquet(output_path)
            added = [write_dir]
        version = TableVersion(
            number, df.schema.jsonValue(), partition_by, retained + added, marks
        )
        manifest = json.dumps(dataclasses.asdict(version))
        self.files.publish_bytes(self._listing(table, number), manifest.encode())
        if self.in_catalog:
            self.register(table)
        return self._scan(table, version)

    def _listing(self, table: str, version_number: int) -> str:
        return f"{self.path(table)}/_versions/{version_number:012}.json"

    def _scan(self, table: str, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return create_small_dataframe(self.spark, [], schema)
        paths = [
            escape_glob(f"{self._data(table)}/{folder}") for folder in version.folders
        ]
        reader = self.spark.read.schema(schema).option("basePath", self._data(table))
        return reader.parquet(*paths).select(*schema.names)


def _rebalance(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones span multiple tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df


Output = Lake | str | None
