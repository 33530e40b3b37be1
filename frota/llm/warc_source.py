"""The ``warc`` Spark data source for reading and writing web archives.

Columns map to WARC headers by name, e.g. ``target_uri`` to ``WARC-Target-URI``. The exceptions are
``record_type`` (``WARC-Type``), ``content_type``, ``content_length``, ``payload`` and, on read,
``file``. Header filters are pushed down and evaluated before a record's content block is read.
Content blocks are skipped if the schema has no ``payload`` column.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from frota.llm.batches import MIB
from frota.llm.warc_records import Record, build_gzip_record, records
from frota.sources.filesystem import FileSystem

HEADER_SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, content_type string, "
    "content_length bigint, payload_digest string, refers_to string, file string"
)
RECORD_SCHEMA = f"{HEADER_SCHEMA}, payload binary"

_PLAIN_HEADERS = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

_ACRONYMS = ("id", "ip", "uri")

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}

_DEFAULTS = {"splitBytes": 128 * MIB, "tasks": 1, "fileBytes": 1024 * MIB, "level": 4}

# Each archive is written with a sidecar index of record offsets at which it can be split.
# Scanning for boundaries instead could mistake payload bytes for a record.
_OFFSETS_SUFFIX = ".offsets"
_OFFSETS_PER_FILE = 256

_BATCH_ROWS, _BATCH_BYTES = 4096, 8 * MIB


def _header_name(column: str) -> str:
    words = [
        word.upper() if word in _ACRONYMS else word.title()
        for word in column.split("_")
    ]
    return _PLAIN_HEADERS.get(column, "-".join(["WARC", *words]))


def _filter_column(predicate: source.Filter) -> str:
    is_negation = isinstance(predicate, source.Not)
    return (
        _filter_column(predicate.child)
        if is_negation
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: source.Filter, value) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, where comparing with null returns None."""
    match predicate:
        case source.Not(child):
            return (
                None
                if (result := _evaluate_filter(child, value)) is None
                else not result
            )
        case source.IsNull():
            return value is None
        case source.IsNotNull():
            return value is not None
        case source.EqualNullSafe():
            return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


class _Split(NamedTuple):
    path: str
    start: int
    stop: int


class WarcReader(source.DataSourceReader):
    """Plans balanced input partitions and reads the records that match the pushed-down filters."""

    def __init__(self, schema: StructType, options: dict):
        self._uri = options["path"]
        self._schema = to_arrow_schema(schema)
        self._conditions = []
        self._split_bytes = options["splitBytes"]
        self._tasks = options["tasks"]
        self._headers = {}
        for field in schema:
            if field.name not in ("payload", "file"):
                if field.dataType not in (StringType(), LongType()):
                    raise TypeError(
                        f"the header {field.name} can only be a string or a bigint"
                    )
                is_numeric = field.dataType == LongType()
                self._headers[field.name] = (
                    _header_name(field.name).lower(),
                    is_numeric,
                )

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._conditions = [
            (name, f) for f in filters if (name := _filter_column(f)) in self._headers
        ]
        return [
            predicate
            for predicate in filters
            if _filter_column(predicate) not in self._headers
        ]

    def partitions(self) -> Sequence[source.InputPartition]:
        """Split large files at their indexed offsets and pack small ones into shared partitions."""
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        if filesystem.get_file_info(root).is_file:
            file_infos = filesystem.get_file_info([root, root + _OFFSETS_SUFFIX])
        else:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {info.path: info.size for info in file_infos if info.is_file}
        archives = sorted(
            p for p in sizes if p == root or p.endswith((".warc", ".warc.gz"))
        )
        target_bytes = min(
            self._split_bytes, sum(map(sizes.get, archives)) // self._tasks + 1
        )

        partitions, partition_bytes = [[]], 0
        for path in archives:
            split_offsets = []
            if sizes[path] > target_bytes and path + _OFFSETS_SUFFIX in sizes:
                with filesystem.open_input_file(path + _OFFSETS_SUFFIX) as index_file:
                    split_offsets = map(int, index_file.read().split())
            for start, stop in pairwise([0, *split_offsets, sizes[path]]):
                if partition_bytes and partition_bytes + stop - start > target_bytes:
                    partitions.append([])
                    partition_bytes = 0
                partitions[-1].append(_Split(path, start, stop))
                partition_bytes += stop - start
        return [source.InputPartition(splits) for splits in partitions]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem = fs.FileSystem.from_uri(self._uri)[0]
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(filesystem, split) for split in partition.value
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, filesystem: fs.FileSystem, split: _Split) -> Iterator[dict]:
        include_payload = "payload" in self._schema.names
        with io.BufferedReader(filesystem.open_input_file(split.path), MIB) as file:
            try:
                for record in records(file, split.start, split.stop):
                    row = self._header_values(record)
                    if all(
                        _evaluate_filter(predicate, row[name])
                        for name, predicate in self._conditions
                    ):
                        payload = (
                            {"payload": record.payload()} if include_payload else {}
                        )
                        yield row | payload | {"file": split.path}
            except (ValueError, zlib.error) as error:
                raise ValueError(
                    f"{split.path} is damaged near byte {file.tell()}"
                ) from error

    def _header_values(self, record: Record) -> dict:
        row = {}
        for column, (header, is_numeric) in self._headers.items():
            row[column] = value = record.headers.get(header)
            if is_numeric and value is not None:
                row[column] = (
                    int(value) if value.removeprefix("-").isdecimal() else None
                )
        return row


@dataclass
class _StagedFiles(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes gzipped archives to staging files, renaming those from successful tasks on commit."""

    def __init__(self, schema: StructType, options: dict):
        self._uri = options["path"]
        self._file_bytes = options["fileBytes"]
        self._level = options["level"]
        excluded = ("payload", "http_head", "content_length", "file")
        self._headers = {
            name: _header_name(name) for name in schema.names if name not in excluded
        }

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        (filesystem, output_dir), staged_paths = fs.FileSystem.from_uri(self._uri), []
        members = (self._member(row) for batch in iterator for row in batch.to_pylist())
        for first_member in members:
            staged_paths.append(f"{output_dir}/{uuid.uuid4().hex}")
            split_offsets = [0]
            with filesystem.open_output_stream(
                f"{staged_paths[-1]}.draft", buffer_size=MIB
            ) as file:
                for member in chain([first_member], members):
                    if (
                        file.tell() - split_offsets[-1]
                        > self._file_bytes // _OFFSETS_PER_FILE
                    ):
                        split_offsets.append(file.tell())
                    file.write(member)
                    if file.tell() >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                f"{staged_paths[-1]}.warc.gz{_OFFSETS_SUFFIX}"
            ) as file:
                file.write(
                    "".join(f"{offset}\n" for offset in split_offsets[1:]).encode()
                )
        return _StagedFiles(staged_paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem = fs.FileSystem.from_uri(self._uri)[0]
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{path}.draft", f"{path}.warc.gz")

    def _member(self, row: dict) -> bytes:
        headers = {
            name: row[key]
            for key, name in self._headers.items()
            if row[key] is not None
        }
        http_head = row.get("http_head") or ""
        if not http_head and headers.get("Content-Type", "").lower().startswith(
            "application/http"
        ):
            raise ValueError("a record that holds an HTTP message needs its http_head")
        return build_gzip_record(
            headers, http_head.encode() + (row.get("payload") or b""), self._level
        )


class WarcSource(source.DataSource):
    """WARC data source.

    Read options are ``splitBytes`` and ``tasks``. Write options are ``fileBytes`` and the gzip
    compression ``level``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self._settings())

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can be added to a folder, but not overwritten")
        return WarcWriter(schema, self._settings())

    def _settings(self) -> dict:
        int_options = {
            key: int(self.options.get(key, value)) for key, value in _DEFAULTS.items()
        }
        return int_options | {"path": self.options["path"]}


def _register_and_resolve_path(spark: SparkSession, path: str) -> str:
    """Register the data source and resolve the path as Spark's built-in readers would."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return FileSystem(spark, path).qualified(path)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    *,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read one archive, or all ``.warc`` and ``.warc.gz`` files under a directory recursively.

    Only records matching ``where`` are returned. Its header predicates are pushed down to the
    source to avoid decoding the payloads of non-matching records. Filters applied to the returned
    DataFrame are evaluated by Spark after the scan.

    Missing headers are null, and a directory with no archives returns an empty DataFrame. Corrupt
    files raise an error. A file without an offset index is read by a single task.
    """
    options = {"tasks": spark.sparkContext.defaultParallelism} | options
    df = spark.read.load(
        _register_and_resolve_path(spark, path), "warc", schema, **options
    )
    # Spark 4.1 keeps one set of pushed filters per load, so both sides of a self-join or union
    # would use the last set. The nondeterministic partition ID filter blocks further pushdown.
    return df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(df: DataFrame, output_dir: str, **options) -> None:
    """Append one WARC record per row to a directory.

    The content block is ``http_head`` followed by ``payload``. Other non-null columns are written
    as headers, except ``content_length`` and ``file``, which are ignored.
    """
    uri = _register_and_resolve_path(df.sparkSession, output_dir)
    FileSystem(df.sparkSession, output_dir).make_folder(output_dir)
    df.write.format("warc").mode("append").options(**options).save(uri)
