"""Split CSV files that are too large for one task at record boundaries.

Quoted fields may contain line breaks, so a task that starts mid-file cannot tell where records
end. Each chunk is therefore scanned speculatively from all three possible parser states. The scan
results are then chained in file order to resolve each chunk's actual state and split offsets.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frota.functions.csv_text import CLOSED_FIELD, QUOTED_TEXT
from frota.settings import shuffle_partitions
from frota.sources.listing import FILES_SCHEMA

# A split is the byte range ``start`` to ``stop``, prefixed with the file's first ``header_bytes``.
SPLITS_SCHEMA = (
    f"{FILES_SCHEMA}, header_bytes bigint, start bigint, stop bigint, fault string"
)

# Longer records would not fit in a task, so they are reported by byte offset instead of read.
MAX_RECORD_BYTES = 512 * 1024 * 1024

# Parser states and the input prefix that produces each. A closing quote returns to _FIELD_START.
_FIELD_START, _UNQUOTED, _QUOTED = range(3)
_PARSER_STATE_PREFIXES = (b"", b"x", b'"')

_RECORD_PATTERN = rf"{CLOSED_FIELD}(?:,{CLOSED_FIELD})*+[\r\n]".encode()


def open_landed_file(file_info: dict) -> pa.NativeFile:
    """Open the file described by a listing row from within an executor task."""
    filesystem, root = fs.FileSystem.from_uri(file_info["root"])
    return filesystem.open_input_file(f"{root.rstrip('/')}/{file_info['file_path']}")


def _scan(data: bytes, start: int, state: int) -> dict:
    """Return a chunk's final state and the end offsets of its first and last complete records."""
    text = _PARSER_STATE_PREFIXES[state] + data
    start = start - len(_PARSER_STATE_PREFIXES[state])
    first = re.match(rb"[\r\n]*+" + _RECORD_PATTERN, text)
    last_end = re.match(rb"(?:%b)*+" % _RECORD_PATTERN, text).end()
    open_field = text[
        re.compile(rf"(?:{CLOSED_FIELD},)*+".encode()).match(text, last_end).end() :
    ]
    if quoted := re.fullmatch(rf'"{QUOTED_TEXT}("?)'.encode(), open_field):
        state = _FIELD_START if quoted[1] else _QUOTED
    else:
        state = _UNQUOTED if open_field else _FIELD_START
    return {
        "state": state,
        "cuts": [start + first.end(), start + last_end] if first else [],
    }


def _iter_splits(
    file_info: dict, scans: list[list[dict]], split_bytes: int
) -> Iterator[dict]:
    state = _FIELD_START
    offsets = {file_info["length"]}
    for scans_by_state in scans:
        offsets.update(scans_by_state[state]["cuts"])
        state = scans_by_state[state]["state"]
    for start, stop in pairwise([0, *sorted(offsets)]):
        error = None
        if (
            state == _QUOTED
            and stop == file_info["length"]
            and stop - start > split_bytes
        ):
            error = f"the record at byte {start} opens a quote that is never closed"
        elif max(stop - start, min(offsets)) > MAX_RECORD_BYTES:
            error = f"the record at bytes {start} to {stop}, or its header, is too long to be read"
        bounds = {"header_bytes": min(*offsets, start), "start": start, "stop": stop}
        yield file_info | bounds | {"fault": error}


def compute_file_splits(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return file splits (``SPLITS_SCHEMA``), each at most ``split_bytes`` or a single record."""
    schema = to_arrow_schema(StructType.fromDDL(SPLITS_SCHEMA))
    scan_result_type = pa.struct({"state": pa.int64(), "cuts": pa.list_(pa.int64())})

    def scan_chunk(chunk: dict) -> list[dict]:
        with open_landed_file(chunk) as file:
            data = file.read_at(split_bytes, start := chunk["start"])
        if not start and data.startswith(BOM_UTF8):
            data, start = data.removeprefix(BOM_UTF8), len(BOM_UTF8)
        return [
            _scan(data, start, state) for state in range(len(_PARSER_STATE_PREFIXES))
        ]

    @F.arrow_udf("array<struct<state bigint, cuts array<bigint>>>")
    def scan_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(map(scan_chunk, chunks.to_pylist()), pa.list_(scan_result_type))

    def resolve_splits(chunks: pa.Table) -> pa.Table:
        sorted_chunks = chunks.sort_by("start").to_pylist()
        splits = _iter_splits(
            sorted_chunks[0], [c["scans"] for c in sorted_chunks], split_bytes
        )
        return pa.Table.from_pylist(list(splits), schema)

    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    num_tasks = shuffle_partitions(files_df.sparkSession)
    chunks_df = files_df.withColumn("start", offsets).repartition(
        num_tasks, "file_path", "start"
    )
    chunks_df = chunks_df.withColumn(
        "scans", scan_chunks(F.struct("root", "file_path", "start"))
    )
    return chunks_df.groupBy("root", "file_path").applyInArrow(
        resolve_splits, SPLITS_SCHEMA
    )


# Pickle these helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
