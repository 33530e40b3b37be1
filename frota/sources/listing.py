"""Distributed file listing.

Spark's built-in file sources list on a single machine and skip names that start with an underscore
or a dot. Landing files are named by users and external systems, so those names are included here.
"""

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frota.settings import ROWS_PER_TASK
from frota.sources.filesystem import FileSystem
from frota.sources.scratch import checkpoint, create_small_dataframe
from frota.sources.snapshots import STAGING_NAME_PATTERN

# ``file_path`` is relative to ``root``, which is a URI.
FILES_SCHEMA = "root string, file_path string, modified_at timestamp, length bigint"


def find_files(
    spark: SparkSession, root: str, folders: list[str], suffix: str
) -> DataFrame:
    """Recursively list files ending in ``suffix`` in the given ``folders`` under ``root``.

    Each task traverses until it reaches its entry limit, and unvisited directories are
    redistributed for the next round. A small tree therefore takes one job, while a large one is
    listed in parallel. Missing directories are treated as empty. Only this library's snapshot
    staging directories are excluded.
    """
    uri = FileSystem(spark, root).qualified(root)
    max_entries = ROWS_PER_TASK.get(spark)
    schema = StructType.fromDDL(FILES_SCHEMA)
    pa_schema = to_arrow_schema(schema)
    is_staging = re.compile(STAGING_NAME_PATTERN).fullmatch

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        base_path = base_path.rstrip("/") + "/"
        files = []
        entry_count = 0
        queue = deque(
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        while queue and entry_count < max_entries:
            selector = fs.FileSelector(
                base_path + queue.popleft(), allow_not_found=True
            )
            for entry in filesystem.get_file_info(selector):
                path, entry_count = entry.path.removeprefix(base_path), entry_count + 1
                if entry.type == fs.FileType.Directory and not is_staging(
                    entry.base_name
                ):
                    queue.append(path)
                elif entry.is_file and path.endswith(suffix):
                    metadata = (uri, path, entry.mtime_ns // 1000, entry.size)
                    files.append(dict(zip(pa_schema.names, metadata, strict=True)))
        yield pa.RecordBatch.from_pylist(
            files + [{"file_path": path} for path in queue], pa_schema
        )

    def list_directories(pending_df: DataFrame) -> DataFrame:
        return checkpoint(pending_df.select("file_path").mapInArrow(walk, schema))

    is_directory = F.col("length").isNull()
    listing_df = round_df = list_directories(
        create_small_dataframe(spark, zip(folders), "file_path string")
    )
    while pending_count := round_df.where(is_directory).count():
        num_tasks = min(pending_count, 4 * spark.sparkContext.defaultParallelism)
        round_df = list_directories(
            round_df.where(is_directory).repartition(num_tasks, "file_path")
        )
        listing_df = listing_df.union(round_df)
    return listing_df.where(~is_directory)
