"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frota.settings import is_local
from frota.sources.filesystem import FileSystem, escape_glob

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="frota-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/frota-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse and truncate its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def staged_table(
    df: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that join planning has accurate size statistics.

    The table is written to a new directory that is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    FileSystem(df.sparkSession, path).remove_at_exit(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python worker that a list would require."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
