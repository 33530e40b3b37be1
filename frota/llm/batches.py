"""Helpers for running NumPy and Arrow code over text in size-limited batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frota.llm.columns import temp_column_name, text_or_empty

MIB = 1024 * 1024

# With Spark's default, each task would hold several copies of a 64 MiB text batch in memory.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 * MIB

Built = TypeVar("Built")


def sanitize_utf8(column: str) -> Column:
    """Make text safe for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def broadcast_lazy_model(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that builds and caches the model per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"parts": args})

    def get_model() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["parts"])
        return state["built"]

    return get_model


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``, or one oversized item."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
        yield slice(start, start := max(stop, start + 1))


def slice_by_bytes(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield string or binary array slices of at most ``limit`` bytes, or one oversized value."""
    return (
        values[bounds]
        for bounds in slice_by_size(pc.binary_length(values).to_numpy(), limit)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of ``flatten_bytes`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def with_batch_columns(
    df: DataFrame,
    value: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    batch_bytes: int = MIB,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``batch_fn`` to batches of ``value``.

    ``value`` must be non-null and is the only column sent to Python. A small Arrow batch size is
    set unless the session already configures one. Columns with the same names are replaced.
    """
    conf = df.sparkSession.conf
    conf.set(
        _ARROW_BATCH_SETTING, conf.get(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    )
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                to_struct_array(batch_fn(chunk))
                for chunk in slice_by_bytes(batch, batch_bytes)
            )
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    temp_column = temp_column_name()
    result_df = df.withColumn(temp_column, udf(value)).drop(*schema.names)
    return result_df.select("*", f"{temp_column}.*").drop(temp_column)
