"""Column expressions and join helpers shared by the corpus operators."""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.settings import ROWS_PER_TASK, TuningSetting

# Broadcast threshold, in entries, for tables of ids and numbers. Larger tables are shuffled.
BROADCAST_ROWS = TuningSetting("spark.frota.broadcastRows", 500_000)

# Maximum number of hot keys to salt. Spark still splits any remaining skewed partitions.
_MAX_SALTED_KEYS = 50


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite document key that sorts by id, with null ids last.

    Rows with the same id are treated as the same document only if their texts also match.
    """
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("content"),
    )


def select_evaluated_once(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns, evaluating each expression only once per row.

    Spark would otherwise inline an expression into downstream filters or an explode loop.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


def broadcast_if_small(df: DataFrame, row_weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is within the threshold.

    ``row_weight`` is the number of entries each row counts as, for rows that contain arrays.
    """
    size = (
        df.count() if row_weight is None else df.agg(F.sum(row_weight)).first()[0] or 0
    )
    return F.broadcast(df) if size <= BROADCAST_ROWS.get(df.sparkSession) else df


def join_by_key(
    rows: DataFrame, key: Column, lookup_df: DataFrame, key_column: str, how: str
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``key`` = ``key_column``, appending its non-key columns.

    As in ``lookup``, null-safe equality lets Spark split partitions skewed by duplicate rows.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    right_df = lookup_df.withColumnRenamed(key_column, right_key)
    condition = F.equal_null(left_key, right_key)
    return (
        rows.withColumn(left_key, key)
        .join(right_df, condition, how)
        .drop(left_key, right_key)
    )


def with_group(
    rows: DataFrame, groups: DataFrame, key: str, sizes: DataFrame
) -> DataFrame:
    """Join each row to its duplicate group's columns, salting the hot keys.

    ``sizes`` is a materialized table with the number of ``copies`` per ``key``.
    """
    large_groups = sizes.filter(F.col("copies") > ROWS_PER_TASK.get(rows.sparkSession))
    hot_keys = [
        row[0]
        for row in large_groups.orderBy(F.desc("copies"))
        .select(key)
        .take(_MAX_SALTED_KEYS)
    ]
    return lookup(rows, groups, [key], hot=hot_keys)
