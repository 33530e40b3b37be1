"""Projections and filters shared across layers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, order and cast columns to a schema. Missing columns and failed casts become null."""
    df = df.withColumnsRenamed(dict(renames or {}))
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and expressions do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push one below a generator, so the values are passed through a single-row
    generator, which stays within the same codegen stage.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_columns, F.inline(F.array(F.struct(*columns)))
    )


def fill_nulls_from_fallbacks(
    df: DataFrame, fallbacks: Mapping[str, Column]
) -> DataFrame:
    """Fill nulls in each named column from its fallback expression."""
    return df.withColumns(
        {name: F.coalesce(name, expr) for name, expr in fallbacks.items()}
    )


def drop_header_rows(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop embedded header rows, where ``column`` starts with ``prefix`` (case-insensitive)."""
    return df.filter(
        F.col(column).isNull() | ~F.upper(column).startswith(prefix.upper())
    )


def drop_blank_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the given columns is null or empty."""
    return df.filter(reduce(and_, (F.col(name) != "" for name in columns)))
