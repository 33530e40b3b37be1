"""Running aggregates over ordered groups, including skewed groups too large for one task.

A window sorts each group in a single task. When a group exceeds the limit, the rows are instead
range-partitioned into evenly sized slices. Each slice is scanned independently, and one summary
row per slice carries the running value into the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.settings import ROWS_PER_TASK, shuffle_partitions
from frota.sources.scratch import checkpoint, create_small_dataframe

_SIZE_BUCKETS = 65_536


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _range_partition_rows(
    df: DataFrame, order: Sequence[Column | str], num_slices: int
) -> DataFrame:
    """Range-partition and sort the rows, adding ``_slice`` and ``_sequence``.

    ``_sequence`` increases in sort order and is consecutive within a slice. Range bounds come from
    a sample, so a checkpoint is needed to keep them fixed for all later steps.
    """
    partitioned = df.repartitionByRange(num_slices, *order).sortWithinPartitions(*order)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_sequence": F.monotonically_increasing_id(),
    }
    return checkpoint(partitioned.withColumns(id_columns))


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number over the whole table in the given order, computed in parallel."""
    sliced = _range_partition_rows(df, order, shuffle_partitions(df.sparkSession))
    slice_stats = (
        sliced.groupBy("_slice").agg(F.min("_sequence"), F.count("*")).collect()
    )
    offsets, next_number = [], 1
    for slice_id, min_sequence, row_count in sorted(slice_stats):
        offsets.append((slice_id, next_number - min_sequence))
        next_number += row_count
    offsets = create_small_dataframe(
        df.sparkSession, offsets, "_slice int, _shift bigint"
    )
    joined = sliced.join(F.broadcast(offsets), "_slice")
    return joined.select(
        (F.col("_sequence") + F.col("_shift")).alias(name), *df.columns
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window operations over ordered groups.

    Each operation adds one column. Call ``rows`` to get the resulting DataFrame.
    """

    table: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Estimate group sizes and range-partition the rows if any group exceeds the limit.

        ``df`` is read more than once, so it should be a plain scan or a checkpoint.
        """
        limit = ROWS_PER_TASK.get(df.sparkSession)
        # Counting by hash bucket never underestimates a group and shuffles very little data.
        buckets = df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(_SIZE_BUCKETS))).count()
        [(max_size, total)] = buckets.agg(F.max("count"), F.sum("count")).collect()
        if max_size is None or max_size <= limit:
            return cls(df, tuple(keys), tuple(order), sliced=False)
        num_slices = min(
            max(shuffle_partitions(df.sparkSession), total // limit + 1), _SIZE_BUCKETS
        )
        return cls(
            _range_partition_rows(df, [*keys, *order], num_slices),
            tuple(keys),
            ("_sequence",),
            True,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal ones."""
        return self.table.drop("_slice", "_sequence")

    def position(self, name: str) -> "OrderedGroups":
        """Add each row's 0-based position within its group."""
        return self.sum_before(name, F.lit(1))

    def sum_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
        local = F.zeroifnull(F.sum(value).over(_preceding_rows(self._within_slice())))
        if not self.sliced:
            return self._with(self.table, name, local)
        carry = F.sum("_summary").over(_preceding_rows(self._across_slices()))
        with_carry = self._carried(F.sum(value), carry).withColumn(name, local)
        return self._with(with_carry, name, F.col(name) + F.zeroifnull("_carry"))

    def last_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` among the group's preceding rows."""
        local = F.last(value, ignorenulls=True).over(
            _preceding_rows(self._within_slice())
        )
        if not self.sliced:
            return self._with(self.table, name, local)
        summary = F.max_by(value, F.when(value.isNotNull(), F.col("_sequence")))
        carry = F.last("_summary", ignorenulls=True).over(
            _preceding_rows(self._across_slices())
        )
        return self._with(
            self._carried(summary, carry), name, F.coalesce(local, "_carry")
        )

    def count(self, name: str, value: Column) -> "OrderedGroups":
        """Add the number of non-null values in the whole group."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        local = F.count(value).over(self._within_slice().rowsBetween(*full_frame))
        if not self.sliced:
            return self._with(self.table, name, local)
        group_total = F.sum("_summary").over(
            self._across_slices().rowsBetween(*full_frame)
        )
        with_carry = self._carried(
            F.count(value), F.nullifzero(group_total - F.col("_summary"))
        )
        return self._with(with_carry, name, local + F.zeroifnull("_carry"))

    def _within_slice(self) -> WindowSpec:
        keys = (*self.keys, "_slice") if self.sliced else self.keys
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _carried(self, summary: Column, carry: Column) -> DataFrame:
        """Add ``_carry``, the partial aggregate from the group's other slices.

        Only groups that cross a slice boundary have a carry. That gives at most two rows per
        slice, so they are broadcast.
        """
        keys = [*self.keys, "_slice"]
        summaries = self.table.groupBy(*keys).agg(summary.alias("_summary"))
        carries = summaries.select(*keys, carry.alias("_carry")).filter(
            "_carry IS NOT NULL"
        )
        return lookup(self.table, F.broadcast(carries), keys, nulls_match=True)

    def _with(self, df: DataFrame, name: str, value: Column) -> "OrderedGroups":
        return replace(self, table=df.withColumn(name, value).drop("_carry"))


def with_value_ranks(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add the ranks and counts that ``exact_quantile`` needs when aggregating by the same keys."""
    ordered = OrderedGroups.of(checkpoint(df), keys, [F.asc_nulls_last(column)])
    return ordered.position("_value_rank").count("_value_count", F.col(column)).rows()


def exact_quantile(column: str, fraction: float) -> Column:
    """Return the linearly interpolated quantile as an aggregate over ``with_value_ranks`` output.

    Spark's ``percentile`` holds all distinct values of a group in memory; this keeps only two.
    """
    target_rank = (F.col("_value_count") - 1) * fraction
    lower = F.max(F.when(F.col("_value_rank") == F.floor(target_rank), F.col(column)))
    upper = F.max(F.when(F.col("_value_rank") == F.ceil(target_rank), F.col(column)))
    return lower + (upper - lower) * F.max(target_rank - F.floor(target_rank))
