"""Join a corpus to a lookup table that few rows match, without shuffling the whole corpus.

A small table is broadcast. For a larger one, only a size-bounded blocked Bloom filter is broadcast,
which stores each key's bits in a single word (Putze, Sanders and Singler, 2007). Rows that pass the
filter are shuffled and joined exactly, so false positives never affect the result. Only built-in
Spark functions are used.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.llm.columns import BROADCAST_ROWS, join_by_key, temp_column_name
from frota.settings import TuningSetting

# Maximum Bloom filter size. Beyond its key capacity, more false positives reach the shuffle.
BLOOM_FILTER_BYTES = TuningSetting("spark.frota.sieveBytes", 32 * 1024 * 1024)

# Target and minimum bits per key, with false positive rates under 1% and over 50% respectively.
_WANTED_BITS, _FEWEST_BITS = 16, 2

# Each Bloom filter row holds one block of this many 64-bit words.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def _bloom_position(key_hash: Column, n_blocks: int) -> tuple[Column, Column, Column]:
    """Derive the block index, word index and a mask of four bits from disjoint parts of a hash."""

    def hash_slice(start: int, modulus: int) -> Column:
        return F.pmod(F.shiftrightunsigned(key_hash, start), F.lit(modulus)).cast("int")

    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, hash_slice(start, 64))
        for start in (0, 6, 12, 18)
    )
    return (
        hash_slice(32, n_blocks),
        hash_slice(24, _WORDS_PER_BLOCK),
        reduce(lambda a, b: a.bitwiseOR(b), bits),
    )


class LookupTable:
    """A lookup table whose join key is ``column``.

    The table's size is computed eagerly and every join reads it again, so it should be materialized
    or cheap to recompute. ``entries`` is the per-row size weight for tables with array columns.
    """

    def __init__(self, table: DataFrame, column: str, entries: Column | None = None):
        size_expr = (
            F.count("*") if entries is None else F.coalesce(F.sum(entries), F.lit(0))
        )
        n_keys, size = table.agg(F.count("*"), size_expr).first()
        is_small = size <= BROADCAST_ROWS.get(table.sparkSession)
        n_bits = min(
            n_keys * _WANTED_BITS, 8 * BLOOM_FILTER_BYTES.get(table.sparkSession)
        )
        self._table = F.broadcast(table) if is_small else table
        self._column = column
        self._blocks = (
            0
            if is_small or n_bits < n_keys * _FEWEST_BITS
            else ceil(n_bits / _BLOCK_BITS)
        )

    def _sieve(self) -> DataFrame:
        block, word, mask = _bloom_position(F.xxhash64(self._column), self._blocks)
        positions = self._table.select(
            block.alias("block"), word.alias("word"), mask.alias("bits")
        )
        words = [
            F.bit_or(F.when(F.col("word") == n, F.col("bits")))
            for n in range(_WORDS_PER_BLOCK)
        ]
        return positions.groupBy("block").agg(F.array(*words))

    def sift(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into candidate matches and definite non-matches using the Bloom filter.

        Return ``(df, None)`` if no filter applies. This includes a ``key`` whose type differs from
        the table's join key, because equal values would hash differently.
        """
        if not self._blocks:
            return df, None
        if df.select(key).dtypes[0][1] != dict(self._table.dtypes)[self._column]:
            return df, None
        hash_col, block_col, words_col = temp_cols = (
            temp_column_name(),
            temp_column_name(),
            temp_column_name(),
        )
        block, word, mask = _bloom_position(F.col(hash_col), self._blocks)
        bloom_filter = F.broadcast(self._sieve().toDF(block_col, words_col))
        probed = df.withColumn(hash_col, F.xxhash64(key))
        probed = probed.join(bloom_filter, block == F.col(block_col), "left")
        might_match = F.col(words_col)[word].bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_match).drop(*temp_cols), probed.filter(
            ~might_match
        ).drop(*temp_cols)

    def matching(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the table. ``df`` must contain the table's join key column."""
        return self.sift(df, F.col(self._column))[0].join(self._table, self._column)

    def outer(
        self,
        df: DataFrame,
        key: Column,
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``join_fn``, a left or anti join against the table, to candidate matches only.

        The remaining rows bypass the join and get nulls in the columns it appends.
        """
        candidates, unmatched = self.sift(df, key)
        joined = join_fn(candidates, self._table)
        if unmatched is None:
            return joined
        added_fields = joined.schema.fields[len(df.columns) :]
        return joined.union(
            unmatched.select("*", *(F.lit(None).cast(f.dataType) for f in added_fields))
        )

    def joined(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        """Perform a null-safe ``left``, ``left_semi`` or ``left_anti`` join on ``key``."""

        def join(candidates: DataFrame, table: DataFrame) -> DataFrame:
            return join_by_key(candidates, key, table, self._column, how)

        if how == "left_semi":
            return join(self.sift(df, key)[0], self._table)
        return self.outer(df, key, join)
