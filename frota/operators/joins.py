"""Joins of large, skewed fact tables to dimension tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.operators.sizing import estimate_size_bytes
from frota.settings import ROWS_PER_TASK, SMALL_INPUT_BYTES, shuffle_partitions

# Maximum number of hot keys to salt. The rest are left to Spark's skew join handling.
_MAX_SALTED_KEYS = 50


def find_hot_keys(facts: DataFrame, raw_cols: Sequence[str], *keys: Column) -> list:
    """Return the values of ``keys`` whose total row count exceeds the per-task limit.

    Rows are pre-aggregated by ``raw_cols`` so that each distinct raw value is normalized only once.
    """
    spark = facts.sparkSession
    if estimate_size_bytes(facts) < SMALL_INPUT_BYTES.get(spark):
        return []
    key = F.explode_outer(F.array_distinct(F.array(*keys))).alias("key")
    partial_counts = facts.groupBy(*raw_cols).count().select(key, "count")
    counts = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    hot_keys = counts.filter(F.col("count") > ROWS_PER_TASK.get(spark)).orderBy(
        F.desc("count")
    )
    return [row["key"] for row in hot_keys.take(_MAX_SALTED_KEYS * len(keys))]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
    hot: Sequence = (),
    partitioned: bool = False,
) -> DataFrame:
    """Join the dimension's non-key columns onto the facts.

    There is no broadcast hint: Spark broadcasts a dimension below its size threshold, and
    otherwise shuffles both sides and splits skewed partitions. Splitting requires both sides to
    come directly from a shuffle, which Spark would skip for a dimension just grouped by the join
    keys. Null-safe equality is hashed differently, so it always forces that shuffle.

    Spark detects skew by compressed partition size, which duplicate rows barely increase. If facts
    may contain duplicates, pass the ``find_hot_keys`` result for the first join key as ``hot`` to
    salt those values.

    Set ``partitioned`` if the facts are already partitioned by the join keys and have no skew to
    split. The join then uses plain equality, which avoids reshuffling either side, and null keys
    never match.
    """
    if hot:
        facts, dimension = _salt_hot_keys(facts, dimension, keys[0], hot)
        keys = [*keys, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    conditions = [
        left == right if partitioned else left.eqNullSafe(right)
        for left, right in key_pairs
    ]
    if not nulls_match:
        # A null check on just one side would be pushed down and evaluate that side's key twice.
        conditions += [
            F.coalesce(key, alias).isNotNull() for key, alias in aliases.items()
        ]
    if where is not None:
        conditions.append(where)
    joined = facts.join(dimension.withColumnsRenamed(aliases), conditions, how)
    return joined.drop("_salt", *aliases.values())


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, key: str, hot: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Salt hot-key facts by partition ID and replicate their dimension rows for every ``_salt``.

    Unlike a random salt, the partition ID is stable across task retries.
    """
    num_salts = shuffle_partitions(facts.sparkSession)
    is_hot = F.when(F.col(key).isNull(), None in hot).otherwise(
        F.col(key).isin(list(hot))
    )
    fact_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    dimension_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return facts.withColumn("_salt", fact_salt), dimension.withColumn(
        "_salt", dimension_salt
    )


def lookup_as_of(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of: str,
    valid_from: str,
    hot: Sequence = (),
    *,
    partitioned: bool = False,
) -> DataFrame:
    """As-of join each fact to its key's history row with the latest ``valid_from <= as_of``.

    ``history`` has one row per key and calendar period, which bounds the work per fact. Facts
    are never sorted by time, and unmatched facts get nulls.
    """
    valid_to = F.lead(valid_from).over(Window.partitionBy(*keys).orderBy(valid_from))
    in_period = (F.col(valid_from) <= F.col(as_of)) & F.coalesce(
        F.col(as_of) < F.col("_until"), F.lit(True)
    )
    periods = history.withColumn("_until", valid_to)
    joined = lookup(
        facts, periods, keys, where=in_period, hot=hot, partitioned=partitioned
    )
    return joined.drop("_until")
