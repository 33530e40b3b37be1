"""Self-join of texts on the Jaccard similarity of their trigram sets, using MinHash LSH.

Names share so many trigrams that an exact index would still pair a few percent of all names. Texts
are therefore compared only if a whole band of their MinHash values matches (Broder, 1997; Leskovec,
Rajaraman and Ullman, 2014), which is very unlikely for dissimilar texts. Each candidate pair is
then verified by computing its exact similarity.
"""

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.operators.projection import with_columns_evaluated_once
from frota.settings import TEXTS_PER_BUCKET, shuffle_partitions
from frota.sources.scratch import checkpoint

# Use the longest bands for which a pair at the threshold still collides with this probability.
_BAND_COLLISION_PROBABILITY = 1 / 6
_MAX_THRESHOLD = 0.9
_EPSILON = 1e-9


def find_similar_pairs(
    texts: DataFrame, threshold: float, miss_rate: float = 1e-4
) -> DataFrame:
    """Return pairs ``a`` < ``b`` of distinct ``text`` values with ``jaccard`` >= ``threshold``.

    A pair exactly at the threshold is missed with probability ``miss_rate``; more similar pairs
    are missed far less often. The result is deterministic.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            f"threshold {threshold} and miss rate {miss_rate} must lie within 0 and 1"
        )
    lsh_threshold = min(threshold, _MAX_THRESHOLD)
    band_length = max(1, int(log(_BAND_COLLISION_PROBABILITY, lsh_threshold)))
    num_bands = ceil(log(miss_rate, 1 - lsh_threshold**band_length))

    distinct = texts.select("text").distinct().filter(F.length("text") >= 3)
    hashes = F.transform(_trigrams(F.col("text")), lambda trigram: F.xxhash64(trigram))
    hashed = with_columns_evaluated_once(
        with_columns_evaluated_once(distinct, hashes=hashes),
        outline=_bitmap_signature(F.col("hashes")),
    )
    buckets = F.explode_outer(
        _minhash_band_hashes(F.col("hashes"), num_bands, band_length)
    ).alias("bucket")
    bucketed = checkpoint(hashed.select(buckets, "text", "outline"))
    candidate_pairs = _find_bucket_pairs(bucketed, threshold)

    trigrams_a = _trigrams(F.col("a"))
    trigrams_b = _trigrams(F.col("b"))
    overlap = F.size(F.array_intersect(trigrams_a, trigrams_b))
    jaccard = overlap / (F.size(trigrams_a) + F.size(trigrams_b) - overlap)
    scored = with_columns_evaluated_once(candidate_pairs.distinct(), jaccard=jaccard)
    return scored.filter(F.col("jaccard") >= threshold)


def _find_bucket_pairs(bucketed: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``a`` < ``b`` per bucket, splitting oversized buckets first."""
    limit = TEXTS_PER_BUCKET.get(bucketed.sparkSession)

    def join_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        a = left.withColumnsRenamed({"text": "a", "outline": "of_a"})
        b = right.withColumnsRenamed({"text": "b", "outline": "of_b"})
        passes_filter = _passes_bitmap_filter(F.col("of_a"), F.col("of_b"), threshold)
        # Prevent a broadcast join: Spark's size estimate ignores the explode to one row per band.
        joined = a.join(b.hint("merge"), keys)
        return joined.filter(passes_filter & (F.col("a") < F.col("b"))).select("a", "b")

    oversized = bucketed.groupBy("bucket").count().filter(F.col("count") > limit)
    if oversized.isEmpty():
        return join_pairs(bucketed, bucketed, ["bucket"])

    regular = lookup(bucketed, oversized, ["bucket"], "left_anti")
    rebucketed = _split_buckets_by_prefix(
        lookup(bucketed, oversized, ["bucket"], "left_semi"), threshold
    )
    # Buckets that are still oversized hold similar texts, so salt them to spread the work.
    salt_counts = rebucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / limit).alias("shares")
    )
    rebucketed = lookup(rebucketed, salt_counts, ["bucket"], "inner")
    keys = ["bucket", "share"]
    salted = rebucketed.withColumn("share", F.pmod(F.xxhash64("text"), F.col("shares")))
    replicated = rebucketed.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    partitioned = salted.repartition(shuffle_partitions(bucketed.sparkSession), *keys)
    return join_pairs(regular, regular, ["bucket"]).union(
        join_pairs(partitioned, replicated, keys)
    )


def _split_buckets_by_prefix(bucketed: DataFrame, threshold: float) -> DataFrame:
    """Split buckets by each text's rarest trigrams without losing any matching pair.

    Sets that overlap enough must share one of their rarest trigrams. This is the prefix filter of
    Bayardo, Ma and Srikant (2007), with frequencies counted per bucket.
    """
    sets = with_columns_evaluated_once(bucketed, trigrams=_trigrams(F.col("text")))
    size = F.size("trigrams")
    keys = ["bucket", "trigram"]
    prefix_length = (size - F.ceil(size * threshold - _EPSILON) + 1).alias("prefix")
    exploded = sets.select(
        *bucketed.columns, prefix_length, F.explode("trigrams").alias("trigram")
    )
    counted = lookup(exploded, exploded.groupBy(*keys).count(), keys, "inner")
    rank = F.row_number().over(
        Window.partitionBy("bucket", "text").orderBy("count", "trigram")
    )
    prefixes = counted.withColumn("rarity", rank).filter("rarity <= prefix")
    return checkpoint(
        prefixes.select(F.xxhash64(*keys).alias("bucket"), "text", "outline")
    )


def _trigrams(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def _bitmap_signature(hashes: Column) -> Column:
    """Return a set's size and a 128-bit bitmap with one flip per hash (Sandes et al., 2020)."""

    def flip_bit(acc: Column, hash_value: Column) -> Column:
        bit_index = hash_value.bitwiseAND(63).cast("int")
        return acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    def build_word(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), flip_bit)

    low = F.filter(hashes, lambda x: x < 0)
    high = F.filter(hashes, lambda x: x >= 0)
    return F.struct(
        F.size(hashes).alias("size"),
        build_word(low).alias("low"),
        build_word(high).alias("high"),
    )


def _passes_bitmap_filter(a: Column, b: Column, threshold: float) -> Column:
    """Check whether two sets can meet the Jaccard threshold, given their bitmap signatures.

    Shared elements cancel out, so the Hamming distance between the bitmaps is a lower bound on
    the size of the symmetric difference.
    """
    distance = sum(F.bit_count(a[word].bitwiseXOR(b[word])) for word in ("low", "high"))
    return (
        distance
        <= (a["size"] + b["size"]) * (1 - threshold) / (1 + threshold) + _EPSILON
    )


def _minhash_band_hashes(hashes: Column, num_bands: int, band_length: int) -> Column:
    """Return one hash per MinHash band of a non-empty set.

    Uses a UDF because hundreds of minimum expressions are too wide for Spark's code generation.
    """

    @F.arrow_udf("array<bigint>")
    def hash_bands(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy()
        starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        odd_factors = (
            np.random.default_rng(0).integers(2**63, size=(num_bands, band_length)) | 1
        )
        signatures = np.zeros((len(sets), num_bands), np.int64)
        for (band, _), factor in np.ndenumerate(odd_factors):
            signatures[:, band] += np.minimum.reduceat(values * factor, starts)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, signatures.ravel())

    return hash_bands(hashes)
