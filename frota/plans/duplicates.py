"""Detect near-duplicate catalogue names, which fragment price history or make matches ambiguous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.names import clean_vehicle_name
from frota.operators.near_duplicates import find_similar_pairs
from frota.operators.projection import with_columns_evaluated_once
from frota.plans.price_months import PriceMonths
from frota.plans.prices import is_priced_vehicle
from frota.sources.tables import Source, read_table


def near_duplicate_models(
    spark: SparkSession, source: Source, threshold: float = 0.8, miss_rate: float = 1e-4
) -> DataFrame:
    """Find near-duplicate pairs of priced models by trigram Jaccard similarity of their join keys.

    Every reported ``jaccard`` is exact. ``miss_rate`` is the false negative rate at ``threshold``.
    """
    bronze = read_table(spark, source, "raw_fipe")
    priced = bronze.filter(is_priced_vehicle() & PriceMonths(bronze).is_dated())
    key = clean_vehicle_name(F.col("marca"), F.col("modelo"))["chave_join"]
    keys = with_columns_evaluated_once(
        priced.select("marca", "modelo").distinct(), text=key
    )
    return find_similar_pairs(keys, threshold, miss_rate).toDF(
        "chave_a", "chave_b", "jaccard"
    )
