"""Insurance demand metrics, computed in one pass with mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.names import model_key
from frota.functions.personal_data import cpf_digits
from frota.operators.projection import with_columns_evaluated_once
from frota.plans.silver import (
    clean_quotes,
    filter_quotes_with_model,
    filter_quotes_with_insurer,
    priced_quotes,
)
from frota.sources.tables import Source, read_table

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_premium_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate each model's p10, p50 and p90 premiums, with rank error within ``1 / accuracy``."""
    quantiles = F.percentile_approx("valor_seguro", list(_QUANTILES.values()), accuracy)
    return (
        priced_quotes(read_table(spark, source, "raw_seguros"))
        .groupBy("chave_modelo")
        .agg(
            F.count("*").alias("quotes"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_distinct_shoppers(
    spark: SparkSession, source: Source, precision: int = 14
) -> DataFrame:
    """Estimate distinct quote requesters per insurer and month, with subtotals and a grand total.

    One HyperLogLog sketch of ``2 ** precision`` registers is built per insurer and month, then
    merged for the totals. The default precision has a relative error of about 0.8 percent.
    """
    bronze = filter_quotes_with_insurer(read_table(spark, source, "raw_seguros"))
    quotes = clean_quotes(bronze.filter(F.col("vigencia_inicio").isNotNull()))
    sketches = (
        with_columns_evaluated_once(quotes, person=cpf_digits(F.col("cpf")))
        .dropna(subset="person")
        .groupBy(
            "seguradora_padrao",
            F.trunc("vigencia_inicio", "month").alias("quote_month"),
        )
        .agg(
            F.count("*").alias("quotes"),
            F.hll_sketch_agg("person", precision).alias("people"),
        )
    )
    return sketches.cube("seguradora_padrao", "quote_month").agg(
        F.sum("quotes").alias("quotes"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("shoppers"),
    )


def most_quoted_models(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Return the models that account for at least ``1 / one_in`` of all quotes.

    Counts are exact: each task shuffles one partial count per spelling, which is as cheap as
    using a sketch.
    """
    quotes = filter_quotes_with_model(read_table(spark, source, "raw_seguros"))
    return (
        quotes.groupBy("modelo")
        .count()
        .groupBy(model_key(F.col("modelo")).alias("chave_modelo"))
        .agg(F.sum("count").alias("estimated_quotes"))
        .withColumn("total_quotes", quotes.select(F.count("*")).scalar())
        .filter(F.col("estimated_quotes") * one_in >= F.col("total_quotes"))
    )
