"""Relative price factors that control for the mix of vehicle models quoted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.operators.fixed_effects import level_effects
from frota.plans.silver import get_priced_quotes_with_insurer, priced_quotes
from frota.sources.tables import Source, read_table


def insurer_price_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each insurer's price factor, controlling for vehicle model.

    A factor of 1 is the average over all quotes. A simple mean would make an insurer of luxury
    cars look expensive, so log premiums are fitted by least squares with fixed effects for model
    and insurer.
    """
    quotes = get_priced_quotes_with_insurer(read_table(spark, source, "raw_seguros"))
    effects = level_effects(
        quotes, "chave_modelo", "seguradora_padrao", F.ln("valor_seguro")
    )
    return effects.select("level", "rows", F.exp("effect")).toDF(
        "seguradora_padrao", "quotes", "price_factor"
    )


def bonus_class_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each no-claims class's price factor, controlling for vehicle model.

    A factor of 1 is the average over all quotes.
    """
    raw_quotes = read_table(spark, source, "raw_seguros").filter(
        F.col("classe_bonus").isNotNull()
    )
    quotes = priced_quotes(raw_quotes).withColumn(
        "class", F.col("classe_bonus").cast("string")
    )
    effects = level_effects(quotes, "chave_modelo", "class", F.ln("valor_seguro"))
    return effects.select(F.col("level").cast("int"), "rows", F.exp("effect")).toDF(
        "classe_bonus", "quotes", "price_factor"
    )
