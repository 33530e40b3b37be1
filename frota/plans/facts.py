"""Theft and insurance fact tables, linked to the domain model's dimensions by surrogate key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.names import model_key
from frota.operators.joins import lookup
from frota.operators.ranking import latest_per_key
from frota.plans.backfill import build_monthly_theft
from frota.plans.dimensions import surrogate_key
from frota.plans.offers import OFFER_TERMS
from frota.plans.prices import VEHICLE_KEYS, get_current_prices
from frota.plans.silver import clean_quotes, build_theft_history
from frota.sources.lake import Output
from frota.sources.run_log import logged_run
from frota.sources.tables import Source, read_table

THEFT_FACTS = "gold.fato_roubo"
OFFER_FACTS = "gold.fato_oferta"


def theft_facts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the latest theft metrics per model and month, for charting alongside monthly prices.

    Surrogate keys depend only on the name, so a model joins to its dimension once it has a price.
    Rows without an extraction date are assigned to their ingestion month.
    """
    with logged_run(spark, output, "theft_facts") as lake:
        monthly = build_monthly_theft(
            build_theft_history(read_table(spark, source, "raw_susep"))
        )
        facts = monthly.select(surrogate_key("id_modelo", "chave_join"), "*")
        return lake.replace(THEFT_FACTS, facts, "theft_month")


def offer_facts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the latest version of each offer, linked to the matching currently priced vehicle.

    Offers have no brand or fuel, so ``vehicles`` counts the matches on model and year, and
    ``id_veiculo`` is set only if there is exactly one.
    """
    keys = ["chave_modelo", "ano_modelo"]
    details = ("ano_modelo", "uf_padrao", "classe_bonus")
    with logged_run(spark, output, "offer_facts") as lake:
        vehicle_id = F.when(
            F.count("*") == 1, F.min(surrogate_key("id_veiculo", *VEHICLE_KEYS))
        )
        vehicle_lookup = (
            get_current_prices(read_table(spark, source, "raw_fipe"))
            .withColumn("chave_modelo", model_key(F.col("modelo")))
            .groupBy(*keys)
            .agg(vehicle_id.alias("id_veiculo"), F.count("*").alias("vehicles"))
        )
        quotes = clean_quotes(read_table(spark, source, "raw_seguros"))
        offers = latest_per_key(
            quotes, ["oferta_id"], "data_ingestao", [*OFFER_TERMS, *details]
        )
        facts = lookup(
            offers.select("oferta_id", *OFFER_TERMS, *details), vehicle_lookup, keys
        )
        return lake.replace(OFFER_FACTS, facts.fillna(0, "vehicles"))
