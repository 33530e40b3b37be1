"""Normalized domain model: brands, models, versions, vehicles and their monthly prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.names import normalize_label
from frota.functions.text import null_if_empty
from frota.operators.joins import lookup
from frota.operators.projection import with_columns_evaluated_once
from frota.plans.prices import NEW_VEHICLE_YEAR, VEHICLE_KEYS, monthly_prices
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint, staged_table
from frota.sources.tables import Source, read_table

BRANDS = "gold.dim_marca"
MODELS = "gold.dim_modelo"
VEHICLES = "gold.dim_veiculo"
PRICE_FACTS = "gold.fato_preco"

# Keywords that identify the fuel and transmission type in a catalogue name.
FUEL_WORDS = (
    "FLEX",
    "GASOLINA",
    "ALCOOL",
    "ETANOL",
    "DIESEL",
    "HIBRIDO",
    "HYBRID",
    "ELETRICO",
)
MANUAL_WORDS = ("MT", "MEC.")
AUTOMATIC_WORDS = ("AT", "CVT", "AUT.")


def surrogate_key(name: str, *key: str) -> Column:
    """Hash the natural key into a surrogate key that is stable across reruns and new vehicles."""
    return F.substring(F.sha2(F.concat_ws("|", F.lit(name), *key), 256), 1, 32).alias(
        name
    )


def write_dimensions(lake: Lake, prices: DataFrame) -> None:
    """Write the dimension and price fact tables, parents first for referential integrity."""
    brand_id = surrogate_key("id_marca", "marca")
    model_id = surrogate_key("id_modelo", "chave_join")
    vehicle_id = surrogate_key("id_veiculo", *VEHICLE_KEYS)
    min_names = [F.min(name).alias(name) for name in ("marca", "modelo")]
    model_year = F.nullif("ano_modelo", F.lit(NEW_VEHICLE_YEAR))

    # A vehicle has one price per month, so its series fits in one row and its ID is hashed once.
    price_series = F.collect_list(F.struct("data_referencia", "valor_fipe")).alias(
        "prices"
    )
    vehicles = staged_table(prices.groupBy(*VEHICLE_KEYS).agg(*min_names, price_series))
    models = checkpoint(
        vehicles.groupBy("chave_join").agg(
            *min_names,
            F.min(model_year).alias("ano_inicio"),
            F.max(model_year).alias("ano_fim"),
        )
    )
    lake.replace(BRANDS, models.select("marca").distinct().select(brand_id, "marca"))
    lake.replace(MODELS, models.select(model_id, brand_id, "*").drop("marca"))
    month_count = F.size("prices").cast("bigint").alias("price_months")
    vehicle_dim = vehicles.select(
        vehicle_id, model_id, "ano_modelo", "combustivel", month_count
    )
    lake.replace(VEHICLES, vehicle_dim)
    facts = vehicles.select(vehicle_id, "prices").select(
        "id_veiculo", F.inline("prices")
    )
    lake.replace(
        PRICE_FACTS, facts.withColumns({"moeda": F.lit("BRL"), "fonte": F.lit("FIPE")})
    )


def vehicle_dimensions(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the brand, model and vehicle dimensions and the price facts; return the vehicles."""
    with logged_run(spark, output, "vehicle_dimensions") as lake:
        write_dimensions(lake, monthly_prices(spark, source))
        models = lookup(lake.read(MODELS), lake.read(BRANDS), ["id_marca"], "inner")
        return lookup(lake.read(VEHICLES), models, ["id_modelo"], "inner").select(
            "id_veiculo",
            "id_modelo",
            "id_marca",
            *VEHICLE_KEYS,
            "marca",
            "modelo",
            "ano_inicio",
            "ano_fim",
            "price_months",
        )


def trim_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each catalogue model name into family, version, engine size, fuel and transmission."""
    models = read_table(spark, source, "raw_fipe").select("modelo").dropna().distinct()
    split_names = with_columns_evaluated_once(
        models, halves=F.split(normalize_label(F.col("modelo")), " ", 2)
    )
    version = F.get("halves", 1)

    def find_first_word(predicate) -> Column:
        return F.get(F.filter(F.split(version, " "), predicate), 0)

    transmission = find_first_word(
        lambda word: word.isin(*MANUAL_WORDS, *AUTOMATIC_WORDS)
    )
    return split_names.select(
        "modelo",
        null_if_empty(F.get("halves", 0)).alias("familia"),
        version.alias("versao"),
        find_first_word(lambda word: word.rlike(r"\A\d\.\d\z")).alias("motorizacao"),
        find_first_word(lambda word: word.isin(*FUEL_WORDS)).alias("combustivel"),
        F.when(transmission.isin(*MANUAL_WORDS), "manual")
        .when(transmission.isNotNull(), "automatico")
        .alias("cambio"),
    )
