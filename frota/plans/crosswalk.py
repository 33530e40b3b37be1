"""Build the name crosswalk and the conformed gold table from fuzzy name matches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.names import join_key, clean_brand
from frota.functions.numbers import tolerant_sort_key
from frota.functions.text import trim
from frota.operators.ranking import first_per_key
from frota.operators.similar_names import SCORE_TOLERANCE
from frota.plans import gold, matching
from frota.plans.insurance import insurance_stats
from frota.plans.matching import DEFAULT_RULES, MatchRules
from frota.plans.silver import SILVER_THEFT, read_theft
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint
from frota.sources.tables import Source, read_table

CROSSWALK = "ref.mapeamento_susep_fipe"
THEFT_LINKS = "silver.susep_conformed"
CONFORMED_GOLD = "gold.veiculos_360_conformed"


def build_crosswalk(matches: DataFrame) -> DataFrame:
    """Return distinct cleaned name pairs with their join keys, including low-confidence matches."""
    name_pairs = matches.select(
        clean_brand(F.col("fipe_marca")).alias("marca_fipe"),
        trim(F.col("fipe_modelo")).alias("modelo_fipe"),
        clean_brand(F.col("susep_marca")).alias("marca_susep"),
        trim(F.col("susep_modelo")).alias("modelo_susep"),
    ).distinct()
    for side in ("fipe", "susep"):
        brand = F.col(f"marca_{side}")
        model = F.col(f"modelo_{side}")
        name_pairs = name_pairs.withColumn(f"chave_{side}_join", join_key(brand, model))
        name_pairs = name_pairs.withColumn(f"chave_{side}_marca", join_key(brand))
    return name_pairs


def name_crosswalk(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the table that maps theft names to catalogue names through canonical keys."""
    with logged_run(spark, output, "name_crosswalk") as lake:
        lake.create_namespaces("bronze", "ref")
        matches = matching.write_matches(
            lake, *matching.read_theft_and_prices(spark, source), rules
        )
        return lake.replace(CROSSWALK, build_crosswalk(matches))


def conform_theft(theft: DataFrame, catalog: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one silver theft row per price join key.

    An exact key match takes precedence over the best high-confidence fuzzy match.
    ``chave_susep`` holds the row's original key, and ``origem_risco`` holds the match type.
    """
    normalized = checkpoint(matching.with_normalized_names(theft, "marca", "modelo"))
    matches = matching.find_best_matches(
        normalized, catalog, rules, min_total=rules.high
    )
    keys_by_match_type = F.create_map(
        F.lit("exact"),
        F.col("chave_susep"),
        F.lit("fuzzy"),
        join_key(F.col("fipe_marca"), F.col("fipe_modelo")),
    )
    candidates = (
        matches.drop(*matching.NORMALIZED_COLUMNS)
        .withColumnRenamed("chave_join", "chave_susep")
        .select("*", F.explode(keys_by_match_type).alias("origem_risco", "chave_join"))
        .filter(F.col("chave_join").isNotNull())
    )
    score = tolerant_sort_key(F.col("score_total"), SCORE_TOLERANCE)
    order_by = [F.col("origem_risco") != "exact", score.desc(), "chave_susep"]
    return first_per_key(candidates, ["chave_join"], order_by)


def _publish_conformed(
    lake: Lake,
    vehicles: DataFrame,
    conformed_theft: DataFrame,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Write the conformed theft and gold tables.

    If ``stats`` is None, ``vehicles`` must be gold rows, whose insurance columns are reused.
    """
    lineage_cols = ("chave_susep", "origem_risco")
    hot_keys = gold.hot_names(vehicles)
    conformed_theft = lake.replace(THEFT_LINKS, conformed_theft)
    df = gold.with_theft(
        gold.drop_theft_columns(vehicles), conformed_theft, *lineage_cols, hot=hot_keys
    )
    df = df.fillna("none", "origem_risco")
    if stats is not None:
        df = gold.with_insurance(df, stats, hot_keys)
    df = gold.with_risk_band(gold.with_cost_ratio(df))
    added_cols = df.drop(*vehicles.columns, *lineage_cols).columns
    return lake.replace(
        CONFORMED_GOLD, df.select(*vehicles.columns, *added_cols, *lineage_cols)
    )


def write_conformed_gold(lake: Lake, rules: MatchRules) -> DataFrame:
    """Overwrite the conformed gold table from the stored gold, theft and catalogue tables."""
    conformed_theft = conform_theft(
        lake.read(SILVER_THEFT), lake.read(matching.MATCHED_CATALOG), rules
    )
    return _publish_conformed(lake, lake.read(gold.VEHICLE_360), conformed_theft)


def conformed_vehicle_360(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the conformed gold table, matching theft metrics across model spelling variants."""
    with logged_run(spark, output, "conformed_vehicle_360") as lake:
        prices = read_table(spark, source, "raw_fipe")
        catalog = checkpoint(matching.build_catalog(prices))
        conformed_theft = conform_theft(
            read_theft(spark, source, run_time), catalog, rules
        )
        vehicles = gold.get_latest_vehicles(prices)
        return _publish_conformed(
            lake, vehicles, conformed_theft, insurance_stats(spark, source)
        )
