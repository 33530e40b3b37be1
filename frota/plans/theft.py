"""History and rankings of theft metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import utc_month
from frota.functions.metrics import claim_rate_pct, risk_bucket
from frota.operators.joins import lookup
from frota.operators.ordered import OrderedGroups
from frota.operators.ranking import first_per_key
from frota.plans.silver import (
    THEFT_METRICS,
    THEFT_TIE_BREAK,
    clean_theft,
    read_theft,
    build_theft_history,
)
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint
from frota.sources.tables import Source, read_table

THEFT_VERSIONS = "silver.susep_versions"

_MEASURES = (*THEFT_METRICS, "sinistro_rate_pct")
_SECONDS_PER_YEAR = 365.25 * 86_400


def _deduplicate_observations(cleaned: DataFrame) -> DataFrame:
    """Keep one row of metrics per join key and extraction time."""
    keys = ["chave_join", "data_extracao"]
    deduplicated = first_per_key(
        cleaned, keys, [F.asc_nulls_last(name) for name in THEFT_TIE_BREAK]
    )
    return deduplicated.select(*keys, *_MEASURES)


def _group_observations_newest_first(cleaned: DataFrame) -> OrderedGroups:
    """Group deduplicated observations by join key, ordered by descending extraction time."""
    observations = checkpoint(_deduplicate_observations(cleaned))
    return OrderedGroups.of(observations, ["chave_join"], [F.desc("data_extracao")])


def build_versions(cleaned: DataFrame) -> DataFrame:
    """Collapse each key's consecutive rows with identical metrics into SCD Type 2 versions."""
    metrics = F.struct(*THEFT_METRICS)
    observation = F.struct(
        F.col("data_extracao").alias("time"), metrics.alias("figures")
    )
    changed_at = F.when(F.col("next.figures") != metrics, F.col("next.time"))
    history = _group_observations_newest_first(cleaned).last_before("next", observation)
    history = history.last_before("later_change", changed_at).rows()
    valid_to = F.coalesce(changed_at, "later_change").alias("valid_to")
    versions = history.groupBy("chave_join", valid_to, *_MEASURES).agg(
        F.min("data_extracao").alias("valid_from"), F.count("*").alias("observations")
    )
    return versions.select(
        "chave_join", "valid_from", "valid_to", *_MEASURES, "observations"
    )


def theft_versions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the history of each model's theft metrics as an SCD Type 2 table."""
    with logged_run(spark, output, "theft_versions") as lake:
        cleaned = clean_theft(read_table(spark, source, "raw_susep"), run_time)
        return lake.replace(THEFT_VERSIONS, build_versions(cleaned))


def risk_band_transitions(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count model transitions between theft risk bands per month."""
    bucket = risk_bucket(F.col("indice_roubo_pct"), F.col("sinistro_rate_pct"))
    to_state = F.struct(
        utc_month(F.col("data_extracao")).alias("change_month"),
        bucket.alias("to_bucket"),
    )
    observations = _group_observations_newest_first(
        clean_theft(read_table(spark, source, "raw_susep"), run_time)
    )
    transitions = observations.last_before("next", to_state).rows()
    return (
        transitions.select("chave_join", "next.*", bucket.alias("from_bucket"))
        .filter(F.col("from_bucket") != F.col("to_bucket"))
        .groupBy("change_month", "from_bucket", "to_bucket")
        .agg(
            F.count("*").alias("moves"), F.count_distinct("chave_join").alias("models")
        )
    )


def theft_ranking(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rank models by theft index, overall and within their brand, and add the brand claim rate."""
    index_col = "indice_roubo_pct"
    theft = checkpoint(
        read_theft(spark, source, run_time).drop("modelo", "data_extracao")
    )
    with_index = theft.filter(F.col(index_col).isNotNull()).select(
        "chave_join", "marca", index_col
    )

    # Rank distinct values rather than rows. Brands are never null, so null marks the overall group.
    value_counts = with_index.groupingSets(
        [[index_col], ["marca", index_col]], "marca", index_col
    ).count()
    ranks = OrderedGroups.of(value_counts, ["marca"], [F.desc(index_col)]).sum_before(
        "above", F.col("count")
    )
    ranks, rank = ranks.rows(), F.col("above") + 1
    overall_ranks = ranks.filter(F.col("marca").isNull()).select(
        index_col, rank.alias("overall_rank")
    )
    brand_ranks = ranks.select("marca", index_col, rank.alias("brand_rank"))

    with_exposure = theft.filter(
        F.col("sinistros").isNotNull() & (F.col("veiculos_expostos") > 0)
    )
    brand_rates = with_exposure.groupBy("marca").agg(
        claim_rate_pct(F.sum("sinistros"), F.sum("veiculos_expostos")).alias(
            "brand_rate_pct"
        )
    )
    ranked = lookup(
        lookup(with_index, overall_ranks, [index_col]),
        brand_ranks,
        ["marca", index_col],
    )
    return lookup(ranked, brand_rates, ["marca"])


def theft_trends(
    spark: SparkSession,
    source: Source,
    min_observations: int = 6,
) -> DataFrame:
    """Estimate each model's theft trend by linear regression of its theft index over time.

    The ``trend`` is rising or falling if the absolute slope exceeds twice its standard error, and
    stable otherwise. Indices outside 0 to 100 are source errors and are excluded. Missing
    extraction times default to the ingestion time.
    """
    theft_index = F.col("indice_roubo_pct")
    years = F.col("years")
    observations = _deduplicate_observations(
        build_theft_history(read_table(spark, source, "raw_susep"))
    )
    years_since_epoch = F.col("data_extracao").cast("double") / _SECONDS_PER_YEAR
    points = observations.filter(theft_index.between(0, 100)).withColumn(
        "years", years_since_epoch
    )
    regressions = points.groupBy("chave_join").agg(
        F.count("*").alias("observations"),
        F.avg(theft_index).alias("mean_index"),
        F.try_divide(F.covar_pop(theft_index, years), F.var_pop(years)).alias(
            "points_per_year"
        ),
        F.try_divide(F.var_pop(theft_index), F.var_pop(years)).alias("variance_ratio"),
    )
    slope = F.col("points_per_year")
    count = F.col("observations")
    is_significant = slope**2 * (count - 2) > 4 * (F.col("variance_ratio") - slope**2)
    trend = (
        F.when(~is_significant, "stable").when(slope > 0, "rising").otherwise("falling")
    )
    return (
        regressions.filter(count >= min_observations)
        .withColumn("trend", trend)
        .drop("variance_ratio")
    )
