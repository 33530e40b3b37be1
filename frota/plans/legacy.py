"""Bug-for-bug reproduction of the legacy gold table, used as a baseline for the migration.

Known defects: join keys drop uppercase letters; the insurance key omits the brand but is joined to
a key that includes it; March is not parsed; theft metrics lose their decimal point; and missing
theft values are filled with the index of their source column in the dump.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import timestamp_literal
from frota.functions.names import join_key, join_key_as_written
from frota.functions.numbers import drop_decimal_point, finite_or_null
from frota.operators.joins import find_hot_keys, lookup
from frota.plans import gold
from frota.plans.insurance import summarize_quotes
from frota.plans.matching import count_name_variants
from frota.plans.silver import (
    clean_quotes,
    with_theft_key,
    get_latest_theft,
    filter_quotes_with_model,
)
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.tables import Source, read_table


def clean_theft_legacy(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Clean theft rows as the legacy job did, dropping decimal points and filling nulls."""

    def parse_legacy_number(column: str, index: int) -> Column:
        return F.coalesce(
            drop_decimal_point(finite_or_null(F.col(column))), F.lit(float(index))
        )

    parsed = bronze.select(
        F.coalesce("marca", F.lit("0")).alias("marca"),
        F.col("modelo_susep").alias("modelo"),
        parse_legacy_number("indice_roubo_percentual", 1).alias("indice_roubo_pct"),
        parse_legacy_number("veiculos_expostos", 2).alias("veiculos_expostos"),
        parse_legacy_number("numero_sinistros", 3).alias("sinistros"),
        F.coalesce("data_extracao", timestamp_literal(run_time)).alias("data_extracao"),
    )
    return with_theft_key(parsed, join_key_as_written)


def _enrich_legacy(
    vehicles: DataFrame, source: Source, run_time: datetime
) -> DataFrame:
    """Join theft metrics and insurance statistics on the legacy ``chave_join``."""
    spark = vehicles.sparkSession
    theft = get_latest_theft(
        clean_theft_legacy(read_table(spark, source, "raw_susep"), run_time)
    )
    quotes = clean_quotes(
        filter_quotes_with_model(read_table(spark, source, "raw_seguros"))
    )
    quotes = quotes.withColumn(
        "chave_join", join_key_as_written(F.lit(""), F.col("modelo_slug"))
    )
    stats = summarize_quotes(quotes, "chave_join")
    hot_keys = find_hot_keys(vehicles, ["chave_join"], F.col("chave_join"))
    joined = lookup(
        gold.with_theft(vehicles, theft, hot=hot_keys),
        stats,
        ["chave_join"],
        hot=hot_keys,
    )
    return gold.with_risk_band(gold.with_cost_ratio(joined))


def vehicle_360_as_written(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Reproduce the legacy gold table exactly, including its defects."""
    vehicles = gold.get_latest_vehicles(
        read_table(spark, source, "raw_fipe"), as_written=True
    )
    return _enrich_legacy(vehicles, source, run_time)


def migration_impact(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count gold rows by legacy and new risk band to show the impact on dashboards.

    A row missing from one table (e.g. March rows in the legacy one) has a null band on that side.
    ``changed_premiums`` counts rows whose mean premium changes to or from null, or by 0.01 or more.
    """
    vehicle_keys = [
        "fipe_data_ref",
        "marca",
        "modelo",
        "ano_modelo",
        "combustivel",
        "valor_fipe",
    ]
    metrics = F.expr("struct(risco_bucket AS band, premio_mensal_medio AS mean)")
    legacy_gold = vehicle_360_as_written(spark, source, run_time).select(
        *vehicle_keys, metrics.alias("old")
    )
    new_gold = gold.build_gold_from_bronze(spark, source, run_time).select(
        *vehicle_keys, metrics.alias("new")
    )
    grouped = legacy_gold.unionByName(new_gold, allowMissingColumns=True).groupBy(
        *vehicle_keys
    )
    counts = grouped.agg(
        *(F.max(side).alias(side) for side in ("old", "new")),
        F.least(F.count("old"), F.count("new")).alias("paired"),
        (F.count("new") - F.count("old")).alias("gained"),
    )
    unpivot_expr = "stack(3, old, new, paired, old, NULL, -gained, NULL, new, gained) AS (old, new, rows)"
    transitions = counts.selectExpr(unpivot_expr).filter("rows > 0")

    old_mean = F.col("old.mean")
    new_mean = F.col("new.mean")
    row_count = F.col("rows")
    has_changed = F.coalesce(
        F.abs(new_mean - old_mean) >= 0.01, old_mean.isNull() != new_mean.isNull()
    )
    bands = F.col("old.band").alias("legacy_bucket"), F.col("new.band").alias(
        "new_bucket"
    )
    return transitions.groupBy(*bands).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(has_changed, row_count).otherwise(0)).alias("changed_premiums"),
    )


def join_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find join keys shared by multiple spellings under the intended and legacy key rules."""
    brand, model = F.col("marca"), F.col("modelo")
    keys_by_rule = F.create_map(
        F.lit("intended"),
        join_key(brand, model),
        F.lit("as_written"),
        join_key_as_written(brand, model),
    )
    keyed_variants = (
        count_name_variants(spark, source)
        .filter(brand.isNotNull() & model.isNotNull())
        .withColumn("name", F.concat_ws(" ", brand, model))
        .select("*", F.explode(keys_by_rule).alias("key_rule", "chave_join"))
    )
    return (
        keyed_variants.groupBy("source_table", "key_rule", "chave_join")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("row_count").alias("row_count"),
            F.min("name").alias("first_name"),
            F.max("name").alias("last_name"),
        )
        .filter(F.col("spellings") > 1)
    )
