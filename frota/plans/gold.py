"""Gold layer: vehicle prices enriched with theft metrics and insurance statistics."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import calendar_day
from frota.functions.metrics import annual_premium_pct, risk_bucket
from frota.functions.names import join_key, join_key_as_written, model_key
from frota.functions.numbers import parse_brl
from frota.operators.joins import find_hot_keys, lookup
from frota.operators.projection import with_columns_evaluated_once
from frota.plans.insurance import insurance_stats, summarize_quotes
from frota.plans.price_months import PriceMonths
from frota.plans.prices import get_current_prices
from frota.plans.silver import SILVER_PRICES, SILVER_QUOTES, SILVER_THEFT, read_theft
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, CommitMarkers, Output
from frota.sources.run_log import logged_run
from frota.sources.tables import Source, read_table

VEHICLE_360 = "gold.veiculos_360"
DASHBOARD = "gold.dashboard_cube"

_PRICE_COLUMNS = (
    "chave_join",
    "fipe_data_ref",
    "marca",
    "modelo",
    "ano_modelo",
    "combustivel",
    "valor_fipe",
)
_THEFT_MEASURES = (
    "indice_roubo_pct",
    "sinistro_rate_pct",
    "veiculos_expostos",
    "sinistros",
)


def get_priced_vehicles(
    prices: DataFrame, key: Callable[..., Column] = join_key
) -> DataFrame:
    """Filter typed price rows to non-null prices, including zero, and add the join key."""
    priced = with_columns_evaluated_once(prices, valor_fipe=F.col("valor_fipe")).filter(
        "valor_fipe IS NOT NULL"
    )
    keyed = priced.withColumn("chave_join", key(F.col("marca"), F.col("modelo")))
    return keyed.select(*_PRICE_COLUMNS)


def cast_prices_for_month(bronze: DataFrame, month: date | None) -> DataFrame:
    """Add the typed gold columns to bronze price rows already filtered to ``month``."""
    return bronze.withColumns(
        {
            "fipe_data_ref": calendar_day(month),
            "ano_modelo": F.col("ano"),
            "valor_fipe": parse_brl(F.col("valor")),
        }
    )


def get_latest_vehicles(
    bronze: DataFrame, as_written: bool = False, month: date | None = None
) -> DataFrame:
    """Return the priced vehicles for ``month`` (see ``get_priced_vehicles``).

    Defaults to the latest month across all rows, including those without a price.
    """
    price_months = PriceMonths(bronze, as_written)
    months = [month.replace(day=1)] if month else price_months.latest()
    prices = cast_prices_for_month(
        price_months.rows_of(months), max(months, default=None)
    )
    return get_priced_vehicles(prices, join_key_as_written if as_written else join_key)


def hot_names(vehicles: DataFrame) -> list[str | None]:
    """Return the skewed join keys and model keys that need salting in joins."""
    brand, model = F.col("marca"), F.col("modelo")
    return find_hot_keys(
        vehicles, ["marca", "modelo"], join_key(brand, model), model_key(model)
    )


def with_theft(
    vehicles: DataFrame, theft: DataFrame, *extra_cols: str, hot: Sequence = ()
) -> DataFrame:
    """Join theft metrics on ``chave_join``; ``theft`` must have one row per key."""
    extracted_at = F.col("data_extracao").alias("susep_data_extracao")
    theft_metrics = theft.select(
        "chave_join", *_THEFT_MEASURES, extracted_at, *extra_cols
    )
    return lookup(vehicles, theft_metrics, ["chave_join"], hot=hot)


def drop_theft_columns(gold: DataFrame) -> DataFrame:
    """Drop the columns added by ``with_theft`` so that other theft metrics can be joined."""
    return gold.drop(*_THEFT_MEASURES, "susep_data_extracao")


def with_insurance(
    vehicles: DataFrame, stats: DataFrame, hot: Sequence = ()
) -> DataFrame:
    """Join insurance statistics on the model key."""
    keyed = vehicles.withColumn("chave_modelo", model_key(F.col("modelo")))
    return lookup(keyed, stats, ["chave_modelo"], hot=hot).drop("chave_modelo")


def with_cost_ratio(vehicles: DataFrame) -> DataFrame:
    """Add the mean annual premium as a percentage of the vehicle's price."""
    ratio = annual_premium_pct(F.col("premio_mensal_medio"), F.col("valor_fipe"))
    return vehicles.withColumn("premio_anual_vs_valor_pct", ratio)


def with_risk_band(vehicles: DataFrame) -> DataFrame:
    """Add ``risco_bucket``, the risk band derived from the theft metrics."""
    band = risk_bucket(F.col("indice_roubo_pct"), F.col("sinistro_rate_pct"))
    return vehicles.withColumn("risco_bucket", band)


def enrich_vehicles(
    vehicles: DataFrame, theft: DataFrame, stats: DataFrame, hot: Sequence = ()
) -> DataFrame:
    """Build gold rows from priced vehicles. The theft and insurance joins preserve row count."""
    joined = with_insurance(with_theft(vehicles, theft, hot=hot), stats, hot)
    return with_risk_band(with_cost_ratio(joined))


def build_gold_from_bronze(
    spark: SparkSession, source: Source, run_time: datetime, month: date | None = None
) -> DataFrame:
    """Build gold rows from bronze in one query plan, without materializing the silver layer."""
    vehicles = get_latest_vehicles(read_table(spark, source, "raw_fipe"), month=month)
    theft = read_theft(spark, source, run_time)
    stats = insurance_stats(spark, source)
    return enrich_vehicles(vehicles, theft, stats, hot_names(vehicles))


def read_silver_inputs(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the latest priced vehicles, theft metrics and insurance statistics from silver."""
    prices = lake.read_last_partition(SILVER_PRICES).withColumnsRenamed(
        {
            "data_referencia": "fipe_data_ref",
            "tipo_combustivel": "combustivel",
            "valor_float": "valor_fipe",
        }
    )
    theft = lake.read(SILVER_THEFT)
    stats = summarize_quotes(lake.read(SILVER_QUOTES))
    return get_priced_vehicles(prices), theft, stats


def store_gold(lake: Lake, marks: CommitMarkers | None = None) -> DataFrame:
    """Overwrite the gold table from the lake's stored silver tables."""
    vehicles, theft, stats = read_silver_inputs(lake)
    gold = enrich_vehicles(vehicles, theft, stats, hot_names(vehicles))
    return lake.replace(VEHICLE_360, gold, marks=marks)


def vehicle_360(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the latest month's prices with theft risk, insurance statistics and risk band."""
    with logged_run(spark, output, "vehicle_360") as lake:
        return lake.replace(
            VEHICLE_360, build_gold_from_bronze(spark, source, run_time)
        )


def vehicle_360_for_month(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    month: date | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the gold table with the prices for ``month``, defaulting to the latest month.

    ``month`` applies only to prices, not to theft or insurance data. A month without prices
    produces an empty table.
    """
    with logged_run(spark, output, "vehicle_360_for_month") as lake:
        return lake.replace(
            VEHICLE_360, build_gold_from_bronze(spark, source, run_time, month)
        )


def current_vehicles(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return one gold row per vehicle, deduplicating repeated extractions of the month."""
    prices = get_current_prices(read_table(spark, source, "raw_fipe"))
    vehicles = prices.withColumnRenamed("data_referencia", "fipe_data_ref").select(
        *_PRICE_COLUMNS
    )
    return enrich_vehicles(
        vehicles, read_theft(spark, source, run_time), insurance_stats(spark, source)
    )


def summarize_gold(gold: DataFrame) -> DataFrame:
    """Aggregate price and insurance measures by brand, fuel and risk band, with all subtotals.

    The cube expands each input row into eight, so rows are pre-aggregated by dimensions and model.
    """
    dimensions = ("marca", "combustivel", "risco_bucket")
    price = F.col("valor_fipe")
    ratio = F.col("premio_anual_vs_valor_pct")
    model_stats = gold.groupBy(*dimensions, "chave_join").agg(
        F.count("*").alias("rows"),
        F.sum(price).alias("prices"),
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
        F.sum(ratio).alias("ratios"),
        F.count(ratio).alias("insured"),
    )
    cube = model_stats.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("rows").alias("row_count"),
        F.count_distinct("chave_join").alias("models"),
        (F.sum("prices") / F.sum("rows")).alias("mean_price"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
        F.try_divide(F.sum("ratios"), F.sum("insured")).alias("mean_premium_pct"),
    )
    return cube.select("total_level", *cube.drop("total_level").columns)


def dashboard_cube(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the dashboard's measures for every combination of brand, fuel and risk band."""
    with logged_run(spark, output, "dashboard_cube") as lake:
        return lake.replace(
            DASHBOARD, summarize_gold(build_gold_from_bronze(spark, source, run_time))
        )
