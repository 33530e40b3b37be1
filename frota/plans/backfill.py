"""Backfill the gold history with point-in-time data as of the end of each month."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frota.functions.dates import utc_month
from frota.functions.names import model_key
from frota.operators.joins import lookup_as_of
from frota.operators.ranking import latest_per_key
from frota.plans.gold import with_cost_ratio, with_risk_band
from frota.plans.price_months import PriceMonths
from frota.plans.prices import (
    VEHICLE_MONTH_KEYS,
    monthly_prices,
    deduplicate_monthly_prices,
)
from frota.plans.silver import (
    THEFT_TIE_BREAK,
    clean_quotes,
    clean_theft,
    filter_quotes_with_model,
)
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Output
from frota.sources.run_log import logged_run
from frota.sources.tables import Source, read_table

GOLD_HISTORY = "gold.veiculos_360_history"


def build_monthly_theft(theft: DataFrame) -> DataFrame:
    """Return the latest theft metrics for each model and extraction month."""
    keys = ["chave_join", "theft_month"]
    theft_with_month = theft.withColumn(
        "theft_month", utc_month(F.col("data_extracao"))
    )
    latest = latest_per_key(theft_with_month, keys, "data_extracao", THEFT_TIE_BREAK)
    return latest.select(*keys, "indice_roubo_pct", "sinistro_rate_pct")


def build_monthly_insurance_stats(quotes: DataFrame) -> DataFrame:
    """Compute cumulative quote statistics per model for each month with new quotes.

    Quotes are scanned once. An insurer is counted from the month of its first quote for the model.
    """
    month = utc_month(F.col("data_ingestao")).alias("quote_month")
    insurer_totals = quotes.groupBy("chave_modelo", "seguradora_padrao", month).agg(
        F.sum("valor_seguro").alias("premiums"), F.count("valor_seguro").alias("priced")
    )
    # Both windows and the aggregation between them reuse the same partitioning by model.
    by_insurer = Window.partitionBy("chave_modelo").orderBy(
        "seguradora_padrao", "quote_month"
    )
    insurer = F.col("seguradora_padrao")
    is_new_insurer = insurer.isNotNull() & ~insurer.eqNullSafe(
        F.lag(insurer).over(by_insurer)
    )
    monthly_totals = (
        insurer_totals.withColumn("joined", is_new_insurer.cast("int"))
        .groupBy("chave_modelo", "quote_month")
        .agg(*(F.sum(name).alias(name) for name in ("joined", "premiums", "priced")))
    )
    cumulative = Window.partitionBy("chave_modelo").orderBy("quote_month")
    mean = F.try_divide(
        F.sum("premiums").over(cumulative), F.sum("priced").over(cumulative)
    )
    return monthly_totals.select(
        "chave_modelo",
        "quote_month",
        F.sum("joined").over(cumulative).alias("qtd_seguradoras"),
        mean.alias("premio_mensal_medio"),
    )


def build_history(prices: DataFrame, theft: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each monthly price to the theft metrics and quote statistics as of month end.

    The output is clustered by month for writing. The cost ratio and risk band are computed after
    that shuffle.
    """
    month_col = "data_referencia"
    model = model_key(F.col("modelo")).alias("chave_modelo")
    df = prices.select(*VEHICLE_MONTH_KEYS, "valor_fipe", model)
    monthly_theft = build_monthly_theft(theft)
    df = lookup_as_of(
        df, monthly_theft, ["chave_join"], month_col, "theft_month", partitioned=True
    )
    df = lookup_as_of(
        df,
        build_monthly_insurance_stats(quotes),
        ["chave_modelo"],
        month_col,
        "quote_month",
    )
    df = df.drop("chave_modelo", "theft_month", "quote_month").hint(
        "rebalance", month_col
    )
    return with_risk_band(with_cost_ratio(df))


def vehicle_360_backfill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    month: date | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild all monthly partitions of the gold history, or only that of ``month`` if given."""
    with logged_run(spark, output, "vehicle_360_backfill") as lake:
        theft = clean_theft(read_table(spark, source, "raw_susep"), run_time)
        quotes = clean_quotes(
            filter_quotes_with_model(read_table(spark, source, "raw_seguros"))
        )
        if month is None:
            history = build_history(
                monthly_prices(spark, source, by_model=True), theft, quotes
            )
            return lake.replace(GOLD_HISTORY, history, "data_referencia", shuffle=False)
        months = [month.replace(day=1)]
        prices = PriceMonths(read_table(spark, source, "raw_fipe")).rows_of(months)
        rebuilt = build_history(
            deduplicate_monthly_prices(prices, by_model=True), theft, quotes
        )
        return lake.replace_partitions(
            GOLD_HISTORY, rebuilt, "data_referencia", months, shuffle=False
        )
