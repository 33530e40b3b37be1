"""Streaming insurance quote jobs: statistics, current offers, sliding windows and enrichment.

Each batch is partially aggregated map-side before it is shuffled or compared with stored data, so
frequently quoted models and heavily duplicated offers do not cause skew.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frota.functions.metrics import annual_premium_pct
from frota.functions.names import model_key
from frota.operators.joins import lookup
from frota.operators.merge import BUCKET, append_partials, merge_partials
from frota.operators.projection import conform_to_schema
from frota.plans.gold import with_theft
from frota.plans.offers import fold_offers, get_offer_versions
from frota.plans.prices import get_current_prices
from frota.plans.silver import (
    clean_quotes,
    find_hot_model_keys,
    get_priced_quotes_with_insurer,
    filter_quotes_with_model,
    read_theft,
)
from frota.schemas import INPUT_TABLES
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import staged_table
from frota.sources.tables import Source, read_table
from frota.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    run_stream_to_table,
    read_table_stream,
)

QUOTE_MOMENTS = "silver.seguros_moments"
INSURANCE_STATS = "gold.insurance_stats"
CURRENT_OFFERS = "silver.seguros_ofertas"
QUOTE_PERIODS = "gold.quote_periods"
ENRICHED_QUOTES = "gold.enriched_quotes"

# Offer IDs are sequential, so most of a batch falls into a few ID ranges.
_OFFERS_PER_RANGE = 1 << 20

_MODEL_INSURER_KEYS = ("chave_modelo", "seguradora_padrao")
_MODEL_YEAR_KEYS = ("chave_modelo", "ano_modelo")

# Computes per-model statistics from any number of stored moment rows per model and insurer.
_STATISTICS_SQL = """
SELECT
    chave_modelo,
    sum(quotes) AS quotes,
    count(DISTINCT seguradora_padrao) AS qtd_seguradoras,
    max(mean) AS premio_mensal_medio,
    sqrt(try_divide(
        sum(squared_deviations + premiums * pow(try_divide(premium_sum, premiums) - mean, 2)),
        sum(premiums) - 1
    )) AS premio_mensal_dp,
    try_divide(sum(deductible_sum), sum(deductibles)) AS franquia_media,
    max(seg_ult_extracao) AS seg_ult_extracao
FROM (
    SELECT *, try_divide(sum(premium_sum) OVER model, sum(premiums) OVER model) AS mean
    FROM {table}
    WINDOW model AS (PARTITION BY chave_modelo)
)
GROUP BY chave_modelo
"""


def compute_quote_moments(quotes: DataFrame) -> DataFrame:
    """Compute the counts and sums per model and insurer needed for incremental statistics."""
    return quotes.groupBy(*_MODEL_INSURER_KEYS).agg(
        F.count("*").alias("quotes"),
        F.count("valor_seguro").alias("premiums"),
        F.sum("valor_seguro").alias("premium_sum"),
        (F.var_pop("valor_seguro") * F.count("valor_seguro")).alias(
            "squared_deviations"
        ),
        F.count("franquia_valor").alias("deductibles"),
        F.sum("franquia_valor").alias("deductible_sum"),
        F.max("data_ingestao").alias("seg_ult_extracao"),
    )


def merge_moments(parts: DataFrame) -> DataFrame:
    """Merge partial moments per model and insurer.

    Deviations are recentered on the pooled mean, because raw sums of squares would lose precision.
    """
    window = Window.partitionBy(*_MODEL_INSURER_KEYS)
    pooled_mean = F.try_divide(
        F.sum("premium_sum").over(window), F.sum("premiums").over(window)
    )
    mean_delta = F.try_divide("premium_sum", "premiums") - pooled_mean
    recentered = F.col("squared_deviations") + F.col("premiums") * mean_delta**2
    additive_columns = parts.drop(*_MODEL_INSURER_KEYS, "seg_ult_extracao").columns
    latest_extraction = F.max("seg_ult_extracao").alias("seg_ult_extracao")
    grouped = parts.withColumn("squared_deviations", recentered).groupBy(
        *_MODEL_INSURER_KEYS
    )
    return grouped.agg(
        *(F.sum(name).alias(name) for name in additive_columns), latest_extraction
    )


def update_statistics(batch: MicroBatch) -> None:
    """Append a batch's moments to the moments table."""
    batch_moments = compute_quote_moments(batch.rows)
    append_partials(
        batch.lake, QUOTE_MOMENTS, batch_moments, merge_moments, batch.marks
    )


def stream_insurance_stats(
    spark: SparkSession,
    arrivals: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each model's insurance statistics incrementally, without rereading old quotes.

    Each batch appends only its own counts and sums. The ``gold.insurance_stats`` catalog view
    aggregates them.
    """
    with logged_run(spark, output, "stream_insurance_stats") as lake:
        bronze = read_table_stream(spark, arrivals, "raw_seguros", files_per_batch)
        quotes = clean_quotes(filter_quotes_with_model(bronze))
        quotes = quotes.select(
            *_MODEL_INSURER_KEYS, "valor_seguro", "franquia_valor", "data_ingestao"
        )
        moments = run_stream_to_table(lake, QUOTE_MOMENTS, quotes, update_statistics)
        lake.define_view(INSURANCE_STATS, _STATISTICS_SQL, QUOTE_MOMENTS)
        return spark.sql(_STATISTICS_SQL, table=moments)


def merge_offers(batch: MicroBatch) -> None:
    """Merge a batch's offer versions into the stored offers in the same ID ranges."""
    offers = batch.rows.withColumn("deliveries", F.lit(1))
    id_range = F.expr(f"oferta_id div {_OFFERS_PER_RANGE}")
    merge_partials(
        batch.lake, CURRENT_OFFERS, offers, fold_offers, id_range, batch.marks
    )


def stream_latest_offers(
    spark: SparkSession,
    arrivals: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each offer's latest version, however late duplicates and corrections arrive."""
    with logged_run(spark, output, "stream_latest_offers") as lake:
        versions = get_offer_versions(
            read_table_stream(spark, arrivals, "raw_seguros", files_per_batch)
        )
        return run_stream_to_table(lake, CURRENT_OFFERS, versions, merge_offers).drop(
            BUCKET
        )


def publish_periods(days: int, batch: MicroBatch) -> None:
    """Rebuild the sliding window table from the stream's daily aggregates per insurer."""
    period_starts = F.sequence(
        F.date_sub("vigencia_inicio", days - 1), F.col("vigencia_inicio")
    )
    periods = (
        batch.rows.withColumn("period_start", F.explode(period_starts))
        .groupBy("seguradora_padrao", "period_start")
        .agg(
            F.sum("quotes").alias("quotes"),
            (F.sum("premiums") / F.sum("quotes")).alias("mean_premium"),
            F.min("lowest").alias("min_premium"),
            F.max("highest").alias("max_premium"),
        )
    )
    batch.lake.replace(QUOTE_PERIODS, periods)


def stream_quote_windows(
    spark: SparkSession,
    arrivals: str,
    output: Output = None,
    days: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each insurer's quote volume and premiums over sliding windows of ``days`` days.

    The streaming state holds one row per insurer and calendar day, and only those rows are exploded
    into windows. A sliding window over the raw quotes would replicate every quote.
    """
    with logged_run(spark, output, "stream_quote_windows") as lake:
        bronze = read_table_stream(spark, arrivals, "raw_seguros", files_per_batch)
        quotes = get_priced_quotes_with_insurer(
            bronze.filter(F.col("vigencia_inicio").isNotNull())
        )
        daily_stats = quotes.groupBy("seguradora_padrao", "vigencia_inicio").agg(
            F.count("*").alias("quotes"),
            F.sum("valor_seguro").alias("premiums"),
            F.min("valor_seguro").alias("lowest"),
            F.max("valor_seguro").alias("highest"),
        )
        return run_stream_to_table(
            lake, QUOTE_PERIODS, daily_stats, partial(publish_periods, days), "complete"
        )


def append_enriched(vehicles: DataFrame, batch: MicroBatch) -> None:
    """Enrich a batch of quotes with vehicle aggregates by model and year, then append it."""
    if not batch.is_new_to(ENRICHED_QUOTES):
        return
    quotes = clean_quotes(conform_to_schema(batch.rows, INPUT_TABLES["raw_seguros"]))
    enriched = lookup(
        quotes, vehicles, _MODEL_YEAR_KEYS, hot=find_hot_model_keys(batch.rows)
    ).select(
        "oferta_id",
        "data_ingestao",
        "chave_modelo",
        "valor_seguro",
        F.zeroifnull("vehicles").alias("vehicles"),
        "mean_price",
        "max_theft_index",
        annual_premium_pct(F.col("valor_seguro"), F.col("mean_price")).alias(
            "premium_pct"
        ),
    )
    batch.lake.append(ENRICHED_QUOTES, enriched, batch.marks)


def stream_quote_enrichment(
    spark: SparkSession,
    arrivals: str,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Store each incoming quote with the current price and theft index for its model and year.

    Prices and theft data are a snapshot of ``source`` taken at the start of the run.
    """
    with logged_run(spark, output, "stream_quote_enrichment") as lake:
        prices = get_current_prices(read_table(spark, source, "raw_fipe"))
        vehicles = staged_table(
            with_theft(prices, read_theft(spark, source, run_time))
            .withColumn("chave_modelo", model_key(F.col("modelo")))
            .groupBy(*_MODEL_YEAR_KEYS)
            .agg(
                F.count("*").alias("vehicles"),
                F.avg("valor_fipe").alias("mean_price"),
                F.max("indice_roubo_pct").alias("max_theft_index"),
            )
        )
        bronze = read_table_stream(spark, arrivals, "raw_seguros", files_per_batch)
        quotes = bronze.select(
            "oferta_id", "modelo", "ano_modelo", "valor_seguro", "data_ingestao"
        )
        return run_stream_to_table(
            lake, ENRICHED_QUOTES, quotes, partial(append_enriched, vehicles)
        )
