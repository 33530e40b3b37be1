"""Insurance offers, each of which may have been delivered several times, with corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frota.functions.dates import seconds_between
from frota.functions.metrics import change_pct, percent
from frota.operators.projection import with_columns_evaluated_once
from frota.operators.ranking import latest_per_key
from frota.plans.silver import clean_quotes
from frota.sources.scratch import checkpoint
from frota.sources.tables import Source, read_table

OFFER_TERMS = (
    "chave_modelo",
    "seguradora_padrao",
    "valor_seguro",
    "franquia_valor",
    "vigencia_inicio",
    "vigencia_fim",
)


def get_offer_versions(bronze: DataFrame) -> DataFrame:
    """Return every version of each offer, with its cleaned terms and ingestion time."""
    return clean_quotes(bronze).select("oferta_id", *OFFER_TERMS, "data_ingestao")


def current_offers(bronze: DataFrame) -> DataFrame:
    """Return the latest version of each offer, breaking ties by ascending ``OFFER_TERMS``."""
    return latest_per_key(
        get_offer_versions(bronze), ["oferta_id"], "data_ingestao", OFFER_TERMS
    )


def fold_offers(versions: DataFrame) -> DataFrame:
    """Deduplicate like ``current_offers`` and sum ``deliveries``; safe to re-aggregate."""
    # Structs compare field by field, nulls first; an is-null flag before each term sorts them last.
    tiebreakers = [
        field for term in OFFER_TERMS for field in (F.isnull(term), F.col(term))
    ]
    sort_key = F.struct(-F.unix_micros("data_ingestao"), *tiebreakers, "data_ingestao")
    aggregated = versions.groupBy("oferta_id").agg(
        F.min(sort_key).alias("current"), F.sum("deliveries").alias("deliveries")
    )
    current_cols = [f"current.{name}" for name in (*OFFER_TERMS, "data_ingestao")]
    return aggregated.select("oferta_id", *current_cols, "deliveries")


def active_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute active offer count and mean premium per insurer for each day any offer starts.

    Offers are not exploded into days. Each adds a positive delta to a running total on its start
    date and a negative one the day after it ends, aggregated to one row per insurer and day.
    """
    start = F.col("vigencia_inicio")
    end = F.col("vigencia_fim")
    offers = current_offers(read_table(spark, source, "raw_seguros")).filter(
        F.col("seguradora_padrao").isNotNull()
        & (F.col("valor_seguro") > 0)
        & (start <= end)
    )
    # Use decimals: a running sum of doubles would retain rounding errors from expired offers.
    totals = offers.groupBy("seguradora_padrao", start, end).agg(
        F.count("*").alias("offers"),
        F.sum("valor_seguro").try_cast("decimal(36,9)").alias("premiums"),
    )
    sign, premiums = F.col("sign"), F.col("premiums")
    day = F.when(sign > 0, start).otherwise(F.date_add(end, 1)).alias("day")
    deltas = checkpoint(
        totals.withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy("seguradora_padrao", day)
        .agg(
            F.sum(sign * F.col("offers")).alias("offers"),
            F.sum(F.when(sign > 0, premiums).otherwise(-premiums)).alias("premiums"),
            F.bool_or(sign > 0).alias("has_start"),
        )
    )

    insurer_window = Window.partitionBy("seguradora_padrao").orderBy("day")
    periods = deltas.select(
        "seguradora_padrao",
        "day",
        F.lead("day").over(insurer_window).alias("until"),
        *(
            F.sum(metric).over(insurer_window).alias(metric)
            for metric in ("offers", "premiums")
        ),
    ).filter(F.col("offers") > 0)
    week_bins = F.sequence(
        F.expr("unix_date(day) div 7"), F.expr("unix_date(until) div 7")
    )
    report_days = (
        deltas.filter("has_start").select(F.col("day").alias("report_day")).distinct()
    )
    return (
        periods.withColumn("week", F.explode(week_bins))
        .join(
            report_days.withColumn("week", F.expr("unix_date(report_day) div 7")),
            "week",
        )
        .filter(
            (F.col("day") <= F.col("report_day"))
            & (F.col("report_day") < F.col("until"))
        )
        .select(
            "seguradora_padrao",
            "report_day",
            "offers",
            (F.col("premiums").cast("double") / F.col("offers")).alias("mean_premium"),
        )
    )


def insurer_market_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each insurer's share of offers and monthly premiums by offer start month.

    ``concentration`` is the month's Herfindahl index over premiums: 10,000 for a monopoly.
    """
    offers = current_offers(read_table(spark, source, "raw_seguros")).filter(
        "valor_seguro > 0"
    )
    totals = (
        offers.dropna(subset=["seguradora_padrao", "vigencia_inicio"])
        .groupBy(
            F.trunc("vigencia_inicio", "month").alias("offer_month"),
            "seguradora_padrao",
        )
        .agg(F.count("*").alias("offers"), F.sum("valor_seguro").alias("premiums"))
    )
    month_window = Window.partitionBy("offer_month")
    shares = {
        f"{metric}_share_pct": percent(
            F.col(f"{metric}s"), F.sum(f"{metric}s").over(month_window)
        )
        for metric in ("offer", "premium")
    }
    concentration = F.sum(F.col("premium_share_pct") ** 2).over(month_window)
    return (
        totals.withColumns(shares)
        .withColumn("concentration", concentration)
        .drop("premiums")
    )


def offer_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return offers re-sent with a different premium, with the percent change and days elapsed.

    Versions without a positive premium are ignored. Ties on ingestion time use the lowest premium.
    """
    quotes = clean_quotes(read_table(spark, source, "raw_seguros"))
    priced_quotes = with_columns_evaluated_once(
        quotes, premium=F.col("valor_seguro")
    ).filter("premium > 0")
    ingestion_micros = F.unix_micros("data_ingestao")
    offers = priced_quotes.groupBy("oferta_id").agg(
        F.count("*").alias("deliveries"),
        F.min(F.struct(ingestion_micros, "premium"))["premium"].alias("first_premium"),
        F.min(F.struct(-ingestion_micros, "premium"))["premium"].alias(
            "current_premium"
        ),
        (
            seconds_between(F.min("data_ingestao"), F.max("data_ingestao")) / 86_400
        ).alias("days"),
    )
    first = F.col("first_premium")
    current = F.col("current_premium")
    return offers.filter(first != current).withColumn(
        "change_pct", change_pct(current, first)
    )
