"""Statistics over the insurance quotes.

Quotes can be heavily skewed toward one model, so every job aggregates before it ranks or joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frota.functions.json_text import parse_object_array
from frota.functions.metrics import annual_premium_pct
from frota.functions.names import model_key, standard_insurer
from frota.operators.joins import lookup, lookup_as_of
from frota.operators.ordered import exact_quantile, with_value_ranks
from frota.operators.projection import with_columns_evaluated_once
from frota.operators.ranking import latest_per_key, top_n_per_group
from frota.plans.prices import monthly_prices
from frota.plans.silver import (
    clean_quotes,
    find_hot_model_keys,
    get_priced_quotes_with_insurer,
    filter_quotes_with_model,
    priced_quotes,
)
from frota.sources.scratch import staged_table
from frota.sources.tables import Source, read_table

COVERAGE_SCHEMA = "tipo variant, limite double"

_MEAN_TOLERANCE = 1e-7

# The factor that scales median absolute deviation (MAD) to a normal standard deviation, and the
# minimum deviation of log premiums, for models whose offers nearly all have the same premium.
_DEVIATIONS_PER_MEDIAN = 1.4826
_LEAST_DEVIATION = 0.01


def summarize_quotes(quotes: DataFrame, key: str = "chave_modelo") -> DataFrame:
    """Aggregate insurer, premium, deductible and freshness statistics per key, unweighted."""
    return quotes.groupBy(key).agg(
        F.count_distinct("seguradora_padrao").alias("qtd_seguradoras"),
        F.avg("valor_seguro").alias("premio_mensal_medio"),
        F.stddev_samp("valor_seguro").alias("premio_mensal_dp"),
        F.avg("franquia_valor").alias("franquia_media"),
        F.max("data_ingestao").alias("seg_ult_extracao"),
    )


def _aggregate_quote_totals(quotes: DataFrame, *keys: str) -> DataFrame:
    return quotes.groupBy(*keys).agg(
        F.count("*").alias("quotes"), F.sum("valor_seguro").alias("premiums")
    )


def _with_model_mean(totals: DataFrame) -> DataFrame:
    model_window = Window.partitionBy("chave_modelo")
    model_mean = F.sum("premiums").over(model_window) / F.sum("quotes").over(
        model_window
    )
    return totals.withColumn("model_mean", model_mean)


def insurance_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute insurer, premium and deductible statistics per model over the full history."""
    bronze = filter_quotes_with_model(read_table(spark, source, "raw_seguros"))
    return summarize_quotes(clean_quotes(bronze))


def cheapest_insurers(spark: SparkSession, source: Source, count: int = 3) -> DataFrame:
    """Return each model's cheapest insurers by mean premium, with the ratio to the model mean."""
    quotes = get_priced_quotes_with_insurer(read_table(spark, source, "raw_seguros"))
    offers = _with_model_mean(
        _aggregate_quote_totals(quotes, "chave_modelo", "seguradora_padrao")
    )
    offers = offers.withColumn("mean_premium", F.col("premiums") / F.col("quotes"))

    mean = F.col("mean_premium")
    window = Window.partitionBy("chave_modelo").orderBy(mean)
    offers = offers.withColumn(
        "is_dearer", mean - F.lag(mean).over(window) > _MEAN_TOLERANCE
    )
    offers = offers.withColumn("level", F.count_if("is_dearer").over(window))
    return top_n_per_group(
        offers, ["chave_modelo"], ["level", "seguradora_padrao"], count
    ).select(
        "chave_modelo",
        "place",
        "seguradora_padrao",
        "quotes",
        "mean_premium",
        (mean / F.col("model_mean")).alias("market_ratio"),
    )


def regional_premiums(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each state's premium level relative to the national means of the same models."""
    quotes = priced_quotes(read_table(spark, source, "raw_seguros"))
    model_state_totals = _aggregate_quote_totals(quotes, "chave_modelo", "uf_padrao")
    expected_premiums = F.sum(F.col("quotes") * F.col("model_mean"))
    return (
        _with_model_mean(model_state_totals)
        .groupBy(F.col("uf_padrao").alias("uf"))
        .agg(
            F.sum("quotes").alias("quotes"),
            F.count("*").alias("models"),
            (F.sum("premiums") / F.sum("quotes")).alias("mean_premium"),
            (F.sum("premiums") / expected_premiums).alias("premium_level"),
        )
    )


def quote_price_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Join each priced quote to its vehicle's price as of the coverage start date."""
    keys = ["chave_modelo", "ano_modelo"]
    prices = (
        monthly_prices(spark, source)
        .withColumn("chave_modelo", model_key(F.col("modelo")))
        .groupBy(*keys, "data_referencia")
        .agg(F.avg("valor_fipe").alias("reference_price"))
    )
    bronze = read_table(spark, source, "raw_seguros")
    start_col = "vigencia_inicio"
    quotes = priced_quotes(bronze).select("oferta_id", *keys, start_col, "valor_seguro")
    joined = lookup_as_of(
        quotes, prices, keys, start_col, "data_referencia", find_hot_model_keys(bronze)
    )
    premium_pct = annual_premium_pct(F.col("valor_seguro"), F.col("reference_price"))
    return joined.withColumn("premium_pct", premium_pct)


def _parse_coverage_entries(coverages: Column) -> Column:
    """Parse a JSON coverage list, keeping entries whose normalized ``tipo`` is a non-empty string."""

    def normalize_type(entry: Column) -> Column:
        text = F.when(
            F.schema_of_variant(entry["tipo"]) == "STRING", entry["tipo"].cast("string")
        )
        return entry.withField("tipo", F.lower(F.trim(text)))

    entries = F.transform(
        parse_object_array(coverages, COVERAGE_SCHEMA), normalize_type
    )
    return F.filter(entries, lambda entry: entry["tipo"] != "")


def coverage_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize coverage types and limits per insurer from the quotes' JSON coverage lists."""
    quotes = with_columns_evaluated_once(
        read_table(spark, source, "raw_seguros"),
        seguradora_padrao=standard_insurer(F.col("seguradora")),
        entries=_parse_coverage_entries(F.col("coberturas")),
    )
    return (
        quotes.dropna(subset="seguradora_padrao")
        .select("seguradora_padrao", "oferta_id", F.inline("entries"))
        .groupBy("seguradora_padrao", "tipo")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("oferta_id").alias("offers"),
            F.avg("limite").alias("mean_limit"),
            F.max("limite").alias("max_limit"),
        )
    )


def premium_outliers(
    spark: SparkSession, source: Source, deviations: float = 3, min_quotes: int = 20
) -> DataFrame:
    """Return the offers whose premium is an outlier for their model and year.

    Offers are deduplicated to their latest version. The z-score uses the median and the median
    absolute deviation (MAD), both of which are robust to outliers. Premiums are compared on a log
    scale, so half the median is as extreme as twice the median.
    """
    keys = ["chave_modelo", "ano_modelo"]
    bronze = read_table(spark, source, "raw_seguros")
    term_cols = [*keys, "valor_seguro"]
    offers = latest_per_key(
        clean_quotes(bronze), ["oferta_id"], "data_ingestao", term_cols
    )
    offers = staged_table(
        offers.select("oferta_id", *term_cols).dropna().filter("valor_seguro > 0")
    )

    def with_median(df: DataFrame, value: Column, name: str) -> DataFrame:
        ranked = with_value_ranks(
            df.select(*keys, value.alias(name)), keys, name
        ).groupBy(*keys)
        medians = ranked.agg(
            exact_quantile(name, 0.5).alias(name), F.count("*").alias("offers")
        )
        medians = medians.filter(F.col("offers") >= min_quotes).drop("offers")
        return lookup(df, staged_table(medians), keys, "inner")

    residual = F.ln("valor_seguro") - F.col("centre")
    offers_with_median = with_median(offers, F.ln("valor_seguro"), "centre")
    robust_stddev = F.greatest(
        F.col("spread") * _DEVIATIONS_PER_MEDIAN, F.lit(_LEAST_DEVIATION)
    )
    score_cols = F.exp("centre").alias("usual_premium"), (
        residual / robust_stddev
    ).alias("z_score")
    scored = with_median(offers_with_median, F.abs(residual), "spread").select(
        *offers.columns, *score_cols
    )
    return scored.filter(F.abs("z_score") > deviations)
