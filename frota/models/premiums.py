"""Premium model fitted on quotes: a base premium per vehicle model and year, times rating factors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.models.effects import (
    fit_factors,
    fit_nested_means,
    add_factor_effects,
    with_fitted_mean,
    with_nested_mean,
)
from frota.models.evaluation import evaluate_regression
from frota.plans.silver import find_hot_model_keys, priced_quotes
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import staged_table
from frota.sources.tables import Source, read_table

BASE_PREMIUMS = "models.premium_base"
PREMIUM_FACTORS = "models.premium_factors"
PREDICTIONS = "gold.premium_predictions"
PREMIUM_QUALITY = "obs.premium_model_quality"

DEFAULT_TRAIN_UNTIL = date(2025, 6, 1)

_LEVELS = ("chave_modelo", "ano_modelo")
_FACTORS = ("seguradora_padrao", "uf_padrao", "classe_bonus", "quarters_back")
_INPUTS = (
    *_LEVELS,
    "seguradora_padrao",
    "uf_padrao",
    "classe_bonus",
    "vigencia_inicio",
)
_PRIOR_QUOTES = 1
_PRIOR_FACTOR_QUOTES = 5


def _with_quarter(quotes: DataFrame, train_until: date) -> DataFrame:
    """Add ``quarters_back``, the number of full quarters before ``train_until``.

    Premiums drift with prices, so later quotes are assigned to the last training quarter.
    """
    quarters = F.floor(F.date_diff(F.lit(train_until), "vigencia_inicio") / 91)
    return quotes.withColumn("quarters_back", F.greatest(quarters, F.lit(0)))


def fit_premium_model(
    lake: Lake, quotes: DataFrame, train_until: date, hot_keys: Sequence = ()
) -> None:
    """Fit and store log-scale base premiums and rating factors from priced quotes."""
    log_premium = F.ln("valor_seguro")
    base = lake.replace(
        BASE_PREMIUMS, fit_nested_means(quotes, _LEVELS, log_premium, _PRIOR_QUOTES)
    )
    with_base = with_fitted_mean(
        _with_quarter(quotes, train_until), base, _LEVELS, hot_keys
    )
    factors = fit_factors(
        with_base, _FACTORS, log_premium - F.col("estimate"), _PRIOR_FACTOR_QUOTES
    )
    lake.replace(PREMIUM_FACTORS, factors, marks={"train_until": str(train_until)})


def predict_premiums(
    lake: Lake, quotes: DataFrame, hot_keys: Sequence = ()
) -> DataFrame:
    """Add ``predicted_premium`` to cleaned quotes using the stored model."""
    train_until = date.fromisoformat(lake.marks(PREMIUM_FACTORS)["train_until"])
    with_quarter = _with_quarter(quotes, train_until)
    with_base = with_nested_mean(
        with_quarter, lake.read(BASE_PREMIUMS), _LEVELS, hot_keys
    )
    scored = add_factor_effects(with_base, lake.read(PREMIUM_FACTORS), _FACTORS)
    return scored.select(*quotes.columns, F.exp("estimate").alias("predicted_premium"))


def premium_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    train_until: date = DEFAULT_TRAIN_UNTIL,
) -> DataFrame:
    """Train on quotes that start before ``train_until`` and predict premiums for the rest."""
    with logged_run(spark, output, "premium_model") as lake:
        bronze = read_table(spark, source, "raw_seguros")
        quotes = staged_table(
            priced_quotes(bronze).select("oferta_id", *_INPUTS, "valor_seguro")
        )
        is_training = F.col("vigencia_inicio") < train_until
        training = quotes.filter(is_training)
        hot_keys = find_hot_model_keys(bronze)
        fit_premium_model(lake, training, train_until, hot_keys)
        scored = predict_premiums(lake, quotes.filter(~is_training), hot_keys)
        premium_cols = ("valor_seguro", "predicted_premium")
        scored = lake.replace(
            PREDICTIONS, scored.select("oferta_id", "chave_modelo", *premium_cols)
        )
        lake.replace(
            PREMIUM_QUALITY, evaluate_regression(scored, training, *premium_cols)
        )
        return scored
