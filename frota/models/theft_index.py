"""Impute missing theft indices from vehicle models of the same brand and family."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.names import canonical_brand, core_model
from frota.models.effects import fit_nested_means, with_nested_mean
from frota.models.evaluation import evaluate_regression
from frota.operators.joins import lookup
from frota.plans.prices import get_current_prices
from frota.plans.silver import read_theft
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import staged_table
from frota.sources.tables import Source, read_table

THEFT_LEVELS = "models.theft_index"
ESTIMATES = "gold.theft_index_estimates"
ESTIMATE_QUALITY = "obs.theft_index_quality"

_INDEX = "indice_roubo_pct"
_LEVELS = ("brand", "family")
_PRIOR_MODELS = 2

# Indices are skewed, so they are averaged on a log scale. The offset avoids log(0).
_OFFSET = 0.5


def _with_family(models: DataFrame) -> DataFrame:
    family = F.substring_index(core_model(F.col("modelo")), " ", 1)
    return models.withColumns(
        {"brand": canonical_brand(F.col("marca")), "family": family}
    )


def fit_theft_levels(lake: Lake, models: DataFrame) -> None:
    """Fit and store the mean log index per brand and family from models with a known index."""
    log_index = F.ln(F.col(_INDEX) + _OFFSET)
    means = fit_nested_means(_with_family(models), _LEVELS, log_index, _PRIOR_MODELS)
    lake.replace(THEFT_LEVELS, means)


def estimate_theft(lake: Lake, models: DataFrame) -> DataFrame:
    """Add ``estimated_index`` to rows with ``marca`` and ``modelo`` using the stored means."""
    scored = with_nested_mean(_with_family(models), lake.read(THEFT_LEVELS), _LEVELS)
    index = F.least(F.greatest(F.exp("estimate") - _OFFSET, F.lit(0.0)), F.lit(100.0))
    return scored.select(*models.columns, index.alias("estimated_index"))


def theft_index_estimate(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Estimate a theft index for every currently priced model.

    About 20% of the models with a known index, selected by join key length, form the test set.
    """
    data_role = (
        F.when(F.col(_INDEX).isNull() | ~F.col(_INDEX).between(0, 100), "unknown")
        .when(F.length("chave_join") % 5 == 0, "test")
        .otherwise("train")
    )
    with logged_run(spark, output, "theft_index_estimate") as lake:
        prices = get_current_prices(read_table(spark, source, "raw_fipe"))
        names = prices.groupBy("chave_join").agg(
            F.min(F.struct("marca", "modelo")).alias("name")
        )
        indices = read_theft(spark, source, run_time).select("chave_join", _INDEX)
        joined = lookup(names, indices, ["chave_join"])
        models = staged_table(
            joined.select("chave_join", data_role.alias("data_role"), _INDEX, "name.*")
        )
        training = models.filter(F.col("data_role") == "train")
        fit_theft_levels(lake, training)
        estimates = lake.replace(
            ESTIMATES, estimate_theft(lake, models).drop("marca", "modelo")
        )
        test_set = estimates.filter(F.col("data_role") == "test")
        metrics = evaluate_regression(test_set, training, _INDEX, "estimated_index")
        lake.replace(ESTIMATE_QUALITY, metrics)
        return estimates
