"""Price forecasts that extrapolate each vehicle's last price using monthly drift by age and brand."""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import calendar_day, month_index
from frota.functions.numbers import finite_or_null
from frota.models.effects import fit_nested_means, stable_sum, with_nested_mean
from frota.plans.prices import (
    VALID_YEAR_RANGE,
    VEHICLE_KEYS,
    VEHICLE_MONTH_KEYS,
    price_history,
)
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import staged_table
from frota.sources.tables import Source

PRICE_DRIFT = "models.price_drift"
FORECASTS = "gold.price_forecast"
FORECAST_QUALITY = "obs.price_forecast_quality"

_LEVELS = ("age", "marca")
_PRIOR_STEPS = 20

# By default, a monthly price change beyond this factor is treated as a data entry error.
MAX_STEP = 1.25


def _vehicle_age(as_of: Column) -> Column:
    """Return the age in years, or null for brand-new vehicles, whose prices rise instead of falling."""
    return F.when(
        F.col("ano_modelo").between(*VALID_YEAR_RANGE),
        F.year(as_of) - F.col("ano_modelo"),
    )


def fit_drift(lake: Lake, history: DataFrame, max_step: float = MAX_STEP) -> None:
    """Fit and store the mean monthly change in log price from ``price_history`` rows."""
    ratio = F.col("valor_fipe") / F.col("previous_price")
    changes = history.filter(
        (F.col("months_since") == 1) & ratio.between(1 / max_step, max_step)
    )
    with_age = changes.withColumn("age", _vehicle_age(F.col("data_referencia")))
    lake.replace(
        PRICE_DRIFT, fit_nested_means(with_age, _LEVELS, F.ln(ratio), _PRIOR_STEPS)
    )


def _snapshot_at_cutoff(
    history: DataFrame, cutoff: Column, months: int, max_step: float
) -> DataFrame:
    """Return each vehicle as of the cutoff, with its ``actual`` prices for the following months.

    A jump between the last two prices indicates a data entry error, so the one closer to the
    vehicle's geometric mean price is used as the ``start_price``.
    """
    month = F.col("data_referencia")
    price = F.col("valor_fipe")
    known_price = F.when(month <= cutoff, price)
    record = F.struct(
        month.alias("last_month"), price.alias("last_price"), "previous_price", "marca"
    )
    actuals = [
        F.max(F.when(month == F.add_months(cutoff, n + 1), price))
        for n in range(months)
    ]
    vehicles = history.groupBy(*VEHICLE_KEYS).agg(
        F.max(F.when(month <= cutoff, record)).alias("last"),
        F.exp(F.try_divide(stable_sum(F.ln(known_price)), F.count(known_price))).alias(
            "usual"
        ),
        F.array(*actuals).alias("actual"),
    )

    def log_distance(a: str, b: str) -> Column:
        return F.abs(F.ln(a) - F.ln(b))

    is_outlier = log_distance("last_price", "usual") - log_distance(
        "previous_price", "usual"
    ) > log(max_step)
    start_price = F.when(is_outlier, F.col("previous_price")).otherwise(
        F.col("last_price")
    )
    snapshot = vehicles.dropna(subset="last").select(
        *VEHICLE_KEYS, "last.*", "usual", "actual"
    )
    return snapshot.withColumn("start_price", start_price)


def forecast_prices(
    lake: Lake, vehicles: DataFrame, cutoff: Column, months: int
) -> DataFrame:
    """Forecast prices for ``months`` months after the cutoff using the stored drift.

    ``vehicles`` needs ``marca``, ``ano_modelo``, ``start_price`` and its month, ``last_month``.
    The forecast falls back to ``start_price`` on overflow or underflow, for example when a
    mistyped year implies centuries of drift.
    """
    with_age = vehicles.withColumn("age", _vehicle_age(cutoff))
    with_drift = with_nested_mean(with_age, lake.read(PRICE_DRIFT), _LEVELS)
    with_horizon = with_drift.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(months)))
    )
    month = F.add_months(cutoff, F.col("horizon"))
    elapsed_months = month_index(month) - month_index(F.col("last_month"))
    extrapolated = F.col("start_price") * F.exp(F.col("estimate") * elapsed_months)
    predicted = F.coalesce(F.nullifzero(finite_or_null(extrapolated)), "start_price")
    forecasts = with_horizon.withColumns(
        {"data_referencia": month, "predicted_price": predicted}
    )
    return forecasts.drop("age", "estimate")


def price_forecast(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    months: int = 3,
    held_back: int = 3,
    max_step: float = MAX_STEP,
) -> DataFrame:
    """Forecast every vehicle's price for ``months`` months, including the actual price if known.

    The last ``held_back`` months are held out for evaluation; pass 0 to forecast future months.
    The median error is stored alongside that of a naive last-price baseline. Monthly changes
    beyond the factor ``max_step`` are excluded from training as data entry errors; pass ``inf``
    to disable this filter.
    """
    with logged_run(spark, output, "price_forecast") as lake:
        columns = (
            *VEHICLE_MONTH_KEYS,
            "marca",
            "valor_fipe",
            "previous_price",
            "months_since",
        )
        history = staged_table(price_history(spark, source).select(*columns))
        [(latest_month,)] = history.agg(F.max("data_referencia")).collect()
        cutoff = F.add_months(calendar_day(latest_month), -held_back)
        fit_drift(lake, history.filter(F.col("data_referencia") <= cutoff), max_step)
        vehicles = _snapshot_at_cutoff(history, cutoff, months, max_step)
        forecasts = forecast_prices(lake, vehicles, cutoff, months).select(
            *VEHICLE_KEYS,
            "horizon",
            "data_referencia",
            "last_price",
            F.element_at("actual", F.col("horizon")).alias("actual_price"),
            "predicted_price",
        )
        forecasts = lake.replace(FORECASTS, forecasts)
        lake.replace(FORECAST_QUALITY, _evaluate_forecasts(forecasts))
        return forecasts


def _evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    def median_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_col) / F.col("actual_price") - 1) * 100, 0.5
        )

    return forecasts.agg(
        F.count("actual_price").alias("checked_rows"),
        median_error("predicted_price").alias("median_error_pct"),
        median_error("last_price").alias("last_price_error_pct"),
    )
