"""Business metrics for the gold layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Theft risk bands in ascending order, and the percentage thresholds between them.
RISK_BANDS = ("muito baixo", "baixo", "médio", "alto", "muito alto")
RISK_BOUNDS = (1, 2, 4, 8)
UNKNOWN_RISK = "desconhecido"


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def change_pct(new: Column, old: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``."""
    return percent(new - old, old)


def claim_rate_pct(claims: Column, exposure: Column) -> Column:
    """Return the number of claims per 100 insured vehicles."""
    return percent(claims, exposure)


def annual_premium_pct(monthly_premium: Column, price: Column) -> Column:
    """Return the annualized premium as a percentage of the vehicle's price."""
    return percent(monthly_premium * 12, price)


def risk_bucket(theft_index: Column, claim_rate: Column) -> Column:
    """Return the risk band for the theft index, falling back to the claim rate if missing."""
    risk = F.coalesce(
        F.nanvl(theft_index, F.lit(None)), F.nanvl(claim_rate, F.lit(None))
    )
    band_index = sum((risk >= bound).cast("int") for bound in RISK_BOUNDS)
    return F.coalesce(F.get(F.lit(list(RISK_BANDS)), band_index), F.lit(UNKNOWN_RISK))


def risk_level(bucket: Column) -> Column:
    """Return a risk band's rank, starting at 1 for the lowest, or 0 for unknown risk."""
    return F.array_position(F.lit(list(RISK_BANDS)), bucket).cast("int")
