"""Scan tables for PII (licence plates and CPF taxpayer numbers) and publish masked quotes."""

import logging
import secrets
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.personal_data import (
    PII_PATTERNS,
    mask_alphanumeric,
    cpf_digits,
    count_pii_matches,
    derive_hmac_keys,
    pseudonymize_value,
    redact,
)
from frota.operators.projection import with_columns_evaluated_once
from frota.schemas import TEXT
from frota.sources.lake import Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import create_small_dataframe
from frota.sources.tables import Source, read_table

MASKED_QUOTES = "silver.seguros_masked"

# Spark redacts config keys containing "secret" from its logs and event logs.
SECRET_SETTING = "spark.frota.masking.secret"

QUOTE_MASKING_STRATEGIES = {
    "placa": "blank_out",
    "cpf": "cpf_token",
    "observacao": "redact",
}

_PROCESS_SECRET = secrets.token_hex()

_log = logging.getLogger(__name__)


def count_hits(df: DataFrame) -> DataFrame:
    """Count PII matches per text column and pattern in one pass. No matched value leaves its task."""
    text_columns = [field.name for field in df.schema if field.dataType == TEXT]
    match_counts = with_columns_evaluated_once(
        df, **{column: count_pii_matches(F.col(column)) for column in text_columns}
    )
    totals = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(pattern).alias("pattern_name"),
            F.count_if(F.col(column)[pattern] > 0).alias("rows_with_hits"),
            F.zeroifnull(F.sum(F.col(column)[pattern])).alias("hits"),
        )
        for column in text_columns
        for pattern in PII_PATTERNS
    ]
    return match_counts.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def _secret_key_subqueries(spark: SparkSession, secret: str) -> list[Column]:
    """Return the HMAC keys as scalar subqueries. Literals would leak into plans and event logs."""
    return [
        create_small_dataframe(spark, [(hmac_key,)], "key binary").scalar()
        for hmac_key in derive_hmac_keys(secret)
    ]


def mask_columns(
    df: DataFrame, strategies: Mapping[str, str], secret: str
) -> DataFrame:
    """Apply the masking strategy configured for each column in ``strategies``.

    ``blank_out`` preserves only a value's format, ``redact`` replaces PII matches in free text, and
    ``cpf_token`` replaces a taxpayer number with a pseudonym in ``<column>_token``.
    """
    for column, strategy in strategies.items():
        if strategy == "blank_out":
            df = df.withColumn(column, mask_alphanumeric(F.col(column)))
        elif strategy == "redact":
            df = df.withColumn(column, redact(F.col(column)))
        elif strategy == "cpf_token":
            hmac_keys = _secret_key_subqueries(df.sparkSession, secret)
            df = df.withColumn(
                column, pseudonymize_value(cpf_digits(F.col(column)), *hmac_keys)
            )
            df = df.withColumnRenamed(column, f"{column}_token")
        else:
            raise ValueError(f"unknown masking strategy {strategy!r} for {column}")
    return df


def scan_sensitive(spark: SparkSession, source: Source) -> DataFrame:
    """Count the plates and taxpayer numbers in every text column of the quotes and the run log."""
    reports = (
        count_hits(read_table(spark, source, table)).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table in ("raw_seguros", "run_log")
    )
    return reduce(DataFrame.union, reports)


def mask_sensitive(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    strategies: Mapping[str, str] = QUOTE_MASKING_STRATEGIES,
    secret: str | None = None,
) -> DataFrame:
    """Publish the quotes' PII columns in masked form, omitting any that have no strategy.

    ``secret`` defaults to the session's ``spark.frota.masking.secret``. If neither is set, a random
    per-process secret is used, so tokens will not match those of later runs.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None)
    if not secret:
        _log.warning(
            "%s is not set, so the tokens will not match another run's", SECRET_SETTING
        )
        secret = _PROCESS_SECRET
    with logged_run(spark, output, "mask_sensitive") as lake:
        quotes = read_table(spark, source, "raw_seguros")
        quote_pii = quotes.select("oferta_id", *strategies, "data_ingestao")
        return lake.replace(MASKED_QUOTES, mask_columns(quote_pii, strategies, secret))
