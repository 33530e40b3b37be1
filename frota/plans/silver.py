"""Silver layer: clean the three bronze tables, cast their types and add join keys."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions import dates, names
from frota.functions.metrics import claim_rate_pct
from frota.functions.numbers import finite_or_null, parse_brl, parse_decimal_br
from frota.functions.text import is_blank
from frota.operators.joins import find_hot_keys
from frota.operators.projection import (
    with_columns_evaluated_once,
    drop_blank_keys,
    drop_header_rows,
    fill_nulls_from_fallbacks,
)
from frota.operators.ranking import latest_per_key
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, CommitMarkers, Output
from frota.sources.run_log import logged_run
from frota.sources.tables import Source, read_table

SILVER_PRICES = "silver.fipe"
SILVER_THEFT = "silver.susep"
SILVER_QUOTES = "silver.seguros"

THEFT_DAY = "dia_extracao"
THEFT_METRICS = ("indice_roubo_pct", "veiculos_expostos", "sinistros")
THEFT_TIE_BREAK = ("marca", "modelo", *THEFT_METRICS)


def clean_prices(bronze: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse bronze prices into typed columns, returning one row per input row."""
    parsed = with_columns_evaluated_once(
        bronze,
        modelo_slug=names.model_slug(F.col("modelo")),
        label=dates.month_label_parts(F.col("data_consulta")),
    )
    return parsed.select(
        "marca",
        "modelo",
        "modelo_slug",
        F.col("ano").alias("ano_modelo"),
        F.col("combustivel").alias("tipo_combustivel"),
        parse_brl(F.col("valor")).alias("valor_float"),
        F.col("label.word").alias("mes_extenso"),
        F.col("label.year").cast("bigint").alias("ano_referencia"),
        F.col("label.month").cast("bigint").alias("mes_referencia"),
        F.col("label.start").alias("data_referencia"),
        "origem_arquivo",
        dates.to_utc_timestamp_ntz(F.col("data_ingestao")).alias("data_ingestao"),
        *passthrough_cols,
    )


def clean_theft(bronze: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Return the valid bronze theft rows, filling nulls from the raw positional text columns."""
    typed = drop_header_rows(bronze, "col_0", "FABRICANTE").withColumns(
        {
            "modelo": F.col("modelo_susep"),
            "indice_roubo_pct": finite_or_null(F.col("indice_roubo_percentual")),
            "veiculos_expostos": finite_or_null(F.col("veiculos_expostos")),
            "sinistros": finite_or_null(F.col("numero_sinistros")),
        }
    )
    fallbacks = {
        "marca": F.regexp_extract("col_0", r"(?U)\S+", 0),
        "modelo": F.regexp_replace("col_0", r"(?U)\A\s*\S+", ""),
        "indice_roubo_pct": parse_decimal_br(F.col("col_1")),
        "veiculos_expostos": parse_decimal_br(F.col("col_2")),
        "sinistros": parse_decimal_br(F.col("col_3")),
        "data_extracao": dates.timestamp_literal(run_time),
    }
    return with_theft_key(fill_nulls_from_fallbacks(typed, fallbacks))


def build_theft_history(bronze: DataFrame) -> DataFrame:
    """Apply ``clean_theft``, defaulting missing extraction times to the ingestion time."""
    return clean_theft(
        fill_nulls_from_fallbacks(bronze, {"data_extracao": F.col("data_ingestao")})
    )


def with_theft_key(
    df: DataFrame, key: Callable[..., Column] = names.join_key
) -> DataFrame:
    """Clean vehicle names, drop blank brands or models, and add the join key and claim rate."""
    cleaned = with_columns_evaluated_once(
        df, name=names.clean_vehicle_name(F.col("marca"), F.col("modelo"), key=key)
    )
    return drop_blank_keys(cleaned, ["name.marca", "name.modelo"]).select(
        "name.*",
        *THEFT_METRICS,
        claim_rate_pct(F.col("sinistros"), F.col("veiculos_expostos")).alias(
            "sinistro_rate_pct"
        ),
        "data_extracao",
    )


def get_latest_theft(cleaned: DataFrame) -> DataFrame:
    """Return the most recently extracted row for each join key."""
    return latest_per_key(cleaned, ["chave_join"], "data_extracao", THEFT_TIE_BREAK)


def read_theft(spark: SparkSession, source: Source, run_time: datetime) -> DataFrame:
    """Compute the silver theft rows from bronze without writing them."""
    return get_latest_theft(
        clean_theft(read_table(spark, source, "raw_susep"), run_time)
    )


def with_theft_day(theft: DataFrame) -> DataFrame:
    """Add the UTC extraction date, the partition column of the silver theft table."""
    return theft.withColumn(THEFT_DAY, dates.utc_date(F.col("data_extracao")))


def clean_quotes(bronze: DataFrame) -> DataFrame:
    """Add keys, standardized names and parsed amounts to bronze quotes, keeping other columns."""
    return bronze.withColumns(
        {
            "modelo_slug": names.model_slug(F.col("modelo")),
            "chave_modelo": names.model_key(F.col("modelo")),
            "seguradora_padrao": names.standard_insurer(F.col("seguradora")),
            "uf_padrao": names.normalize_state_code(F.col("uf")),
            "valor_seguro": parse_decimal_br(F.col("valor_seguro")),
            "franquia_valor": parse_decimal_br(F.col("franquia")),
        }
    )


def priced_quotes(bronze: DataFrame) -> DataFrame:
    """Return the cleaned quotes that have a model and a positive premium."""
    quotes = clean_quotes(filter_quotes_with_model(bronze))
    return with_columns_evaluated_once(
        quotes, valor_seguro=F.col("valor_seguro")
    ).filter("valor_seguro > 0")


def get_priced_quotes_with_insurer(bronze: DataFrame) -> DataFrame:
    """Return the quotes from ``priced_quotes`` that also have an insurer."""
    return priced_quotes(filter_quotes_with_insurer(bronze))


def filter_quotes_with_insurer(bronze: DataFrame) -> DataFrame:
    """Keep the bronze quotes that will have a standardized insurer, checking only the raw name."""
    return bronze.filter(~is_blank(F.col("seguradora")))


def find_hot_model_keys(bronze: DataFrame) -> list[str | None]:
    """Return the skewed model keys in the bronze quotes, which need salting in joins."""
    return find_hot_keys(bronze, ["modelo"], names.model_key(F.col("modelo")))


def filter_quotes_with_model(bronze: DataFrame) -> DataFrame:
    """Keep the bronze quotes that will have a non-null model key."""
    return bronze.filter(F.col("modelo").isNotNull())


def store_prices(
    lake: Lake, bronze: DataFrame, marks: CommitMarkers | None = None
) -> DataFrame:
    """Overwrite the silver price table, partitioned by month so that gold reads only the latest.

    Each bronze file holds a single month's snapshot, so no shuffle is needed before the write.
    """
    prices = clean_prices(bronze)
    return lake.replace(SILVER_PRICES, prices, "data_referencia", marks, shuffle=False)


def store_theft(
    lake: Lake,
    bronze: DataFrame,
    run_time: datetime,
    marks: CommitMarkers | None = None,
) -> DataFrame:
    """Overwrite the entire silver theft table so that no stale date partitions remain."""
    latest = with_theft_day(get_latest_theft(clean_theft(bronze, run_time)))
    return lake.replace(SILVER_THEFT, latest, THEFT_DAY, marks).drop(THEFT_DAY)


def clean_quotes_without_pii(bronze: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the silver quote rows. License plates, taxpayer IDs and notes stay in bronze."""
    return clean_quotes(bronze).select(
        "oferta_id",
        "modelo_slug",
        "chave_modelo",
        "seguradora_padrao",
        "valor_seguro",
        "franquia_valor",
        "data_ingestao",
        *passthrough_cols,
    )


def store_quotes(
    lake: Lake, bronze: DataFrame, marks: CommitMarkers | None = None
) -> DataFrame:
    """Overwrite the silver quote table."""
    return lake.replace(SILVER_QUOTES, clean_quotes_without_pii(bronze), marks=marks)


def silver_prices(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rebuild the typed price history, one row per bronze row."""
    with logged_run(spark, output, "silver_prices") as lake:
        return store_prices(lake, read_table(spark, source, "raw_fipe"))


def silver_theft(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the latest theft metrics per model; null extraction times default to ``run_time``."""
    with logged_run(spark, output, "silver_theft") as lake:
        return store_theft(lake, read_table(spark, source, "raw_susep"), run_time)


def silver_quotes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rebuild the typed insurance quotes without PII, one row per bronze row."""
    with logged_run(spark, output, "silver_quotes") as lake:
        return store_quotes(lake, read_table(spark, source, "raw_seguros"))
