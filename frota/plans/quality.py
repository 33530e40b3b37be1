"""Data quality: rule violations, quarantine tables and row count reconciliation across layers."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import calendar_day, utc_date
from frota.functions.metrics import UNKNOWN_RISK
from frota.functions.numbers import parse_brl, parse_decimal_br
from frota.functions.text import is_blank
from frota.operators.projection import with_columns_evaluated_once
from frota.operators.rules import (
    Rules,
    get_failing_rows,
    count_violations,
    with_failure_reasons,
)
from frota.plans import gold
from frota.plans.insurance import insurance_stats
from frota.plans.price_months import PriceMonths, price_month
from frota.plans.silver import read_theft
from frota.schemas import PRICE_SNAPSHOT
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Output
from frota.sources.run_log import logged_run
from frota.sources.tables import Source, read_table

QUALITY_REPORT = "obs.quality_report"
VALID_QUOTES = "bronze.valid_seguros"


def failing_table_name(source_table: str) -> str:
    """Return the name of the quarantine table for a source table's failing rows."""
    return f"quarantine.{source_table}"


def price_rules() -> Rules:
    """Return the bronze price rules, which require a brand, model, price, month and model year."""
    return {
        "missing_name": is_blank(F.col("marca")) | is_blank(F.col("modelo")),
        "bad_price": F.zeroifnull(parse_brl(F.col("valor"))) == 0,
        "bad_month": price_month().isNull(),
        "missing_year": F.col("ano").isNull(),
    }


def theft_rules() -> Rules:
    """Return the bronze theft rules.

    A row requires a brand, model, theft rate from 0 to 100, positive exposure and extraction time.
    """
    theft_rate = F.col("indice_roubo_percentual")
    exposure = F.col("veiculos_expostos")
    return {
        "missing_name": is_blank(F.col("marca")) | is_blank(F.col("modelo_susep")),
        "bad_index": theft_rate.isNull() | ~theft_rate.between(0, 100),
        "bad_exposure": exposure.isNull() | F.isnan(exposure) | (exposure <= 0),
        "missing_time": F.col("data_extracao").isNull(),
    }


def quote_rules() -> Rules:
    """Return the bronze quote rules, which require a coverage period, premium, insurer and model."""
    return {
        "bad_period": F.coalesce(
            F.col("vigencia_fim") < F.col("vigencia_inicio"), F.lit(True)
        ),
        "bad_premium": F.zeroifnull(parse_decimal_br(F.col("valor_seguro"))) <= 0,
        "missing_insurer": is_blank(F.col("seguradora")),
        "missing_model": F.col("modelo").isNull()
        | ~F.col("modelo").rlike(r"\p{Alnum}"),
    }


def quality_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Count the violations of each quality rule and quarantine failing rows with their reasons."""
    rules_by_table = {
        "raw_fipe": price_rules(),
        "raw_susep": theft_rules(),
        "raw_seguros": quote_rules(),
    }
    with logged_run(spark, output, "quality_report") as lake:
        reports = []
        for table, rules in rules_by_table.items():
            df = read_table(spark, source, table)
            failing_rows = lake.replace(
                failing_table_name(table), get_failing_rows(df, rules)
            )
            violation_counts = count_violations(df, failing_rows, rules)
            reports.append(
                violation_counts.select(F.lit(table).alias("source_table"), "*")
            )
        return lake.replace(QUALITY_REPORT, reduce(DataFrame.union, reports))


def quote_quarantine(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Split the bronze quotes into valid and quarantine tables, and return the quarantined rows."""
    with logged_run(spark, output, "quote_quarantine") as lake:
        checked_quotes = with_failure_reasons(
            read_table(spark, source, "raw_seguros"), quote_rules()
        )
        is_valid = F.col("reasons") == ""
        lake.replace(VALID_QUOTES, checked_quotes.filter(is_valid).drop("reasons"))
        return lake.replace(
            failing_table_name("raw_seguros"), checked_quotes.filter(~is_valid)
        ).select(
            "oferta_id",
            "modelo",
            "seguradora",
            "valor_seguro",
            "origem_arquivo",
            "reasons",
        )


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count each snapshot's bronze price rows that reach gold, and those excluded by reason."""
    bronze = read_table(spark, source, "raw_fipe")
    latest_month = calendar_day(max(PriceMonths(bronze).latest(), default=None))
    distinct_rows = bronze.groupBy("origem_arquivo", *PRICE_SNAPSHOT.names).agg(
        F.count("*").alias("copies"), F.max("data_ingestao").alias("loaded")
    )
    is_unpriced = parse_brl(F.col("valor")).isNull().alias("is_unpriced")
    group_counts = distinct_rows.groupBy(
        "origem_arquivo", "data_consulta", is_unpriced
    ).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.max("loaded").alias("loaded"),
    )
    outcome = (
        F.when(price_month().isNull(), "undated_rows")
        .when(price_month() < latest_month, "older_rows")
        .when(F.col("is_unpriced"), "unpriced_rows")
        .otherwise("gold_rows")
    )
    outcome_counts = [
        F.sum(F.when(F.col("fate") == name, F.col("rows")).otherwise(0)).alias(name)
        for name in ("undated_rows", "older_rows", "unpriced_rows", "gold_rows")
    ]
    snapshots = with_columns_evaluated_once(group_counts, fate=outcome).groupBy(
        "origem_arquivo"
    )
    return snapshots.agg(
        F.sum("rows").alias("bronze_rows"),
        *outcome_counts,
        F.sum("repeats").alias("repeated_rows"),
        F.max("loaded").alias("last_ingestion"),
    )


def load_delays(
    spark: SparkSession, source: Source, late_after_days: int = 7
) -> DataFrame:
    """Report bronze data freshness as the ingestion delay per source table and load month.

    A price is due by the end of its month, a theft record on its extraction date, and a quote on
    its coverage start date. Rows loaded early have zero delay.
    """
    due_dates_by_table = {
        "raw_fipe": ("data_consulta", F.last_day(price_month())),
        "raw_susep": ("data_extracao", utc_date(F.col("data_extracao"))),
        "raw_seguros": ("vigencia_inicio", F.col("vigencia_inicio")),
    }
    delays = [
        read_table(spark, source, table)
        .groupBy(column, utc_date(F.col("data_ingestao")).alias("load_day"))
        .count()
        .select(
            F.lit(table).alias("source_table"),
            F.trunc("load_day", "month").alias("load_month"),
            F.date_diff(F.greatest("load_day", due_date), due_date).alias("delay"),
            "count",
        )
        for table, (column, due_date) in due_dates_by_table.items()
    ]
    delay = F.col("delay")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    mean_delay = F.try_divide(
        F.sum(delay * F.col("count")), count_rows_where(delay.isNotNull())
    )
    monthly_groups = reduce(DataFrame.union, delays).groupBy(
        "source_table", "load_month"
    )
    return monthly_groups.agg(
        F.sum("count").alias("row_count"),
        count_rows_where(delay.isNull()).alias("undated_rows"),
        count_rows_where(delay > late_after_days).alias("late_rows"),
        mean_delay.alias("mean_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )


def source_coverage(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report price and theft coverage per join key, with total, rated and quoted gold row counts."""
    vehicles = gold.get_latest_vehicles(read_table(spark, source, "raw_fipe"))
    vehicles = vehicles.dropna(subset=["marca", "modelo"])
    model_counts = vehicles.groupBy("chave_join", "modelo").count()
    quoted_count = F.when(F.col("premio_mensal_medio").isNotNull(), F.col("count"))
    price_counts = gold.with_insurance(
        model_counts, insurance_stats(spark, source)
    ).groupBy("chave_join")
    price_counts = price_counts.agg(
        F.sum("count").alias("rows"), F.sum(quoted_count).alias("quoted")
    )
    theft_risk = gold.with_risk_band(read_theft(spark, source, run_time))
    risk_band = F.col("risco_bucket")
    presence = F.when(F.col("rows").isNull(), "theft_only").when(
        risk_band.isNull(), "price_only"
    )
    return price_counts.join(theft_risk, "chave_join", "full").select(
        "chave_join",
        presence.otherwise("both").alias("presence"),
        F.zeroifnull("rows").alias("gold_rows"),
        F.zeroifnull(F.when(risk_band != UNKNOWN_RISK, F.col("rows"))).alias(
            "rated_rows"
        ),
        F.zeroifnull("quoted").alias("quoted_rows"),
    )
