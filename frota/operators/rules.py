"""Data quality rules: named conditions that are true when a row violates them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.functions.metrics import percent
from frota.operators.projection import with_columns_evaluated_once

Rules = Mapping[str, Column]


def with_failure_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``reasons``: the sorted, comma-separated names of violated rules, or empty if none."""
    violations = [F.when(rules[name], name) for name in sorted(rules)]
    return with_columns_evaluated_once(df, reasons=F.concat_ws(",", *violations))


def get_failing_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with their ``reasons``."""
    return with_failure_reasons(df, rules).filter(F.col("reasons") != "")


def count_violations(df: DataFrame, failing_df: DataFrame, rules: Rules) -> DataFrame:
    """Count violations per rule, reusing ``get_failing_rows`` output to avoid re-evaluation."""
    combined = df.select(F.lit(None).cast("array<string>").alias("broken")).union(
        failing_df.select(F.split("reasons", ","))
    )
    counts = combined.agg(
        F.count_if(F.col("broken").isNull()).alias("checked_rows"),
        *(F.count_if(F.array_contains("broken", name)).alias(name) for name in rules),
    )
    return counts.unpivot(
        "checked_rows", list(rules), "rule_name", "failed_rows"
    ).select(
        "rule_name",
        "checked_rows",
        "failed_rows",
        percent(F.col("failed_rows"), F.col("checked_rows")).alias("failed_pct"),
    )
