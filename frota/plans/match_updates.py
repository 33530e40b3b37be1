"""Incremental updates to the stored name matches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import timestamp_literal
from frota.functions.names import canonical_brand
from frota.operators.joins import lookup
from frota.plans import matching
from frota.plans.matching import (
    CATALOG_NAME_COLUMNS,
    DEFAULT_RULES,
    MATCHED_CATALOG,
    MATCHES,
    THEFT_NAME_COLUMNS,
    MatchRules,
)
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint
from frota.sources.tables import Source

DEFAULT_SINCE = datetime(2025, 3, 1, tzinfo=UTC)

# Stored total scores are rounded to two decimals, so the exact score may be up to this much lower.
_ROUNDING_TOLERANCE = 0.01


def find_stale_names(
    stored_matches: DataFrame,
    new_entries: DataFrame,
    brands: DataFrame,
    rules: MatchRules,
) -> DataFrame:
    """Return the stored names whose match may have changed.

    There are only two cases: a new catalog entry scores at least as high as the stored match, or
    new brands have displaced the matched brand from the name's top candidates.
    """
    names = matching.with_normalized_names(stored_matches, *THEFT_NAME_COLUMNS).drop(
        "score_marca", "score_modelo"
    )
    names = checkpoint(
        names.withColumn("matched_brand", canonical_brand(F.col("fipe_marca")))
    )
    min_model_score = rules.model_score_for(F.col("score_total") - _ROUNDING_TOLERANCE)
    queries = lookup(names, brands, ["marca_norm"], "inner")
    competing_matches = matching.join_closest_models(
        queries, new_entries, min_model_score
    )

    candidates = brands.select(
        "marca_norm", F.col("candidate_brand").alias("matched_brand")
    )
    stale_brand_matches = lookup(names, candidates, candidates.columns, "left_anti")
    return competing_matches.select(*THEFT_NAME_COLUMNS).union(
        stale_brand_matches.select(*THEFT_NAME_COLUMNS)
    )


def update_matches(
    lake: Lake,
    new_theft: DataFrame,
    new_prices: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert matches from newly ingested rows and return all matches with their ``merge_action``.

    The updated catalog is written last. If the update fails before that, a retry sees the same
    new entries and produces the same matches.
    """
    metadata = lake.marks(MATCHES)
    if metadata.get("rules") != repr(rules):
        raise ValueError(
            f"{MATCHES} was not built under {rules}; rebuild it with match_names"
        )
    if metadata != lake.marks(MATCHED_CATALOG):
        raise ValueError(
            f"the build of {MATCHES} did not finish; rebuild it with match_names"
        )
    stored_matches = lake.read(MATCHES)
    stored_catalog = lake.read(MATCHED_CATALOG)
    all_prices = new_prices.select("marca", "modelo").union(
        stored_catalog.select(*CATALOG_NAME_COLUMNS)
    )
    all_theft = new_theft.select("marca", "modelo_susep").union(
        stored_matches.select(*THEFT_NAME_COLUMNS)
    )
    catalog = checkpoint(matching.build_catalog(all_prices))
    names = checkpoint(matching.get_distinct_theft_names(all_theft))
    brands = checkpoint(matching.rank_brands(names, catalog, rules.brands))

    stale_names = find_stale_names(
        stored_matches, catalog.subtract(stored_catalog), brands, rules
    )
    reused_matches = checkpoint(
        lookup(
            stored_matches,
            stale_names,
            THEFT_NAME_COLUMNS,
            "left_anti",
            nulls_match=True,
        )
    )
    pending_names = checkpoint(
        lookup(names, reused_matches, THEFT_NAME_COLUMNS, "left_anti", nulls_match=True)
    )
    new_matches = matching.find_best_matches(
        pending_names, catalog, rules, brands=brands
    )
    report = matching.build_match_report(new_matches, rules).union(reused_matches)
    updated = lake.replace(MATCHES, report, marks=metadata)
    lake.replace(MATCHED_CATALOG, catalog, marks=metadata)

    previous = stored_matches.select(
        *THEFT_NAME_COLUMNS, F.struct(*CATALOG_NAME_COLUMNS).alias("before")
    )
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != F.struct(*CATALOG_NAME_COLUMNS), "updated")
        .otherwise("kept")
    )
    joined = lookup(updated, previous, THEFT_NAME_COLUMNS, nulls_match=True)
    return joined.select(*updated.columns, action.alias("merge_action"))


def match_incremental(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    since: datetime = DEFAULT_SINCE,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Update the stored matches with the bronze rows ingested at or after ``since``.

    If the lake has no completed match build, it is first bootstrapped from the earlier rows.
    """
    is_new = F.col("data_ingestao") >= timestamp_literal(since)
    with logged_run(spark, output, "match_incremental") as lake:
        theft, prices = matching.read_theft_and_prices(spark, source)
        if not lake.exists(MATCHES) or lake.marks(MATCHES) != lake.marks(
            MATCHED_CATALOG
        ):
            matching.write_matches(
                lake, theft.filter(~is_new), prices.filter(~is_new), rules
            )
        return update_matches(lake, theft.filter(is_new), prices.filter(is_new), rules)
