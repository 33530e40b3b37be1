"""Fuzzy matching of vehicle names in the theft source to the price catalog.

Each name is compared with the models of its five most similar brands, and the highest weighted
score is selected. Only distinct normalized names are compared, so duplicate rows and spelling
variants add no comparisons.
"""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.names import canonical_brand, core_model
from frota.functions.numbers import tolerant_sort_key
from frota.operators.joins import find_hot_keys, lookup
from frota.operators.ordered import with_global_row_number
from frota.operators.projection import with_columns_evaluated_once
from frota.operators.ranking import first_per_key
from frota.operators.similar_names import SCORE_TOLERANCE, find_most_similar
from frota.plans.bronze import latest_price_snapshot, latest_theft_snapshot
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint
from frota.sources.snapshots import write_snapshot
from frota.sources.tables import Source, read_table

MATCHES = "bronze.raw_conformidade"
MATCHED_CATALOG = "ref.matched_catalog"
SNAPSHOT_PREFIX = "mapeamento_susep_fipe"

HIGH_MATCH = "MATCH_ALTO"
QUICK_REVIEW = "REVISAR_RAPIDO"
FULL_REVIEW = "REVISAR"

THEFT_NAME_COLUMNS = ("susep_marca", "susep_modelo")
CATALOG_NAME_COLUMNS = ("fipe_marca", "fipe_modelo")
NORMALIZED_COLUMNS = ("marca_norm", "modelo_norm")
CANDIDATE_COLUMNS = ("candidate_brand", "candidate_model")
SCORE_COLUMNS = ("score_total", "score_marca", "score_modelo")


@dataclass(frozen=True)
class MatchRules:
    """Score weights and confidence thresholds for name matching."""

    brand_weight: float = 0.6
    model_weight: float = 0.4
    high: float = 85
    medium: float = 70
    brands: int = 5

    def __post_init__(self):
        if min(self.brand_weight, self.model_weight, self.brands) <= 0:
            raise ValueError("the weights and the number of brands must be above zero")

    def total(self) -> Column:
        """Return the weighted sum of a row's brand and model scores."""
        return self.brand_weight * F.col("score_marca") + self.model_weight * F.col(
            "score_modelo"
        )

    def model_score_for(self, total_score: Column) -> Column:
        """Return the model score a candidate brand needs to reach ``total_score``."""
        return (
            total_score - self.brand_weight * F.col("score_marca")
        ) / self.model_weight

    def brand_score_for(self, total_score: float) -> float:
        """Return the brand score needed to reach ``total_score`` given a perfect model score."""
        return (total_score - self.model_weight * 100) / self.brand_weight

    def status(self, total_score: Column) -> Column:
        """Classify a total score as high confidence, quick review or full review."""
        return (
            F.when(total_score >= self.high - SCORE_TOLERANCE, HIGH_MATCH)
            .when(total_score >= self.medium - SCORE_TOLERANCE, QUICK_REVIEW)
            .otherwise(FULL_REVIEW)
        )


DEFAULT_RULES = MatchRules()


def with_normalized_names(df: DataFrame, brand_col: str, model_col: str) -> DataFrame:
    """Add ``marca_norm`` and ``modelo_norm``, the normalized names used for comparison."""
    return with_columns_evaluated_once(
        df,
        marca_norm=canonical_brand(F.col(brand_col)),
        modelo_norm=core_model(F.col(model_col)),
    )


def get_distinct_theft_names(
    theft: DataFrame, model_col: str = "modelo_susep"
) -> DataFrame:
    """Return the distinct theft names, including nulls, with their normalized forms."""
    return with_normalized_names(
        theft.select("marca", model_col).toDF(*THEFT_NAME_COLUMNS).distinct(),
        *THEFT_NAME_COLUMNS,
    )


def build_catalog(prices: DataFrame) -> DataFrame:
    """Build one candidate per normalized price name, keeping the spelling that sorts first."""
    variants = prices.select("marca", "modelo").toDF(*CATALOG_NAME_COLUMNS).distinct()
    order = [F.asc_nulls_last(name) for name in CATALOG_NAME_COLUMNS]
    entries = first_per_key(
        with_normalized_names(variants, *CATALOG_NAME_COLUMNS),
        NORMALIZED_COLUMNS,
        order,
    )
    return entries.withColumnsRenamed(
        dict(zip(NORMALIZED_COLUMNS, CANDIDATE_COLUMNS, strict=True))
    )


def rank_brands(
    names: DataFrame, catalog: DataFrame, count: int, min_score: float = 0
) -> DataFrame:
    """Return the ``count`` catalog brands most similar to each brand in ``names``."""

    def select_brands(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.lit("").alias("group"), F.col(column).alias("name"))

    queries = select_brands(names, "marca_norm").withColumn("floor", F.lit(min_score))
    return find_most_similar(
        queries, select_brands(catalog, "candidate_brand"), count
    ).select(
        F.col("name").alias("marca_norm"),
        F.col("rank").alias("brand_rank"),
        F.col("candidate").alias("candidate_brand"),
        F.col("score").alias("score_marca"),
    )


def join_closest_models(
    queries: DataFrame, catalog: DataFrame, min_score: Column, how: str = "inner"
) -> DataFrame:
    """Join the model of ``candidate_brand`` that is most similar to ``modelo_norm``.

    A row is unmatched unless a model scores at least its ``min_score``.
    """
    keys = ["candidate_brand", "modelo_norm"]
    queries = queries.withColumn("floor", min_score - SCORE_TOLERANCE)
    eligible = queries.filter(F.col("floor") <= 100)
    model_queries = eligible.select(*keys, "floor").toDF("group", "name", "floor")
    matches = find_most_similar(
        model_queries, catalog.select(*CANDIDATE_COLUMNS).toDF("group", "name"), 1
    )
    matches = matches.drop("rank").toDF(*keys, "candidate_model", "score_modelo")
    meets_threshold = F.col("score_modelo") >= F.col("floor")
    joined = lookup(
        eligible if how == "inner" else queries,
        matches,
        keys,
        how,
        where=meets_threshold,
    )
    return joined.drop("floor")


def find_best_matches(
    names: DataFrame,
    catalog: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    min_total: float = 0,
    brands: DataFrame | None = None,
) -> DataFrame:
    """Add the best catalog match and exact scores to distinct ``names``; null below ``min_total``.

    The most similar brand is searched first. Its total score prunes the other brands for most
    names and sets the minimum model score for the rest. Both inputs are read several times.
    Pass their ``rank_brands`` result as ``brands`` if it has already been computed.
    """
    if brands is None:
        brands = rank_brands(
            names, catalog, rules.brands, rules.brand_score_for(min_total)
        )
        brands = checkpoint(brands)

    def score_candidates(
        df: DataFrame, rank_filter: str, threshold: Column, how: str
    ) -> DataFrame:
        queries = lookup(df, brands.filter(rank_filter), ["marca_norm"], how)
        matches = join_closest_models(
            queries, catalog, rules.model_score_for(threshold), how
        )
        return matches.withColumn("score_total", rules.total())

    top_brand_matches = checkpoint(
        score_candidates(names, "brand_rank = 1", F.lit(min_total), "left")
    )
    baseline = top_brand_matches.select(*names.columns, "score_total")
    other_matches = score_candidates(
        baseline, "brand_rank > 1", F.coalesce("score_total", F.lit(min_total)), "inner"
    )

    order = [
        tolerant_sort_key(F.col("score_total"), SCORE_TOLERANCE).desc(),
        "brand_rank",
    ]
    best_matches = first_per_key(
        top_brand_matches.unionByName(other_matches), names.columns, order
    )
    return lookup(best_matches, catalog, CANDIDATE_COLUMNS).select(
        *names.columns, *CATALOG_NAME_COLUMNS, *SCORE_COLUMNS
    )


def build_match_report(
    matches: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Format ``find_best_matches`` output with rounded scores and a status from the exact total."""
    total_score = F.col("score_total")
    return matches.select(
        *THEFT_NAME_COLUMNS,
        *CATALOG_NAME_COLUMNS,
        *(
            F.bround(F.round(F.zeroifnull(score), 9), 2).alias(score)
            for score in SCORE_COLUMNS
        ),
        rules.status(total_score).alias("status"),
        F.when(total_score.isNull(), "no_candidates")
        .otherwise("brand+model_composite")
        .alias("metodo"),
    )


def match_theft_names(
    theft: DataFrame, prices: DataFrame, rules: MatchRules
) -> DataFrame:
    """Build the match report for every distinct spelling in the theft rows."""
    names = checkpoint(get_distinct_theft_names(theft))
    catalog = checkpoint(build_catalog(prices))
    return build_match_report(find_best_matches(names, catalog, rules), rules)


def write_matches(
    lake: Lake, theft: DataFrame, prices: DataFrame, rules: MatchRules
) -> DataFrame:
    """Overwrite the match table, then the catalog it was built from, for incremental updates.

    Both get the same metadata, so an update can verify that they come from the same build.
    """
    catalog = checkpoint(build_catalog(prices))
    metadata = {"rules": repr(rules), "build": uuid.uuid4().hex}
    matches = find_best_matches(
        checkpoint(get_distinct_theft_names(theft)), catalog, rules
    )
    stored_matches = lake.replace(
        MATCHES, build_match_report(matches, rules), marks=metadata
    )
    lake.replace(MATCHED_CATALOG, catalog, marks=metadata)
    return stored_matches


def count_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows for each brand and model spelling in the price and theft tables."""

    def read_names(table: str, model_col: str) -> DataFrame:
        df = read_table(spark, source, table)
        return df.select(F.lit(table), "marca", model_col).toDF(
            "source_table", "marca", "modelo"
        )

    names = read_names("raw_fipe", "modelo").union(
        read_names("raw_susep", "modelo_susep")
    )
    return names.groupBy(*names.columns).agg(F.count("*").alias("row_count"))


def read_theft_and_prices(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Read the bronze theft and price tables."""
    return read_table(spark, source, "raw_susep"), read_table(spark, source, "raw_fipe")


def name_normalization(spark: SparkSession, source: Source) -> DataFrame:
    """Map every spelling in both sources to its canonical brand and core model name."""
    normalized = with_normalized_names(
        count_name_variants(spark, source), "marca", "modelo"
    )
    return normalized.select(
        "source_table", "marca", "modelo", *NORMALIZED_COLUMNS, "row_count"
    )


def brand_candidates(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the most similar catalog brands for each brand in the theft source."""
    theft, prices = (
        df.select("marca").distinct() for df in read_theft_and_prices(spark, source)
    )
    brand = canonical_brand(F.col("marca"))
    names = with_columns_evaluated_once(theft, marca_norm=brand)
    catalog = with_columns_evaluated_once(prices, candidate_brand=brand)
    return rank_brands(names, catalog, count)


def model_candidates(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the most similar model within each candidate brand for every theft name."""
    theft, prices = read_theft_and_prices(spark, source)
    names = checkpoint(
        get_distinct_theft_names(theft).select(*NORMALIZED_COLUMNS).distinct()
    )
    catalog = checkpoint(build_catalog(prices))
    brands = checkpoint(rank_brands(names, catalog, count))
    matches = join_closest_models(
        lookup(names, brands, ["marca_norm"], "inner"), catalog, F.lit(0)
    )
    joined = lookup(matches, catalog, CANDIDATE_COLUMNS, "inner")
    return joined.select(
        *NORMALIZED_COLUMNS,
        "brand_rank",
        *CATALOG_NAME_COLUMNS,
        "score_marca",
        "score_modelo",
    )


def match_names(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the best catalog match for every theft name, with scores and a status."""
    with logged_run(spark, output, "match_names") as lake:
        return write_matches(lake, *read_theft_and_prices(spark, source), rules)


def _review_order() -> list[Column]:
    return [
        F.asc("status"),
        F.desc("score_total"),
        *map(F.asc_nulls_last, THEFT_NAME_COLUMNS),
    ]


def review_queue(
    spark: SparkSession,
    source: Source,
    preview: int = 15,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Number all matches for manual review, ordered by status name and then descending score."""
    matches = match_theft_names(*read_theft_and_prices(spark, source), rules)
    review_rows = checkpoint(
        matches.select(
            *THEFT_NAME_COLUMNS, *CATALOG_NAME_COLUMNS, "score_total", "status"
        )
    )
    queue = with_global_row_number(review_rows, _review_order(), "queue_no")
    return queue.withColumn("in_preview", F.col("queue_no") <= preview)


def match_latest_snapshots(
    spark: SparkSession,
    landing: str,
    output: Output = None,
    snapshot_folder: str | None = None,
    run_time: datetime | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Match each row of the latest theft snapshot against the latest price snapshot.

    The result is also written in review order as a CSV snapshot to ``snapshot_folder``, which
    defaults to ``matches`` under the lake's root.
    """
    with logged_run(spark, output, "match_latest_snapshots") as lake:
        theft = checkpoint(
            latest_theft_snapshot(spark, landing).select("marca", "modelo_susep")
        )
        matches = match_theft_names(theft, latest_price_snapshot(spark, landing), rules)
        theft_names = theft.toDF(*THEFT_NAME_COLUMNS)
        hot_keys = find_hot_keys(theft, theft.columns, F.col("modelo_susep"))
        joined = checkpoint(
            lookup(
                theft_names,
                matches,
                THEFT_NAME_COLUMNS[::-1],
                nulls_match=True,
                hot=hot_keys,
            )
        )
        folder = snapshot_folder or f"{lake.root}/matches"
        snapshot_time = run_time or datetime.now(UTC)
        # Use the partition ID as the last sort key so a skewed name can span several partitions.
        ordered = joined.withColumn("task", F.spark_partition_id()).orderBy(
            *_review_order(), "task"
        )
        write_snapshot(ordered.drop("task"), folder, SNAPSHOT_PREFIX, snapshot_time)
        return joined
