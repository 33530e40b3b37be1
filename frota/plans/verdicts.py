"""Manual review verdicts on name pairs: score evaluation, match overrides and name clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.names import canonical_brand, core_model, join_key
from frota.functions.similarity import similarity
from frota.operators.components import connected_components
from frota.operators.joins import lookup
from frota.operators.projection import with_columns_evaluated_once, drop_blank_keys
from frota.operators.ranking import first_per_key
from frota.operators.similar_names import SCORE_TOLERANCE
from frota.operators.sizing import repartition_for_parallelism
from frota.plans import matching
from frota.plans.matching import (
    CATALOG_NAME_COLUMNS,
    DEFAULT_RULES,
    HIGH_MATCH,
    THEFT_NAME_COLUMNS,
    MatchRules,
)
from frota.sources.lake import Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint, create_small_dataframe
from frota.sources.tables import Source, read_table

REVIEWED_MATCHES = "ref.reviewed_matches"

PAIR_COLUMNS = (*THEFT_NAME_COLUMNS, *CATALOG_NAME_COLUMNS)


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add the unrounded ``score_marca`` and ``score_modelo`` to rows with ``PAIR_COLUMNS``."""
    brands = (canonical_brand(F.col(name)) for name in ("susep_marca", "fipe_marca"))
    models = (core_model(F.col(name)) for name in ("susep_modelo", "fipe_modelo"))
    scores = {"score_marca": similarity(*brands), "score_modelo": similarity(*models)}
    return repartition_for_parallelism(pairs).withColumns(scores)


def _get_latest_reviews(reviews: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return first_per_key(
        reviews, keys, [F.desc_nulls_last("revisado_em"), F.desc("review_id")]
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest review of each pair, ignoring rows with a null name or verdict."""
    return _get_latest_reviews(
        reviews.dropna(subset=[*PAIR_COLUMNS, "aprovado"]), PAIR_COLUMNS
    )


def apply_verdicts(matches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Override automatic matches with approved pairs, and null out rejected matches."""
    verdicts = checkpoint(get_latest_verdicts(reviews))
    approved = _get_latest_reviews(verdicts.filter("aprovado"), THEFT_NAME_COLUMNS)
    approved = approved.select(
        *THEFT_NAME_COLUMNS, F.struct(*CATALOG_NAME_COLUMNS).alias("approved")
    )
    with_verdicts = lookup(
        lookup(matches, approved, THEFT_NAME_COLUMNS),
        verdicts.select(*PAIR_COLUMNS, "aprovado"),
        PAIR_COLUMNS,
    )

    is_rejected = F.col("aprovado").eqNullSafe(False)
    resolved_names = F.coalesce(
        "approved", F.when(~is_rejected, F.struct(*CATALOG_NAME_COLUMNS))
    )
    decision = (
        F.when(F.col("approved").isNotNull(), "approved")
        .when(is_rejected, "rejected")
        .when(F.col("status") == HIGH_MATCH, "automatic")
        .otherwise("pending")
    )
    return with_verdicts.select(
        *THEFT_NAME_COLUMNS,
        *(resolved_names[name].alias(name) for name in CATALOG_NAME_COLUMNS),
        decision.alias("decision")
    )


def name_similarity(spark: SparkSession, source: Source) -> DataFrame:
    """Score every reviewed pair with the similarity function used for all name matching."""
    scored = score_pairs(read_table(spark, source, "match_reviews"))
    return scored.select("review_id", "score_marca", "score_modelo")


def match_threshold_curve(
    spark: SparkSession, source: Source, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall against the verdicts for total score thresholds 0 to 100."""
    reviews = read_table(spark, source, "match_reviews").filter(
        F.col("aprovado").isNotNull()
    )
    score_bin = F.floor(rules.total() + SCORE_TOLERANCE).alias("reached")
    histogram = score_pairs(reviews).groupBy(score_bin, "aprovado").count()
    # Add a zero-count bin so that every threshold appears even when there are no reviews.
    histogram = histogram.union(
        create_small_dataframe(spark, [(0, False, 0)], histogram.schema)
    )

    def count_reviews(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_accepted = F.col("reached") >= F.col("threshold")
    is_approved = F.col("aprovado")
    true_positives = count_reviews(is_accepted & is_approved)
    return (
        histogram.withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy("threshold")
        .agg(
            true_positives.alias("true_accepts"),
            count_reviews(is_accepted & ~is_approved).alias("false_accepts"),
            count_reviews(~is_accepted & is_approved).alias("missed"),
            F.try_divide(true_positives, count_reviews(is_accepted)).alias(
                "match_precision"
            ),
            F.try_divide(true_positives, count_reviews(is_approved)).alias(
                "match_recall"
            ),
        )
    )


def crosswalk_review_merge(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the automatic matches, then publish them with the review verdicts applied."""
    with logged_run(spark, output, "crosswalk_review_merge") as lake:
        matches = matching.write_matches(
            lake, *matching.read_theft_and_prices(spark, source), rules
        )
        reviews = read_table(spark, source, "match_reviews")
        return lake.replace(REVIEWED_MATCHES, apply_verdicts(matches, reviews))


def name_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster names into entities by finding connected components over the approved pairs."""
    verdicts = get_latest_verdicts(read_table(spark, source, "match_reviews"))
    pairs = checkpoint(
        verdicts.select(
            join_key(*map(F.col, THEFT_NAME_COLUMNS)).alias("a"),
            join_key(*map(F.col, CATALOG_NAME_COLUMNS)).alias("b"),
            "aprovado",
        )
    )
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = checkpoint(connected_components(nodes, pairs.filter("aprovado")))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_key"), F.count("*").alias("cluster_size")
    )
    clustered = lookup(members, clusters, ["component"], "inner")
    return clustered.select(
        F.col("node").alias("chave_join"), "cluster_key", "cluster_size"
    )


def brand_alias_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest new brand aliases from the cross-brand matches that reviewers approved.

    Return one row per pair of different normalized brands with more approvals than rejections.
    """
    verdicts = get_latest_verdicts(read_table(spark, source, "match_reviews"))
    brands = with_columns_evaluated_once(
        verdicts,
        marca_norm=canonical_brand(F.col("susep_marca")),
        suggested_brand=canonical_brand(F.col("fipe_marca")),
    )
    return (
        drop_blank_keys(brands, ["marca_norm", "suggested_brand"])
        .filter(F.col("marca_norm") != F.col("suggested_brand"))
        .groupBy("marca_norm", "suggested_brand")
        .agg(
            F.count_if("aprovado").alias("approved_pairs"),
            F.count_if(~F.col("aprovado")).alias("rejected_pairs"),
        )
        .filter(F.col("approved_pairs") > F.col("rejected_pairs"))
    )
