"""Logistic regression on manual reviews to predict whether two names refer to the same model.

The match score rewards any shared token. The review labels capture what it misses, such as how
much a different family name or engine size should penalize a pair.
"""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import timestamp_literal
from frota.functions.names import normalize_text
from frota.models.evaluation import evaluate_classifier
from frota.operators.projection import with_columns_evaluated_once
from frota.plans.verdicts import score_pairs
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint, create_small_dataframe, staged_table
from frota.sources.tables import Source, read_table

MATCH_WEIGHTS = "models.match_classifier"
CLASSIFIER_QUALITY = "obs.match_classifier_quality"

DEFAULT_TRAIN_UNTIL = datetime(2025, 3, 1, tzinfo=UTC)

# Each feature is a similarity score from 0 to 1 for one aspect of the two names.
FEATURES = ("brand", "model", "family", "theft_words", "catalog_words", "numbers")

_FEATURE_STEPS = 20
_REG_PARAM = 1e-4


def with_features(pairs: DataFrame) -> DataFrame:
    """Add ``FEATURES`` from both brand and model names, quantized so similar pairs group together."""

    def tokenize(model_col: str) -> Column:
        return F.array_remove(F.split(normalize_text(F.col(model_col)), " "), "")

    def overlap_ratio(tokens: Column, other: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(tokens, other)), F.size(F.array_distinct(tokens))
        )

    scored = score_pairs(pairs)
    tokenized = with_columns_evaluated_once(
        scored, ours=tokenize("susep_modelo"), theirs=tokenize("fipe_modelo")
    )
    susep_tokens = F.col("ours")
    fipe_tokens = F.col("theirs")
    families = F.get(susep_tokens, 0), F.get(fipe_tokens, 0)
    susep_numbers = F.filter(susep_tokens, lambda token: token.rlike(r"\d"))
    features = {
        "brand": F.col("score_marca") / 100,
        "model": F.col("score_modelo") / 100,
        "family": 1 - F.levenshtein(*families) / F.greatest(*map(F.length, families)),
        "theft_words": overlap_ratio(susep_tokens, fipe_tokens),
        "catalog_words": overlap_ratio(fipe_tokens, susep_tokens),
        "numbers": F.coalesce(overlap_ratio(susep_numbers, fipe_tokens), F.lit(1)),
    }
    quantized = [
        (F.rint(F.zeroifnull(features[name]) * _FEATURE_STEPS) / _FEATURE_STEPS).alias(
            name
        )
        for name in FEATURES
    ]
    return tokenized.select(*pairs.columns, *quantized)


def fit_classifier(lake: Lake, training: DataFrame) -> None:
    """Fit and store the weights from rows with ``FEATURES`` and a non-null ``aprovado``."""
    samples = training.groupBy(
        *FEATURES, F.col("aprovado").cast("double").alias("label")
    ).count()
    # Add an all-ones match and an all-zeros non-match so the fit is defined on single-class data.
    synthetic_rows = [(*[label] * len(FEATURES), label, 1) for label in (0.0, 1.0)]
    samples = samples.union(
        create_small_dataframe(lake.spark, synthetic_rows, samples.schema)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(weightCol="count", regParam=_REG_PARAM)
    model = regression.fit(
        assembler.transform(checkpoint(samples.orderBy(*samples.columns)))
    )
    weights = zip(
        ("intercept", *FEATURES), (model.intercept, *model.coefficients), strict=True
    )
    rows = [(name, round(float(weight), 6)) for name, weight in weights]
    lake.replace(
        MATCH_WEIGHTS,
        create_small_dataframe(lake.spark, rows, "feature string, weight double"),
    )


def with_match_probability(lake: Lake, pairs: DataFrame) -> DataFrame:
    """Add ``match_probability`` and ``predicted`` to rows with ``FEATURES``."""
    weights = dict(lake.read(MATCH_WEIGHTS).collect())
    log_odds = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights["intercept"])
    )
    scored = pairs.withColumn("match_probability", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn("predicted", F.col("match_probability") >= 0.5)


def match_classifier(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
) -> DataFrame:
    """Train on pairs labeled before ``train_until`` and score all other reviewed pairs."""
    is_before_cutoff = (
        F.col("revisado_em") < timestamp_literal(train_until)
    ).eqNullSafe(True)
    is_training = F.col("aprovado").isNotNull() & is_before_cutoff
    with logged_run(spark, output, "match_classifier") as lake:
        pairs = with_features(read_table(spark, source, "match_reviews"))
        pairs = staged_table(
            pairs.select("review_id", "aprovado", "revisado_em", *FEATURES)
        )
        fit_classifier(lake, pairs.filter(is_training))
        scored = with_match_probability(lake, pairs.filter(~is_training))
        lake.replace(
            CLASSIFIER_QUALITY,
            evaluate_classifier(scored, "aprovado", "match_probability"),
        )
        return scored.select("review_id", "aprovado", "match_probability", "predicted")
