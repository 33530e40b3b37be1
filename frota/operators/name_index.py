"""Candidate generation for high score thresholds, using an equi-join on rare trigrams.

Trigrams are taken from each space-padded word of a name. They do not depend on word order, so they
are the same for every form in which a name is scored. Above ``MIN_SCORE_THRESHOLD``, every score
component requires one name to be almost fully contained in the other. If that name can lose at
most k trigrams, the other name contains at least two of any k + 2 of them. Choosing the rarest
(prefix filtering) keeps the join small with no false negatives (Wang, Li and Feng, 2012).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.functions.similarity import REORDER_SCALE, UNEVEN_SCALE
from frota.operators.joins import lookup
from frota.settings import BOUNDS_PER_SCORE
from frota.sources.scratch import staged_table

# A single shared word can produce this score, so the index only supports higher thresholds.
MIN_SCORE_THRESHOLD = 100 * UNEVEN_SCALE * REORDER_SCALE

# Substring matches cannot exceed the first threshold, so it needs fewer and rarer n-grams.
TRIAL_THRESHOLDS = (100 * UNEVEN_SCALE, MIN_SCORE_THRESHOLD)

# Up to this length, a substring must match exactly to exceed the minimum threshold.
_EXACT_MATCH_LENGTH = 10

_MIN_SHARED_NGRAMS = 2

_NAME = ["group", "name"]
_KEY = ["group", "inner", "gram"]


def _max_unmatched_fraction(threshold: Column, scale: float) -> Column:
    """Return the largest unmatched character fraction whose scaled ratio meets the threshold."""
    ratio = threshold / (100 * scale)
    return (2 - 2 * ratio) / (2 - ratio)


def _max_lost_substring_ngrams(threshold: Column) -> Column:
    """Return the maximum number of n-grams that a substring match can lose.

    Each unmatched character affects three trigrams, and a substring may cut a word at either end.
    """
    return 3 * _max_unmatched_fraction(threshold, UNEVEN_SCALE) * F.length("name") + 2


def build_ngram_index(names: DataFrame) -> DataFrame:
    """Index each name's distinct n-grams, ranked from 0 in ``rarer`` by rarity in the group."""
    padded = F.concat(F.lit(" "), "name", F.lit(" "))
    positions = F.sequence(F.lit(1), F.length("name") + 1)
    trigrams = F.array_distinct(
        F.transform(positions, lambda pos: F.substr(padded, pos, F.lit(3)))
    )
    ngrams = F.filter(
        trigrams, lambda ngram: (F.length(ngram) == 3) & (ngram.substr(2, 1) != " ")
    )
    arrays = names.select(*_NAME, "offered", ngrams.alias("all")).withColumn(
        "grams", F.size("all")
    )
    exploded = arrays.withColumn("gram", F.explode_outer("all")).drop("all")
    counts = exploded.groupBy("group", "gram").agg(
        F.count_if("offered").alias("spread")
    )
    rank = F.row_number().over(Window.partitionBy(*_NAME).orderBy("spread", "gram"))
    ranked = staged_table(
        lookup(exploded, counts, ["group", "gram"]).withColumn("rarer", rank - 1)
    )
    # All names share sentinel n-grams, which rank last. They are used only when a name is too
    # short to guarantee enough real matches, in which case they join it to all other names.
    sentinels = ranked.filter("rarer = 0").withColumn(
        "gram", F.explode(F.lit([*range(_MIN_SHARED_NGRAMS)]))
    )
    overrides = {
        "gram": F.col("gram").cast("string"),
        "rarer": F.col("grams") + F.col("gram"),
    }
    return ranked.union(sentinels.withColumns(overrides))


def _explode_ngram_keys(index: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Return one row per n-gram and match type (``inner``) whose condition holds."""
    match_types = F.array(
        *(F.when(condition, kind) for kind, condition in conditions.items())
    )
    return index.select(
        *_NAME, F.explode(F.array_compact(match_types)).alias("inner"), "gram"
    )


def _find_short_substring_matches(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Match short candidates as exact substrings, since they have too few n-grams for the index."""
    starts = queries.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("name"))))
    substrings = [
        F.substr("name", "at", F.lit(size + 1)) for size in range(_EXACT_MATCH_LENGTH)
    ]
    exploded = starts.select(
        *_NAME, F.explode(F.array_distinct(F.array(*substrings))).alias("candidate")
    )
    short_names = names.filter(
        F.col("offered") & (F.length("name") <= _EXACT_MATCH_LENGTH)
    )
    candidates = short_names.select("group", F.col("name").alias("candidate"))
    return lookup(exploded, candidates, candidates.columns, "left_semi")


def find_candidate_pairs(
    names: DataFrame, index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the queries covered by the index and all their pairs that may meet the threshold.

    A row of ``names`` is a query if it has a threshold (``floor``) and a candidate if ``offered``
    is true. A query is not covered if its threshold is too low, or if its n-grams are so common
    that computing upper bounds against the whole group is cheaper. ``index`` is the output of
    ``build_ngram_index`` and must include all of these names.
    """
    threshold = F.col("floor")
    rank = F.col("rarer") - (_MIN_SHARED_NGRAMS - 1)
    length = F.length("name")
    max_substring_score = F.lit(100 * UNEVEN_SCALE)
    max_subset_score = F.lit(100 * REORDER_SCALE)
    min_threshold = F.lit(MIN_SCORE_THRESHOLD)
    candidate_substring_loss = F.when(
        length > _EXACT_MATCH_LENGTH, _max_lost_substring_ngrams(min_threshold)
    )
    candidate_conditions = {
        "name": F.lit(True),
        "stretch": rank
        <= F.greatest(
            candidate_substring_loss,
            _max_unmatched_fraction(min_threshold, REORDER_SCALE) * length,
        ),
        "subset": rank
        <= _max_unmatched_fraction(max_substring_score, REORDER_SCALE) * length,
    }
    query_substring_loss = F.when(
        threshold <= max_substring_score, _max_lost_substring_ngrams(threshold)
    )
    max_loss = F.greatest(
        3 * _max_unmatched_fraction(threshold, 1) * length, query_substring_loss
    )
    query_conditions = {
        "name": rank <= max_loss,
        "stretch": threshold <= max_substring_score,
        "subset": (threshold > max_substring_score) & (threshold <= max_subset_score),
    }
    candidate_keys = _explode_ngram_keys(
        index.filter("offered"), candidate_conditions
    ).withColumnRenamed("name", "candidate")
    queries = names.filter(threshold > MIN_SCORE_THRESHOLD).select(*_NAME, "floor")
    query_keys = _explode_ngram_keys(index.join(queries, _NAME), query_conditions)

    match_counts = lookup(
        query_keys, candidate_keys.groupBy(*_KEY).count(), _KEY
    ).groupBy(*_NAME)
    cost = F.zeroifnull(F.sum("count")) * BOUNDS_PER_SCORE.get(names.sparkSession)
    group_sizes = names.groupBy("group").agg(F.count_if("offered").alias("size"))
    costs = lookup(match_counts.agg(cost.alias("cost")), group_sizes, ["group"])
    covered = staged_table(costs.filter("cost <= size").select(*_NAME))
    pairs = query_keys.join(covered, _NAME, "left_semi").join(candidate_keys, _KEY)
    overlapping = (
        pairs.groupBy(*_NAME, "candidate")
        .count()
        .filter(F.col("count") >= _MIN_SHARED_NGRAMS)
    )
    substring_queries = queries.filter(threshold <= max_substring_score).join(
        covered, _NAME, "left_semi"
    )
    return (
        covered,
        overlapping.drop("count")
        .union(_find_short_substring_matches(substring_queries, names))
        .distinct(),
    )
