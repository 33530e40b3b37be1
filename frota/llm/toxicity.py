"""Score toxicity by how much better a text's windows compress with a toxic-text dictionary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import (
    MIB,
    broadcast_lazy_model,
    sanitize_utf8,
    with_batch_columns,
)
from frota.llm.columns import temp_column_name
from frota.llm.dictionaries import CompressionScorer, Dictionaries, train_dictionaries
from frota.llm.side_table import LookupTable
from frota.sources.scratch import staged_table

THRESHOLD = 0.3

# Calibration scores each labelled text out of fold, using dictionaries trained on the other folds.
_FOLDS = 4

# The ridge penalty keeps the calibration slope finite when the classes are perfectly separable.
_RIDGE, _NEWTON_STEPS = 0.01, 50


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and a logistic calibration on the square root of their savings."""

    dictionaries: Dictionaries = Dictionaries()
    intercept: float = -np.inf
    slope: float = 0.0


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _in_sample(
    examples: DataFrame, is_toxic: bool, max_texts: int, max_bytes: int
) -> Column:
    """Build a predicate that samples a class's distinct texts in hash order, up to both limits."""
    eligible = (F.col("toxic") == is_toxic) & (F.col("bytes") <= max_bytes)
    rows = (
        examples.filter(eligible)
        .select("hash", "bytes")
        .distinct()
        .orderBy("hash")
        .take(max_texts)
    )
    sample_size = np.cumsum([size for _, size in rows]).searchsorted(max_bytes, "right")
    return (
        eligible & (F.col("hash") <= rows[sample_size - 1]["hash"])
        if rows
        else F.lit(False)
    )


def _assign_fold(text_hash: Column) -> Column:
    return F.pmod(text_hash, F.lit(_FOLDS))


def _train_fold_dictionaries(sample: DataFrame) -> list[Dictionaries]:
    """Train dictionaries with each fold held out and on the full sample, using one task for each.

    The full-sample dictionaries are last in the returned list.
    """

    def train_fold(texts: pa.Table) -> pa.Table:
        masks = (texts["toxic"], pc.invert(texts["toxic"]))
        trained = train_dictionaries(
            *(sorted(texts["text"].filter(m).to_pylist()) for m in masks)
        )
        return pa.Table.from_pylist(
            [{"without": texts["without"][0].as_py(), **trained._asdict()}]
        )

    deduplicated = sample.dropDuplicates(["hash", "toxic"])
    replicated = deduplicated.withColumn(
        "without", F.explode(F.lit([*range(_FOLDS + 1)]))
    )
    replicated = replicated.filter(_assign_fold(F.col("hash")) != F.col("without"))
    by_fold = replicated.repartitionById(_FOLDS + 1, "without").groupBy("without")
    rows = by_fold.applyInArrow(
        train_fold, "without bigint, toxic binary, ordinary binary"
    ).collect()
    trained = {
        fold: Dictionaries(bytes(toxic), bytes(nontoxic))
        for fold, toxic, nontoxic in rows
    }
    return [trained.get(fold, Dictionaries()) for fold in range(_FOLDS + 1)]


def _fit_calibration(
    examples: DataFrame, fold_dicts: list[Dictionaries]
) -> tuple[float, float]:
    """Fit the logistic intercept and slope on all examples, using class counts per 0.01 bin."""
    scorers = [
        broadcast_lazy_model(examples.sparkSession, CompressionScorer, *pair)
        for pair in fold_dicts
    ]

    @F.arrow_udf("double")
    def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> pa.Array:
        pairs = zip(texts, folds.to_pylist(), strict=True)
        return pa.array(
            [scorers[fold]().saving(text.as_py()) for text, fold in pairs], pa.float64()
        )

    raw_score = F.round(
        F.sqrt(score_out_of_fold("text", _assign_fold(F.col("hash")))), 2
    ).alias("measure")
    histogram = (
        examples.select(raw_score, "toxic")
        .groupBy("measure", "toxic")
        .count()
        .collect()
    )
    raw_scores, labels, counts = np.array(sorted(histogram), float).T
    design = np.column_stack([np.ones(len(raw_scores)), raw_scores])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = _logistic(design @ coefficients)
        gradient = design.T @ (counts * (labels - fitted)) - _RIDGE * coefficients
        neg_hessian = design.T * (
            counts * fitted * (1 - fitted)
        ) @ design + _RIDGE * np.eye(2)
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_texts: int = 10_000,
    sample_bytes: int = 16 * MIB,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train the dictionaries on a bounded sample, and calibrate them on all labelled documents.

    The sample contains distinct, untruncated texts. Non-toxic texts are limited by
    ``sample_texts`` and ``sample_bytes``, and toxic texts by a quarter of each. A document is
    toxic if any of its labels is nonzero; null labels and null IDs are ignored. Null text is
    treated as empty. If there are no toxic examples, the model scores every text as 0.
    """
    is_toxic = F.col(label_column).cast("boolean")
    doc_labels = labels.select(
        F.col(id_column).alias("id"), is_toxic.alias("toxic")
    ).dropna()
    doc_labels = LookupTable(
        doc_labels.groupBy("id").agg(F.max("toxic").alias("toxic")), "id"
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = doc_labels.matching(texts).select(
        "toxic", sanitize_utf8("text").alias("text")
    )
    metadata_columns = {"hash": F.xxhash64("text"), "bytes": F.octet_length("text")}
    examples = staged_table(examples.withColumns(metadata_columns))
    if examples.filter("toxic").isEmpty():
        return ToxicityModel()
    toxic_filter = _in_sample(examples, True, sample_texts // 4, sample_bytes // 4)
    nontoxic_filter = _in_sample(examples, False, sample_texts, sample_bytes)
    *fold_dicts, final_dicts = _train_fold_dictionaries(
        examples.filter(toxic_filter | nontoxic_filter)
    )
    return ToxicityModel(final_dicts, *_fit_calibration(examples, fold_dicts))


def _with_score(
    docs: DataFrame, model: ToxicityModel, text_column: str, score_column: str
) -> DataFrame:
    get_scorer = broadcast_lazy_model(
        docs.sparkSession, CompressionScorer, *model.dictionaries
    )

    def score_batch(texts: pa.Array) -> list:
        savings = np.array([get_scorer().saving(text) for text in texts.to_pylist()])
        return [_logistic(model.intercept + model.slope * np.sqrt(savings))]

    return with_batch_columns(
        docs, sanitize_utf8(text_column), score_batch, f"{score_column} double"
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scoring uses only the text and covers all of its windows. Null and empty texts get the lowest
    score. Duplicate rows get identical scores, and empty input returns an empty DataFrame.
    Existing columns are preserved unless they share a name with an output column.
    """
    scored = _with_score(docs, model, text_column, "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` classifies as toxic, preserving the input schema."""
    score_column = temp_column_name()
    return (
        _with_score(docs, model, text_column, score_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )
