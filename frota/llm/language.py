"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import (
    MIB,
    slice_by_bytes,
    sizes_to_offsets,
    sanitize_utf8,
    with_batch_columns,
)

UNDETERMINED = "und"

# Limit on languages times buckets, which keeps the broadcast matrix within 128 MiB.
MAX_MODEL_CELLS = 2**25

# Number of characters hashed per chunk, chosen so that the arrays fit in the CPU cache.
_STRIDE = 2**15

# The odd number nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercase character n-grams of length 1 to ``longest`` into ``2**bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def buckets(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield compressed sparse row (CSR) chunks that sum to the text-by-bucket count matrix.

        Each chunk holds its row slice, the start offset of each row, and the bucket indices.
        Every character starts one n-gram of each length. Texts are padded with spaces so that
        their n-grams do not depend on adjacent texts.
        """
        padding = " " * (self.longest - 1)
        padded = [f"{padding} {text.lower()}" for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), "<u4"
        )
        offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
        for start in range(0, offsets[-1], _STRIDE):
            stop = min(start + _STRIDE, offsets[-1])
            rows = slice(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
            )
            row_starts = np.maximum(offsets[rows] - start, 0)
            hashes = np.zeros(stop - start, np.uint32)
            for shift in range(self.longest):
                hashes ^= (hashes >> 15) ^ code_points[start + shift : stop + shift]
                hashes *= _HASH_MULTIPLIER
                yield rows, row_starts, (hashes >> (32 - self.bits)).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's languages, in alphabetical order, and their log-probabilities."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    grams: NgramHasher


def _count_ngrams(
    examples: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams by bucket and language, pre-aggregating each partition before the shuffle."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(2**hasher.bits, np.int64))
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for chunk in slice_by_bytes(texts, MIB):
                    for _, _, buckets in hasher.buckets(chunk):
                        np.add.at(counts[language], buckets, 1)
        for language, bucket_counts in counts.items():
            buckets = bucket_counts.nonzero()[0]
            cells = buckets * len(languages) + languages.index(language)
            yield pa.record_batch([cells, bucket_counts[buckets]], ["cell", "seen"])

    partial_counts = examples.mapInArrow(
        count_partition_ngrams, "cell bigint, seen bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros((2**hasher.bits, len(languages)))
    counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def train_language_model(
    docs: DataFrame,
    *,
    grams: NgramHasher = NgramHasher(),
    smoothing: float = 0.01,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on the n-gram counts of all labelled texts, without sampling or truncation.

    A ``smoothing`` fraction of each language's probability mass is spread uniformly over all
    buckets, so that unseen n-grams favour no language. Rows with a null language or a null or
    empty text are skipped, and duplicate rows are counted each time. With no training examples,
    the model has no languages. Raises ``ValueError`` if languages times buckets exceeds
    ``MAX_MODEL_CELLS``.
    """
    language = F.col(language_column).cast("string")
    valid = docs.filter(
        language.isNotNull() & (F.col(text_column).cast("string") != "")
    )
    examples = valid.select(
        language.alias("language"), sanitize_utf8(text_column).alias("text")
    )
    max_languages = MAX_MODEL_CELLS >> grams.bits
    class_sizes = dict(
        sorted(examples.groupBy("language").count().take(max_languages + 1))
    )
    if len(class_sizes) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {grams.bits} hash bits"
        )
    counts = _count_ngrams(examples, list(class_sizes), grams)
    doc_counts = np.array([*class_sizes.values()])
    likelihood = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(counts)
    log_prior = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        tuple(class_sizes), log_prior, np.log(likelihood, dtype=np.float32), grams
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language as ``lang_pred``, and its posterior probability as ``score``.

    Prediction uses only the text, which is processed in full, in chunks of bounded size. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Duplicate rows get the same prediction, and empty
    input produces empty output. Other columns are preserved unless an output column has the same
    name.
    """
    log_likelihood_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihood)
    labels = [*model.languages, UNDETERMINED]
    log_prior = model.log_prior
    hasher = model.grams

    def predict(texts: pa.Array) -> list:
        if len(labels) == 1:
            return [labels * len(texts), np.zeros(len(texts))]
        log_joint = np.tile(log_prior, (len(texts), 1))
        for rows, row_starts, buckets in hasher.buckets(texts):
            log_probs = log_likelihood_bc.value.take(buckets, axis=0)
            log_joint[rows] += np.add.reduceat(log_probs, row_starts, dtype=np.float64)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, log_joint.argmax(axis=1), len(labels) - 1)
        return [pa.array(labels).take(label_indices), posterior * has_letter]

    return with_batch_columns(
        docs, sanitize_utf8(text_column), predict, "lang_pred string, score double"
    )
