import zlib

import numpy as np
import pyarrow as pa
import pytest

from frota.llm import jobs
from frota.llm.language import NgramHasher, identify_languages, train_language_model
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_words,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import read_rows, records

EXAMPLE_SCHEMA = "lang string, text string"


def test_held_out_accuracy(spark, source):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(source, "documents")}
    rows = records(jobs.document_languages(spark, source))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.97
    )


def test_edge_case_rows(either):
    examples = [
        ("x", "aaa ab"),
        ("y", "ξξξ ξψ"),
        ("twin", "aaa ab"),
        (None, "ξξξ"),
        ("z", None),
    ]
    model = train_language_model(
        with_conflicting_columns(
            create_small_dataframe(either, examples, EXAMPLE_SCHEMA), "language"
        )
    )
    assert model.languages == ("twin", "x", "y")
    texts = [
        None,
        "",
        "12 -- 3",
        "AAA",
        "ξξψ",
        "ξξψ",
        "aaa " * 50_000 + "ξξξ " * 300_000,
    ]
    docs_df = with_conflicting_columns(documents_from_texts(either, texts), "score")
    rows = records(identify_languages(docs_df, model).orderBy("doc_id"))
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "twin",
        "y",
        "y",
        "y",
    ]
    assert [row["score"] for row in rows] == pytest.approx([0, 0, 0, 0.5, 1, 1, 1])
    assert preserves_conflicting_columns(rows)


def test_ngram_counts_are_independent_of_batching():
    def count_ngrams(texts):
        counts = np.zeros((len(texts), 256), int)
        for rows, offsets, buckets in NgramHasher(bits=8).buckets(pa.array(texts)):
            for row_counts, row_buckets in zip(
                counts[rows], np.split(buckets, offsets[1:]), strict=True
            ):
                row_counts += np.bincount(row_buckets, minlength=256)
        return counts

    texts = [" ".join(generate_words(size, size)) for size in (3, 0, 20_000, 1, 9_000)]
    assert (
        count_ngrams(texts) == np.vstack([count_ngrams([text]) for text in texts])
    ).all()


def test_empty_tables(spark):
    model = train_language_model(create_small_dataframe(spark, [], EXAMPLE_SCHEMA))
    assert identify_languages(documents_from_texts(spark, ["ab"]), model).collect() == [
        (0, "ab", "und", 0)
    ]
    assert identify_languages(documents_from_texts(spark, []), model).collect() == []
