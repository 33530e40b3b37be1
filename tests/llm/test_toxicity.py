import zlib

import numpy as np
import pytest

from frota.llm import jobs
from frota.llm.dictionaries import CompressionScorer, train_dictionaries
from frota.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_labelled_documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, records

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = generate_labelled_documents()
    docs += [(None, "nameless"), (900, None), (901, ""), (902, "unlabelled"), *docs[:2]]
    labels += [(None, 1), (900, 0), (901, 0), (902, None), (999, 1), (0, 0)]
    training_dfs = with_conflicting_columns(
        create_documents_df(spark, docs), "toxic"
    ), create_small_dataframe(spark, labels, LABEL_SCHEMA)
    return train_toxicity_model(*training_dfs)


def test_held_out_f1_score(spark, data_dir):
    source = str(data_dir / "sf0.1")
    labels_by_id = {row["doc_id"]: row["toxic"] for row in read_rows(source, "labels")}
    rows = records(jobs.toxicity_scores(spark, source))
    assert len(rows) == len(read_rows(source, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    held_out = [
        row for row in rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    predicted, actual = np.array(
        [(row["predicted"], labels_by_id[row["doc_id"]]) for row in held_out]
    ).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) > 0.85


def test_scores_and_filters_edge_case_documents(spark, model):
    long_text = generate_text(1000, 200_000)
    toxic_text = generate_text(1001, 600, insults=20)
    texts = [
        None,
        "",
        generate_text(1002, 80),
        long_text,
        f"{long_text} {toxic_text}",
        toxic_text.upper(),
        toxic_text.upper(),
    ]
    docs_df = with_conflicting_columns(documents_from_texts(spark, texts), "score")
    rows = records(score_toxicity(docs_df, model).orderBy("doc_id"))
    assert [row["predicted"] for row in rows] == [0, 0, 0, 0, 1, 1, 1]
    assert rows[0]["score"] == rows[1]["score"] == min(row["score"] for row in rows)
    non_toxic_rows = records(drop_toxic(docs_df, model))
    assert sorted(row["doc_id"] for row in non_toxic_rows) == [0, 1, 2, 3]
    assert (
        preserves_conflicting_columns(rows + non_toxic_rows)
        and non_toxic_rows[0]["score"] == "mine"
    )
    assert score_toxicity(documents_from_texts(spark, []), model).collect() == []


def test_training_respects_sample_limits(either):
    docs, labels = generate_labelled_documents()
    training_dfs = create_documents_df(either, docs), create_small_dataframe(
        either, labels, LABEL_SCHEMA
    )
    assert train_toxicity_model(*training_dfs, sample_texts=8).dictionaries.toxic == b""
    assert (
        b"zorblax"
        in train_toxicity_model(*training_dfs, sample_bytes=30_000).dictionaries.toxic
    )


def test_benign_word_similar_to_toxic_word_scores_zero():
    toxic_texts = [f"{generate_text(seed, 30)} zorblax" for seed in range(10)]
    benign_texts = [f"{generate_text(seed, 30)} zorbit" for seed in range(10, 100)]
    scorer = CompressionScorer(*train_dictionaries(toxic_texts, benign_texts))
    assert scorer.saving("a zorbit here") == 0 < scorer.saving("a zorblax here")


def test_near_duplicate_texts_do_not_skew_toxic_dictionary():
    toxic_texts = [f"{generate_text(seed, 30)} zorblax" for seed in range(10)]
    toxic_texts += [f"{toxic_texts[0]} {number}" for number in range(30)]
    benign_texts = [generate_text(seed, 30) for seed in range(10, 200)]
    assert train_dictionaries(toxic_texts, benign_texts).toxic.split() == [b"zorblax"]


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, labels):
    docs_df = documents_from_texts(spark, ["words"])
    model = train_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert score_toxicity(docs_df, model).collect() == [(0, "words", 0.0, 0)]
