import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from frota.cli import build_parser
from frota.llm import jobs, stages
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_labelled_documents,
    pack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records


def write_source(spark, source_dir, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": with_conflicting_columns(
            create_documents_df(spark, docs), "score", "n_lines", "n_tokens"
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_dataframe(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    tables["documents"] = tables["documents"].withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


def test_applies_all_stages_and_retains_clean_documents(spark, library, tmp_path):
    docs, labels = generate_labelled_documents()
    long_text = generate_text(500, 30_000)
    benchmark_text = generate_text(501, 20)
    unique_line = generate_text(502, 30)
    clean_docs = [doc for doc in docs if doc[0] % 5] + [
        (200, None),
        (203, long_text),
        (None, generate_text(503, 9)),
    ]
    dirty_docs = [
        (201, docs[1][1]),
        (202, f"{docs[2][1]}\n{unique_line}"),
        (204, f"{long_text} and so on"),
    ]
    dirty_docs += [
        (205, f"{generate_text(504, 50)} {benchmark_text}"),
        (206, ""),
        docs[3],
    ]
    rows = clean_docs + dirty_docs + docs[::5]
    source = write_source(spark, tmp_path / "in", rows, labels, [(1, benchmark_text)])

    actual = records(corpus_pipeline.run(spark, source, str(tmp_path / "out")))
    expected = [
        (doc_id, pack_token_ids(library.encode(text or "").ids))
        for doc_id, text in [*clean_docs, (202, unique_line)]
    ]
    assert_same_rows([(row["doc_id"], row["token_ids"]) for row in actual], expected)
    assert all(
        row["lossless"] and 4 * row["n_tokens"] == len(row["token_ids"])
        for row in actual
    )
    assert preserves_conflicting_columns(actual)

    input_df = jobs.read_corpus_table(spark, source, "documents")
    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted(tmp_path.glob("out/[!_]*"))
    ]
    assert [len(rows) - df.count() for df in stage_dfs] == [30, 31, 34, 35, 35]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert stage_dfs[1].filter("n_chars != length(text) OR n_lines != 'mine'").isEmpty()


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    source = write_source(spark, tmp_path / "in", [(1, "a")], [], [])
    stage_calls = []

    def fail_on_second_call(spark, docs, source):
        stage_calls.append(1)
        return docs.filter(F.assert_true(F.lit(len(stage_calls) != 2)).isNull())

    args = (
        spark,
        [("one", fail_on_second_call), ("two", fail_on_second_call)],
        source,
        str(tmp_path / "out"),
    )
    with pytest.raises(Exception, match="is not true"):
        stages.run_stages(*args)
    assert (stages.run_stages(*args).count(), len(stage_calls)) == (1, 3)


def test_resume_rejects_changed_inputs_or_stages(spark, tmp_path):
    source = write_source(spark, tmp_path / "in", [(1, "a")], [], [])
    output = str(tmp_path / "out")
    pipeline_stages = [("copy", lambda spark, docs, source: docs)]
    assert stages.run_stages(spark, pipeline_stages, source, output).count() == 1
    with pytest.raises(FileExistsError, match="other files or stages"):
        stages.run_stages(spark, pipeline_stages * 2, source, output)
    create_documents_df(spark, [(2, "b")]).write.parquet(
        f"{source}/documents.parquet", mode="append"
    )
    with pytest.raises(FileExistsError, match="other files or stages"):
        stages.run_stages(spark, pipeline_stages, source, output)


def test_cli_parses_job_arguments():
    args = ["simhash_groups", "--source", "tables", "--max-distance", "3"]
    assert build_parser(jobs.JOB_GROUPS).parse_args(args).max_distance == 3
