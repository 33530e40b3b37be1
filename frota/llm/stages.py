"""Pipeline stages that turn raw documents into a tokenized training corpus.

Each stage takes the Spark session, the previous stage's output and the directory of input tables.
All but the last preserve their input columns. See each operator for how it handles null and empty
texts, null and duplicate ids, extra columns and empty tables.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.llm.bpe import BytePairTokenizer
from frota.llm.columns import temp_column_name, text_or_empty
from frota.llm.decontamination import drop_contaminated, index_benchmark
from frota.llm.jobs import read_corpus_table, read_documents
from frota.llm.line_dedup import drop_duplicate_lines
from frota.llm.simhash import drop_near_duplicates
from frota.llm.tokens import token_count
from frota.llm.toxicity import drop_toxic, train_toxicity_model
from frota.sources.filesystem import FileSystem, escape_glob
from frota.sources.scratch import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels", "benchmark")


def without_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source's labels."""
    tables = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(*tables))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove duplicate lines, drop documents with only duplicates, and recompute ``n_chars``."""
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, index_benchmark(read_corpus_table(spark, source, "benchmark"))
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace each text with ``token_ids``; ``lossless`` flags whether they decode back to it."""
    tokenized = BytePairTokenizer(spark).round_trip(docs)
    metrics = {
        "n_tokens": token_count("token_ids"),
        "lossless": F.col("decoded") == text_or_empty("text"),
    }
    return tokenized.withColumns(metrics).drop("text", "decoded")


def _claim_output_dir(
    spark: SparkSession, output_dir: str, source: str, stage_names: Sequence[str]
) -> None:
    """Record lineage in ``output_dir``, or raise if it holds a run with other inputs or stages."""
    paths = (f"{source}/{name}.parquet" for name in _INPUT_TABLES)
    table_paths = [
        escape_glob(path) for path in filter(FileSystem(spark, source).exists, paths)
    ]
    input_files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    [digest] = input_files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    lineage = json.dumps({"stages": stage_names, "input_files": digest})
    filesystem = FileSystem(spark, output_dir)
    lineage_path = f"{output_dir}/_origin.json"
    if not filesystem.exists(lineage_path):
        filesystem.publish_bytes(lineage_path, lineage.encode())
    elif filesystem.read_text(lineage_path) != lineage:
        raise FileExistsError(
            f"{output_dir} holds a run over other files or stages; name a new folder"
        )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    source: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the source documents, checkpointing each result to Parquet for the next.

    Stages with complete output under ``output_dir`` are skipped, so a failed run can be resumed
    as long as the stage names and input files are unchanged. If ``output_dir`` is omitted, results
    are written to a new directory in the shared scratch location.
    """
    docs = read_documents(spark, source)
    if output_dir:
        _claim_output_dir(spark, output_dir, source, [name for name, _ in stages])
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    filesystem = FileSystem(spark, output_dir)
    for stage_number, (name, stage) in enumerate(stages, start=1):
        if not filesystem.exists(stage_dir := f"{output_dir}/{stage_number}-{name}"):
            stage(spark, docs, source).write.parquet(
                temp_dir := f"{output_dir}/draft{temp_column_name()}"
            )
            filesystem.publish(temp_dir, stage_dir)
        docs = spark.read.parquet(escape_glob(stage_dir))
    return docs
