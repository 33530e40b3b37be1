"""From raw documents to token ids: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from frota.llm import stages
from frota.session import build_session

STAGES = [
    ("toxicity", stages.without_toxic),
    ("line_dedup", stages.without_repeated_lines),
    ("simhash_near_dedup", stages.without_near_duplicates),
    ("decontamination", stages.without_benchmark_passages),
    ("bpe", stages.as_token_ids),
]


def run(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Clean and tokenize the documents in ``source_dir``, writing each stage to ``output``."""
    return stages.run_stages(spark, STAGES, source_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="the folder for the stages; name it again to resume a run"
    )
    args = parser.parse_args()
    document_count = run(
        build_session("corpus pipeline"), args.source, args.output
    ).count()
    print(f"{document_count} documents tokenized")


if __name__ == "__main__":
    main()
