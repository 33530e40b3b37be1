"""Jobs that run the corpus operators on a folder of Parquet tables.

``source`` contains ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``, each as
``<name>.parquet``. Jobs with large outputs return sizes and checksums instead, which can be used to
compare results across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.llm.bpe import BytePairTokenizer
from frota.llm.decontamination import find_contamination, index_benchmark
from frota.llm.embedding_dedup import group_similar_vectors
from frota.llm.language import identify_languages, train_language_model
from frota.llm.line_dedup import dedup_lines
from frota.llm.page_archive import archive_pages, index_archive
from frota.llm.simhash import group_near_duplicates
from frota.llm.token_files import read_token_files, write_token_files
from frota.llm.tokens import token_count, tokenize
from frota.llm.toxicity import score_toxicity, train_toxicity_model
from frota.llm.url_filter import ALLOW, BLOCK, classify_urls
from frota.operators.sizing import repartition_for_parallelism
from frota.sources.filesystem import escape_glob
from frota.sources.scratch import new_scratch_path

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{source}/{name}.parquet"))


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents, repartitioning if the input is too small to use all cores otherwise."""
    return repartition_for_parallelism(read_corpus_table(spark, source, "documents"))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the document id is in ``fold``, using a split other systems can reproduce."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, with duplicates as revisit records, and index the output."""
    folder = folder or new_scratch_path(spark, "warc")
    archive_pages(read_corpus_table(spark, source, "pages"), folder)
    return index_archive(spark, folder)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to keyword matching."""
    classified = classify_urls(read_corpus_table(spark, source, "pages"), SITE_RULES)
    score_columns = ["weight", "strict_hits", "soft_hits"]
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *score_columns
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train a language classifier on 80% of the documents, and classify all documents."""
    docs = read_documents(spark, source).withColumn("held_out", _in_fold(5, 0))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels, and score all documents."""
    docs = read_documents(spark, source)
    labels = read_corpus_table(spark, source, "labels")
    held_out = _in_fold(4, 2)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def unique_lines(spark: SparkSession, source: str, max_edits: int = 1) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    docs = read_documents(spark, source).select("doc_id", "text")
    return dedup_lines(docs, max_edits=max_edits)


def simhash_groups(
    spark: SparkSession, source: str, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    docs = read_documents(spark, source)
    groups = group_near_duplicates(docs, max_distance=max_distance)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(
    spark: SparkSession, source: str, threshold: float = 0.9
) -> DataFrame:
    """Group the embeddings by cosine similarity, and flag the one to keep in each group."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return group_similar_vectors(embeddings, threshold=threshold)


def benchmark_overlap(
    spark: SparkSession, source: str, window_words: int = 10
) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    index = index_benchmark(benchmark, window_words=window_words)
    contamination = find_contamination(read_documents(spark, source), index)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return checksums of both results."""
    docs = read_documents(spark, source)
    round_tripped = BytePairTokenizer(spark, tokenizer).round_trip(docs)
    return round_tripped.select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shards(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as Huffman-coded shards, and index the output."""
    folder = folder or new_scratch_path(spark, "tokens")
    docs = tokenize(read_documents(spark, source), tokenizer)
    write_token_files(docs, folder, end_id=0)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


JOB_GROUPS = {
    "Web pages": (archived_pages, url_verdicts),
    "Classifiers": (document_languages, toxicity_scores),
    "Copies and leaks": (
        unique_lines,
        simhash_groups,
        embedding_groups,
        benchmark_overlap,
    ),
    "Tokens": (bpe_round_trip, token_shards),
}
