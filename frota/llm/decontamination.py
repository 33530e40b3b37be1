"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing keeps the minimum of each sliding window of n-gram hashes as a fingerprint. Two texts
that share enough words to fill a window select the same hash, so a join on fingerprints has no
false negatives. Each hit is then expanded into candidate windows, which are verified against the
benchmark by exact match. Only built-in Spark functions are used.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.llm.columns import (
    broadcast_if_small,
    document_key,
    select_evaluated_once,
    lower_ascii,
    temp_column_name,
    text_or_empty,
)
from frota.llm.side_table import LookupTable
from frota.sources.scratch import staged_table

# A word is a sequence of ASCII alphanumeric or non-ASCII characters. Separators are listed
# individually because Java regex uses a lookup table for those but checks ranges sequentially.
_SEPARATOR = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)

# When estimating broadcast size, this many bytes of text count as one numeric row.
_BYTES_PER_ENTRY = 64

# Longer windows are fingerprinted on this many leading words, but still compared in full.
# Each word needs a column, and many more would generate a method too large for the JVM to compile.
_MAX_GUARANTEE_THRESHOLD = 16


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR), "")


def _words(text_column: str) -> Column:
    return _split_words(lower_ascii(text_or_empty(text_column)))


def _window_starts(items: Column, length: Column | int) -> Column:
    """Return the start index of every sliding window of ``length`` items in the array."""
    last_start = F.size(items) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def _join_words(
    words: Column, start: Column, length: Column, max_length: int
) -> Column:
    word_columns = [
        F.when(length > offset, words[start + offset]) for offset in range(max_length)
    ]
    return F.concat_ws(" ", *word_columns)


@dataclass(frozen=True)
class Winnowing:
    """Winnowing scheme over ``gram``-word n-grams, with a fingerprint in every ``guarantee`` words."""

    gram: int
    guarantee: int

    @property
    def _gram_columns(self) -> list[str]:
        """Column names for the n-grams within ``guarantee`` words of a position, plus the next one."""
        return [
            f"gram_{self.gram}_{offset}"
            for offset in range(self.guarantee - self.gram + 2)
        ]

    def grams(self, hashes: list[str]) -> dict[str, Column]:
        """Combine consecutive word hashes into the n-gram hash columns the other methods read."""
        names = enumerate(self._gram_columns)
        return {
            name: F.xxhash64(*hashes[offset : offset + self.gram])
            for offset, name in names
        }

    def minima(self) -> Column:
        """Return the minimum n-gram hash within the next ``guarantee`` words of each position."""
        *window_hashes, _ = map(F.col, self._gram_columns)
        return F.least(*window_hashes) if len(window_hashes) > 1 else window_hashes[0]

    def fingerprints(self, start: Column, n_words: Column) -> Column:
        """Return a position's fingerprint and the window starts it may cover, ``first`` to ``last``.

        A complete window is flagged ``kept`` unless the next one selects the same n-gram.
        """
        *window_hashes, next_hash = map(F.col, self._gram_columns)
        min_hash = self.minima()
        last_start = n_words - self.guarantee
        min_changes = (window_hashes[0] == min_hash) | (next_hash < min_hash)
        lookback = len(window_hashes) - F.array_position(
            F.array(*window_hashes), min_hash
        ).cast("int")
        return F.struct(
            min_hash.alias("fingerprint"),
            F.greatest(start - lookback, F.lit(0)).alias("first"),
            start.alias("last"),
            ((start == last_start) | ((start < last_start) & min_changes)).alias(
                "kept"
            ),
        )


def _with_ngram_hashes(
    df: DataFrame, words: list[Column], schemes: Iterable[Winnowing]
) -> DataFrame:
    """Add each scheme's n-gram hash columns, given the consecutive ``words`` at each position."""
    hashes = {f"hash_{offset}": F.xxhash64(word) for offset, word in enumerate(words)}
    df = df.withColumns(hashes)
    for scheme in dict.fromkeys(schemes):
        df = df.withColumns(scheme.grams(list(hashes)))
    return df


def _word_offsets(schemes: Iterable[Winnowing]) -> range:
    """Return the relative offsets of the words that the schemes hash at each position."""
    return range(max(scheme.guarantee for scheme in schemes) + 1)


def _build_winnowing_schemes(
    lengths: list[int], gram_words: int
) -> dict[int, Winnowing]:
    """Map each window length to a winnowing scheme.

    Windows that fit a full n-gram share one scheme, whose guarantee threshold comes from the
    shortest of them. Shorter windows share a second scheme and single words a third, so they do
    not make the other schemes' n-grams less selective.
    """

    def get_bucket(length: int) -> tuple[bool, bool]:
        return length >= gram_words, length > 1

    min_lengths = {
        get_bucket(length): length for length in sorted(lengths, reverse=True)
    }
    guarantees = {
        length: min(min_lengths[get_bucket(length)], _MAX_GUARANTEE_THRESHOLD)
        for length in lengths
    }
    return {
        length: Winnowing(min(gram_words, size), size)
        for length, size in guarantees.items()
    }


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark windows and their fingerprints, materialized for reuse across corpora."""

    windows: DataFrame
    fingerprints: LookupTable
    schemes: dict[int, Winnowing]


def index_benchmark(
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    gram_words: int = 5,
    id_column: str = "item_id",
    text_column: str = "text",
) -> BenchmarkIndex:
    """Index every sliding window of ``window_words`` words in each benchmark item.

    ASCII letters are lowercased. A shorter item yields one window, and a null or wordless item
    yields none. Rows with the same id form one item. ``gram_words`` only affects performance.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams need at least one word")
    words = F.col("words")
    items = select_evaluated_once(
        benchmark, F.col(id_column).alias("item"), _words(text_column).alias("words")
    )
    length = F.least(F.size(words), F.lit(window_words))
    passages = F.transform(
        _window_starts(words, length),
        lambda start: _join_words(words, start, length, window_words),
    )
    item_windows = items.filter(length > 0).select(
        "item", length.alias("length"), passages.alias("passages")
    )
    item_windows = item_windows.select(
        "item", "length", F.explode_outer("passages").alias("passage")
    )
    windows = staged_table(item_windows.distinct())

    lengths = [row[0] for row in windows.select("length").distinct().collect()]
    schemes = _build_winnowing_schemes(lengths or [window_words], gram_words)
    min_hashes = [
        F.when(F.size(words) == n, scheme.minima()) for n, scheme in schemes.items()
    ]
    tokenized = select_evaluated_once(
        windows, "length", F.split("passage", " ").alias("words")
    )
    leading_words = [F.get(words, offset) for offset in _word_offsets(schemes.values())]
    hashed = _with_ngram_hashes(tokenized, leading_words, schemes.values())
    fingerprints = hashed.select(F.coalesce(*min_hashes).alias("fingerprint"), "length")
    fingerprints = staged_table(fingerprints.distinct())
    row_bytes = F.octet_length(F.concat_ws("", "passage", F.col("item").cast("string")))
    windows = broadcast_if_small(windows, 1 + row_bytes / _BYTES_PER_ENTRY)
    return BenchmarkIndex(windows, LookupTable(fingerprints, "fingerprint"), schemes)


def _find_candidates(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return documents that match a benchmark fingerprint, with ranges of candidate window starts.

    Explodes to one row per position because Spark codegen covers column expressions but not array
    lambdas.
    """
    tokenized = select_evaluated_once(texts, "document", _words("text").alias("words"))
    tokenized = tokenized.withColumn("n_words", F.size("words"))
    schemes = dict.fromkeys(index.schemes.values())
    shifted = F.arrays_zip(
        *(F.slice("words", offset + 1, "n_words") for offset in _word_offsets(schemes))
    )
    positions = tokenized.select(
        "document", "n_words", F.posexplode(shifted).alias("start", "onwards")
    )
    hashed = _with_ngram_hashes(
        positions,
        [F.col("onwards")[str(offset)] for offset in _word_offsets(schemes)],
        schemes,
    )
    fingerprints = F.array(
        *(scheme.fingerprints(F.col("start"), F.col("n_words")) for scheme in schemes)
    )
    hits = index.fingerprints.matching(
        hashed.select("document", F.inline(fingerprints)).filter("kept")
    )
    ranges = F.collect_set(F.struct("first", "last", "length")).alias("ranges")
    return staged_table(hits.groupBy("document").agg(ranges))


def _find_window_matches(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Verify candidates and return one row per document and matched window, with its ``starts``."""
    candidate_docs = LookupTable(
        _find_candidates(texts, index), "document", F.size("ranges")
    ).matching(texts)
    candidate_docs = select_evaluated_once(
        candidate_docs, "document", "ranges", _words("text").alias("words")
    )
    words = F.col("words")
    max_length = max(index.schemes)

    def expand_hit(hit: Column) -> Column:
        starts = F.sequence(hit["first"], hit["last"])
        return F.transform(
            F.filter(starts, lambda start: start + hit["length"] <= F.size(words)),
            lambda start: F.struct(
                start.alias("start"),
                hit["length"].alias("length"),
                _join_words(words, start, hit["length"], max_length).alias("passage"),
            ),
        )

    candidate_windows = candidate_docs.select(
        "document", F.inline(F.flatten(F.transform("ranges", expand_hit)))
    )
    matches = candidate_windows.join(index.windows, "passage", "left_semi")
    grouped = matches.groupBy("document", "passage", "length")
    return staged_table(grouped.agg(F.collect_set("start").alias("starts")))


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    intervals = matches.select("document", "length", F.explode("starts").alias("start"))
    intervals = intervals.withColumn("end", F.col("start") + F.col("length"))
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn("opens", F.col("start") > prev_max_end)
    with_span_ids = intervals.withColumn("span", F.count_if("opens").over(window_spec))
    extent = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = with_span_ids.groupBy("document", "span").agg(extent.alias("extent"))
    return spans.groupBy("document").agg(
        F.sort_array(F.collect_list("extent")).alias("spans")
    )


def _texts(docs: DataFrame, key: Column, text_column: str) -> DataFrame:
    return docs.select(key.alias("document"), F.col(text_column).alias("text"))


def find_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the words covered by any matched benchmark window. ``spans`` lists their ranges
    as zero-based word offsets with an exclusive ``end``. ``item_ids`` is the sorted list of matched
    items; an item with a null id still contributes matches but is not listed.

    Texts are searched in full, and null or empty texts have no words. Each row is evaluated on its
    own text, even if its id is null or duplicated. Empty input yields empty output, and an empty
    benchmark flags nothing. Existing columns are preserved unless an output column has the same name.
    """
    key = document_key(id_column, text_column)
    match_column = temp_column_name()
    count_column = temp_column_name()
    matches = _find_window_matches(_texts(docs, key, text_column), index)
    grouped = matches.join(index.windows, "passage").groupBy("document")
    items = grouped.agg(F.sort_array(F.collect_set("item")).alias("items"))
    doc_matches = staged_table(_merge_spans(matches).join(items, "document"))
    doc_matches = doc_matches.select(
        "document", F.struct("spans", "items").alias(match_column)
    )
    doc_matches = LookupTable(
        doc_matches,
        "document",
        F.size(f"{match_column}.spans") + F.size(f"{match_column}.items"),
    )

    with_word_counts = docs.withColumn(
        count_column, F.size(_split_words(text_or_empty(text_column)))
    )
    spans = F.coalesce(F.col(match_column)["spans"], F.array())
    n_hit = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    columns = {
        "n_words": F.col(count_column).cast("bigint"),
        "spans": spans,
        "n_hit": n_hit.cast("bigint"),
        "item_ids": F.coalesce(F.col(match_column)["items"], F.array()),
        "contaminated": F.col(match_column).isNotNull(),
    }
    return (
        doc_matches.joined(with_word_counts, key, "left")
        .withColumns(columns)
        .drop(match_column, count_column)
    )


def drop_contaminated(
    docs: DataFrame,
    index: BenchmarkIndex,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    key = document_key(id_column, text_column)
    contaminated = _find_window_matches(_texts(docs, key, text_column), index).select(
        "document"
    )
    return LookupTable(contaminated.distinct(), "document").joined(
        docs, key, "left_anti"
    )
