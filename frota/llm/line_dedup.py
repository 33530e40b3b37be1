"""Removing repeated and nearly repeated lines by a deletion-neighbourhood join.

Two lines are within ``k`` edits only if deleting at most ``k`` characters from each makes them
equal (Bocek, Hunt and Stiller, 2007). So lines emit such variants as hashed keys, equal variants
meet, and the edit distance of each line to the earliest one that it met is verified. Three things
keep that linear in the corpus, and none of them loses a match:

- Equal lines are reduced to their first occurrence before anything else.
- ``k`` edits leave one of ``k + 1`` segments intact (Li, Deng, Wang and Feng, 2011). A line that
  shares no segment has no partner, so none of its variants could meet another.
- A variant's key is derived from the line's hash in constant time, however long the line is.

Only built-in functions are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.llm.columns import (
    join_by_key,
    document_key,
    select_evaluated_once,
    temp_column_name,
    text_or_empty,
)
from frota.llm.side_table import LookupTable
from frota.settings import shuffle_partitions
from frota.sources.scratch import staged_table

# Ignored at either end of a line.
_TRIM_CHARS = " \t\r"


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _explode_lines(docs: DataFrame, key: Column, text_column: str) -> DataFrame:
    """Every trimmed ``line`` that is not blank, with its ``place``, by which lines are ordered."""
    split = select_evaluated_once(
        docs,
        key.alias("document"),
        F.split(text_or_empty(text_column), "\n").alias("all"),
    )
    lines = split.select("document", F.posexplode_outer("all").alias("number", "line"))
    place = F.struct("document", "number").alias("place")
    return select_evaluated_once(
        lines, place, _trim_line(F.col("line")).alias("line")
    ).filter("line != ''")


@dataclass(frozen=True)
class _Segment:
    """Where a line would hold segment ``number`` of a partner that is ``shorter`` by so much."""

    parts: int
    number: int
    shorter: int
    shift: int

    def bound(self, side: int) -> Column:
        partner = (F.col("length") - self.shorter).cast("bigint")
        return (F.floor(partner * (self.number + side) / self.parts) + self.shift).cast(
            "int"
        )

    def key(self) -> Column:
        text = F.substring("line", self.bound(0) + 1, self.bound(1) - self.bound(0))
        return F.xxhash64(F.col("length") - self.shorter, F.lit(self.number), text)


def _build_segments(max_edits: int) -> list[_Segment]:
    """Some segment ``i`` is intact with at most ``i`` edits before it, and the rest after it."""
    return [
        _Segment(max_edits + 1, number, shorter, shift)
        for shorter in range(max_edits + 1)
        for number in range(max_edits + 1)
        for shift in range(-number, number + 1)
        if abs(shorter - shift) <= max_edits - number
    ]


def _first_occurrences(lines: DataFrame, segments: list[_Segment]) -> DataFrame:
    """One row per distinct line, without its text: its first place, length and segment keys.

    Those keys and a hash of the whole line, 128 bits or more, are what tells lines apart.
    """
    keys = [segment.key().alias(f"segment_{i}") for i, segment in enumerate(segments)]
    measured = lines.withColumn("length", F.length("line"))
    grouped = measured.groupBy(F.xxhash64("line").alias("whole"), "length", *keys)
    return staged_table(grouped.agg(F.min("place").alias("place")).drop("whole"))


def _find_candidates(firsts: DataFrame, segments: list[_Segment]) -> DataFrame:
    """The lines that share a segment with another, and the stretch that no edit need touch."""
    described = [
        F.struct(
            F.col(f"segment_{i}").alias("key"),
            F.lit(segment.shorter == segment.shift == 0).alias("own"),
            segment.bound(0).alias("start"),
            segment.bound(1).alias("end"),
        )
        for i, segment in enumerate(segments)
    ]
    keyed = firsts.select("place", F.inline(F.array(*described)))
    tallies = keyed.groupBy("key").agg(
        ((F.count("*") > 1) & F.bool_or("own")).alias("is_shared")
    )
    shared = LookupTable(staged_table(tallies.filter("is_shared").select("key")), "key")
    intact = [F.max("start").alias("intact_start"), F.min("end").alias("intact_end")]
    return staged_table(shared.matching(keyed).groupBy("place").agg(*intact))


def _generate_deletion_variants(suspects: DataFrame, max_edits: int) -> DataFrame:
    """The ``key`` of each variant, with its number of ``edits`` and how many of them ``closed`` up.

    A deleted character either closes up, as when only this line has it, or leaves a hole, as when
    the partner has another character there. A text's hash is the XOR of one term per character
    and position (Zobrist, 1970), so each deletion changes it by an amount that can be tabulated.
    """

    def term(character: Column, closed: int) -> Column:
        return F.xxhash64(character, F.col("at") - closed)

    spread = suspects.repartition(shuffle_partitions(suspects.sparkSession), "line_id")
    characters = spread.select(
        "line_id",
        "intact_start",
        "intact_end",
        F.posexplode_outer(F.split("line", "")).alias("at", "character"),
    )
    own, hole = F.col("character"), F.lit("\n")
    backwards = Window.partitionBy("line_id").orderBy(F.desc("at"))
    onwards = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing, leaving_hole = [], []
    for closed in range(max_edits):
        moved_up = F.bit_xor(term(own, closed).bitwiseXOR(term(own, closed + 1))).over(
            onwards
        )
        closing.append(moved_up.bitwiseXOR(term(own, closed + 1)))
        leaving_hole.append(term(own, closed).bitwiseXOR(term(hole, closed)))
    changes = {"closing": F.array(*closing), "leaving_hole": F.array(*leaving_hole)}
    deletions = characters.withColumns(changes).filter(
        "at < intact_start OR at >= intact_end"
    )

    whole = characters.groupBy("line_id").agg(F.bit_xor(term(own, 0)).alias("key"))
    levels = [
        whole.withColumns({"closed": F.lit(0), "last": F.lit(-1), "edits": F.lit(0)})
    ]
    key, closed = F.col("key"), F.col("closed")
    either_way = [
        F.struct(
            key.bitwiseXOR(F.col(way)[closed]).alias("key"),
            (closed + more).alias("closed"),
        )
        for way, more in (("closing", 1), ("leaving_hole", 0))
    ]
    for edits in range(1, max_edits + 1):
        further = levels[-1].join(deletions, "line_id").filter("at > last")
        step = [F.col("at").alias("last"), F.lit(edits).alias("edits")]
        levels.append(further.select("line_id", F.inline(F.array(*either_way)), *step))
    return reduce(DataFrame.unionByName, levels).drop("last")


def _pair_with_earliest_match(
    variants: DataFrame, suspects: DataFrame, max_edits: int
) -> DataFrame:
    """Pair each line with the earliest line per shared variant, rather than with all of them.

    Lines with the same variant differ by its holes and by what each of them closed up. As they are
    distinct, their number is bounded by their length and the alphabet, whatever the corpus's size.
    """
    placed = variants.join(suspects.select("line_id", "place"), "line_id").drop(
        "line_id"
    )
    same_variant = Window.partitionBy("key")
    earliest = [
        F.min(F.when(F.col("closed") <= spare, F.col("place"))).over(same_variant)
        for spare in range(max_edits + 1)
    ]
    partner = F.array(*earliest)[max_edits - F.col("edits")].alias("partner")
    return placed.select("place", partner).filter("partner < place").distinct()


def _strip_common_prefix_and_reverse(pairs: DataFrame) -> DataFrame:
    """Cut off what ``a`` and ``b`` start with, found by bisection, and reverse the rest."""

    def longer(size: Column, step: Column) -> Column:
        within = size + step <= F.least(F.octet_length("a"), F.octet_length("b"))
        same = F.left("a", size + step) == F.left("b", size + step)
        return F.when(within & same, size + step).otherwise(size)

    common = F.aggregate(F.lit([2**bit for bit in range(30, -1, -1)]), F.lit(0), longer)
    rest = {side: F.reverse(F.substr(side, F.col("common") + 1)) for side in "ab"}
    return select_evaluated_once(
        pairs, "place", "a", "b", common.alias("common")
    ).withColumns(rest)


def _find_near_duplicate_lines(
    lines: DataFrame, firsts: DataFrame, max_edits: int
) -> DataFrame:
    """The places of the distinct lines that are within ``max_edits`` of an earlier one."""
    wanted = LookupTable(_find_candidates(firsts, _build_segments(max_edits)), "place")
    suspects = wanted.matching(lines).distinct()
    suspects = staged_table(
        suspects.withColumn("line_id", F.monotonically_increasing_id())
    )
    pairs = _pair_with_earliest_match(
        _generate_deletion_variants(suspects, max_edits), suspects, max_edits
    )
    pairs = pairs.join(suspects.select("place", F.col("line").alias("a")), "place")
    pairs = pairs.join(suspects.selectExpr("place AS partner", "line AS b"), "partner")
    # The distance takes quadratic time, so it gets only the stretch in which the lines differ.
    differing = _strip_common_prefix_and_reverse(
        _strip_common_prefix_and_reverse(pairs)
    )
    return differing.filter(F.levenshtein("a", "b", max_edits) >= 0).select("place")


def _remove_duplicate_lines(
    docs: DataFrame,
    count_names: tuple[str, str],
    max_edits: int,
    min_fuzzy_length: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """The rows with their texts shortened, and their numbers of lines and of removed lines."""
    if max_edits < 0 or min_fuzzy_length <= 2 * max_edits:
        raise ValueError(
            "max_edits must be at least 0, and under half of min_fuzzy_length"
        )
    key = document_key(id_column, text_column)
    numbers = temp_column_name()
    parts = temp_column_name()
    lines = _explode_lines(docs, key, text_column)
    kept = firsts = _first_occurrences(lines, _build_segments(max_edits))
    if max_edits:
        long_enough = firsts.filter(F.col("length") >= min_fuzzy_length)
        repeats = staged_table(
            _find_near_duplicate_lines(lines, long_enough, max_edits)
        )
        kept = LookupTable(repeats, "place").joined(firsts, F.col("place"), "left_anti")
    kept = kept.groupBy("place.document").agg(
        F.collect_list("place.number").alias(numbers)
    )

    marked = join_by_key(docs, key, kept, "document", "left")
    marked = marked.withColumn(parts, F.split(text_or_empty(text_column), "\n"))
    every = F.col(parts)
    staying = F.coalesce(numbers, F.array())
    blank = F.array_compact(
        F.transform(every, lambda line, at: F.when(_trim_line(line) == "", at))
    )
    rest = F.transform(F.sort_array(F.concat(staying, blank)), lambda at: every[at])
    n_lines = (F.size(every) - F.size(blank)).cast("bigint")
    columns = {
        text_column: F.when(F.col(text_column).isNotNull(), F.array_join(rest, "\n")),
        count_names[0]: n_lines,
        count_names[1]: n_lines - F.size(staying),
    }
    return marked.withColumns(columns).drop(numbers, parts)


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_fuzzy_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove from the texts every line that repeats an earlier one; add ``n_lines``, ``n_removed``.

    Lines end at line feeds and are compared without blanks, tabs and carriage returns at their
    ends. A line goes if any earlier line of the input, in the order of id and line number, is
    equal to it, or is within ``max_edits`` inserted, deleted or replaced characters while both
    have at least ``min_fuzzy_length`` characters. Blank lines stay and are not counted. Lines of
    any length are compared whole; one of ``n`` characters has in the order of ``n ** max_edits``
    variants, so more than one edit is for corpora of short lines.

    Every row is returned. A null text stays null, and like an empty one it has no lines. Rows
    without an id come last. Rows that share an id are ordered by a hash of their text, and if
    that is equal too they are one document and get the same result. No rows give no rows. Other
    columns are kept, unless they are named like a new one.
    """
    counts = ("n_lines", "n_removed")
    return _remove_duplicate_lines(
        docs, counts, max_edits, min_fuzzy_length, id_column, text_column
    )


def drop_duplicate_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_fuzzy_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``dedup_lines``, but without new columns, and without the rows that lost every line."""
    lines, removed = counts = temp_column_name(), temp_column_name()
    shortened = _remove_duplicate_lines(
        docs, counts, max_edits, min_fuzzy_length, id_column, text_column
    )
    return shortened.filter(f"{removed} < {lines} OR {lines} = 0").drop(*counts)
