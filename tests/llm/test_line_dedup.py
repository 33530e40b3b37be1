import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from frota.llm import jobs
from frota.llm.line_dedup import dedup_lines
from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_words,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, records

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or not max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    edit_offsets = [
        (prefix_len + 1, prefix_len + 1),
        (prefix_len + 1, prefix_len),
        (prefix_len, prefix_len + 1),
    ]
    return any(
        is_within_edit_distance(a[i:], b[j:], max_edits - 1) for i, j in edit_offsets
    )


def brute_force_dedup(docs, max_edits=1, min_fuzzy_length=20):
    """Deduplicate lines by comparing each with all earlier lines of a similar length."""
    seen_by_length = defaultdict(set)

    def is_new(line: str) -> bool:
        lengths = range(
            max(len(line) - max_edits, min_fuzzy_length), len(line) + max_edits + 1
        )
        candidates = (
            other
            for n in lengths
            for other in seen_by_length[n]
            if len(line) >= min_fuzzy_length
        )
        is_duplicate = line in seen_by_length[len(line)] or any(
            is_within_edit_distance(line, other, max_edits) for other in candidates
        )
        seen_by_length[len(line)].add(line)
        return not is_duplicate

    for doc_id, text in sorted(docs):
        lines = [(line, line.strip(" \t\r")) for line in text.split("\n")]
        retained_lines = [
            line for line, trimmed in lines if not trimmed or is_new(trimmed)
        ]
        yield doc_id, "\n".join(retained_lines), sum(bool(t) for _, t in lines), len(
            lines
        ) - len(retained_lines)


def test_job_matches_brute_force(spark, data_dir):
    source = str(data_dir / "sf0.001")
    docs = [(row["doc_id"], row["text"]) for row in read_rows(source, "documents")]
    assert_same_rows(jobs.unique_lines(spark, source), list(brute_force_dedup(docs)))


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_fuzzy_dedup_matches_brute_force(spark, edits):
    rng, alphabet = random.Random(edits), "abcé😀"
    lines = ["".join(rng.choices(alphabet, k=rng.randint(5, 16))) for _ in range(120)]
    for line in lines * 3:
        for _ in range(rng.randint(edits - 1, edits + 2)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    docs = [(-pos, "\n".join(lines[pos : pos + 6])) for pos in range(0, len(lines), 6)]
    actual_df = dedup_lines(
        create_documents_df(spark, docs), max_edits=edits, min_fuzzy_length=7
    )
    assert_same_rows(actual_df, list(brute_force_dedup(docs, edits, 7)))


def test_edge_case_rows(either):
    long_line = " ".join(generate_words(1, 15_000))
    footer = "Copyright 2024 by a made-up company"
    edited_footer = footer.replace("2024", "2025")
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, f"Yes.\n\n{footer}\n \nYes.\nYet.\n", f"Yes.\n\n{footer}\n \nYet.\n", 4, 1),
        (4, f"  {edited_footer}\r\nown", "own", 2, 1),
        *[(5, edited_footer.replace("by", "my"), "", 1, 1)] * 3,
        (6, footer.replace("2024", "2204"), footer.replace("2024", "2204"), 1, 0),
        (7, long_line, long_line, 1, 0),
        (
            8,
            f"{long_line[:60_000]}!{long_line[60_000:]}\n{long_line}!?",
            f"{long_line}!?",
            2,
            1,
        ),
        (9, "twice\nown", "twice", 2, 1),
        (9, "twice\nown", "twice", 2, 1),
        (9, "same id", "same id", 1, 0),
        (None, "twice\nnameless", "nameless", 2, 1),
        *((doc_id, footer, "", 1, 1) for doc_id in range(10, 60)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(either, [case[:2] for case in cases]), "n_lines"
    )
    rows = records(dedup_lines(docs_df))
    assert preserves_conflicting_columns(rows)
    actual = [[row[name] for name in RESULT_COLUMNS] for row in rows]
    assert_same_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in cases])


def test_empty_input(spark):
    assert dedup_lines(documents_from_texts(spark, [])).collect() == []
