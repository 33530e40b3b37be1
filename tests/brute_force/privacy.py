"""Reference implementation of PII detection and redaction using Python's re module."""

import re
from collections import defaultdict

from frota.schemas import INPUT_TABLES, TEXT
from tests.support import run_reference_sql, read_rows, records

_PII_REGEXES = {
    "cpf": r"[0-9]{11}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}",
    "placa": "[A-Za-z]{3}-?[0-9][A-Za-z0-9][0-9]{2}",
}
PATTERNS = {
    name: re.compile(f"(?<![A-Za-z0-9])(?:{regex})(?![A-Za-z0-9])")
    for name, regex in _PII_REGEXES.items()
}


def redact(text):
    return text and PATTERNS["placa"].sub("[PLACA]", PATTERNS["cpf"].sub("[CPF]", text))


def scan_sensitive(source):
    for table in ("raw_seguros", "run_log"):
        rows = read_rows(source, table)
        for column in (
            field.name for field in INPUT_TABLES[table] if field.dataType == TEXT
        ):
            for name, pattern in PATTERNS.items():
                match_counts = [len(pattern.findall(row[column] or "")) for row in rows]
                yield table, column, name, sum(map(bool, match_counts)), sum(
                    match_counts
                )


def failure_causes(source):
    runs_by_cause = defaultdict(list)
    for run in records(run_reference_sql(source, "run_states")):
        if run["run_state"] == "error":
            message = redact(run["error_message"])
            runs_by_cause[
                message and " ".join(re.sub("[0-9]+", "#", message).split())
            ].append(run)
    for cause, runs in runs_by_cause.items():
        start_times = [run["started_at"] for run in runs]
        yield cause, len(runs), len({run["job"] for run in runs}), min(
            start_times
        ), max(start_times)
