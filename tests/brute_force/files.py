"""Reference implementations of the CSV ingestion jobs, using Python's ``csv`` module."""

import csv
import io
import re
from datetime import datetime

from frota.schemas import BIGINT, DOUBLE, INSTANT, TEXT
from tests.support import read_rows

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?"
_PARSERS = {
    TEXT: ("(?s).+", str),
    BIGINT: (r"-?\d+(\.0*)?", lambda text: int(float(text))),
    DOUBLE: (r"-?\d+(\.\d+)?", float),
    INSTANT: (_TIMESTAMP_PATTERN, datetime.fromisoformat),
}


def parse_csv(text):
    """Return the lowercased header, the valid records and the number of malformed records.

    A record is malformed if its field count differs from the header's.
    """
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *records = list(filter(None, reader)) or [[]]
    valid_records = [record for record in records if len(record) == len(header)]
    return (
        [name.lower() for name in header],
        valid_records,
        len(records) - len(valid_records),
    )


def _cast_value(text, kind):
    pattern, parse = _PARSERS[kind]
    try:
        return parse(text) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def filter_feed_files(files, feed):
    return [
        f for f in files if re.fullmatch(rf"raw/{feed.name}/.*\.csv", f["file_path"])
    ]


def base_name(file):
    return file["file_path"].rpartition("/")[2]


def load(files, feed):
    rows = []
    for file in filter_feed_files(files, feed):
        header, valid_records, _ = parse_csv(file["file_text"])
        lineage = {
            "origem_arquivo": base_name(file),
            "data_ingestao": file["modified_at"],
        }
        for record in valid_records:
            raw_values = dict(zip(reversed(header), reversed(record), strict=True))
            row = {
                field.name: _cast_value(
                    raw_values.get(field.name.removeprefix("col_"), ""), field.dataType
                )
                for field in feed.schema
            }
            rows.append(row | lineage)
    return rows


def load_latest_snapshot(files, feed, prefix=""):
    matching_files = [
        file
        for file in filter_feed_files(files, feed)
        if base_name(file).startswith(prefix)
    ]
    latest_file = max(
        matching_files, key=lambda file: (file["modified_at"], file["file_path"])
    )
    return load(
        [file for file in matching_files if base_name(file) == base_name(latest_file)],
        feed,
    )


def csv_schema_inference(source):
    patterns = {
        "empty": "",
        "bigint": r"-?\d+",
        "double": r"-?\d+(\.\d+)?",
        "timestamp": _TIMESTAMP_PATTERN,
    }
    for file in read_rows(source, "landed_files"):
        header, valid_records, num_malformed = parse_csv(
            file["file_text"] * file["file_path"].endswith(".csv")
        )
        for index, name in enumerate(header):
            values = [record[index] for record in valid_records if record[index]]
            matching_types = (
                k for k in patterns if all(re.fullmatch(patterns[k], v) for v in values)
            )
            counts = (
                len(valid_records),
                num_malformed,
                len(valid_records) - len(values),
            )
            yield file["file_path"], index + 1, name, next(
                matching_types, "string"
            ), *counts


def detect_schema_drift(source):
    text_types = {"empty", "bigint", "double", "timestamp", "string"}
    numeric_types = {"empty", "bigint", "double"}
    metric_columns = (
        "indice_roubo_percentual",
        "veiculos_expostos",
        "numero_sinistros",
    )
    quote_columns = ("modelo", "seguradora", "valor_seguro", "franquia", "observacao")
    allowed_types = {
        "fipe": dict.fromkeys(
            ("marca", "modelo", "combustivel", "valor", "data_consulta"), text_types
        )
        | {"ano": numeric_types},
        "susep": {
            "marca": text_types,
            "modelo_susep": text_types,
            "data_extracao": {"empty", "timestamp"},
        }
        | dict.fromkeys(metric_columns, numeric_types),
        "seguros": dict.fromkeys(quote_columns, text_types),
    }
    columns = list(csv_schema_inference(source))
    for file in read_rows(source, "landed_files"):
        if feed_match := re.fullmatch(
            r"raw/(fipe|susep|seguros)/.*\.csv", path := file["file_path"]
        ):
            header, valid_records, num_malformed = parse_csv(file["file_text"])
            types = [column[3] for column in columns if column[0] == path]
            is_dump = feed_match[1] == "susep" and "0" in header
            expected = (
                dict.fromkeys("0123", text_types)
                if is_dump
                else allowed_types[feed_match[1]]
            )
            type_mismatches = {
                n
                for n in expected
                if n in header and types[header.index(n)] not in expected[n]
            }
            drift = list(
                map(
                    sorted,
                    (
                        expected.keys() - header,
                        header - expected.keys(),
                        type_mismatches,
                    ),
                )
            )
            status = "drift" if any(drift) else "malformed" if num_malformed else "ok"
            status = status if valid_records or num_malformed else "empty"
            yield path, feed_match[1], header, types, len(
                valid_records
            ), num_malformed, *drift, status
