"""Brute-force reference for price extraction, using nested loops over parsed JSON."""

import json
import re
from collections import defaultdict
from itertools import product

from tests.support import read_rows

_REQUEST_CODE_COLUMNS = (
    "edition",
    "vehicle_type",
    "brand_code",
    "model_code",
    "model_year",
    "fuel_code",
)
_PRICE_ENDPOINT = "ConsultarValorComTodosParametros"


def _classify_response(row):
    if row["status"] != 200:
        return "http_error"
    if not (row["body"] or "").strip():
        return "blank_body"
    try:
        json.loads(row["body"], parse_constant=int)
    except ValueError:
        return "invalid_json"
    return "accepted"


def _get_typed_field(value, name, kind):
    field_value = value.get(name) if isinstance(value, dict) else None
    return field_value if isinstance(field_value, kind) else None


def _list_or_empty(value):
    return value if isinstance(value, list) else []


def _last_accepted(responses):
    accepted = (row for row in responses if _classify_response(row) == "accepted")
    return max(accepted, key=lambda row: row["response_id"], default=None)


def _parse_accepted_body(responses):
    latest = _last_accepted(responses)
    return latest and json.loads(latest["body"])


def _parse_entries(value):
    for position, entry in enumerate(_list_or_empty(value), 1):
        if (code := _get_typed_field(entry, "Value", int | str)) is not None:
            yield position, str(code), _get_typed_field(entry, "Label", str)


def _group_responses(source, *columns):
    groups = defaultdict(list)
    for row in sorted(
        read_rows(source, "api_responses"), key=lambda row: row["response_id"]
    ):
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def _group_by_request(source):
    return _group_responses(source, "crawl_id", "endpoint", *_REQUEST_CODE_COLUMNS)


def response_audit(source):
    return [
        (
            row["response_id"],
            *request[:2],
            _classify_response(row),
            attempt,
            row is _last_accepted(rows),
        )
        for request, rows in _group_by_request(source).items()
        for attempt, row in enumerate(rows, 1)
    ]


def crawl_progress(source):
    requests = _group_by_request(source)
    for key, rows in _group_responses(source, "crawl_id", "endpoint").items():
        request_attempts = [
            attempts for request, attempts in requests.items() if request[:2] == key
        ]
        n_answered = sum(
            _last_accepted(attempts) is not None for attempts in request_attempts
        )
        n_retried = sum(len(attempts) > 1 for attempts in request_attempts)
        rejected_pct = (
            100 * sum(_classify_response(row) != "accepted" for row in rows) / len(rows)
        )
        fetch_times = [row["fetched_at"] for row in rows]
        duration = (max(fetch_times) - min(fetch_times)).total_seconds()
        yield *key, len(request_attempts), n_answered, n_retried, len(
            rows
        ), rejected_pct, duration


def edition_pick(source):
    for (crawl_id,), rows in _group_responses(source, "crawl_id").items():
        entries = _list_or_empty(
            _parse_accepted_body(
                r for r in rows if r["endpoint"] == "ConsultarTabelaDeReferencia"
            )
        )
        edition, previous_edition = (
            _get_typed_field(entry, "Codigo", int)
            for entry in [*entries, None, None][:2]
        )
        n_car_responses = sum(
            (row["edition"], row["vehicle_type"]) == (edition, 1) for row in rows
        )
        yield crawl_id, edition, previous_edition, len(rows), (
            0 if edition is None else n_car_responses
        )


def _walk_catalog(requests, crawl_id, edition, kind):
    def get_body(endpoint, brand_code=None, model_code=None):
        return _parse_accepted_body(
            requests[
                crawl_id, endpoint, edition, kind, brand_code, model_code, None, None
            ]
        )

    for brand_pos, brand_code, brand_name in _parse_entries(
        None if edition is None else get_body("ConsultarMarcas")
    ):
        models = _get_typed_field(
            get_body("ConsultarModelos", brand_code), "Modelos", list
        )
        for model_pos, model_code, model_name in _parse_entries(models):
            for year_pos, year_fuel_code, _ in _parse_entries(
                get_body("ConsultarAnoModelo", brand_code, model_code)
            ):
                if re.fullmatch("[0-9]{1,9}-[0-9]{1,9}", year_fuel_code):
                    entry_key = (crawl_id, edition, brand_pos, model_pos, year_pos)
                    yield *entry_key, brand_code, brand_name, model_code, model_name, *map(
                        int, year_fuel_code.split("-")
                    )


def catalog_flatten(source):
    requests = _group_by_request(source)
    for crawl_id, edition, *_ in edition_pick(source):
        yield from _walk_catalog(requests, crawl_id, edition, 1)


def _extract_prices(requests, catalog, kind):
    for (
        crawl_id,
        edition,
        *positions,
        brand_code,
        brand_name,
        model_code,
        model_name,
        year,
        fuel_code,
    ) in catalog:
        body = _parse_accepted_body(
            requests[
                crawl_id,
                _PRICE_ENDPOINT,
                edition,
                kind,
                brand_code,
                model_code,
                year,
                fuel_code,
            ]
        )
        if body and isinstance(body, dict):
            text_fields = map(body.get, ("Combustivel", "Valor", "MesReferencia"))
            yield crawl_id, positions, (
                brand_name,
                model_name,
                _get_typed_field(body, "AnoModelo", int),
                *text_fields,
            )


def _get_catalog_prices(source):
    return _extract_prices(_group_by_request(source), catalog_flatten(source), 1)


def price_extract_by_type(source):
    requests = _group_by_request(source)
    vehicle_types = {request[3] for request in requests} - {None}
    for crawl_id, *editions, _, _ in edition_pick(source):
        for edition, vehicle_type in product(set(editions) - {None}, vehicle_types):
            for _, positions, row in _extract_prices(
                requests,
                _walk_catalog(requests, crawl_id, edition, vehicle_type),
                vehicle_type,
            ):
                yield crawl_id, edition, vehicle_type, *positions, *row


def price_extract(source):
    return [(crawl_id, *row) for crawl_id, _, row in _get_catalog_prices(source)]


def capped_price_extract(source):
    return [
        (crawl_id, brand_pos, model_pos, *row)
        for crawl_id, (brand_pos, model_pos, year_pos), row in _get_catalog_prices(
            source
        )
        if brand_pos <= 90 and model_pos <= 20 and year_pos == 1
    ]


def missing_price_requests(source):
    requests = _group_by_request(source)
    for crawl_id, edition, *codes in {
        (*r[:2], r[5], r[7], *r[9:]) for r in catalog_flatten(source)
    }:
        attempts = requests[crawl_id, _PRICE_ENDPOINT, edition, 1, *codes]
        if _get_typed_field(_parse_accepted_body(attempts), "Valor", object) is None:
            reason = (
                "no_price"
                if _last_accepted(attempts)
                else "failed" if attempts else "never_asked"
            )
            yield crawl_id, edition, *codes, len(attempts), reason


def missing_list_requests(source):
    requests = _group_by_request(source)
    missing = set()
    endpoints = ("ConsultarMarcas", "ConsultarModelos", "ConsultarAnoModelo")

    def collect_missing(crawl_id, edition, *codes):
        endpoint = endpoints[len(codes)]
        padded_codes = [*codes, None, None][:2]
        attempts = requests[crawl_id, endpoint, edition, 1, *padded_codes, None, None]
        entries = (
            _get_typed_field(_parse_accepted_body(attempts), "Modelos", list)
            if len(codes) == 1
            else _parse_accepted_body(attempts)
        )
        if not isinstance(entries, list):
            reason = (
                "no_list"
                if _last_accepted(attempts)
                else "failed" if attempts else "never_asked"
            )
            missing.add(
                (endpoint, crawl_id, edition, *padded_codes, len(attempts), reason)
            )
        for _, code, _ in _parse_entries(entries if len(codes) < 2 else None):
            collect_missing(crawl_id, edition, *codes, code)

    for crawl_id, edition, *_ in edition_pick(source):
        if edition is not None:
            collect_missing(crawl_id, edition)
    return missing
