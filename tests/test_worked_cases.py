"""Small test cases with hand-computed expected results."""

import json
from datetime import date

from frota.plans import facts, insurance, legacy, price_service, prices, theft_pages
from frota.plans import theft as theft_jobs
from tests.odd_rows import price_row, quote_row, theft_row
from tests.support import assert_same_rows, parse_timestamp, write_tables


def test_html_cells_expand_to_full_colspan(spark, tmp_path):
    def write_page(span):
        header = f"<tr><th colspan={span}>Modelo<th>Índice %<th>Sinistros"
        row = f"<tr><td>FIAT UNO<td colspan={span - 1}>note<td colspan=2>1,5"
        page = {"page_id": 1, "url": "u", "html": f"<table>{header}{row}</table>"}
        return write_tables(tmp_path / str(span), risk_pages=[page])

    rows = (
        theft_pages.html_table_cells(spark, write_page(1500))
        .orderBy("row_no")
        .collect()
    )
    assert rows[1]["cells"] == ["FIAT UNO", *["note"] * 1499, "1,5", "1,5"]
    audit = theft_pages.page_layout_audit(spark, write_page(1500)).first()
    assert (len(audit["headers"]), audit["index_pos"]) == (1502, 1501)
    theft_df = theft_pages.theft_extract(spark, write_page(10**12))
    assert_same_rows(theft_df, [(1, "FIAT", "UNO", 1.5, None, 1.5, None)])


def test_near_equal_price_changes_rank_as_ties(spark, tmp_path):
    new_prices = {
        "a": "1.000.099.999.994",
        "b": "1.000.100.000.000",
        "c": "1.000.100.000.030",
    }
    rows = [price_row("Fiat", model, price) for model, price in new_prices.items()]
    rows += [
        price_row("Fiat", model, "1.000.000.000.000", "julho de 2025")
        for model in new_prices
    ]
    top_movers_df = prices.top_price_movers(
        spark, write_tables(tmp_path, raw_fipe=rows), count=2
    )
    assert_same_rows(
        top_movers_df.select("place", "chave_join"), [(1, "fiat_c"), (2, "fiat_a")]
    )


def test_response_without_model_list_is_reported_as_missing(spark, tmp_path):
    def make_response(endpoint, body, brand=None, status=200):
        request = {"crawl_id": 1, "edition": 7, "vehicle_type": 1, "brand_code": brand}
        return request | {
            "endpoint": endpoint,
            "status": status,
            "body": json.dumps(body),
        }

    payloads = [
        ("a", {"Modelos": []}),
        ("a", {"erro": "x"}),
        ("b", None),
        ("c", {}),
        ("d", []),
    ]
    rows = [
        make_response(price_service.EDITIONS_ENDPOINT, [{"Codigo": 7}]),
        make_response(
            price_service.BRANDS_ENDPOINT, [{"Value": brand} for brand in "abcdefg"]
        ),
        *(
            make_response(price_service.MODELS_ENDPOINT, body, brand)
            for brand, body in payloads
        ),
        make_response(price_service.MODELS_ENDPOINT, {"Modelos": []}, "e"),
        make_response(price_service.MODELS_ENDPOINT, {"Modelos": []}, "f", status=500),
    ]
    responses = [
        row | {"response_id": response_id} for response_id, row in enumerate(rows)
    ]
    source = write_tables(tmp_path, api_responses=responses)
    missing_df = price_service.missing_list_requests(spark, source)
    expected = [("a", 2, "no_list"), *((brand, 1, "no_list") for brand in "bcd")]
    expected += [("f", 1, "failed"), ("g", 0, "never_asked")]
    assert_same_rows(missing_df.select("brand_code", "attempts", "reason"), expected)


def test_undated_theft_rows_fall_back_to_ingestion_time(spark, tmp_path):
    loads = [
        {"data_extracao": None, "data_ingestao": parse_timestamp(f"2025-0{n}-15")}
        for n in range(1, 7)
    ]
    rows = [
        theft_row(figures=(float(n), 100, 1)) | load
        for n, load in enumerate(loads, start=1)
    ]
    source = write_tables(tmp_path, raw_susep=rows)
    monthly_df = facts.theft_facts(spark, source).select(
        "theft_month", "indice_roubo_pct"
    )
    assert_same_rows(monthly_df, [(date(2025, n, 1), float(n)) for n in range(1, 7)])
    trends_df = theft_jobs.theft_trends(spark, source).select("observations", "trend")
    assert_same_rows(trends_df, [(6, "rising")])


def test_migration_impact_reports_march_rows_missing_from_legacy_table(spark, tmp_path):
    rows = [
        price_row(month="fevereiro de 2025"),
        *[price_row(month="março de 2025")] * 3,
    ]
    source = write_tables(tmp_path, raw_fipe=rows, raw_susep=[theft_row()])
    impact_df = legacy.migration_impact(spark, source)
    assert_same_rows(impact_df, [("desconhecido", None, 1, 0), (None, "baixo", 3, 0)])


def test_repeated_premium_outliers_are_still_detected(either, tmp_path):
    premiums = [*range(91, 110), 10_000, 10_000, 10_000, 1]
    rows = [
        quote_row(valor_seguro=str(p)) | {"oferta_id": n}
        for n, p in enumerate(premiums)
    ]
    source = write_tables(tmp_path, raw_seguros=rows + rows[19:20] * 30)
    outliers_df = insurance.premium_outliers(either, source).select(
        "oferta_id", "usual_premium"
    )
    assert_same_rows(outliers_df, [(offer_id, 101.0) for offer_id in (19, 20, 21, 22)])


def test_coverage_summary_ignores_non_string_types(spark, tmp_path):
    entries = [
        {"tipo": coverage_type, "limite": 5}
        for coverage_type in (" Roubo", 7, True, {"k": 1}, None, "7")
    ]
    source = write_tables(
        tmp_path, raw_seguros=[quote_row() | {"coberturas": json.dumps(entries)}]
    )
    summary_df = insurance.coverage_summary(spark, source).select("tipo", "entries")
    assert_same_rows(summary_df, [("roubo", 1), ("7", 1)])
