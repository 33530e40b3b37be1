"""End-to-end pipeline tests: the gold table, full refreshes, restarts and the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frota import cli
from frota.jobs import JOBS
from frota.plans import (
    backfill,
    crosswalk,
    gold,
    matching,
    price_service,
    refresh,
    silver,
    theft_pages,
)
from frota.plans.bronze import PRICES, QUOTES, THEFT
from frota.schemas import PRICE_SNAPSHOT, THEFT_SNAPSHOT
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.tables import read_table
from tests.brute_force import files, pages
from tests.brute_force import matching as slow_matching
from tests.brute_force import price_service as slow_service
from tests.odd_rows import file_row, price_row, quote_row, theft_row
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    run_reference_sql,
    write_landing_files,
    logged_statuses,
    read_rows,
    records,
    write_tables,
)


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "source",
        raw_fipe=[
            price_row(),
            price_row(valor="R$ 41.000,00", month="julho de 2025"),
            price_row("Citroën", "C3", "R$ 60.000,00"),
            price_row("BMW", "320i", "R$ 0,00"),
            price_row("Ford", "Ka", "n/d"),
            price_row("Ford", "Ka", "R$ 35.000,00", "março de 2025"),
        ],
        raw_susep=[
            theft_row(figures=(3.0, 1000, 30), extracted="2025-07-15"),
            theft_row(),
            theft_row("CITROEN", "C3", (None, 500, 40)),
        ],
        raw_seguros=[
            quote_row("Uno", "A", "100", "2.000"),
            quote_row("Uno", "B", "200", "3.000"),
            quote_row("Uno", "B", "300", None),
            quote_row("320i", "A", "900", "9.000"),
        ],
    )


def build_expected_bronze(source: str, output_dir: Path) -> str:
    """Build the expected bronze tables of a full refresh using brute-force extracts and loads."""
    landed_files = read_rows(source, "landed_files")

    def simulate_csv_load(rows, schema):
        csv_rows = (
            [None if value == "" else value for value in row[1:]] for row in rows
        )
        lineage = {"data_ingestao": parse_timestamp("2025-12-01")}
        return [dict(zip(schema.names, row, strict=True)) | lineage for row in csv_rows]

    price_rows = simulate_csv_load(slow_service.price_extract(source), PRICE_SNAPSHOT)
    theft_rows = simulate_csv_load(pages.theft_extract(source), THEFT_SNAPSHOT)
    return write_tables(
        output_dir,
        raw_fipe=files.load(landed_files, PRICES) + price_rows,
        raw_susep=files.load(landed_files, THEFT) + theft_rows,
        raw_seguros=files.load(landed_files, QUOTES),
    )


def build_expected_gold(source: str, bronze_dir: Path):
    return run_reference_sql(build_expected_bronze(source, bronze_dir), "vehicle_360")


def test_gold_matches_hand_computed_values(spark, source, lake):
    metrics_df = gold.vehicle_360(spark, source, lake).select(
        "chave_join",
        "valor_fipe",
        "sinistro_rate_pct",
        "qtd_seguradoras",
        "premio_mensal_dp",
        "franquia_media",
        "premio_anual_vs_valor_pct",
        "risco_bucket",
    )
    expected = [
        ("fiat_uno", 40000.0, 1.5, 2, 100.0, 2500.0, 6.0, "baixo"),
        ("citroen_c3", 60000.0, 8.0, None, None, None, None, "muito alto"),
        ("bmw_320i", 0.0, None, 1, None, 9000.0, None, "desconhecido"),
    ]
    assert_same_rows(metrics_df, expected)
    assert logged_statuses(lake) == [("vehicle_360", "SUCCESS")]


def test_latest_month_without_prices_empties_gold_but_not_current_view(
    either, tmp_path
):
    source = write_tables(
        tmp_path, raw_fipe=[price_row(), price_row(valor=None, month="maio de 2026")]
    )
    assert gold.vehicle_360(either, source).isEmpty()
    assert gold.current_vehicles(either, source).first()["fipe_data_ref"] == date(
        2025, 8, 1
    )


def test_full_refresh_builds_all_layers_and_is_rerunnable(
    spark, odd_tables, lake, tmp_path
):
    landing = write_landing_files(
        tmp_path / "landing", read_rows(odd_tables, "landed_files")
    )
    expected = build_expected_gold(odd_tables, tmp_path / "expected")
    for run_time in (DEFAULT_RUN_TIME, parse_timestamp("2025-12-02")):
        gold_df = refresh.full_refresh(spark, odd_tables, lake, run_time, landing)
        timestamp_map = {parse_timestamp("2025-12-01"): run_time.replace(tzinfo=None)}
        rows = [
            [timestamp_map.get(value, value) for value in row.values()]
            for row in records(expected)
        ]
        assert_same_rows(gold_df, rows)

    assert [status for _, status in logged_statuses(lake)] == ["SUCCESS"] * 18
    assert (
        len(list(Path(PRICES.folder(landing), refresh.EXTRACTED).glob("fipe_*.csv")))
        == 2
    )
    reasons_by_table = {
        price_service.REJECTED_RESPONSES: {"http_error", "blank_body", "invalid_json"},
        price_service.STOPPED_CRAWLS: {"no_edition"},
        theft_pages.REJECTED_PAGES: {"no_table", "missing_column"},
    }
    for table, expected_reasons in reasons_by_table.items():
        assert {row["reason"] for row in lake.read(table).collect()} == expected_reasons


def test_full_refresh_stops_after_failed_stage(spark, lake, tmp_path):
    source = write_landing_files(
        Path(write_tables(tmp_path)), [file_row("fipe/a.csv", "marca\nFiat")]
    )
    with pytest.raises(FileNotFoundError, match="raw/seguros"):
        refresh.full_refresh(spark, source, lake)
    assert logged_statuses(lake)[-1] == ("bronze_quote_load", "FAILED")
    assert not lake.exists(silver.SILVER_PRICES)


def test_interrupted_refresh_resumes_from_failed_stage(
    spark, source, lake, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(refresh, "sleep", retry_delays.append)
    prices_df, theft_df, quotes_df = (
        read_table(spark, source, name) for name in refresh.BRONZE_TABLES
    )
    failing_df = quotes_df.withColumn(
        "oferta_id", F.raise_error("made-up fault").cast("bigint")
    )
    stages = refresh.build_layer_stages(
        lake, prices_df, theft_df, failing_df, DEFAULT_RUN_TIME
    )
    failed_report_df = refresh.build_stage_report(
        lake, refresh.run_stages(lake, stages)
    )
    expected = [
        ("success", 1, 6),
        ("success", 1, 2),
        ("error", 4, None),
        ("not_run", 0, None),
    ]
    assert failed_report_df.drop("stage").collect() == expected
    assert retry_delays == [5, 10, 20]

    silver_version = lake.version(silver.SILVER_PRICES)
    resumed_report_df = refresh.refresh_layers(spark, source, lake.root)
    expected = [
        ("skipped", 0, 6),
        ("skipped", 0, 2),
        ("success", 1, 4),
        ("success", 1, 3),
    ]
    assert resumed_report_df.drop("stage").collect() == expected
    assert lake.version(silver.SILVER_PRICES) == silver_version
    assert_same_rows(
        lake.read(gold.VEHICLE_360), run_reference_sql(source, "vehicle_360")
    )

    noop_stages = [replace(stage, build=lambda marks: None) for stage in stages]
    next_run_results = refresh.run_stages(lake, noop_stages)
    assert [result.outcome for result in next_run_results] == ["success"] * 4


def test_backfill_overwrites_only_target_month(spark, source, lake, tmp_path):
    backfill.vehicle_360_backfill(spark, source, lake)
    corrections = [price_row(valor="1", month="julho de 2025"), price_row(valor="2")]
    corrected_source = write_tables(tmp_path / "corrected", raw_fipe=corrections)
    history_df = backfill.vehicle_360_backfill(
        spark, corrected_source, lake, month=date(2025, 7, 9)
    )
    uno_df = history_df.filter("chave_join = 'fiat_uno'").select(
        "data_referencia", "valor_fipe"
    )
    assert_same_rows(uno_df, [(date(2025, 7, 1), 1.0), (date(2025, 8, 1), 40000.0)])


def test_cli_runs_job_with_typed_options(spark, source, lake, tmp_path, capsys):
    options = ["--rules", '{"high": 101}', "--save", f"{tmp_path}/saved"]
    cli.main(["match_names", "--source", source, "--output", lake.root, *options])
    assert capsys.readouterr().out.count("REVISAR_RAPIDO") == 2
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 2


def test_cli_lists_all_jobs_and_requires_output(capsys):
    assert all(name in cli.build_parser().format_help() for name in JOBS)
    with pytest.raises(SystemExit):
        cli.main(["vehicle_360", "--source", "somewhere"])
    assert "required: --output" in capsys.readouterr().err


def test_conformed_refresh_matches_names_and_retains_purged_rows(
    spark, odd_tables, lake, tmp_path
):
    landing = write_landing_files(
        tmp_path / "landing", read_rows(odd_tables, "landed_files")
    )
    refresh.full_refresh(spark, odd_tables, lake, landing=landing)
    remaining_pages = read_rows(odd_tables, "risk_pages")[::2]
    purged_source = write_tables(tmp_path / "purged", risk_pages=remaining_pages)
    refresh.conformed_refresh(spark, purged_source, lake, landing=landing)
    bronze_dir = build_expected_bronze(odd_tables, tmp_path / "bronze")
    expected = {
        gold.VEHICLE_360: run_reference_sql(bronze_dir, "vehicle_360"),
        matching.MATCHES: list(slow_matching.match_names(bronze_dir)),
        crosswalk.CROSSWALK: list(slow_matching.name_crosswalk(bronze_dir)),
        crosswalk.CONFORMED_GOLD: list(slow_matching.conformed_vehicle_360(bronze_dir)),
    }
    for table, rows in expected.items():
        assert_same_rows(spark.table(table), rows)
    assert lake.read(THEFT.table).count() == len(read_rows(bronze_dir, "raw_susep"))


def test_gold_filters_to_requested_month(spark, source, lake):
    def get_month_prices(month):
        gold_df = gold.vehicle_360_for_month(spark, source, lake, month)
        return gold_df.select("valor_fipe", "indice_roubo_pct")

    assert_same_rows(get_month_prices(date(2025, 7, 20)), [(41000.0, 1.5)])
    assert_same_rows(get_month_prices(date(2025, 6, 1)), [])
    assert get_month_prices(None).count() == 3


def test_price_extraction_reads_each_response_once(
    spark, odd_tables, lake, monkeypatch
):
    responses_df = read_table(spark, odd_tables, "api_responses")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = responses_df.mapInArrow(count_rows, responses_df.schema)
    monkeypatch.setattr(price_service, "read_table", lambda *_: instrumented_df)
    price_service.price_extract_by_type(spark, odd_tables, lake).collect()
    assert rows_read.value == responses_df.count()
    assert list(Path(lake.root, "extracts/type_1").glob("fipe_veiculos_*.csv/part-*"))
