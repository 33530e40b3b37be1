"""Tests for CSV ingestion from the landing zone and the jobs that read from it."""

import random
from pathlib import Path

import pytest

import frota.sources.landing
from frota import settings
from frota.plans import bronze, matching, silver, upserts
from frota.plans.bronze import PRICES, QUOTES, THEFT
from frota.schemas import QUOTE_FILE, THEFT_SNAPSHOT
from frota.sources.lake import Lake
from frota.sources.landing import list_files, read_rows
from frota.sources.scratch import create_small_dataframe
from frota.sources.snapshots import write_snapshot
from tests import support
from tests.brute_force import files as slow
from tests.odd_rows import file_row, price_row, theft_row
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    write_landing_files,
    logged_statuses,
    session_with_conf,
    write_tables,
)

BRONZE_LOAD_JOBS = {
    bronze.bronze_price_load: PRICES,
    bronze.bronze_theft_load: THEFT,
    bronze.bronze_quote_load: QUOTES,
}
PRICE_HEADER = "marca,modelo,ano,combustivel,valor,data_consulta\n"
THEFT_HEADER = "marca,modelo_susep,indice_roubo_percentual,data_extracao\n"


@pytest.mark.parametrize("job", BRONZE_LOAD_JOBS)
def test_bronze_load_matches_python_csv_reader(either, odd_tables, tmp_path, job):
    files = support.read_rows(odd_tables, "landed_files")
    feed = BRONZE_LOAD_JOBS[job]
    lake = Lake(either, f"{tmp_path}/lake")
    assert_same_rows(
        job(either, write_landing_files(tmp_path, files), lake), slow.load(files, feed)
    )
    malformed_count = sum(
        slow.parse_csv(file["file_text"])[2]
        for file in slow.filter_feed_files(files, feed)
    )
    assert lake.read(feed.quarantine).count() == malformed_count
    assert logged_statuses(lake) == [(job.__name__, "SUCCESS")]


@pytest.mark.parametrize("piece_bytes", [3, 7, 256])
def test_large_file_load_handles_splits_inside_quoted_fields(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(3)
    fields = [
        "",
        "a",
        '17"',
        '"a,b"',
        '"x\ny"',
        '"""\n\n,""\r\n"',
        '"' + "line\n" * 60 + '"',
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([2, 2, 2, 3]))) for _ in range(80)
    ]
    files = [
        file_row("seguros/big.csv", "\ufeffmodelo,observacao\r\n" + "\r\n".join(lines))
    ]
    split_conf = support.LARGE_DATA_CONF | {settings.WHOLE_FILE_BYTES.key: piece_bytes}
    loaded_df = bronze.bronze_quote_load(
        session_with_conf(spark, split_conf), write_landing_files(tmp_path, files)
    )
    assert_same_rows(loaded_df, slow.load(files, QUOTES))


def test_load_includes_hidden_files_and_skips_drafts(either, tmp_path):
    names = ["b1/a.csv", "b1/_b.csv", "_b2/c.csv", "b1/.d.csv", "_draft-mine/e.csv"]
    draft = f"_draft-{'0' * 32}/f.csv"
    files = [file_row(f"fipe/{name}", f"marca\n{name}") for name in [*names, draft]]
    loaded_df = bronze.bronze_price_load(either, write_landing_files(tmp_path, files))
    assert_same_rows(loaded_df.select("marca"), zip(names))


def test_unclosed_quote_is_quarantined_without_oversized_row(strained, tmp_path):
    text = 'marca,modelo\nFiat,Uno\n"Ford,Ka\n' + "VW,Gol\n" * 50_000
    lake = Lake(strained, f"{tmp_path}/lake")
    loaded_df = bronze.bronze_price_load(
        strained, write_landing_files(tmp_path, [file_row("fipe/a.csv", text)]), lake
    )
    assert_same_rows(loaded_df.select("marca"), [("Fiat",)])
    expected_row = (
        "raw/fipe/a.csv",
        None,
        "the record at byte 22 opens a quote that is never closed",
    )
    assert_same_rows(
        lake.read(PRICES.quarantine).select("file_path", "record", "reason"),
        [expected_row],
    )


def test_missing_csv_files_raise_and_failure_is_logged(spark, lake, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, [file_row("fipe/notes.txt", "x"), file_row("susep/other.csv", "x")]
    )
    with pytest.raises(FileNotFoundError, match="no CSV file under .*raw/fipe"):
        bronze.bronze_price_load(spark, landing_dir, lake)
    assert logged_statuses(lake) == [("bronze_price_load", "FAILED")]
    with pytest.raises(FileNotFoundError, match="susep_normalizado_"):
        bronze.latest_theft_snapshot(spark, landing_dir)


def test_snapshots_round_trip_and_are_not_overwritten(spark, tmp_path):
    rows = [(' a "b"\\ ', "x,\r\ny", None, "NA", "#ç"), (None,) * 5, ("\ufeff",) * 5]
    df = create_small_dataframe(spark, rows, QUOTE_FILE).repartition(2)
    for timestamp in ("2025-01-02 03:04:05", "2025-01-03", "2025-01-03"):
        write_snapshot(df, str(tmp_path), "s", parse_timestamp(timestamp))
    loaded_df = read_rows(list_files(spark, str(tmp_path)), QUOTE_FILE).rows.drop(
        "data_ingestao"
    )
    file_names = (
        "s_20250102_030405.csv",
        "s_20250103_000000.csv",
        "s_20250103_000001.csv",
    )
    assert_same_rows(loaded_df, [(*row, name) for row in rows for name in file_names])


def test_latest_snapshot_is_selected_by_modification_time_across_directories(
    spark, tmp_path
):
    latest_name = "susep_normalizado_20200101 (a+b).csv"
    files = [
        file_row(f"susep/a/{latest_name}", THEFT_HEADER + "A,,,", "2025-01-01"),
        file_row(f"susep/c/{latest_name}", THEFT_HEADER + "B,,,", "2025-03-01"),
        file_row(
            "susep/b/susep_normalizado_20990101.csv",
            THEFT_HEADER + "C,,,",
            "2025-03-01",
        ),
        file_row(
            "susep/d/SUSEP_normalizado_20990101.csv",
            THEFT_HEADER + "D,,,",
            "2025-04-01",
        ),
    ]
    snapshot_df = bronze.latest_theft_snapshot(
        spark, write_landing_files(tmp_path, files)
    )
    assert snapshot_df.columns == [*THEFT_SNAPSHOT.names, "origem_arquivo"]
    assert_same_rows(
        snapshot_df.select("marca", "origem_arquivo"),
        [("A", latest_name), ("B", latest_name)],
    )


def test_match_latest_snapshots_writes_sorted_csv(spark, lake, tmp_path):
    catalog_csv = "marca,modelo\nVolkswagen,Gol 1.0 Flex\nChevrolet,Onix"
    theft_csv = "marca,modelo_susep\n,\nGM,ONYX\nVW,GOL 1.0\nGM,ONYX"
    files = [
        file_row("fipe/a.csv", catalog_csv),
        file_row("susep/susep_normalizado_1.csv", theft_csv),
    ]
    landing_dir = write_landing_files(tmp_path, files)
    matching.match_latest_snapshots(
        spark, landing_dir, lake, run_time=parse_timestamp("2025-12-01")
    )
    parts = Path(lake.root, "matches/mapeamento_susep_fipe_20251201_000000.csv").glob(
        "*.csv"
    )
    lines = [
        line for part in sorted(parts) for line in part.read_text().splitlines()[1:]
    ]
    assert [line.removesuffix(",brand+model_composite") for line in lines] == [
        "VW,GOL 1.0,Volkswagen,Gol 1.0 Flex,100.0,100.0,100.0,MATCH_ALTO",
        *["GM,ONYX,Chevrolet,Onix,90.0,100.0,75.0,MATCH_ALTO"] * 2,
        ",,Chevrolet,Onix,0.0,0.0,0.0,REVISAR",
    ]

    write_landing_files(tmp_path, [file_row("fipe/empty.csv", "", "2025-10-01")])
    unmatched_df = matching.match_latest_snapshots(spark, landing_dir).drop(
        *matching.THEFT_NAME_COLUMNS
    )
    assert_same_rows(
        unmatched_df, [(None, None, 0.0, 0.0, 0.0, "REVISAR", "no_candidates")] * 4
    )


def test_price_upsert_applies_only_newer_rows_and_is_idempotent(spark, lake, tmp_path):
    ingestion_fields = {"data_ingestao": parse_timestamp("2025-09-01")}
    existing_rows = [
        price_row(**ingestion_fields),
        price_row(month="julho de 2025", **ingestion_fields),
    ]
    before_df = upserts.store_monthly_prices(
        spark, write_tables(tmp_path, raw_fipe=existing_rows), lake
    )
    newer_csv = "Fiat,Uno,2020,Gasolina,7,agosto 2025\nFiat,Uno,2020,Gasolina,8,setembro 2025\nshort"
    files = [
        file_row("fipe/later.csv", PRICE_HEADER + newer_csv, "2025-09-02"),
        file_row(
            "fipe/same.csv",
            PRICE_HEADER + "Fiat,Uno,2020,Gasolina,9,julho 2025",
            "2025-09-01",
        ),
    ]
    merged_df = upserts.price_upsert(spark, write_landing_files(tmp_path, files), lake)
    expected_actions = [(40000.0, "kept"), (7.0, "updated"), (8.0, "inserted")]
    assert_same_rows(merged_df.select("valor_fipe", "merge_action"), expected_actions)
    [july_file] = set(before_df.inputFiles()) & set(
        lake.read(upserts.MONTHLY_PRICES).inputFiles()
    )
    assert "2025-07-01" in july_file

    rerun_df = upserts.price_upsert(spark, str(tmp_path), lake)
    assert_same_rows(rerun_df, merged_df.replace(["inserted", "updated"], "kept"))
    rejected_df = lake.read("quarantine.malformed_fipe_deliveries").select(
        "record", "reason"
    )
    assert_same_rows(rejected_df, [("short", "1 fields, expected 6")])


def test_theft_upsert_replaces_whole_rows_and_drops_empty_partitions(
    spark, lake, tmp_path
):
    existing_rows = [theft_row(), theft_row(modelo="TIPO", extracted="2025-08-20")]
    silver.silver_theft(spark, write_tables(tmp_path, raw_susep=existing_rows), lake)
    lines = [f"FIAT,{model},,2025-08-18 00:00:00\n" for model in ("UNO", "TIPO", "NEW")]
    landing_dir = write_landing_files(
        tmp_path, [file_row("susep/a.csv", THEFT_HEADER + "".join(lines))]
    )
    merged_df = upserts.theft_upsert(spark, landing_dir, lake)
    expected_actions = [
        ("UNO", None, "updated"),
        ("TIPO", 1.5, "kept"),
        ("NEW", None, "inserted"),
    ]
    assert_same_rows(
        merged_df.select("modelo", "indice_roubo_pct", "merge_action"), expected_actions
    )
    partition_dates = sorted(
        folder[-10:] for folder in lake.version(silver.SILVER_THEFT).folders
    )
    assert partition_dates == ["2025-08-18", "2025-08-20"]


def test_each_field_is_looked_up_once_and_codegen_fits_jit_limit(
    spark, tmp_path, monkeypatch
):
    # Synthetic records with irregular quoting and field counts.
    lines = [
        "a,1.5,",
        ",,",
        '"a,b","2",""',
        '"17""",x,"""a"',
        'b"c,,"d\ne"',
        "short",
        "l,o,n,g",
    ]
    text = "marca,numero_sinistros,modelo_susep\n" + "\n".join(lines * 2)
    files = [file_row("susep/a.csv", text), file_row("susep/empty.csv", "")]
    staging_calls = support.record_calls(
        monkeypatch, frota.sources.landing, "staged_table"
    )
    schema = THEFT.schema[:].add(bronze.EXTRACTED_FROM, "string")
    result = read_rows(THEFT.files(spark, write_landing_files(tmp_path, files)), schema)
    assert_same_rows(result.rows.drop(bronze.EXTRACTED_FROM), slow.load(files, THEFT))
    assert result.malformed.count() == 4
    [(parsed_df,)] = staging_calls
    assert support.executed_plan(parsed_df).count("array_position(") == len(schema)
    assert support.max_method_bytecode_size(parsed_df) <= 8_000
