"""Streaming jobs converge to the batch result regardless of arrival order, crashes or restarts."""

import random
from datetime import date

import pytest

from frota.plans import gold
from frota.plans.bronze import PRICES, bronze_price_load
from frota.plans.silver import SILVER_THEFT
from frota.sources.lake import Lake
from frota.streaming import alerts, prices, quotes, theft
from tests.brute_force import files as slow
from tests.odd_rows import file_row, price_row, quote_row, run_log_row
from tests.odd_rows import theft_row as figures
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    run_reference_sql,
    write_landing_files,
    read_rows,
    write_table,
    write_tables,
)


class FileStreamSource:
    """A streaming input directory that receives one Parquet file at a time."""

    def __init__(self, base_dir, table):
        self.path = base_dir / "arrivals"
        self.folder = f"{base_dir}/arrivals"
        self.table = table
        self.path.mkdir()

    def deliver(self, *rows):
        file_index = len(list(self.path.iterdir()))
        write_table(self.path / f"{file_index}.parquet", self.table, list(rows))


@pytest.fixture
def crash_once(monkeypatch):
    """Run a job and inject a crash after it publishes a table, before Spark commits the batch."""

    def run_until_crash(job):
        original_publish = Lake._publish

        def publish_and_crash(*args):
            original_publish(*args)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(Lake, "_publish", publish_and_crash)
            job()

    return run_until_crash


@pytest.fixture
def replay(strained, lake, odd_tables, tmp_path, crash_once):
    """Replay a table's rows in random order as three batches, with a restart and then a crash."""

    def replay_table(job, table, **options):
        rows = read_rows(odd_tables, table)
        stream_source = FileStreamSource(tmp_path, table)
        random.Random(5).shuffle(rows)

        def run_stream():
            return job(
                strained,
                stream_source.folder,
                output=lake.root,
                files_per_batch=1,
                **options,
            )

        stream_source.deliver(*rows[::3])
        run_stream()
        stream_source.deliver(*rows[1::3])
        stream_source.deliver(*rows[2::3])
        crash_once(run_stream)
        return run_stream()

    return replay_table


def test_latest_theft_stream_matches_batch(replay, odd_tables):
    result_df = replay(theft.stream_latest_theft, "raw_susep")
    assert_same_rows(result_df, run_reference_sql(odd_tables, "silver_theft"))


def test_insurance_stats_stream_matches_batch(replay, odd_tables):
    result_df = replay(quotes.stream_insurance_stats, "raw_seguros")
    assert_same_rows(
        result_df.drop("quotes"), run_reference_sql(odd_tables, "insurance_stats")
    )
    expected_count = sum(
        row["modelo"] is not None for row in read_rows(odd_tables, "raw_seguros")
    )
    assert sum(row["quotes"] for row in result_df.collect()) == expected_count


def test_latest_offers_stream_matches_batch(replay, odd_tables):
    result_df = replay(quotes.stream_latest_offers, "raw_seguros")
    assert_same_rows(result_df, run_reference_sql(odd_tables, "current_offers"))


def test_gold_stream_matches_batch(replay, odd_tables):
    result_df = replay(prices.stream_vehicle_360, "raw_fipe", source=odd_tables)
    assert_same_rows(result_df, run_reference_sql(odd_tables, "vehicle_360"))


def test_gold_advances_to_latest_month_even_without_prices(spark, lake, tmp_path):
    stream_source = FileStreamSource(tmp_path, "raw_fipe")
    source = write_tables(tmp_path)
    steps = [
        ([], []),
        ([price_row(valor="1"), price_row(valor="2", month="julho de 2025")], [1.0]),
        ([price_row(valor=None, month="setembro de 2025")], []),
        ([price_row(valor="3"), price_row(month=None)], []),
        ([price_row(valor="4", month="setembro de 2025")], [4.0]),
    ]
    for rows, expected in steps:
        if rows:
            stream_source.deliver(*rows)
        prices.stream_vehicle_360(spark, stream_source.folder, source, lake)
        assert [
            row["valor_fipe"] for row in lake.read(gold.VEHICLE_360).collect()
        ] == expected


def test_late_price_files_are_ingested_exactly_once(
    either, odd_tables, tmp_path, crash_once
):
    files = slow.filter_feed_files(read_rows(odd_tables, "landed_files"), PRICES)
    files.sort(key=lambda file: file["modified_at"], reverse=True)
    lake = Lake(either, f"{tmp_path}/lake")

    def run_stream():
        return prices.stream_price_ingest(either, str(tmp_path), lake)

    write_landing_files(tmp_path, files[:2])
    run_stream()
    write_landing_files(tmp_path, files[2:])
    crash_once(run_stream)
    run_stream()
    assert_same_rows(run_stream(), slow.load(files, PRICES))
    malformed_count = sum(slow.parse_csv(file["file_text"])[2] for file in files)
    assert lake.read(PRICES.quarantine).count() == malformed_count


def test_stream_rejects_batch_loaded_bronze_table(spark, lake, tmp_path):
    landing = write_landing_files(tmp_path, [file_row("fipe/a.csv", "marca\nFiat")])
    bronze_price_load(spark, landing, lake)
    with pytest.raises(ValueError, match="would repeat its files"):
        prices.stream_price_ingest(spark, landing, lake)


def test_late_quotes_update_window_aggregates(spark, lake, tmp_path, crash_once):
    stream_source = FileStreamSource(tmp_path, "raw_seguros")

    def run_stream():
        return quotes.stream_quote_windows(spark, stream_source.folder, lake, days=2)

    stream_source.deliver(
        quote_row(vigencia_inicio=date(2025, 8, 3)), quote_row(seguradora=" ")
    )
    crash_once(run_stream)
    stream_source.deliver(
        quote_row(valor_seguro="300", vigencia_inicio=date(2025, 8, 2))
    )
    expected = [
        ("ALFA", date(2025, 8, 1), 1, 300.0, 300.0, 300.0),
        ("ALFA", date(2025, 8, 2), 2, 200.0, 100.0, 300.0),
        ("ALFA", date(2025, 8, 3), 1, 100.0, 100.0, 100.0),
    ]
    assert_same_rows(run_stream(), expected)


def test_quotes_are_enriched_exactly_once_without_join_fanout(
    spark, lake, tmp_path, crash_once
):
    source = write_tables(
        tmp_path, raw_fipe=[price_row(), price_row("Other", valor="20.000")]
    )
    stream_source = FileStreamSource(tmp_path, "raw_seguros")

    def run_stream():
        return quotes.stream_quote_enrichment(spark, stream_source.folder, source, lake)

    stream_source.deliver(quote_row())
    crash_once(run_stream)
    stream_source.deliver(quote_row(ano_modelo=None))
    enriched_df = run_stream().select("vehicles", "mean_price", "premium_pct")
    assert_same_rows(enriched_df, [(2, 30000.0, 4.0), (0, None, None)])


def test_alerts_fire_on_timeout_and_clear_on_late_completion_event(
    spark, lake, tmp_path, crash_once
):
    stream_source = FileStreamSource(tmp_path, "run_log")

    def get_alerts_at(time):
        alerts_df = alerts.stream_run_alerts(
            spark, stream_source.folder, lake, parse_timestamp(f"2025-11-30 {time}")
        )
        return sorted(alerts_df.select("run_id", "alert").collect())

    stream_source.deliver(
        run_log_row("a", "RUNNING"),
        run_log_row("b", "SUCCESS", ended="2025-11-30 10:30"),
    )
    assert get_alerts_at("10:45") == []
    assert get_alerts_at("12:00") == [("a", "stuck")]
    stream_source.deliver(
        run_log_row("a", "SUCCESS", ended="2025-11-30 10:01"),
        run_log_row("b", "RUNNING", started="2025-11-30 09:00"),
        *[run_log_row("c", "error")] * 2,
    )
    crash_once(lambda: get_alerts_at("12:00"))
    assert get_alerts_at("12:00") == [("b", "slow"), ("c", "failed")]


def test_lowered_duration_limit_applies_to_earlier_runs(spark, lake, tmp_path):
    stream_source = FileStreamSource(tmp_path, "run_log")
    stream_source.deliver(run_log_row("a", "SUCCESS", ended="2025-11-30 10:30"))
    for limit, expected in [(3600, []), (600, [("slow",)]), (1800, [])]:
        alerts_df = alerts.stream_run_alerts(
            spark, stream_source.folder, lake, limit_s=limit
        )
        assert_same_rows(alerts_df.select("alert"), expected)


def test_stream_replaces_batch_gold_table_and_fails_after_rebuild(
    spark, lake, tmp_path
):
    rows = [price_row(), price_row("Other")]
    stream_source = FileStreamSource(tmp_path, "raw_fipe")
    source = write_tables(tmp_path, raw_fipe=rows)
    gold.vehicle_360(spark, source, lake)
    stream_source.deliver(*rows)
    assert (
        prices.stream_vehicle_360(spark, stream_source.folder, source, lake).count()
        == 2
    )
    gold.vehicle_360(spark, source, lake)
    stream_source.deliver(price_row())
    with pytest.raises(Exception, match="rebuilt by another job"):
        prices.stream_vehicle_360(spark, stream_source.folder, source, lake)


MONTHS = [f"2025-{month:02}-15" for month in range(1, 7)]
SMALL_BATCHES = {
    quotes.QUOTE_MOMENTS: (
        quotes.stream_insurance_stats,
        "raw_seguros",
        [quote_row(day) for day in MONTHS],
        [quote_row(MONTHS[0])],
        0,
    ),
    SILVER_THEFT: (
        theft.stream_latest_theft,
        "raw_susep",
        [figures(modelo=day, extracted=day) for day in MONTHS],
        [figures(modelo=day, extracted="2025-02-01") for day in MONTHS],
        1,
    ),
    alerts.RUN_ALERTS: (
        alerts.stream_run_alerts,
        "run_log",
        [run_log_row(day, "RUNNING", started=day) for day in MONTHS],
        [
            run_log_row(MONTHS[0], "FAILED", started=MONTHS[0]),
            run_log_row(MONTHS[1], "RUNNING", started=MONTHS[1]),
        ],
        1,
    ),
}


@pytest.mark.parametrize("table", SMALL_BATCHES)
def test_small_batch_rewrites_only_affected_files(spark, lake, tmp_path, table):
    job, source_table, initial_rows, new_rows, expected_rewrites = SMALL_BATCHES[table]
    stream_source = FileStreamSource(tmp_path, source_table)
    file_sets = []
    for rows in (initial_rows, new_rows):
        stream_source.deliver(*rows)
        result_df = job(spark, stream_source.folder, lake)
        file_sets.append(
            {file for name in lake.tables() for file in lake.read(name).inputFiles()}
        )
    assert (
        len(file_sets[0] - file_sets[1]) == expected_rewrites
        and file_sets[1] - file_sets[0]
    )
    if table == quotes.QUOTE_MOMENTS:
        assert_same_rows(spark.table(quotes.INSURANCE_STATS), result_df)
