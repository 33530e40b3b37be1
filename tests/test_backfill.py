"""Test that the gold history backfill minimizes price shuffles, with or without duplicates."""

import re

import pytest

from frota import settings
from frota.plans import backfill, prices
from frota.sources.lake import Lake
from tests.odd_rows import price_row, quote_row, theft_row
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    record_calls,
    executed_plan,
    session_with_conf,
    write_tables,
)

PRICE_ROWS = [
    *(price_row("Ford", f"Ka {number}") for number in range(60)),
    price_row(),
    price_row("FIAT ", "uno"),
    price_row(valor="R$ 41.000,00", month="julho de 2025"),
    price_row("Citroën", "Série 3"),
    price_row("Citroen", "Serie 3"),
    *(
        price_row() | {name: None}
        for name in ("marca", "modelo", "ano", "valor", "data_consulta")
    ),
    price_row("Fiat", " "),
]


@pytest.fixture
def shuffling(spark):
    conf = {settings.ROWS_PER_TASK.key: 20, settings.SMALL_INPUT_BYTES.key: 0}
    return session_with_conf(spark, conf | {"spark.sql.autoBroadcastJoinThreshold": -1})


def write_source(source_dir, price_rows):
    quote_rows = [
        quote_row(model, "A", "100", "2.000")
        for model in ("Uno", "Uno", "Série 3", None)
    ]
    theft_rows = [
        theft_row(),
        theft_row(),
        theft_row(figures=(3.0, 1000, 30), extracted="2025-07-15"),
    ]
    return write_tables(
        source_dir, raw_fipe=price_rows, raw_susep=theft_rows, raw_seguros=quote_rows
    )


def capture_write_plan(spark, source, monkeypatch):
    publish_calls = record_calls(monkeypatch, Lake, "_publish")
    backfill.vehicle_360_backfill(spark, source)
    [history_df] = [
        df for _, table, _, df, *_ in publish_calls if table == backfill.GOLD_HISTORY
    ]
    return executed_plan(history_df)


def test_monthly_prices_and_theft_join_share_one_shuffle(
    shuffling, tmp_path, monkeypatch
):
    plan = capture_write_plan(
        shuffling, write_source(tmp_path, PRICE_ROWS), monkeypatch
    )
    exchanges = re.findall(r"- Exchange .*", plan)
    assert len(exchanges) == 8
    assert not any("ano_modelo" in exchange for exchange in exchanges)


@pytest.mark.parametrize("copies", [30, 500])
def test_heavily_duplicated_prices_are_deduplicated_before_shuffle(
    shuffling, tmp_path, copies
):
    source = write_source(
        tmp_path, PRICE_ROWS + [price_row()] * copies + [price_row(None)] * 21
    )
    plan = executed_plan(prices.monthly_prices(shuffling, source, by_model=True))
    assert re.search(r"WindowGroupLimit .* Partial", plan.rpartition("- Exchange")[2])
    history_df = backfill.vehicle_360_backfill(shuffling, source)
    assert_same_rows(history_df, run_reference_sql(source, "vehicle_360_backfill"))


@pytest.mark.parametrize("rows", [PRICE_ROWS, []], ids=["odd", "empty"])
def test_backfill_with_few_duplicates_matches_reference_sql(shuffling, tmp_path, rows):
    source = write_source(tmp_path, rows)
    history_df = backfill.vehicle_360_backfill(shuffling, source)
    assert_same_rows(history_df, run_reference_sql(source, "vehicle_360_backfill"))


def test_derived_columns_are_not_shuffled(shuffling, tmp_path, monkeypatch):
    plan = capture_write_plan(
        shuffling, write_source(tmp_path, PRICE_ROWS), monkeypatch
    )
    last_shuffle, _, upstream_plan = plan.partition("- Exchange")[2].partition("\n")
    assert "REBALANCE_PARTITIONS_BY_COL" in last_shuffle
    assert not re.search("premio_anual_vs_valor_pct|risco_bucket", upstream_plan)
