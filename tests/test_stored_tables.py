"""Tests for persisted side outputs: dimensions, quarantine tables, masked quotes and matches."""

import re

import pytest
from pyspark.sql import functions as F

from frota.functions.personal_data import derive_hmac_keys
from frota.plans import dimensions, match_updates, matching, privacy, quality
from frota.sources.lake import Lake
from frota.sources.tables import read_table
from tests.brute_force.privacy import redact
from tests.odd_rows import price_row, theft_row
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    run_reference_sql,
    executed_plan,
    read_rows,
    write_tables,
)


def test_dimensions_cover_all_vehicles_without_orphan_keys(
    spark, odd_tables, lake, tmp_path
):
    vehicles_df = dimensions.vehicle_dimensions(spark, odd_tables, lake)
    id_cols = ["id_veiculo", "id_modelo", "id_marca"]
    assert_same_rows(
        vehicles_df.drop(*id_cols), run_reference_sql(odd_tables, "vehicle_attributes")
    )

    tables = (
        dimensions.PRICE_FACTS,
        dimensions.VEHICLES,
        dimensions.MODELS,
        dimensions.BRANDS,
    )
    joined_df, *dim_dfs = map(lake.read, tables)
    for key, dim_df in zip(id_cols, dim_dfs, strict=True):
        assert dim_df.count() == dim_df.select(key).dropna().distinct().count()
        joined_df = joined_df.join(dim_df, key)
    fact_cols = [
        "chave_join",
        "ano_modelo",
        "combustivel",
        "data_referencia",
        "valor_fipe",
    ]
    brl_prices_df = joined_df.filter("moeda = 'BRL'").select(fact_cols)
    assert_same_rows(
        brl_prices_df, run_reference_sql(odd_tables, "monthly_prices").select(fact_cols)
    )

    single_vehicle_df = dimensions.vehicle_dimensions(
        spark, write_tables(tmp_path, raw_fipe=[price_row()])
    )
    assert (
        single_vehicle_df.select(id_cols).first()
        in vehicles_df.select(id_cols).collect()
    )


def test_union_of_valid_and_quarantined_quotes_equals_input(spark, odd_tables, lake):
    quality.quote_quarantine(spark, odd_tables, lake)
    rejected_df = lake.read(quality.failing_table_name("raw_seguros")).drop("reasons")
    combined_df = lake.read(quality.VALID_QUOTES).union(rejected_df)
    assert_same_rows(combined_df, read_table(spark, odd_tables, "raw_seguros"))


def test_quality_report_stores_failing_rows_with_reasons(spark, lake, tmp_path):
    source = write_tables(tmp_path, raw_fipe=[price_row(), price_row(" ", valor="0")])
    report_df = quality.quality_report(spark, source, lake)
    [failing_row] = lake.read(quality.failing_table_name("raw_fipe")).collect()
    assert failing_row["reasons"] == "bad_price,missing_name"
    assert (
        report_df.filter(
            "checked_rows = 0 AND failed_rows = 0 AND failed_pct IS NULL"
        ).count()
        == 8
    )


def test_masking_redacts_pii_and_assigns_unique_token_per_cpf(spark, odd_tables, lake):
    # Both secrets are dummy test values.
    masked_df = privacy.mask_sensitive(spark, odd_tables, lake, secret="one")
    quotes = read_rows(odd_tables, "raw_seguros")
    plates = [
        row["placa"] and re.sub("[A-Za-z0-9]", "*", row["placa"]) for row in quotes
    ]
    notes = [redact(row["observacao"]) for row in quotes]
    assert_same_rows(
        masked_df.select("placa", "observacao"), list(zip(plates, notes, strict=True))
    )
    assert (
        privacy.count_hits(lake.read(privacy.MASKED_QUOTES))
        .filter("hits > 0")
        .isEmpty()
    )

    cpf_df = read_table(spark, odd_tables, "raw_seguros").select(
        "cpf", F.col("cpf").alias("own")
    )
    tokens_df = privacy.mask_columns(cpf_df, {"own": "cpf_token"}, "two")
    assert derive_hmac_keys("two")[0].hex()[:16] not in executed_plan(tokens_df).lower()
    cpf_token_pairs = {
        (re.sub("[^0-9]", "", cpf or ""), token) for cpf, token in tokens_df.collect()
    }
    assert all(
        (token is not None) == (len(digits) == 11) for digits, token in cpf_token_pairs
    )
    valid_pairs = {(digits, token) for digits, token in cpf_token_pairs if token}
    assert (
        len(valid_pairs)
        == len(dict(valid_pairs))
        == len(set(dict(valid_pairs).values()))
    )
    assert masked_df.filter(
        F.col("cpf_token").isin(dict(valid_pairs)["11122233344"])
    ).isEmpty()


def test_unknown_masking_strategy_is_rejected(spark, odd_tables, lake):
    with pytest.raises(ValueError, match="unknown masking strategy 'keep'"):
        privacy.mask_sensitive(spark, odd_tables, lake, {"cpf": "keep"})
    assert not lake.exists(privacy.MASKED_QUOTES)


def test_incremental_match_reuses_unaffected_rows_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    old_load = {"data_ingestao": parse_timestamp("2025-01-01")}
    source = write_tables(
        tmp_path,
        raw_fipe=[
            price_row(**old_load),
            price_row(modelo="Tipos", **old_load),
            price_row(modelo="Tipo"),
        ],
        raw_susep=[
            theft_row(**old_load),
            theft_row(modelo="TIPO", **old_load),
            theft_row(modelo="UNOS"),
        ],
    )
    lake = Lake(spark, f"{tmp_path}/lake")
    original_publish = Lake._publish
    published_tables = []

    def crash_before_last_publish(self, table, *args):
        published_tables.append(table)
        if published_tables.count(matching.MATCHED_CATALOG) == 2:
            raise OSError("made-up crash")
        return original_publish(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Lake, "_publish", crash_before_last_publish)
        match_updates.match_incremental(spark, source, lake)

    # Tag the stored matches: reused rows keep the tag, while recomputed rows lose it.
    tagged_df = lake.read(matching.MATCHES).withColumn("metodo", F.lit("stored"))
    lake.replace(matching.MATCHES, tagged_df, marks=lake.marks(matching.MATCHES))
    updated_df = match_updates.match_incremental(spark, source, lake)
    actual_df = updated_df.select(
        "susep_modelo", "fipe_modelo", F.col("metodo") == "stored"
    )
    assert_same_rows(
        actual_df,
        [("UNO", "Uno", True), ("UNOS", "Uno", True), ("TIPO", "Tipo", False)],
    )
    with pytest.raises(ValueError, match="rebuild it"):
        match_updates.match_incremental(
            spark, source, lake, rules=matching.MatchRules(high=90)
        )


@pytest.mark.parametrize("failing", [matching.MATCHES, matching.MATCHED_CATALOG])
def test_incremental_match_recovers_from_failed_rebuild(
    spark, tmp_path, monkeypatch, failing
):
    old_load = {"data_ingestao": parse_timestamp("2025-01-01")}
    price_rows = [price_row(modelo="Tipos", **old_load)]
    theft_rows = [theft_row(modelo="TIPO", **old_load)]
    lake = Lake(spark, f"{tmp_path}/lake")
    original_publish = Lake._publish
    initial_source = write_tables(
        tmp_path / "old", raw_fipe=price_rows, raw_susep=theft_rows
    )
    matching.match_names(spark, initial_source, lake)
    source = write_tables(
        tmp_path, raw_fipe=[*price_rows, price_row(modelo="Tipo")], raw_susep=theft_rows
    )

    def crash_before_publish(self, table, *args):
        if table == failing:
            raise OSError("made-up crash")
        return original_publish(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Lake, "_publish", crash_before_publish)
        matching.match_names(spark, source, lake)
    updated_df = match_updates.match_incremental(spark, source, lake)
    assert_same_rows(updated_df.select("fipe_modelo", "score_total"), [("Tipo", 100.0)])
