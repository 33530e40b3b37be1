"""Query plan tests: a refresh avoids recomputation and does not process unaffected rows."""

import re

import pytest

from frota.plans import bronze, crosswalk, gold, price_service, refresh
from frota.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    record_calls,
    executed_plan,
    write_landing_files,
    read_rows,
    session_with_conf,
)


@pytest.fixture(scope="module")
def shuffling(spark):
    return session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="module")
def written(shuffling, odd_tables, tmp_path_factory):
    """Run a refresh on the edge-case data and return the written DataFrames by table name."""
    landing = write_landing_files(
        tmp_path_factory.mktemp("landing"), read_rows(odd_tables, "landed_files")
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        replace_calls = record_calls(monkeypatch, Lake, "replace")
        refresh.conformed_refresh(shuffling, odd_tables, landing=landing)
    return {table: df for _, table, df, *_ in replace_calls}


def test_requests_are_sorted_by_model_first(shuffling, odd_tables):
    responses_df = price_service.read_classified_responses(shuffling, odd_tables)
    prices_df = price_service.join_catalog_prices(
        responses_df, price_service.flatten_catalog(responses_df)
    )
    sort_orders = re.findall(r"Sort \[(.*model_code.*)", executed_plan(prices_df))
    assert sort_orders and all(
        "model_code" in order.partition(",")[0] for order in sort_orders
    )


@pytest.mark.parametrize(
    "feed", [bronze.PRICES, bronze.THEFT], ids=lambda feed: feed.name
)
def test_new_extract_is_loaded_without_join(written, feed):
    plan_prefix = executed_plan(written[feed.table]).partition("SortMergeJoin")[0]
    assert re.search(r"origem_arquivo#\d+ = \w+\.csv", plan_prefix)


def test_conformed_gold_reuses_prices_and_insurance_from_gold(written):
    conformed_df = written[crosswalk.CONFORMED_GOLD]
    plan = executed_plan(conformed_df)
    assert plan.count("SortMergeJoin") == 1 and "Aggregate" not in plan
    assert conformed_df.columns == [
        *written[gold.VEHICLE_360].columns,
        "chave_susep",
        "origem_risco",
    ]
    expected_df = gold.drop_theft_columns(written[gold.VEHICLE_360]).drop(
        "risco_bucket"
    )
    assert_same_rows(conformed_df.select(expected_df.columns), expected_df)
