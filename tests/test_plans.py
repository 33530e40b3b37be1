"""Tests that physical plans include the optimizations needed at scale."""

import re

import pytest

from frota.jobs import JOBS
from frota.plans import gold
from frota.settings import DEFAULT_RUN_TIME
from tests.support import executed_plan


def test_gold_pushes_down_month_filter_and_prunes_pii_columns(scenarios):
    plan = executed_plan(
        gold.build_gold_from_bronze(*scenarios["usual"], DEFAULT_RUN_TIME)
    )
    assert "PushedFilters: [In(data_consulta" in plan
    assert not re.search(r"placa|cpf|observacao|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["monthly_prices", "top_price_movers", "insurer_market_share"]
)
def test_partial_deduplication_runs_before_shuffle(scenarios, name):
    plan = executed_plan(JOBS[name](*scenarios["usual"]))
    pre_shuffle_plan = plan.rpartition("- Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_filters_do_not_duplicate_cleaning_expressions(scenarios):
    plan = executed_plan(JOBS["monthly_prices"](*scenarios["usual"]))
    assert plan.count("regexp_replace(valor") == 1
    assert plan.count("regexp_extract(data_consulta") == 2


@pytest.mark.parametrize(
    "name", ["theft_ranking", "failure_incidents", "job_daily_stats"]
)
def test_large_groups_are_sorted_in_slices(scenarios, name):
    plan = executed_plan(JOBS[name](*scenarios["odd"]))
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and all("_slice" in line for line in windows)
