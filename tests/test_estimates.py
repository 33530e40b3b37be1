"""Test approximate and ML jobs: sketches stay within error bounds and models beat baselines."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frota.jobs import JOBS
from frota.models import forecast, match_classifier, premiums, segments, theft_index
from frota.plans import demand
from frota.plans.prices import VEHICLE_KEYS
from frota.sources.lake import Lake
from frota.sources.scratch import create_small_dataframe
from tests.odd_rows import price_row, quote_row, review_row
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    run_reference_sql,
    read_rows,
    records,
    write_tables,
)

MARCH = parse_timestamp("2025-03-01")

# The prediction column of each model and its valid range.
MODELS = {
    "price_forecast": ("predicted_price", 1e-9, 1e12),
    "premium_model": ("predicted_premium", 1e-9, 1e12),
    "match_classifier": ("match_probability", 0, 1),
    "theft_index_estimate": ("estimated_index", 0, 100),
    "vehicle_segments": ("segment", 1, 5),
}


@pytest.fixture(scope="module")
def fitted(spark, data_dir, tmp_path_factory):
    """Fit every model on the largest dataset and return the lake and each job's output."""
    lake = Lake(spark, tmp_path_factory.mktemp("models"))
    source = str(data_dir / "sf0.1")
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda name: JOBS[name](spark, source, lake).toArrow(), MODELS
        )
    return lake, {
        name: result.to_pandas() for name, result in zip(MODELS, results, strict=True)
    }


def test_forecast_beats_last_price_baseline(fitted):
    lake, results = fitted
    assert results["price_forecast"].horizon.value_counts().nunique() == 1
    holdout_pdf = results["price_forecast"].dropna()
    error, baseline_error = (
        (prediction / holdout_pdf.actual_price - 1).abs().median() * 100
        for prediction in (holdout_pdf.predicted_price, holdout_pdf.last_price)
    )
    assert error <= 0.8 * baseline_error
    metrics = lake.read(forecast.FORECAST_QUALITY).first()
    assert tuple(metrics) == pytest.approx(
        (len(holdout_pdf), error, baseline_error), rel=0.01
    )


def test_premium_model_beats_median_baseline(fitted):
    lake, results = fitted
    scored_pdf = results["premium_model"]
    metrics = lake.read(premiums.PREMIUM_QUALITY).first()
    mae = (scored_pdf.predicted_premium - scored_pdf.valor_seguro).abs().mean()
    assert metrics["mean_error"] == pytest.approx(mae)
    assert (
        mae
        <= 0.4
        * (scored_pdf.valor_seguro - scored_pdf.valor_seguro.median()).abs().mean()
    )


def test_classifier_ranks_approved_pairs_higher(fitted):
    lake, results = fitted
    scored_pdf = results["match_classifier"]
    positive_scores, negative_scores = (
        scored_pdf.match_probability[scored_pdf.aprovado.eq(label)].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.9
    metrics = lake.read(match_classifier.CLASSIFIER_QUALITY).first()
    assert metrics["auc"] == pytest.approx(auc, abs=0.005)


def test_theft_estimates_beat_median_baseline(fitted):
    lake, results = fitted
    splits = dict(list(results["theft_index_estimate"].groupby("data_role")))
    actual = splits["test"].indice_roubo_pct
    median = splits["train"].indice_roubo_pct.median()
    mae = (splits["test"].estimated_index - actual).abs().mean()
    assert mae <= 0.95 * (median - actual).abs().mean()
    assert lake.read(theft_index.ESTIMATE_QUALITY).first()[
        "mean_error"
    ] == pytest.approx(mae)


def test_segments_have_low_variance_and_are_ordered_by_price(fitted):
    vehicles_pdf = fitted[1]["vehicle_segments"]
    features = np.log(vehicles_pdf[["valor_fipe", "premio_anual_vs_valor_pct"]])
    features = features.assign(year=vehicles_pdf.ano_modelo)
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(vehicles_pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.45 * (scaled**2).sum().sum()
    mean_prices = vehicles_pdf.groupby("segment").valor_fipe.mean().sort_values()
    assert list(mean_prices.index) == [1, 2, 3, 4, 5]


def test_saved_models_score_new_rows(spark, fitted):
    lake, results = fitted
    vehicles_df = spark.createDataFrame(results["vehicle_segments"].head(200))
    assert vehicles_df.where(
        F.col("segment") != segments.Segmentation.load(lake).segment()
    ).isEmpty()
    unseen_df = create_small_dataframe(
        spark, [("Unseen", "X"), (None, None)], "marca string, modelo string"
    )
    [first, second] = theft_index.estimate_theft(lake, unseen_df).collect()
    assert 0 < first["estimated_index"] == second["estimated_index"] < 100


def rows_to_score(name, source):
    """Yield the expected output rows of a model job, excluding prediction columns."""
    current_vehicles = records(run_reference_sql(source, "current_vehicles"))
    if name == "premium_model":
        for row in records(run_reference_sql(source, "priced_quotes")):
            if (row["vigencia_inicio"] or date.min) >= date(2025, 6, 1):
                yield row["oferta_id"], row["chave_modelo"], row["valor_seguro"]
    elif name == "match_classifier":
        for row in read_rows(source, "match_reviews"):
            if (
                None in (row["aprovado"], row["revisado_em"])
                or row["revisado_em"] >= MARCH
            ):
                yield row["review_id"], row["aprovado"]
    elif name == "theft_index_estimate":
        for join_key, theft_rate in {
            (row["chave_join"], row["indice_roubo_pct"]) for row in current_vehicles
        }:
            split = "train" if len(join_key) % 5 else "test"
            yield join_key, (
                split
                if theft_rate is not None and 0 <= theft_rate <= 100
                else "unknown"
            ), theft_rate
    elif name == "vehicle_segments":
        for row in current_vehicles:
            if (
                1900 <= row["ano_modelo"] <= 2100
                and (row["premio_anual_vs_valor_pct"] or 0) > 0
            ):
                yield *map(row.get, VEHICLE_KEYS), row["valor_fipe"], row[
                    "premio_anual_vs_valor_pct"
                ]
    else:
        prices_by_vehicle = defaultdict(dict)
        for row in records(run_reference_sql(source, "monthly_prices")):
            prices_by_vehicle[tuple(map(row.get, VEHICLE_KEYS))][
                row["data_referencia"]
            ] = row["valor_fipe"]
        for (vehicle_key, prices), horizon in product(
            prices_by_vehicle.items(), (1, 2, 3)
        ):
            if training_months := [
                month for month in prices if month <= date(2025, 5, 1)
            ]:
                month = date(2025, 5 + horizon, 1)
                yield *vehicle_key, horizon, month, prices[
                    max(training_months)
                ], prices.get(month)


@pytest.mark.parametrize("name", MODELS)
def test_models_score_expected_rows_regardless_of_input_order(
    spark, strained, odd_tables, tmp_path, name
):
    input_tables = ("raw_fipe", "raw_susep", "raw_seguros", "match_reviews")
    reversed_source = write_tables(
        tmp_path,
        **{table: read_rows(odd_tables, table)[::-1] for table in input_tables},
    )
    result, (prediction_col, low, high) = (
        JOBS[name](spark, odd_tables).toArrow(),
        MODELS[name],
    )
    assert len(result) and all(
        low <= value <= high for value in result[prediction_col].to_pylist()
    )
    passthrough_cols = [
        column
        for column in result.column_names
        if column not in (prediction_col, "predicted")
    ]
    assert_same_rows(
        result.select(passthrough_cols), list(rows_to_score(name, odd_tables))
    )
    rerun_result = JOBS[name](strained, reversed_source).toArrow()
    assert_same_rows(rerun_result, result)
    assert sorted(rerun_result[prediction_col].to_pylist()) == sorted(
        result[prediction_col].to_pylist()
    )


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path):
    history = [
        price_row(valor="100", month="abril 2025"),
        price_row(valor="90", month="maio 2025"),
    ]
    training_quote = quote_row(valor_seguro="50", vigencia_inicio=date(2025, 5, 31))
    source = write_tables(
        tmp_path,
        raw_fipe=[
            *history,
            price_row(valor="95", month="junho 2025"),
            price_row(valor="1"),
        ],
        raw_seguros=[
            training_quote,
            quote_row(valor_seguro="999", vigencia_inicio=date(2025, 6, 1)),
        ],
        match_reviews=[
            review_row(("VW", "GOL"), ("Volkswagen", "Gól"), False, "2025-03-01")
        ],
    )
    forecasts = forecast.price_forecast(spark, source).orderBy("horizon").collect()
    assert [row["predicted_price"] for row in forecasts] == pytest.approx(
        [81, 72.9, 65.61], 1e-5
    )
    assert [row["actual_price"] for row in forecasts] == [95, None, 1]
    [prediction] = premiums.premium_model(spark, source).collect()
    assert prediction["predicted_premium"] == pytest.approx(50)
    assert match_classifier.match_classifier(spark, source).first()["predicted"]


def test_forecast_ignores_outlier_last_price(spark, tmp_path):
    prices_by_month = {"abril": "100", "maio": "100", "junho": "100", "julho": "1000"}
    history = [
        price_row(valor=price, month=f"{month} 2025")
        for month, price in prices_by_month.items()
    ]
    source = write_tables(tmp_path, raw_fipe=history)
    [august_forecast] = forecast.price_forecast(
        spark, source, months=1, held_back=0
    ).collect()
    assert august_forecast[-4:] == (date(2025, 8, 1), 1000, None, 100)
    [unfiltered_forecast] = forecast.price_forecast(
        spark, source, None, 1, 0, max_step=np.inf
    ).collect()
    assert unfiltered_forecast["predicted_price"] > 1000


def test_forecast_distinguishes_high_vehicle_ages_and_stays_finite(
    spark, lake, tmp_path
):
    history = [
        price_row(valor="50", month="junho 2025"),
        price_row("Gone", valor="9", month="maio 1000"),
    ]
    history.append(price_row(valor="41", month="julho 2025"))
    source = write_tables(tmp_path, raw_fipe=[row | {"ano": 1980} for row in history])
    forecast_df = forecast.price_forecast(spark, source, lake, months=1, held_back=0)
    assert all(
        0 < row["predicted_price"] <= row["last_price"] for row in forecast_df.collect()
    )
    assert not lake.read(forecast.PRICE_DRIFT).where("age = 45").isEmpty()


def test_segmentation_raises_when_not_converged(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(segments, "_SETTLED", 0)
    monkeypatch.setattr(segments, "_MOST_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.vehicle_segments(spark, odd_tables)


@pytest.mark.parametrize(
    ("name", "level"),
    [
        ("insurer_price_factors", "seguradora_padrao"),
        ("bonus_class_factors", "classe_bonus"),
    ],
)
def test_price_factors_match_dense_least_squares_fit(scenarios, name, level):
    quotes_pdf = (
        run_reference_sql(scenarios["usual"].source, "priced_quotes")
        .to_pandas()
        .dropna(subset=level)
    )
    counts = quotes_pdf[level].value_counts().sort_index()
    design_matrix = np.hstack(
        [pd.get_dummies(quotes_pdf[column]) for column in (level, "chave_modelo")]
    )
    effects = np.linalg.lstsq(design_matrix * 1.0, np.log(quotes_pdf.valor_seguro))[0][
        : len(counts)
    ]
    actual_rows = sorted(JOBS[name](*scenarios["usual"]).collect())
    assert [row[:2] for row in actual_rows] == list(counts.items())
    expected_factors = np.exp(effects - np.average(effects, weights=counts))
    assert [row["price_factor"] for row in actual_rows] == pytest.approx(
        expected_factors, rel=1e-9
    )


@pytest.mark.parametrize("scenario", ["usual", "odd"])
def test_premium_quantile_rank_error_is_within_one_percent(scenarios, scenario):
    sorted_premiums = defaultdict(list)
    for row in records(
        run_reference_sql(scenarios[scenario].source, "priced_quotes").sort_by(
            "valor_seguro"
        )
    ):
        sorted_premiums[row["chave_modelo"]].append(row["valor_seguro"])
    actual_rows = demand.approx_premium_quantiles(*scenarios[scenario]).collect()
    assert {row[0]: row[1] for row in actual_rows} == {
        key: len(values) for key, values in sorted_premiums.items()
    }
    for model, count, *quantiles in actual_rows:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = bisect_left(sorted_premiums[model], value) + 1
            max_rank = bisect_right(sorted_premiums[model], value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("scenario", ["usual", "odd"])
def test_shopper_estimates_are_within_five_percent(scenarios, scenario):
    cpfs_by_group = defaultdict(list)
    for row in records(run_reference_sql(scenarios[scenario].source, "quote_rows")):
        cpf_digits = re.sub("[^0-9]", "", row["cpf"] or "")
        start_date = row["vigencia_inicio"]
        if len(cpf_digits) == 11 and start_date and row["seguradora_padrao"]:
            for group_key in product(
                (row["seguradora_padrao"], None), (start_date.replace(day=1), None)
            ):
                cpfs_by_group[group_key].append(cpf_digits)
    actual_rows = demand.approx_distinct_shoppers(*scenarios[scenario]).collect()
    assert {row[:2]: row["quotes"] for row in actual_rows} == {
        k: len(v) for k, v in cpfs_by_group.items()
    }
    for row in actual_rows:
        assert row["shoppers"] == pytest.approx(
            len(set(cpfs_by_group[row[:2]])), rel=0.05, abs=2
        )
