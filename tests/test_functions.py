"""Tests for column functions, using explicit cases and Python references on generated text."""

import hashlib
import hmac
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frota.functions import dates, metrics, names, numbers, personal_data, text
from frota.functions.html_tables import normalize_header
from frota.functions.json_text import is_json
from frota.functions.similarity import NameBatch
from frota.sources.scratch import create_small_dataframe
from tests.brute_force import names as slow
from tests.brute_force import privacy
from tests.brute_force.matching import join_key
from tests.support import parse_timestamp, records, session_with_conf

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)

TEXT_CASES = {
    text.trim: {"\u00a0\t a b\u2003": "a b", None: None},
    text.is_blank: {None: True, "": True, "\u00a0\n": True, " x": False},
    text.fold: {"Straße Æ ø": "Strasse AE o", "e\u0301ñ": "en", "a😀b": "a b"},
    names.normalize_text: {" Citroën  C3 ": "CITROEN C3", "VW.": "VW ", None: ""},
    names.canonical_brand: {
        "vw": "VOLKSWAGEN",
        "Mercedes-Benz": "MERCEDES-BENZ",
        "GM - Chevrolet": "GM CHEVROLET",
    },
    names.core_model: {
        "Gol 1.0 Flex 8V": "GOL 1 0",
        "Uno 1.1": "UNO 1 1",
        "Turbo Diesel": "",
    },
    names.model_slug: {
        "Gol (novo) 1.0": "gol__novo__1_0",
        "Doblò": "dobl_",
        "a😀": "a_",
    },
    names.join_key: {"Citroën up!": "citroen_up_", "Ñ a": "_a", None: None},
    names.join_key_as_written: {
        "Fiat Uno": "_iat_no",
        "FIAT UNO": "_",
        "VW GOL 1.0": "_1_0",
    },
    names.standard_insurer: {" Proteção\u00a0 Já ": "PROTECAO JA", " ": None},
    names.split_brand_model: {
        "VW - GOL - G5": ("VW", "GOL - G5"),
        "MERCEDES-BENZ C 180": ("MERCEDES BENZ", "C 180"),
        "LAND ROVER": ("LAND", "ROVER"),
        "FIAT": ("FIAT", ""),
    },
    numbers.parse_brl: {
        "R$ 72.350,90": 72350.9,
        "-R$ 5,00": 5,
        "1,2,3": None,
        "n/d": None,
    },
    numbers.parse_decimal_br: {
        "9.876,5": 9876.5,
        "-0,5 %": -0.5,
        "1.25": 125,
        "-": None,
    },
    numbers.parse_whole_number: {
        "2020.0": 2020,
        "2020": 2020,
        "2020.7": None,
        "x": None,
    },
    numbers.parse_plain_decimal: {"1.25": 1.25, "1.0E7": 1e7, "NaN": None, "1d": None},
    numbers.split_year_fuel: {
        "2020-1": (2020, 1),
        "2020": None,
        "2020-1-2": None,
        "x-1": None,
    },
    dates.month_label_parts: {
        "Agosto de 2025": ("Agosto", 2025, 8, date(2025, 8, 1)),
        "MARÇO/2025": ("MARÇO", 2025, 3, date(2025, 3, 1)),
        "maio": ("maio", None, 5, None),
        "maio de 0000": ("maio", 0, 5, None),
        "2025": (None, 2025, None, None),
    },
    normalize_header: {
        "Índice (*) Roubo/Furto (%)": "indice_roubo_furto_(pct)",
        "a___b": "a__b",
    },
    is_json: {
        **dict.fromkeys(["null", " {} ", '"a"', '{"a": 1, "a": [2]}'], True),
        **dict.fromkeys(
            [None, "", "{} x", "1, 2", "[1,]", "NaN", "{'a': 1}", '1,"2"]'], False
        ),
    },
}


def apply(spark, function, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", TEXT_CASES)
def test_column_function_returns_expected_values(spark, function, ansi):
    session = session_with_conf(spark, {"spark.sql.ansi.enabled": ansi})
    cases = TEXT_CASES[function]
    assert apply(session, function, cases) == list(cases.values())


def test_risk_bands_include_lower_bound_and_fall_back_to_claim_rate(spark):
    indices = [0.99, 1, 2, 4, 8, None, float("nan")]
    bands = apply(
        spark, lambda index: metrics.risk_bucket(index, F.lit(3.0)), indices, "double"
    )
    assert bands == [*metrics.RISK_BANDS, "médio", "médio"]
    assert apply(spark, lambda x: metrics.risk_bucket(x, x), [None], "double") == [
        "desconhecido"
    ]


def test_legacy_parsing_returns_null_for_march_and_drops_decimal_points(spark):
    labels = ["março de 2025", "maio de 2025"]
    months = apply(
        spark, lambda label: dates.parse_month_label(label, as_written=True), labels
    )
    assert months == [None, date(2025, 5, 1)]
    values = [1.25, 30.0, -0.00001, 12345678.5]
    assert apply(spark, numbers.drop_decimal_point, values, "double") == [
        125,
        30,
        -1,
        123456785,
    ]


def test_strict_parsing_rejects_non_numeric_text_but_allows_null(spark):
    def parse_strict(number):
        return numbers.parse_decimal_br(number, strict=True)

    assert apply(spark, parse_strict, ["1,5", None]) == [1.5, None]
    with pytest.raises(Exception, match="not a pt-BR number: n/d"):
        apply(spark, parse_strict, ["n/d"])


def test_utc_conversions_ignore_session_time_zone(strained):
    timestamp = dates.timestamp_literal(parse_timestamp("1969-12-31 23:59:59.999999"))
    converted_df = strained.range(1).select(
        dates.utc_date(timestamp), dates.to_utc_timestamp_ntz(timestamp)
    )
    [row] = records(converted_df)
    assert list(row.values()) == [
        date(1969, 12, 31),
        parse_timestamp("1969-12-31 23:59:59.999999"),
    ]


def test_pseudonym_matches_standard_hmac(spark):
    # The secret and the CPF are synthetic test data.
    digest = hmac.new(
        hashlib.sha256(b"made up").digest(), b"11122233344", "sha256"
    ).hexdigest()
    keys = map(F.lit, personal_data.derive_hmac_keys("made up"))
    [token] = apply(
        spark, lambda cpf: personal_data.pseudonymize_value(cpf, *keys), ["11122233344"]
    )
    assert token.translate(str.maketrans("ghijklmnop", "0123456789")) == digest[:32]
    assert token.isalpha()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 10**12), min_size=20))
def test_formatted_prices_round_trip(spark, cents):
    amounts = [f"R$ {c // 100:,}".replace(",", ".") + f",{c % 100:02}" for c in cents]
    assert apply(spark, numbers.parse_brl, amounts) == [c / 100 for c in cents]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aZ09 _.-çÉñ\u00a0\u0301😀\n", max_size=12), min_size=40))
def test_join_key_and_normalize_text_match_python_reference(spark, texts):
    assert apply(spark, names.normalize_text, texts) == list(map(slow.clean, texts))
    keys = apply(spark, names.join_key, texts)
    assert keys == list(map(join_key, texts)) == apply(spark, names.join_key, keys)


# Fragments of synthetic license plates and taxpayer numbers (CPFs).
TEXT_FRAGMENTS = [
    "ZZZ",
    "z",
    "-",
    "9Z99",
    "9999",
    "111.222.333-44",
    "11122233344",
    " ",
    "\n",
    "_",
    "é",
]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=7).map("".join), min_size=80
    )
)
def test_column_and_message_redaction_match_reference(spark, texts):
    expected = list(map(privacy.redact, texts))
    assert apply(spark, personal_data.redact, texts) == expected
    assert list(map(personal_data.redact_message, texts)) == expected


def _is_single_spaced(name):
    return "  " not in name


NAME_STRATEGY = st.one_of(
    st.text("ABC ", max_size=14), st.text("ABCDEFGHIJ1 ", min_size=60, max_size=70)
)


@settings(HYPOTHESIS_SETTINGS, max_examples=150)
@given(st.lists(NAME_STRATEGY.filter(_is_single_spaced), min_size=2, max_size=5))
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    batch = NameBatch(texts)
    indices = np.arange(len(texts))
    scores = batch.scores(indices.repeat(len(texts)), np.tile(indices, len(texts)))
    assert scores == pytest.approx(
        [slow.similarity(a, b) for a in texts for b in texts]
    )
    assert (batch.ceilings(indices, indices).ravel() >= scores - 1e-9).all()
