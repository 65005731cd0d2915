import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courseline.functions import dates, metrics, values
from tests.building import make_df


def evaluate(spark, build_expr, schema, rows):
    """Evaluate a column expression for each row, given as a tuple with one value per column."""
    df = make_df(spark, schema, rows)
    return [
        value for (value,) in df.select(build_expr(*map(F.col, df.columns))).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_formats_readings_as_plain_text(spark, ansi):
    cases = {
        (Decimal("70.50"), "ignored"): "70.5",
        (Decimal("700.0"), None): "700",
        (Decimal("0"), None): "0",
        (Decimal("-0.5"), None): "-0.5",
        (Decimal("1e-18"), None): "0.000000000000000001",
        (Decimal("1e19"), None): "10000000000000000000",
        (None, " it's 'ok' "): " its ok ",
        (None, ""): "",
        (None, None): None,
    }
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    actual = evaluate(session, values.value_text, "n decimal(38,18), s string", cases)
    assert actual == list(cases.values())


def test_numeric_value_parses_only_in_range_ascii_decimals(spark):
    valid_cases = {
        "70.50": "70.5",
        " \t70.5\n": "70.5",
        "+5.": "5",
        "-.5e1": "-5",
        "0.0000005": "0.000001",
        "-5e-7": "-0.000001",
        "999999999999.999999": "999999999999.999999",
        "1e-999999999": "0",
        "0e999": "0",
    }
    invalid_inputs = [
        "",
        "null",
        "70,5",
        "70kg",
        "７０",
        "٧٠",
        "1d",
        "NaN",
        "1e",
        "1e12",
        "1e2147483647",
    ]
    invalid_inputs += ["999999999999.9999995", "70\u00a0", None]
    actual = evaluate(
        spark, values.numeric_value, "s string", zip([*valid_cases, *invalid_inputs])
    )
    assert actual == [
        *map(Decimal, valid_cases.values()),
        *[None] * len(invalid_inputs),
    ]


def test_percentages_are_rounded_once_half_away_from_zero(spark):
    cases = {
        ("20", "80"): "25.00",
        ("20.1", "80"): "25.13",
        ("20.1", "-80"): "-25.13",
        ("21.88", "100.39"): "21.79",
        ("1.005", "100"): "1.01",
        ("-0.001", "100"): "0.00",
        ("999999999999", "0.000001"): "99999999999900000000.00",
        ("20", "0"): None,
    }
    pairs = [tuple(map(Decimal, pair)) for pair in cases]
    actual = evaluate(
        spark, values.percentage_text, "a decimal(28,6), b decimal(18,6)", pairs
    )
    assert actual == list(cases.values())


LOG_DECIMALS = st.decimals(-(10**11), 10**11, places=6)


@given(st.lists(st.tuples(LOG_DECIMALS, LOG_DECIMALS.filter(bool)), min_size=40))
def test_percentages_match_exact_arithmetic(spark, pairs):
    with localcontext() as context:
        context.prec = 80
        expected = [
            (100 * a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0 for a, b in pairs
        ]
    actual = evaluate(
        spark, values.percentage_text, "a decimal(28,6), b decimal(18,6)", pairs
    )
    assert actual == list(map(str, expected))


def test_midpoint_distance_is_compared_at_full_precision(spark):
    cases = {
        ("73", "70", "70"): False,
        ("73.000000000000000001", "70", "70"): True,
        ("67.5", "70", "71.000000000000000001"): True,
        ("9e19", "-9e19", "-9e19"): True,
    }
    triples = [tuple(map(Decimal, case)) for case in cases]
    schema = "x decimal(38,18), a decimal(38,18), b decimal(38,18)"
    actual = evaluate(
        spark,
        lambda *columns: values.exceeds_midpoint_distance(*columns, 3),
        schema,
        triples,
    )
    assert actual == list(cases.values())


def test_provider_names_must_match_exactly(spark):
    codes = {"fora": 0, "InBody": 2, "manual": 13, "inbody": -1, "omron ": -1, None: -1}
    assert evaluate(spark, metrics.provider_code, "s string", zip(codes)) == list(
        codes.values()
    )


def test_week_numbers_wrap_at_year_boundary(spark):
    days = [(datetime.date(2024, 12, 30),), (datetime.date(2021, 1, 1),)]
    assert evaluate(spark, dates.iso_week, "d date", days) == [1, 53]
    assert evaluate(spark, dates.baseline_week, "d date", days) == [0, 52]


def test_run_date_defaults_to_yesterday():
    assert dates.parse_run_date("20250113") == datetime.date(2025, 1, 13)
    assert (datetime.date.today() - dates.parse_run_date()).days == 1


@pytest.mark.parametrize("text", ["2025-01-13", "2025113", "20250230", ""])
def test_rejects_malformed_run_dates(text):
    with pytest.raises(ValueError):
        dates.parse_run_date(text)
