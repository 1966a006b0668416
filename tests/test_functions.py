"""Tests for column expressions, using edge cases and Python's own formatting as a reference."""

import hashlib
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from tests.support import at, create_df
from tickerloom.functions import dates, geo, keys, numbers, scores, text, urls


def evaluate_expression(spark, data_type, values, expression):
    df = create_df(spark, f"x {data_type}", *[(value,) for value in values])
    return df.select(expression(col("x"))).toArrow().column(0).to_pylist()


def assert_expression_results(spark, data_type, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


def test_parse_iso_time_is_strict(spark):
    cases = {
        "2026-01-05": at("2026-01-05"),
        " 2026-01-05T09:30 ": at("2026-01-05 09:30"),
        "2026-01-05 09:30:01.25": at("2026-01-05 09:30:01.250"),
        "2026-03-08 02:30": at("2026-03-08 02:30"),
    }
    invalid_inputs = [
        "2026-02-30",
        "2026-1-5",
        "2026-01-05T24:00",
        "2026-01-05 09:30Z",
        "2026-01-05\n",
        "0000-01-01",
        None,
    ]
    assert_expression_results(
        spark, "string", dates.parse_iso_time, cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_day_month_year_accepts_one_or_two_digit_day_and_month(spark):
    cases = {
        "5/1/2015": date(2015, 1, 5),
        " 29/02/2024 ": date(2024, 2, 29),
        "29/02/2023": None,
        "5/1/15": None,
    }
    assert_expression_results(spark, "string", dates.parse_day_month_year, cases)


def test_format_minute_preserves_times_in_dst_gap(spark):
    assert_expression_results(
        spark,
        "timestamp_ntz",
        dates.format_minute,
        {at("2026-03-08 02:30"): "08/03/2026 02:30", None: None},
    )


def test_number_formatting_matches_python(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        0.125,
        2.675,
        0.005,
        0.0005,
        0.0015,
        0.0025,
        -0.001,
        1e-9,
        1e12,
        72.25,
    ]
    values += [round(rng.uniform(-300, 300), rng.randint(0, 5)) for _ in range(2000)]
    formatters = [numbers.two_decimals, numbers.format_change, numbers.format_price]
    formatted = evaluate_expression(
        spark,
        "double",
        values,
        lambda x: array(*[formatter(x) for formatter in formatters]),
    )
    assert formatted == [
        [f"{value:.2f}", f"{value or 0:+.2f}%", f"{value * 1000:,.0f} ₫"]
        for value in values
    ]
    assert_expression_results(
        spark,
        "bigint",
        numbers.format_volume,
        {1200: "1,200 CP", 2**63 - 1: f"{2**63 - 1:,} CP", None: None},
    )


def test_safe_arithmetic_handles_nulls_zeros_and_overflow(spark):
    df = create_df(
        spark, "a bigint, b bigint", (6, 0), (None, 2), (None, None), (2**63 - 1, 1)
    )
    result_df = df.select(
        numbers.safe_add("a", "b"),
        numbers.safe_subtract("a", "b"),
        numbers.safe_divide("a", "b"),
    )
    assert result_df.collect() == [
        (6, 6, None),
        (2, -2, None),
        (0, 0, None),
        (None, 2**63 - 2, float(2**63)),
    ]


def test_width_bucket_assigns_boundary_values_to_upper_bucket(spark):
    boundary_cases = {
        float(boundary): bucket
        for bucket, boundary in enumerate(range(5, 106, 5), start=1)
    }
    cases = boundary_cases | {4.99: 0, -1e9: 0, 9.999: 1, 1e9: 21, None: None}
    assert_expression_results(
        spark, "double", lambda x: numbers.width_bucket(x, 5.0, 105.0, 20), cases
    )


def test_haversine_distance(spark):
    def distance_from_origin(unit):
        return lambda longitude: geo.haversine_distance(
            lit(0.0), lit(0.0), lit(0.0), longitude, unit
        )

    miles = evaluate_expression(
        spark, "double", [0.0, 90.0, 180.0, None], distance_from_origin("mi")
    )
    assert miles == [0, pytest.approx(6221.924), pytest.approx(12443.849), None]
    assert evaluate_expression(spark, "double", [90.0], distance_from_origin("km")) == [
        pytest.approx(miles[1] * 1.60934)
    ]
    with pytest.raises(ValueError, match="unit"):
        distance_from_origin("li")(lit(1.0))


def test_surrogate_key_distinguishes_null_from_empty_by_default(spark):
    default_keys = evaluate_expression(
        spark, "string", ["b", "", None], lambda x: keys.surrogate_key(lit(1), x)
    )
    nulls_as_empty_keys = evaluate_expression(
        spark,
        "string",
        ["", None],
        lambda x: keys.surrogate_key(lit(1), x, nulls_as_empty=True),
    )
    assert default_keys[0] == hashlib.md5(b"1-b").hexdigest()
    assert (
        default_keys[1] != default_keys[2]
        and nulls_as_empty_keys == [default_keys[1]] * 2
    )


@pytest.mark.parametrize(
    ("given", "name"),
    [("Net Profit-2", "net_profit_2"), ("it's 5%", "its_5"), ("9 m", "_9_m")],
)
def test_safe_column_names(given, name):
    assert keys.safe_column_name(given) == name


def test_urls_are_parsed_as_plain_strings(spark):
    def parse_url_parts(url):
        return array(
            urls.url_host(url), urls.url_path(url), urls.url_parameter(url, "id")
        )

    cases = {
        "https://a.example:81/x/y/?id=7&z=1": ["a.example:81", "x/y/", "7"],
        "a.example": ["a.example", "", None],
        "a.example?id=": ["a.example", "", None],
        "/x#top": ["", "x#top", None],
        None: [None, None, None],
    }
    assert_expression_results(spark, "string", parse_url_parts, cases)
    absolute_url_cases = {
        "\xa0/x ": "https://s.example/x",
        "b.example": "b.example",
        "nan": None,
        " ": None,
        None: None,
    }
    assert_expression_results(
        spark,
        "string",
        lambda url: urls.absolute_url(url, "https://s.example"),
        absolute_url_cases,
    )


def test_score_format_and_parse_round_trip(spark):
    (formatted,) = evaluate_expression(
        spark,
        "double",
        [0.80504],
        lambda p: scores.format_score({"neutral": p, "negative": 1 - p}),
    )
    assert formatted == "positive=0.00%; neutral=80.50%; negative=19.50%"
    cases = {
        formatted: [0, 80.5, 19.5],
        "positive=70%": [70, 100, 0],
        "positive=1.2.3%; neutral=5%": [0, 100, 0],
        None: [0, 100, 0],
    }
    assert_expression_results(
        spark,
        "string",
        lambda score: array(*scores.parse_score_percentages(score)),
        cases,
    )


def test_strip_and_split_use_same_whitespace_characters(spark):
    padded = f"{text.WHITE_SPACE}a{text.WHITE_SPACE}b\u200b{text.WHITE_SPACE}"
    assert evaluate_expression(spark, "string", [padded, ""], text.words) == [
        ["a", "b\u200b"],
        [],
    ]
    assert evaluate_expression(spark, "string", [padded], text.strip) == [
        f"a{text.WHITE_SPACE}b\u200b"
    ]
