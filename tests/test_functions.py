import csv
import io
import json
import math
from urllib.parse import parse_qsl

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from reelmart.functions import bands, csv_text, numbers, text, urls
from tests.support import create_df

property_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, values, kind="string"):
    df = create_df(spark, f"place bigint, value {kind}", enumerate(values))
    return [row[1] for row in sorted(df.select("place", expression).collect())]


def assert_evaluates_to(spark, expression, cases, kind="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, kind))) == cases


def text_batch_strategy(*tokens):
    text_strategy = st.lists(st.sampled_from(tokens), max_size=8).map("".join)
    return st.lists(text_strategy, min_size=60, max_size=60)


def test_decimal_parsing_is_strict(spark):
    valid = {
        "7.5": 7.5,
        "+7": 7.0,
        "7.": 7.0,
        ".5": 0.5,
        "-1E3": -1000.0,
        "\xa0 8\n": 8.0,
    }
    invalid = [
        "",
        ".",
        "NaN",
        "inf",
        "1d",
        "7,5",
        "1 0",
        "0x1",
        "٣",
        "1e16",
        "1e999",
        "\x1f1",
    ]
    assert_evaluates_to(
        spark, numbers.parse_number("value"), valid | dict.fromkeys([*invalid, None])
    )


def test_integer_parsing_rejects_fractions_and_values_outside_safe_range(spark):
    cases = {"007": 7, "90.0": 90, "1.5e1": 15, "-0": 0, "12.5": None, "1e-1": None}
    cases |= {
        str(2**53 - 1): 2**53 - 1,
        str(2**53): None,
        str(-(2**53)): None,
        "9" * 30: None,
    }
    assert_evaluates_to(spark, numbers.parse_number("value", "bigint"), cases)


def test_integer_parsing_detects_fractions_without_float_rounding(spark):
    fractions = ["90.00000000000000001", "1e-400", "4503599627370497.5", "101e-1", ".1"]
    cases = {
        "100e-2": 1,
        " -1.250E+2 ": -125,
        "0e-400": 0,
        "0.00": 0,
        ".5e1": 5,
        "7.": 7,
    }
    assert_evaluates_to(
        spark, numbers.parse_number("value", "bigint"), cases | dict.fromkeys(fractions)
    )


def test_decades_round_down(spark):
    cases = {1999: 1990, 2000: 2000, -5: -10, None: None}
    assert_evaluates_to(spark, numbers.decade_of("value"), cases, "bigint")


def test_minutes_round_half_to_even(spark):
    cases = {150.0: 2, 210.0: 4, -90.0: -2, 1e300: None, None: None}
    assert_evaluates_to(spark, numbers.seconds_to_minutes("value"), cases, "double")


def test_safe_ratio_returns_null_instead_of_error_or_nan(spark):
    ratio = numbers.safe_ratio("value", "value")
    assert evaluate(spark, ratio, [2.0, 0.0, math.inf, None], "double") == [
        1.0,
        None,
        None,
        None,
    ]


def test_whitespace_regex_matches_whitespace_character_set(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    matches = evaluate(spark, col("value").rlike(text.WHITE_SPACE), characters)
    whitespace = {character for character, match in zip(characters, matches) if match}
    assert whitespace == set(text.WHITE_SPACE_CHARACTERS)


def test_text_is_stripped_and_never_null(spark):
    assert_evaluates_to(
        spark, text.normalize_text("value"), {"\t a  b　": "a  b", None: "", " ": ""}
    )


def test_ids_require_full_match(spark):
    cases = {" tt1\n": "tt1", "TT1": "", "tt": "", "tt1x": "", "x tt1": "", "tt٣": ""}
    assert_evaluates_to(spark, text.normalize_id("value"), cases)


def test_parses_genre_tags(spark):
    cases = {
        " A ,A,, B C\t,Unknown": ["A", "A", "B C", "Unknown"],
        " , ": [],
        None: None,
    }
    assert_evaluates_to(spark, text.parse_genre_tags("value"), cases)
    assert_evaluates_to(
        spark, text.parse_known_genre_tags("value"), {"Unknown, unknown": ["unknown"]}
    )


@pytest.mark.parametrize(
    "preset", [bands.CATALOG_RUNTIME_BANDS, bands.CATALOG_VOTE_BANDS]
)
def test_bands_are_right_closed(spark, preset):
    cases = {-1: None, 0: preset.labels[0], preset.edges[-1] + 1: None, None: None}
    for lower, upper, label in zip(preset.edges, preset.edges[1:], preset.labels):
        cases |= {lower + 1: label, upper: label}
    df = create_df(spark, f"{preset.measure} bigint", [(value,) for value in cases])
    assert dict(df.select(preset.measure, preset.label()).collect()) == cases


def test_cohort_bands_have_no_upper_bound(spark):
    df = create_df(spark, "runtime_minutes bigint", [(10**15,)])
    assert df.select(bands.COHORT_RUNTIME_BANDS.label()).first()[0] == "241+"


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 1)])
def test_rejects_invalid_band_edges(edges):
    with pytest.raises(ValueError):
        bands.Bands("band", "value", edges, ("low", "high"))


@property_test_settings
@given(
    text_batch_strategy(
        "a", "=", "&", "+", "%", "%2", "%26", "%3D", "%C3", "%A9", "%ff", "é", "?", "{"
    )
)
def test_url_parameter_parsing_matches_standard_library(spark, queries):
    request_urls = [f"https://api.example/?{query}#x=1" for query in queries]
    for query, pairs in zip(
        queries, evaluate(spark, urls.parse_url_parameters("value"), request_urls)
    ):
        assert [tuple(pair) for pair in pairs if pair.value] == parse_qsl(query)


def test_each_undecodable_byte_is_replaced(spark):
    queries = ["a=%ED%A0%80", "a=%ed%9f%bf", "a=%F0%9F%98", "a=%C0%AF"]
    actual = evaluate(
        spark, urls.parse_url_parameters("value"), [f"?{query}" for query in queries]
    )
    assert [list(map(tuple, pairs)) for pairs in actual] == [
        parse_qsl(query) for query in queries
    ]


def test_json_object_validation_is_strict(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n']
    invalid = ["", "[]", "1", "{", "{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":01}']
    with_trailing_data = ["{} x", "{}{}", "{}]", "{}}", "{},1", '{},"a":1']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        invalid + with_trailing_data, False
    )
    assert_evaluates_to(spark, urls.is_json_object("value"), cases)


def test_extract_json_string_accepts_only_non_empty_strings(spark):
    cases = {json.dumps({"a": value}): None for value in (5, "", None, ["x"], True)}
    assert_evaluates_to(
        spark,
        urls.extract_json_string("value", "$.a"),
        cases | {'{"a":"\\u00e9"}': "é", "{": None},
    )


@property_test_settings
@given(
    text_batch_strategy("a", " ", ",", '"', "\n", "\r\n", "\\", "é"),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_text_round_trips(spark, fields, line_end):
    records = [fields[start : start + 3] for start in range(0, len(fields), 3)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end * 2).writerows(records)
    parsed = transform(csv_text.split_csv_records("value"), csv_text.csv_fields)
    assert evaluate(
        spark, parsed, ["\N{ZERO WIDTH NO-BREAK SPACE}" + buffer.getvalue()]
    ) == [records]


def test_long_csv_field_is_not_truncated(spark):
    parsed = transform(csv_text.split_csv_records("value"), csv_text.csv_fields)
    assert evaluate(spark, parsed, ['"' + 'a"",' * 50_000 + '",b']) == [
        [['a",' * 50_000, "b"]]
    ]
