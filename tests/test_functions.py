import datetime as dt
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from tabulon.functions.columns import column, first_match, null_where
from tabulon.functions.dates import (
    calendar_parts,
    is_federal_holiday,
    parse_date,
    parse_timestamp_ntz,
    slot_label,
)
from tabulon.functions.documents import json_field, parse_document
from tabulon.functions.html import Selector, select_html
from tabulon.functions.numbers import (
    divide_half_even,
    format_amount,
    parse_number,
    percent_label,
    sum_with_fallback,
    truncate,
    weighted_variance,
)
from tabulon.functions.strings import (
    clean_text,
    concat_fields,
    fill_url,
    parse_position,
    text_contains,
    without_query,
)
from tabulon.functions.vectors import argmax, softmax
from tabulon.operators.requests import validate_requests
from tests.support import make_df


def assert_expression_results(spark, expression, cases, schema="x string"):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert (
        dict(
            zip(
                cases,
                (
                    row[0]
                    for row in make_df(spark, rows, schema).select(expression).collect()
                ),
            )
        )
        == cases
    )


def test_column_handles_special_characters_in_names(spark):
    names = ["main.feels_like", "Date/Time", "Unnamed: 2", "a`b"]
    df = make_df(spark, [(1, 2, 3, 4)], "a int, b int, c int, d int").toDF(*names)
    assert tuple(df.select(*map(column, names)).first()) == (1, 2, 3, 4)


def test_null_conditions_are_treated_as_false(spark):
    x = F.col("x")
    assert_expression_results(
        spark,
        first_match([(x > 5, "high"), (x > 1, "mid")], "low"),
        {9: "high", 2: "mid", None: "low"},
        "x int",
    )
    assert_expression_results(
        spark, null_where(F.lit(7), x > 5), {9: None, 2: 7, None: 7}, "x int"
    )


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys([None, "", "NaN", "Infinity", "3d", "1,2,3"], 0.0)
    assert_expression_results(
        spark,
        parse_number("x", decimal=",", default=0),
        {"8,5": 8.5, " -3 ": -3.0, **invalid_cases},
    )
    assert_expression_results(
        spark, parse_number("x", thousands=","), {"41,250.00": 41250.0, "n/a": None}
    )


def test_division_rounds_half_to_even_exactly(spark):
    cases = {
        (a, b): round(Fraction(a, b))
        for a in [*range(-9, 10), 10**17 + 1, 10**17 + 3]
        for b in (1, 2, 4, 6)
    }
    assert_expression_results(
        spark,
        divide_half_even(F.col("a"), F.col("b")),
        cases | {(1, 0): None},
        "a bigint, b bigint",
    )


def test_label_formatting(spark):
    assert_expression_results(
        spark,
        percent_label(F.col("a"), F.col("b")),
        {(7, 40): "17.50%", (1, 800): "0.12%"},
        "a bigint, b bigint",
    )
    assert_expression_results(
        spark,
        format_amount("x", " €"),
        {1300000.4: "1 300 000 €", -2.5: "-2 €", None: None},
        "x double",
    )
    assert_expression_results(
        spark, slot_label("d", "h"), {(3, 22): "Th22", (0, 5): "Mo05"}, "d int, h int"
    )


def test_truncation_and_fallback_sum(spark):
    assert_expression_results(
        spark, truncate("x"), {-4.7: -4, 0.29 * 100: 28, 1e300: None}, "x double"
    )
    total = sum_with_fallback([F.col("a"), F.col("b")], F.lit(9.0))
    assert_expression_results(
        spark,
        total,
        {(1.0, None): 1.0, (None, None): 9.0, (2.0, -2.0): 9.0},
        "a double, b double",
    )


def test_weighted_variance_is_numerically_stable_for_large_values(spark):
    values = 1e9 + np.arange(5.0)
    weights = [1, 4, 2, 9, 3]
    df = make_df(spark, [*zip(values, weights), (None, 50)], "x double, w int")
    variance = df.agg(weighted_variance(F.col("x"), F.col("w"))).first()[0]
    assert variance == pytest.approx(np.repeat(values, weights).var(), rel=1e-5)


def test_string_concatenation_parsing_and_matching(spark):
    assert_expression_results(
        spark,
        concat_fields(["a", "b"]),
        {("x", "y"): "x y", ("x", None): None},
        "a string, b string",
    )
    assert_expression_results(
        spark,
        concat_fields(["a", "b"], null_as=""),
        {("x", None): "x ", (None, None): " "},
        "a string, b string",
    )
    assert_expression_results(spark, without_query("x"), {"a?b?c": "a", "a": "a"})
    assert_expression_results(
        spark, fill_url("?q=%s&n=1", "x"), {"Le Puy & 5%": "?q=Le+Puy+&+5%&n=1"}
    )
    assert_expression_results(
        spark,
        parse_position("x"),
        {"1.5,-2": (1.5, -2.0), "1.5": None, "1,x": None, "1,2,3": None, "": None},
    )
    assert_expression_results(
        spark,
        text_contains("x", "É.", ignore_case=True),
        {"café.": True, "cafés": False},
    )


def test_clean_text_removes_whitespace_other_than_inner_spaces(spark):
    assert_expression_results(
        spark,
        clean_text("x"),
        {" Ça  va?\nOUI\t½\xa0£3_ ": "ça  vaoui½3", "!!!": "", None: None},
    )


def test_only_valid_dates_and_timestamps_are_parsed(spark):
    assert_expression_results(
        spark,
        parse_date("x", "dd-MM-yyyy"),
        {"05-02-2021": dt.date(2021, 2, 5), "30-02-2021": None, "2021-02-05": None},
    )
    dst_gap_cases = {"3/9/2014 2:30:00": dt.datetime(2014, 3, 9, 2, 30)}
    invalid_cases = dict.fromkeys(
        [
            "4/31/2014 8:00:00",
            "4/1/2014 24:00:00",
            "4/1/2014 1:00:60",
            "4/1/2014",
            "",
            None,
        ]
    )
    timestamp = parse_timestamp_ntz("x", "M/d/yyyy H:mm:ss")
    assert_expression_results(spark, timestamp, dst_gap_cases | invalid_cases)
    assert_expression_results(
        spark,
        F.array(*calendar_parts(timestamp, "weekday", "hour").values()),
        {"3/9/2014 2:30:00": [6, 2]},
    )


def test_holidays_match_pandas_calendar(spark):
    days = pd.date_range("1990-01-01", "2035-12-31")
    is_holiday = days.isin(USFederalHolidayCalendar().holidays(days[0], days[-1]))
    assert_expression_results(
        spark,
        is_federal_holiday("x"),
        dict(zip(days.date, is_holiday.tolist())),
        "x date",
    )


def test_parse_document_requires_single_complete_json_object(spark):
    # These invalid bodies are synthetic test data.
    invalid_bodies = [
        '{"a": [1, 2',
        '{"a": [1]',
        '{"a": [1]} x',
        '{"a": [1]}]',
        '{"a": [1]}{}',
        '[{"a": [1]}]',
        "null",
        "",
        None,
    ]
    cases = {
        ' {"a": [1], "b": 0} ': ([1],),
        "{}": (None,),
        **dict.fromkeys(invalid_bodies),
    }
    assert_expression_results(spark, parse_document("x", "a array<int>"), cases)
    assert_expression_results(
        spark,
        json_field("x", "$[0].lat", "double"),
        {'[{"lat": "4.5"}]': 4.5, "[]": None},
    )


def test_request_validation_does_not_coerce_types(spark):
    expected_errors = {
        '{"flag": false, "extra": [1], "size": 1e2, "name": "a"}': None,
        '{"name": 5, "size": 1, "flag": true}': "name must be a string",
        '{"name": "a", "size": "1", "flag": true}': "size must be a double",
        '{"name": "a", "size": true, "flag": true}': "size must be a double",
        '{"name": "a", "size": 1, "flag": 1}': "flag must be a boolean",
        '{"name": "a", "size": 1, "flag": null}': "flag must be a boolean",
        '{"Name": "a", "size": 1, "flag": true}': "name must be a string",
        '{"name": "a", "size": 1, "flag": true': "body is not a JSON object",
        None: "body is not a JSON object",
    }
    fields = {"name": "string", "size": "double", "flag": "boolean"}
    validated_rows = validate_requests(
        make_df(spark, zip(expected_errors), "body string"), "body", fields
    ).collect()
    assert [row.error for row in validated_rows] == list(expected_errors.values())
    assert validated_rows[0] == ("a", 100.0, False, None)


def test_html_selectors(spark):
    page = """<script>'<div class="t">no</div>'</script><!-- <div class="t">no</div> --><![odd]>
        <div class='x t'> A &amp; <b>B</b><br></i></div><div class="tt">no</div>
        <div class="box"><div><div class="d">nested</div></div><p>open<div class="d">1</div><div class="d">2</div></div>
        <a\nid=k href='u?a=1&amp;b'>link<a id="k"><div class="t">unclosed"""
    selectors = {
        "texts": Selector("div", "t"),
        "children": Selector("div", "d", first_child_of=Selector("div", "box")),
        "links": Selector("a", element_id="k", attribute="href"),
    }
    expected = ([" A & B", "unclosed"], ["1"], ["u?a=1&b", None])
    assert_expression_results(
        spark, select_html("x", selectors), {page: expected, None: ([], [], [])}
    )


def test_softmax_avoids_overflow_and_argmax_returns_first_index_on_ties(spark):
    scores = F.array("a", "b")
    assert_expression_results(
        spark,
        softmax(scores),
        {(1e300, 0.0): [1.0, 0.0], (-5.0, -5.0): [0.5, 0.5]},
        "a double, b double",
    )
    assert_expression_results(
        spark, argmax(scores), {(1.0, 1.0): 0, (1.0, 2.0): 1}, "a double, b double"
    )
