"""Tests for column functions on hand-picked values. The malformed JSON is synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from galley.functions import times
from galley.functions.json_text import field_types, parse_json_strict
from galley.functions.loyalty import loyalty_tier, vip_flag
from galley.functions.money import mean_amount, to_money
from galley.functions.orders import (
    channel,
    round_line_prices,
    item_count,
    item_names,
    parse_items,
)
from galley.functions.reviews import REVIEW_INSTRUCTION, review_prompt
from galley.schemas import CLASSIFICATION_FIELDS
from galley.session import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases`, of type `input_type`, to its value."""

    def assert_cases(column_fn, input_type: str, cases: dict) -> None:
        input_df = create_literal_df(spark, zip(cases), f"given {input_type}")
        results = (
            input_df.select(column_fn(col("given"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parse_json_strict_requires_single_complete_value(check):
    cases = {
        '{"a": 1, "b": 2}': {"a": 1},
        ' {"a": 1}\n': {"a": 1},
        '{"a": "one"}': {"a": None},
        '{"A": 1}': {"a": None},
        '{"a": 1': None,
        '{"a": 1} and more': None,
        '{"a": 1}{"a": 2}': None,
        '{"a": 1}}': None,
        '{"a": 1}}]': None,
        '{"a": 1}, "b": 2': None,
        '{"a": 1}}, {"b": 2': None,
        '{"a": 1}],[]] junk': None,
        '{"a": 1},"b":null} junk': None,
        '{"a": 1},"":{"a": 2}': None,
        '[{"a": 1}]': None,
        "{'a': 1}": None,
        "": None,
        None: None,
    }
    check(lambda text: parse_json_strict(text, "struct<a: int>"), "string", cases)


@st.composite
def tampered_json(draw) -> str:
    value = draw(
        st.sampled_from(
            [
                '{"a": 1}',
                '{"a": [1, {"b": null}]}',
                '[{"a": 1}]',
                '[{"a": "x"}, {}]',
                "[]",
                "7",
            ]
        )
    )
    fragments = st.sampled_from(
        [*'[]{},:" ', '"":', '"b":', "null", "[]", "{}", "],[]]", ',"b":null}', "junk"]
    )
    index = draw(st.sampled_from([len(value), len(value) - 1, 0]))
    return (
        value[:index]
        + "".join(draw(st.lists(fragments, max_size=4)))
        + draw(st.sampled_from([value[index:], ""]))
    )


@settings(max_examples=15)
@given(st.lists(tampered_json(), min_size=150, max_size=150))
def test_parsing_matches_json_loads_on_fuzzed_input(spark, texts):
    def get_expected(text: str) -> tuple[bool, int | None]:
        try:
            value = json.loads(text)
        except ValueError:
            return False, None
        items = value if isinstance(value, list) else [value]
        return isinstance(value, dict), (
            len(items) if all(isinstance(item, dict) for item in items) else None
        )

    text = col("text")
    parsed_df = create_literal_df(spark, zip(texts), "text string").select(
        text, parse_json_strict(text, "struct<a: int>").isNotNull(), item_count(text)
    )
    assert list(map(tuple, parsed_df.collect())) == [
        (text, *get_expected(text)) for text in texts
    ]


def test_parse_json_strict_returns_null_on_nested_syntax_error(check):
    malformed = [
        f'{{"a": 1, "b": {value}}}'
        for value in ('[{"c": tru}]', '[{"c": 1} {}]', '"x\ny"', r'"\q"')
    ]
    check(
        lambda text: parse_json_strict(text, "struct<a: int, b: string>"),
        "string",
        dict.fromkeys(malformed),
    )


def test_field_types_distinguishes_quoted_values_from_native_types(check):
    cases = {
        '{"a": 1.5, "b": "1.5", "c": [1], "d": "[1]"}': [
            "number",
            "string",
            "array",
            "string",
        ],
        '{"a": null, "b": "null", "c": {}, "d": false}': [
            "null",
            "string",
            "object",
            "boolean",
        ],
        r'{"a": "\"\\", "b": true}': ["string", "boolean"],
        "[1]": None,
    }
    check(lambda text: field_types(text)["json_type"], "string", cases)


def test_item_count(check):
    cases = {'[{}, {"quantity": "two"}]': 2, ' {"item_id": "I1"}': 1, "[]": 0}
    invalid_inputs = (
        "[{}, 1]",
        "[null]",
        "[[{}]]",
        "[{}",
        "{}, {}",
        '"[{}]"',
        "two naans",
        None,
    )
    check(item_count, "string", cases | dict.fromkeys(invalid_inputs))


def test_invalid_number_nulls_only_its_own_field(check):
    cases = {
        '[{"quantity": 2, "unit_price": 1.005}]': [2, Decimal("1.01")],
        '[{"quantity": 2.0, "unit_price": 3}]': [None, 3],
        '[{"quantity": "2", "unit_price": "3"}]': [None, None],
        '[{"quantity": 2147483648, "unit_price": 99999999.995}]': [None, None],
    }

    def extract_numeric_fields(items):
        line = round_line_prices(parse_items(items))[0]
        return array(line["quantity"], line["unit_price"])

    check(extract_numeric_fields, "string", cases)


def test_item_names_preserves_order_and_duplicates(check):
    check(
        item_names,
        "string",
        {
            '[{"name": "B"}, {}, {"name": "A"}, {"name": "B"}]': ["B", "A", "B"],
            "[": None,
        },
    )


def test_channel(check):
    cases = {
        "dine_in": "dine_in",
        "dine-in": "dine_in",
        "delivery": "delivery",
        "Delivery": "other",
        None: "other",
    }
    check(channel, "string", cases)


def test_money_is_rounded_half_up_and_null_on_overflow(check):
    cases = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        0.004: 0,
        1e8: None,
        float("inf"): None,
        None: None,
    }
    check(to_money, "double", cases)


def test_mean_amount_rounds_to_six_decimals_before_cents(check):
    cases = {Decimal("49995.00"): Decimal("0.01"), Decimal("49994.99"): 0}
    check(lambda total: mean_amount(total, lit(10_000_000)), "decimal(20,2)", cases)


def test_loyalty_thresholds_are_inclusive(check):
    cases = {
        999.99: "Bronze",
        1000: "Silver",
        2000: "Gold",
        4999.99: "Gold",
        5000: "Platinum",
        None: None,
    }
    check(loyalty_tier, "double", cases)
    check(vip_flag, "double", {4999.99: False, 5000: True, None: False})


def test_parse_timestamp_defaults_to_utc(check):
    expected = datetime(2026, 3, 7, 19, 30, tzinfo=UTC)
    valid_inputs = (
        "2026-03-07T19:30:00Z",
        "2026-03-07T23:30:00+04:00",
        "2026-03-07T19:30:00",
        "2026-03-07 19:30",
    )
    invalid_inputs = (
        "2026-02-30T10:00:00Z",
        "2026-03-07T25:00:00Z",
        "07/03/2026",
        "2026",
        "now",
        "",
        None,
    )
    cases = dict.fromkeys(valid_inputs, expected) | dict.fromkeys(invalid_inputs)
    check(
        times.parse_timestamp,
        "string",
        cases | {"2026-03-07T19:30:00.000001Z": expected.replace(microsecond=1)},
    )


def test_calendar_functions_use_utc_including_before_epoch(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    midnight = datetime(2026, 3, 8, tzinfo=UTC)
    check(
        times.utc_date,
        "timestamp",
        {pre_epoch: date(1969, 12, 31), midnight: date(2026, 3, 8), None: None},
    )
    check(times.utc_hour, "timestamp", {pre_epoch: 23, midnight: 0})
    check(
        times.day_name, "date", {date(2026, 3, 8): "Sunday", date(2026, 3, 9): "Monday"}
    )
    check(
        times.is_weekend,
        "date",
        {date(2026, 3, 6): False, date(2026, 3, 7): True, None: False},
    )


def test_review_prompt_lists_all_fields_and_appends_full_review(check):
    assert all(field in REVIEW_INSTRUCTION for field in CLASSIFICATION_FIELDS)
    long_review = "Lovely. " * 50_000
    check(
        review_prompt,
        "string",
        {
            long_review: REVIEW_INSTRUCTION + long_review,
            "": REVIEW_INSTRUCTION,
            None: None,
        },
    )
