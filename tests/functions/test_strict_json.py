"""Test that JSON parsing accepts only a single complete object and preserves numeric literals."""

from kerbclock.functions import strict_json
from tests.support.builders import evaluate_expression, make_df
from tests.support.comparison import collect_sorted_rows

LONG_KEY = "k" * 60_000
VALID_OBJECTS = [
    "{}",
    ' {"a": [1, {"b": null}]}\n',
    '{"unparsed": "x"}',
    f'{{"{LONG_KEY}": "{LONG_KEY}", "{LONG_KEY}2": 1}}',
    f'{{"a": {"[" * 20_000}{"]" * 20_000}}}',
    f'{{"a": {"9" * 1500}}}',
]

# Synthetic, intentionally invalid inputs.
INVALID_OBJECTS = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    '{"a": 1',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    "{} x",
    "{},{}",
    "{}]}",
    "{},{}]}",
    '{}],"frame_closed":true}',
    '{}],"other":[1',
    "<html></html>",
    f'{{"{LONG_KEY}\n": 1}}',
]


def test_accepts_only_single_complete_object(spark):
    expected = dict.fromkeys(VALID_OBJECTS, True) | dict.fromkeys(
        INVALID_OBJECTS, False
    )
    assert (
        evaluate_expression(spark, strict_json.is_json_object("x"), expected)
        == expected
    )


def test_preserves_literal_text_of_leaf_values(spark):
    expected = {
        '{"k": 1.50}': "1.50",
        '{"k" :\n-0}': "-0",
        '{"k": 1E+2}': "1E+2",
        '{"k": 12345678901234567890123}': "12345678901234567890123",
        '{"k": true}': "true",
        r'{"k": "says \"k\": 1.50"}': 'says "k": 1.50',
        '{"K": 1}': None,
        r'{"\u006b": 1.50}': "1.50",
        '{"k": [1.50, {"k": 1.5}, "2.50]"]}': '[1.50,{"k":1.5},"2.50]"]',
        f'{{"k": {{"{LONG_KEY}": -1}}}}': f'{{"{LONG_KEY}":-1}}',
    }
    parsed = strict_json.parse_wrapped_json(strict_json.quote_numbers("x"), "k string")
    leaf_values = make_df(spark, [(text,) for text in expected], "x string").withColumn(
        "leaf", strict_json.unwrap_json(parsed)["k"]
    )
    assert (
        dict(
            collect_sorted_rows(
                leaf_values, "x", strict_json.restore_raw_json_sql("leaf")
            )
        )
        == expected
    )


def test_quote_numbers_does_not_repair_malformed_json(spark):
    malformed = [
        f'{{"a": 1.5, {member}}}'
        for member in ("1.5: 2", '"b": 01.5', '"b": 1.', '"b": -')
    ]
    is_valid = strict_json.fits(
        strict_json.parse_wrapped_json(strict_json.quote_numbers("x"), "a string")
    )
    assert evaluate_expression(spark, is_valid, malformed) == dict.fromkeys(
        malformed, False
    )
