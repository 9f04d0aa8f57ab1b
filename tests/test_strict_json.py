import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakewarden.functions import json_paths, strict_json
from tests.builders import (
    EDGE_CASE_PAYLOADS,
    json_type,
    make_payload_df,
    parse_strict_json_object,
)
from tests.compare import assert_rows

JSON_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=6,
)


def get_json_types(value):
    if isinstance(value, dict):
        return {name: get_json_types(child) for name, child in value.items()}
    return (
        [get_json_types(child) for child in value]
        if isinstance(value, list)
        else json_type(value)
    )


def assert_parsed_like_python(spark, payloads):
    members = strict_json.parse_object(F.col("data"))
    fields = F.transform(
        F.map_entries(members),
        lambda entry: F.array(
            strict_json.decode_member_name(entry["key"]),
            strict_json.infer_value_type(entry["value"]),
            strict_json.as_text(entry["value"]),
        ),
    )
    parsed_df = make_payload_df(spark, payloads).select(
        "data", fields, json_paths.shape(F.col("data"))
    )
    for data, actual, shape in parsed_df.collect():
        expected = parse_strict_json_object(data)
        assert get_json_types(parse_strict_json_object(shape)) == get_json_types(
            expected
        ), data
        assert (actual is None) == (expected is None), data
        assert sorted(name for name, _, _ in actual or []) == sorted(
            expected or {}
        ), data
        for name, value_type, text in actual or []:
            value = text if value_type in ("string", "null") else json.loads(text)
            assert (value_type, value) == (
                json_type(expected[name]),
                expected[name],
            ), data


def test_edge_case_payloads_are_parsed_per_json_spec(spark):
    assert_parsed_like_python(spark, EDGE_CASE_PAYLOADS)


@given(st.lists(st.dictionaries(st.text(), JSON_VALUES), min_size=10), st.booleans())
def test_arbitrary_objects_round_trip(spark, objects, ensure_ascii):
    assert_parsed_like_python(
        spark, [json.dumps(o, ensure_ascii=ensure_ascii) for o in objects]
    )


def test_infers_type_for_numbers_of_varying_length(spark):
    numbers = [first + rest * n for first in "0189" for rest in "09" for n in range(41)]
    templates = ["{}", "-{}", "{}.05", "0.{}", "{}e-05", "{}E+0"]
    assert_parsed_like_python(
        spark, [f'{{"n":{t.format(n)}}}' for n in numbers for t in templates]
    )


def test_preserves_numeric_literals_verbatim(spark):
    numbers = [
        "0.0005",
        "12345678.5",
        "1.50",
        "1e3",
        "-0",
        "1e999",
        "-1.0E-07",
        "0." + "3" * 2000,
    ]
    values = numbers + [f'[{n},{{"1.5":"1.50","n":{n}}}]' for n in numbers]
    payload_df = make_payload_df(
        spark, [f'{{"s":"\\" :2.0,", "v" : {value} }}' for value in values]
    )
    token = strict_json.get_member(strict_json.parse_object(F.col("data")), "v")
    assert_rows(payload_df.select("id", strict_json.as_text(token)), enumerate(values))


def test_rejects_malformed_and_misplaced_numbers(spark):
    numbers = [
        "01.5",
        "1.",
        ".5",
        "+1.5",
        "1e",
        "1.5.5",
        "1-0",
        "--0",
        "-",
        "1.5 2.5",
        '1.5"x"',
    ]
    misplaced = ["{1.5:2}", '{"a":1,1.5:2}', '{"a":1,1.5}', '{"a":"x"1.5}']
    assert_parsed_like_python(
        spark, [f'{{"a":{number}}}' for number in numbers] + misplaced
    )


def test_resolves_duplicate_key_in_large_object(spark):
    assert_parsed_like_python(
        spark, ["{" + "".join(f'"{n}":0,' for n in range(60_000)) + '"7":1}']
    )


def test_payloads_that_differ_only_in_values_share_a_shape(spark):
    payloads = ['{"k2":"x","n":[12,-0.25]}', '{"k2":"\\"a\\": 7","n":[0,-31.5]}']
    shapes_df = make_payload_df(spark, payloads).select(json_paths.shape(F.col("data")))
    assert_rows(shapes_df, [('{"k2":"1","n":[1,-1.1]}',)] * 2)


def test_fuzzed_payloads_match_strict_reference_parser(spark):
    rng = random.Random(1)
    valid_payload = (
        '{"a": "x\\"y\\\\", "b": [1, {"c": null}, "z"], "d": -1.5, "e": true, "f": {}}'
    )
    fuzzed_payloads = []
    for _ in range(20_000):
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ 0u\n'])
            text = text[:pos] + inserted + text[pos + rng.randint(0, 2) :]
        fuzzed_payloads.append(text)
    assert_parsed_like_python(spark, fuzzed_payloads)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "bigint",
            {"7": 7, "-0": 0, '"7"': None, "7.0": None, "1e2": None, "9" * 19: None},
        ),
        (
            "decimal(22,0)",
            {"9" * 22: Decimal("9" * 22), "9" * 23: None, "1.5": None, "true": None},
        ),
        (
            "double",
            {
                "7": 7.0,
                "1e2": 100.0,
                "1e999": float("inf"),
                '"NaN"': None,
                "true": None,
            },
        ),
        ("boolean", {"true": True, "false": False, '"true"': None, "1": None}),
        ("string", {'""': "", "7": "7", "58.0": "58.0", "null": None}),
        ("string", {'{"k": ["v"]}': '{"k":["v"]}'}),
        (
            "date",
            {'"2024-02-29"': dt.date(2024, 2, 29), '"2023-02-29"': None, "2024": None},
        ),
        ("array<bigint>", {'[1,"x",null,2]': [1, None, None, 2], "[]": []}),
        ("array<bigint>", {"1": None, '"[]"': None}),
        ("struct<n:bigint,s:string>", {'{"n":"x","s":1}': (None, "1"), "[]": None}),
        ("struct<n:bigint>", {'{"n":1,"n":2}': (2,), '{"N":1}': (None,), "null": None}),
        ("map<string,bigint>", {'{"k":1}': {"k": 1}, "[]": None}),
    ],
)
def test_cast_token_converts_only_compatible_values(spark, data_type, cases):
    payload_df = make_payload_df(spark, [f'{{"v":{literal}}}' for literal in cases])
    token = strict_json.get_member(strict_json.parse_object(F.col("data")), "v")
    cast_df = payload_df.select(
        "id", strict_json.cast_token(token, DataType.fromDDL(data_type))
    )
    assert_rows(cast_df, enumerate(cases.values()))


def test_is_blank_matches_only_null_empty_or_json_whitespace(spark):
    payload_df = make_payload_df(spark, [None, "", " \t\r\n", "\x0c", "\xa0", " x"])
    blank_df = payload_df.filter(strict_json.is_blank(F.col("data")))
    assert_rows(blank_df.select("id"), [(0,), (1,), (2,)])
