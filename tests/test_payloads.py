import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.operators import payload_schema, payloads
from lakewarden.operators.payload_schema import (
    NoPayloadSchemaError,
    infer_payload_schema,
)
from lakewarden.sources.raw_zone import raw_inventory, tag_feed
from tests.builders import (
    EDGE_CASE_PAYLOADS,
    make_df,
    make_payload_df,
    physical_plan,
    parse_strict_json_object,
)
from tests.compare import assert_rows

RAW_SCHEMA = "raw_id bigint, feed string, year int, month int, day int, data string"


def make_raw_df(spark, days_and_payloads):
    rows = [
        (i, "f", 2024, 1, day, data) for i, (day, data) in enumerate(days_and_payloads)
    ]
    return make_df(spark, RAW_SCHEMA, rows)


def test_json_round_trip_preserves_rows(spark):
    schema = "`a.b` double, big decimal(22,0), at timestamp_ntz, s struct<x:string>, l array<bigint>"
    rows = [
        (
            float("nan"),
            Decimal("9" * 22),
            dt.datetime(2024, 3, 10, 2, 30, 0, 123456),
            ("",),
            [],
        ),
        (float("-inf"), None, None, (None,), [2**63 - 1, None]),
        (None, None, None, None, None),
    ]
    df = make_df(spark, schema, rows)
    assert_rows(payloads.rows_from_json(payloads.rows_to_json(df), df.schema), rows)


def test_json_rows_are_compact_and_keep_nulls(spark):
    df = make_df(spark, "b string, a int", [('é "x"\n\\', None)])
    assert payloads.rows_to_json(df).first().data == r'{"b":"é \"x\"\n\\","a":null}'


def test_parse_payload_keeps_valid_fields_and_flags_corrupt_records(spark):
    cases = {
        '{"a":1,"b":"x","extra":9}': (1, "x", False),
        '{"a":"no","b":"x"}': (None, "x", True),
        '{"a":"7","b":5}': (None, "5", True),
        '{"a":"7","a":7,"B":"x"}': (7, None, False),
        "{bad": (None, None, True),
        "[1]": (None, None, True),
        "null": (None, None, True),
        "{}": (None, None, False),
        " ": (None, None, False),
        None: (None, None, False),
    }
    schema = StructType.fromDDL("a bigint, b string")
    parsed_df = payloads.parse_payload(make_payload_df(spark, cases), schema, "corrupt")
    assert_rows(
        payloads.flatten_payload(parsed_df),
        [
            (i, data if is_corrupt else None, a, b)
            for i, (data, (a, b, is_corrupt)) in enumerate(cases.items())
        ],
    )


def test_wide_payload_fields_are_matched_by_name(spark):
    schema = StructType.fromDDL(", ".join(f"f{i} bigint" for i in range(120)))
    reordered = {"extra": 1, **{f"f{i}": i for i in reversed(range(120)) if i % 7}}
    assert_rows(
        payloads.parse_payload(
            make_payload_df(spark, [json.dumps(reordered), "{"]), schema, "bad"
        ),
        [(0, [i if i % 7 else None for i in range(120)], None), (1, [None] * 120, "{")],
    )


def test_payload_is_parsed_once_without_shuffle_or_python_udf(spark):
    source_df = spark.range(1).select(F.col("id").cast("string").alias("data"))
    schema = StructType.fromDDL("a bigint, b string, c double")
    flattened_df = payloads.flatten_payload(
        payloads.parse_payload(source_df, schema, "corrupt")
    )
    plan = physical_plan(flattened_df.filter("a > 1 AND corrupt IS NULL"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_flatten_payload_prefixes_conflicting_field_names(spark):
    source_df = make_payload_df(
        spark, ['{"Day":1,"id":2,"x":3,"X":4,"":5,"a.b`":6,"payload_id":7}']
    )
    schema = infer_payload_schema(source_df)
    flattened_df = payloads.flatten_payload(payloads.parse_payload(source_df, schema))
    assert flattened_df.first().asDict() == {
        "id": 0,
        "payload_": 5,
        "payload_Day": 1,
        "X": 4,
        "a.b`": 6,
        "payload_id": 2,
        "payload_payload_id": 7,
        "payload_x": 3,
    }
    assert payloads.get_payload_schema(flattened_df.schema) == schema


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"mode": "first", "order_by": ["id"]}, "struct<a:bigint,c:double>"),
        (
            {"mode": "first", "order_by": ["id"], "as_text": True},
            "struct<a:string,c:string>",
        ),
        ({}, "struct<a:string,b:array<bigint>,c:double>"),
        ({"as_text": True}, "struct<a:string,b:string,c:string>"),
    ],
)
def test_schema_inference_modes(spark, options, expected):
    source_df = make_payload_df(
        spark, ["{}", '{"z":', '{"c":1.5,"a":1}', '{"a":"x","b":[1]}']
    )
    assert infer_payload_schema(source_df, **options).simpleString() == expected


def test_sample_payload_skips_all_leading_empty_objects(spark):
    source_df = make_payload_df(spark, ["{}"] * 5000 + ['{"a":1}', '{"b":2}'])
    assert_rows(payload_schema.sample_payload(source_df, ["id"]), [(5000, '{"a":1}')])


def test_nested_types_are_merged_across_payloads(spark):
    source_df = make_payload_df(
        spark,
        [
            '{"s":{"n":1,"e":{}},"l":[{"x":1}],"m":{"k":1},"w":1,"z":[]}',
            '{"s":{"n":1.5,"t":true},"l":[{"y":[[1]]},null],"m":[1],"w":'
            + "9" * 22
            + "}",
        ],
    )
    assert infer_payload_schema(source_df) == StructType.fromDDL(
        "l array<struct<x:bigint,y:array<array<bigint>>>>, m string, "
        "s struct<e:string,n:double,t:boolean>, w decimal(38,0), z array<string>"
    )


def test_schema_inference_raises_without_non_empty_object(spark):
    with pytest.raises(NoPayloadSchemaError):
        infer_payload_schema(make_payload_df(spark, [None, "{}", "text"]), mode="first")


def test_profile_field_types_merges_types_and_counts_values(spark):
    large_integer = "9" * 20
    json_strings = [
        f'{{"n":1,"d":{large_integer},"m":1,"z":null}}',
        f'{{"n":{large_integer},"d":0.5,"m":true}}',
        "[]",
    ]
    assert_rows(
        payload_schema.profile_field_types(
            tag_feed(make_payload_df(spark, json_strings), "f")
        ).drop("feed"),
        [
            ("n", "decimal", 2, 2),
            ("d", "double", 2, 2),
            ("m", "string", 2, 2),
            ("z", "string", 1, 0),
        ],
    )


def test_payload_paths_match_recursive_traversal(spark):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(value, path):
        children = []
        if isinstance(value, dict):
            children = [(f"{path}/{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            children = [(f"{path}[]", child) for child in value]
        for child_path, child in children:
            yield child_path, json_types.get(type(child), "number")
            yield from walk(child, child_path)

    json_strings = [*EDGE_CASE_PAYLOADS, '{"d":[' * 30 + "1,2" + "]}" * 30] * 2
    nodes_per_payload = [
        list(walk(parse_strict_json_object(text), "")) for text in json_strings
    ]
    occurrences = Counter(node for nodes in nodes_per_payload for node in nodes)
    payload_counts = Counter(node for nodes in nodes_per_payload for node in set(nodes))
    assert_rows(
        payload_schema.profile_payload_paths(
            tag_feed(make_payload_df(spark, json_strings), "f")
        ),
        [
            ("f", *node, count, payload_counts[node])
            for node, count in occurrences.items()
        ],
    )


def test_frozen_schema_loss(spark):
    json_strings = [
        "{}",
        '{"n":1,"s":null,"x":1.5}',
        '{"n":1.5,"s":[1],"x":2,"new":1}',
        '{"n":"1","x":"2","new":null}',
    ]
    loss_df = payload_schema.measure_frozen_schema_loss(
        make_raw_df(spark, [(1, text) for text in json_strings]), "raw_id"
    )
    assert_rows(
        loss_df.drop("feed"),
        [
            ("n", "bigint", 3, 2),
            ("s", "string", 1, 0),
            ("x", "double", 3, 1),
            ("new", None, 1, 1),
        ],
    )


def test_schema_drift_skips_days_without_objects_but_includes_empty_objects(spark):
    raw_df = make_raw_df(
        spark,
        [
            (1, '{"a":1,"b":"x"}'),
            (2, "not json"),
            (4, '{"a":"1","b":null}'),
            (4, '{"a":2}'),
            (5, "{}"),
            (9, '{"b":[]}'),
        ],
    )
    drift_df = payload_schema.detect_schema_drift(raw_df).withColumn(
        "landing_date", F.day("landing_date")
    )
    assert_rows(
        drift_df.drop("feed"),
        [
            (4, "a", "retyped", "number", "number,string"),
            (4, "b", "removed", "string", None),
            (5, "a", "removed", "number,string", None),
            (9, "b", "added", None, "array"),
        ],
    )


def test_raw_inventory_counts_each_payload_in_one_category(spark):
    byte_sizes = [len((text or "").encode()) for text in EDGE_CASE_PAYLOADS]
    object_count = sum(
        parse_strict_json_object(text) is not None for text in EDGE_CASE_PAYLOADS
    )
    total = len(EDGE_CASE_PAYLOADS)
    assert_rows(
        raw_inventory(make_raw_df(spark, [(1, text) for text in EDGE_CASE_PAYLOADS])),
        [
            (
                "f",
                2024,
                1,
                1,
                total,
                3,
                object_count,
                total - 3 - object_count,
                sum(byte_sizes),
                max(byte_sizes),
            )
        ],
    )
