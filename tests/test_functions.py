"""Test column expressions with fixed examples and against Python reference implementations on generated input."""

import json
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, parse_json, to_json

from panelspark.functions import json_values, names, numbers
from panelspark.functions.labels import Legend
from panelspark.operators.frames import create_local_df
from tests.support import plain

few_large_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def large_lists(elements):
    return st.lists(elements, min_size=60, max_size=120)


def apply(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_clean_name_examples(spark):
    examples = {
        " kab.  Alfa": "ALFA",
        "Kabupaten Kota Baru": "KOTA BARU",
        "Kota Baru": "BARU",
        "Kab.Alfa": "KAB.ALFA",
        "KabX Alfa": "KABX ALFA",
        "Kota ": "KOTA",
        "Lima Puluh Kota": "LIMA PULUH KOTA",
        "\tkota\N{NO-BREAK SPACE}alfa\n": "ALFA",
        "Straße": "STRASSE",
        "  ": "",
        None: None,
    }
    assert apply(spark, names.clean_name, examples) == list(examples.values())
    assert apply(spark, names.clean_name, [12], "int") == ["12"]
    assert apply(
        spark, lambda name: names.clean_name(name, prefixes=()), ["kota  Baru"]
    ) == ["KOTA BARU"]


@few_large_examples
@given(
    large_lists(
        st.lists(
            st.sampled_from(
                [
                    "kota",
                    "Kab",
                    "upaten",
                    *".iıéǆ \t\n\x0b\x1c\x1f\x85\xa0\u2028\u200b\u3000",
                ]
            )
        )
    )
)
def test_clean_name_matches_python(spark, token_lists):
    texts = list(map("".join, token_lists))
    assert apply(spark, names.clean_name, texts) == list(map(plain.clean, texts))
    assert apply(spark, names.is_named, texts) == [
        bool(plain.clean(text)) for text in texts
    ]


@few_large_examples
@given(large_lists(st.text("0179+-.eE d_,\n", max_size=6)))
def test_to_number_matches_python(spark, texts):
    texts += ["-", "NaN", "inf", "Infinity", "1e999", "0x1p3", "7.", " 7.5 ", None]
    assert apply(spark, numbers.to_number, texts) == list(map(plain.number, texts))


def test_to_year(spark):
    texts = [
        "2019",
        " 2019.0",
        "2.019e3",
        "-2147483648",
        "2019.5",
        "2147483648",
        "1e999",
        "2019d",
        "",
        None,
    ]
    assert (
        apply(spark, numbers.to_year, texts)
        == [2019, 2019, 2019, -(2**31)] + [None] * 6
    )


def test_rounding_matches_python_and_numpy_near_ties(spark):
    ties = [thousandths / 1000 for thousandths in range(-20_005, 100_000, 10)]
    values = ties + [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    assert apply(spark, numbers.round_display, values, "double") == [
        round(value, 2) for value in values
    ]
    assert (
        apply(spark, numbers.round_scaled, values, "double")
        == np.round(values, 2).tolist()
    )


@few_large_examples
@given(
    large_lists(
        st.floats(allow_nan=False, allow_infinity=False) | st.floats(1e12, 1e15)
    )
)
def test_round_display_matches_python_at_any_magnitude(spark, values):
    assert apply(spark, numbers.round_display, values, "double") == [
        round(value, 2) for value in values
    ]


def roundtrip_json(spark, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    parsed_df = json_values.with_parsed_json(df, "value", col("text"))
    return [text for (text,) in parsed_df.select(to_json("value")).collect()]


json_texts = st.text('a.0"\\}],é\n\0😀', max_size=5)
whole_floats = st.integers(-9, 9).map(float)
json_numbers = (
    st.integers(-(10**30), 10**30)
    | st.floats(allow_nan=False, allow_infinity=False)
    | whole_floats
)
json_documents = st.recursive(
    st.none() | st.booleans() | json_numbers | json_texts,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(json_texts, children, max_size=3),
    max_leaves=6,
)


@few_large_examples
@given(large_lists(json_documents))
def test_json_roundtrips_and_trailing_content_yields_null(spark, values):
    texts = list(map(json.dumps, values))
    assert [
        plain.canonical(json.loads(text)) for text in roundtrip_json(spark, texts)
    ] == list(map(plain.canonical, values))
    suffixes = (" x", "}", "]", ",1", ",1]", " {}")
    assert set(
        roundtrip_json(spark, [text + suffix for text in texts for suffix in suffixes])
    ) == {None}


@pytest.mark.parametrize(("token", "gap"), [(None, None), ("-", "-")])
def test_builds_json_object_from_fragments(spark, token, gap):
    json_col = json_values.build_json_object(
        json_values.fragment_excluding(
            parse_json(lit('{"a":1,"b":{"c":"}\\n"}}')), ["a"]
        ),
        json_values.fragment_excluding(parse_json(lit("[1]")), ["a"]),
        json_values.fields_fragment(
            {"name": lit("null"), "none": lit(None).cast("string")}
        ),
        json_values.numeric_fields_fragment(
            {"series": array(lit(1.5), lit(None))}, token
        ),
        json_values.raw_field_fragment("raw", lit("[]")),
    )
    actual = json.loads(spark.range(1).select(json_col).first()[0])
    assert actual == {
        "b": {"c": "}\n"},
        "name": "null",
        "none": None,
        "series": [1.5, gap],
        "raw": [],
    }


def test_legend(spark):
    assert apply(spark, Legend().label, [1, 5, None], "int") == [
        "Klaster 1",
        "Klaster 5",
        "No Data",
    ]
    assert apply(spark, Legend().color, [1, 4, 5, None], "int") == [
        "#22c55e",
        "#ef4444",
        None,
        "#9ca3af",
    ]
