"""Tests for key glob patterns, numeric attribute parsing and filter conditions."""

from pyspark.sql import functions as F

from tests.frames import frame
from vicinage.functions.attributes import (
    parse_number,
    passes_conditions,
    with_numeric_operands,
)
from vicinage.functions.patterns import (
    matches,
    matches_translated,
    translate,
    translate_column,
)

KEYS = ["", "k1", "k2", "k10", "K1", "k.1", "k*", "k-", "k]", "k^", "k\n", "k😀", "k\\"]
EXPECTED_MATCHES = {
    "": [""],
    "*": KEYS,
    "k1": ["k1"],
    "*1*": ["k1", "k10", "K1", "k.1"],
    "k?": ["k1", "k2", "k*", "k-", "k]", "k^", "k\n", "k😀", "k\\"],
    "k[1-2]": ["k1", "k2"],
    "k[^*-z]": ["k\n", "k😀"],
    "k[-1]": ["k1", "k-"],
    "k[1-]": ["k1", "k-"],
    "k[1\\-3]": ["k1", "k-"],
    "k[\\]^]": ["k]", "k^"],
    "k[1&&2]": ["k1", "k2"],
    "k.?": ["k.1"],
    "k\\*": ["k*"],
    "k\\\\": ["k\\"],
    "k]": ["k]"],
    "k(1|2)": [],
    **dict.fromkeys(["k[1", "k[]", "k[^]", "k[]]", "k[2-1]", "k\\", "k[1\\]"], []),
}


def test_literal_and_column_patterns_match_same_keys(spark):
    keys = frame(spark, "key string", [(key,) for key in KEYS])
    match_flags = keys.select(
        F.array(*(matches(F.col("key"), pattern) for pattern in EXPECTED_MATCHES))
    ).collect()
    literal_matches = {
        pattern: [key for key, (flags,) in zip(KEYS, match_flags) if flags[i]]
        for i, pattern in enumerate(EXPECTED_MATCHES)
    }
    assert literal_matches == EXPECTED_MATCHES

    pairs = frame(
        spark,
        "pattern string, key string",
        [(pattern, key) for pattern in EXPECTED_MATCHES for key in KEYS],
    )
    column_matches = pairs.where(
        matches_translated(F.col("key"), translate_column("pattern"))
    ).collect()
    assert column_matches == [
        (pattern, key) for pattern, keys in EXPECTED_MATCHES.items() for key in keys
    ]


def test_translate_extracts_literal_prefix():
    assert [
        translate(pattern).prefix for pattern in ("sku:1*", "a\\*b?c", "[a]b", "*")
    ] == ["sku:1", "a*b", "", ""]


def test_repeated_wildcards_avoid_catastrophic_backtracking(spark):
    key = F.repeat(F.lit("a"), 50_000)
    assert spark.range(1).select(
        matches(key, "*a*a*a*a*a*b"), matches(key, "*a*a*a*a*a")
    ).first() == (False, True)


def test_parse_number_accepts_only_decimal_literals(spark):
    valid = {"10": 10.0, "-.5": -0.5, "+1.e2": 100.0, "1e999": float("inf")}
    invalid = dict.fromkeys(
        ["", ".", " 1", "1\n", "NaN", "Infinity", "1d", "0x10", "1,5", "１", None]
    )
    df = frame(spark, "text string", [(text,) for text in valid | invalid])
    assert (
        dict(df.select("text", parse_number(F.col("text"))).collect())
        == valid | invalid
    )


def test_evaluates_attribute_conditions(spark):
    passing = [
        None,
        [],
        [("price", ">", "9")],
        [("price", "<=", "1e1"), ("label", "=", "")],
        [("price", "!=", "10.0")],
    ]
    failing = [
        [("size", "!=", "1")],
        [("price", ">", "x")],
        [("label", "<", "1")],
        [("price", "==", "10")],
        [None],
    ]
    schema = "attrs map<string, string>, conditions array<struct<attr: string, op: string, operand: string>>"
    df = frame(
        spark,
        schema,
        [
            ({"price": "10", "label": ""}, conditions)
            for conditions in passing + failing
        ],
    )
    results = df.select(
        passes_conditions(with_numeric_operands(F.col("conditions")))
    ).collect()
    assert results == [(True,)] * len(passing) + [(False,)] * len(failing)
