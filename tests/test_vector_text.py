"""Tests for parsing and formatting vector text. The malformed inputs are synthetic."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.frames import frame
from vicinage.functions.vector_text import (
    canonical_text,
    parse_float_tokens,
    tokenize_lenient,
    parse_strict,
)

# input text: (lenient result, strict result)
PARSE_CASES = {
    "[1,2]": ([1.0, 2.0], [1.0, 2.0]),
    "[1e3,.5,+2.,-0]": ([1000.0, 0.5, 2.0, -0.0], [1000.0, 0.5, 2.0, -0.0]),
    "[1e39,1e-50]": ([math.inf, 0.0], [math.inf, 0.0]),
    "[1.00000005960464477539062500001]": ([1 + 2**-23], [1 + 2**-23]),
    "[1, 2]": ([1.0], None),
    "[1,x,3]": ([1.0, 3.0], None),
    "[1,,3]": ([1.0, 3.0], None),
    "[1f,0x1p3,٣,2]": ([2.0], None),
    "(1,2)": ([1.0, 2.0], None),
    "[[1,2]]": ([], None),
    "[1,2]\n": ([1.0], None),
    "«1,2,3»": ([2.0], None),
    "[-INF,+Infinity,-nan]": ([-math.inf, math.inf, math.nan], None),
    "[]": ([], None),
    "é": ([], None),
    "[": (None, None),
    "": (None, None),
    None: (None, None),
}


def test_lenient_and_strict_parsing(spark):
    text = F.col("text")
    df = frame(spark, "text string", [(text,) for text in PARSE_CASES])
    for raw_text, *parsed in df.select(
        text, parse_float_tokens(tokenize_lenient(text)), parse_strict(text)
    ).collect():
        assert repr(tuple(parsed)) == repr(PARSE_CASES[raw_text]), raw_text


def test_parses_long_text_without_truncation(spark):
    text = F.concat(F.lit("["), F.repeat(F.lit("1.5,"), 200_000), F.lit("2]"))
    assert spark.range(1).select(F.size(parse_strict(text))).first()[0] == 200_001


def test_canonical_text(spark):
    vectors = [([1.0, 2.0],), (None,), ([250.0, 0.3, 4e-5, -0.0],), ([3e30, 1e-10],)]
    df = (
        frame(spark, "vector array<float>", vectors)
        .coalesce(1)
        .select(canonical_text("vector"))
    )
    expected = ["[1,2]", None, "[250,0.3,0.00004,-0]", f"[3{'0' * 30},0.0000000001]"]
    assert [text for (text,) in df.collect()] == expected


def test_finite_floats_use_shortest_representation_and_round_trip(spark):
    bits = np.random.default_rng(0).integers(2**32, size=100_000, dtype=np.uint32)
    rounding_ties = np.arange(2**21, 2**21 + 500, dtype=np.float32) + np.float32(0.25)
    floats = np.concatenate(
        [
            2 ** np.arange(-149, 128, dtype=np.float32),
            rounding_ties,
            bits.view(np.float32),
        ]
    )
    vectors = [
        (vector.tolist(),)
        for vector in np.array_split(floats[np.isfinite(floats)], 500)
    ]
    df = frame(spark, "vector array<float>", vectors).withColumn(
        "text", canonical_text("vector")
    )
    for vector, text, parsed in df.withColumn(
        "back", parse_strict(F.col("text"))
    ).collect():
        assert text[1:-1].split(",") == [
            np.format_float_positional(np.float32(x), trim="-") for x in vector
        ]
        assert parsed == vector
