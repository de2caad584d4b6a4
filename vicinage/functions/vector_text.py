"""Parse and format vectors as text, such as ``[250,0.3,0.00004]``.

*Strict* text is one or more comma-separated decimals in square brackets, with no whitespace.
*Canonical* text is strict text that uses the shortest round-trip representation of each float, with no
exponent and no trailing ``.0``.
"""

from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vicinage.functions.attributes import NUMBER_PATTERN

# The field name used to read and write a record's vector.
VECTOR_FIELD = "VECTOR"

_STRICT_VECTOR_PATTERN = rf"\A\[{NUMBER_PATTERN}(?:,{NUMBER_PATTERN})*+\]\z"
_FLOAT_TOKEN_PATTERN = rf"\A(?:{NUMBER_PATTERN}|(?i:[+-]?(?:inf|infinity|nan)))\z"


def parse_strict(text: Column) -> Column:
    """Parse strict text to the nearest floats, returning null for other input. Overflowing values become infinite."""
    numbers = F.split(F.btrim(text, F.lit("[]")), ",")
    return F.when(text.rlike(_STRICT_VECTOR_PATTERN), numbers.try_cast("array<float>"))


def tokenize_lenient(text: Column) -> Column:
    """Strip the first and last byte and split on commas, returning null for input shorter than two bytes.

    A multi-byte character at either end is left intact, since its token is invalid whether or not a byte is stripped.
    """
    body = F.regexp_replace(text, r"\A\p{ASCII}|\p{ASCII}\z", "")
    return F.when(F.octet_length(text) >= 2, F.split(body, ","))


def parse_float_tokens(tokens: Column) -> Column:
    """Parse tokens as floats, including infinities and NaN, and skip invalid tokens."""
    float_tokens = F.filter(tokens, lambda token: token.rlike(_FLOAT_TOKEN_PATTERN))
    # A signed NaN is the only valid token that the cast cannot parse.
    return F.transform(
        float_tokens,
        lambda token: F.coalesce(token.try_cast("float"), F.lit("NaN").cast("float")),
    )


def _format_vectors(vectors: pa.Array) -> pa.Array:
    numbers = vectors.values.cast(pa.string())
    is_scientific = pc.match_substring(numbers, "e").fill_null(False)
    fixed_point = [
        format(Decimal(number), "f")
        for number in numbers.filter(is_scientific).to_pylist()
    ]
    numbers = pc.replace_with_mask(
        numbers, is_scientific, pa.array(fixed_point, pa.string())
    )
    bodies = pc.binary_join(pa.ListArray.from_arrays(vectors.offsets, numbers), ",")
    return pc.if_else(
        vectors.is_valid(), pc.binary_join_element_wise("[", bodies, "]", ""), None
    )


def canonical_text(vector: Column | str) -> Column:
    """Format a valid vector as canonical text, preserving nulls.

    Formatting uses Arrow because Java before version 19 prints some floats with an extra digit.
    """
    return F.arrow_udf(_format_vectors, "string")(vector)
