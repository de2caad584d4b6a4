"""Column expressions for reading and filtering attributes, which are schemaless strings in a map column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal with optional sign and exponent. Possessive quantifiers keep matching linear on long strings.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

Conditions = Sequence[tuple[str, str, object]]


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not a plain decimal.

    A cast alone would also accept surrounding whitespace, ``NaN``, hexadecimals and suffixes such as ``1f``.
    """
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def attr(name: str | Column) -> Column:
    """Return an attribute of the record, or null if it is missing."""
    return F.try_element_at("attrs", F.lit(name))


def numeric_attr(name: str | Column) -> Column:
    """Return an attribute as a number, for filters such as ``numeric_attr("price") < 30``."""
    return parse_number(attr(name))


def sorted_pairs(map_col: Column | str) -> Column:
    """Convert a map to a sorted array of ``name=value`` strings, which unlike a map can be compared and grouped."""
    return F.sort_array(
        F.transform(
            F.map_entries(map_col), lambda e: F.concat(e["key"], F.lit("="), e["value"])
        )
    )


def conditions_column(conditions: Conditions) -> Column:
    """Convert conditions such as ``("price", "<", 30)`` to the array of structs used in a scans table."""
    structs = (
        F.struct(*(F.lit(part).cast("string") for part in condition))
        for condition in conditions
    )
    return F.array(*structs).cast(
        "array<struct<attr: string, op: string, operand: string>>"
    )


def with_numeric_operands(conditions: Column) -> Column:
    """Add the parsed operand to each ``(attr, op, operand)`` as ``number``, to avoid parsing it per record."""
    return F.transform(
        conditions, lambda c: c.withField("number", parse_number(c["operand"]))
    )


def matches_condition(
    op: Column, text: Column, number: Column, operand: Column, numeric_operand: Column
) -> Column:
    """Evaluate ``op``: equality compares ``text`` to ``operand``, ranges compare ``number`` to ``numeric_operand``."""
    result = (
        F.when(op == "=", text == operand)
        .when(op == "!=", text != operand)
        .when(op == "<", number < numeric_operand)
        .when(op == "<=", number <= numeric_operand)
        .when(op == ">", number > numeric_operand)
        .when(op == ">=", number >= numeric_operand)
    )
    return result.eqNullSafe(True)


def passes_conditions(conditions: Column) -> Column:
    """Return whether the record satisfies all conditions, as prepared by ``with_numeric_operands``.

    ``=`` and ``!=`` compare strings; ``<``, ``<=``, ``>`` and ``>=`` compare numbers. A missing attribute, a null,
    an unsupported operator or a non-numeric string in a numeric comparison evaluates to false. A null or empty list
    matches every record.
    """

    def evaluate_condition(condition: Column) -> Column:
        text = attr(condition["attr"])
        return matches_condition(
            condition["op"],
            text,
            parse_number(text),
            condition["operand"],
            condition["number"],
        )

    return conditions.isNull() | F.forall(conditions, evaluate_condition)
