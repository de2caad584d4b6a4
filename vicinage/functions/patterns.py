r"""Glob-style wildcard patterns for keys and collection names.

A pattern matches the entire string by code point and is case-sensitive. ``*`` matches any sequence, ``?`` any single
character, and ``[abc]``, ``[a-c]`` and ``[^a]`` are character classes; ``\`` escapes the next character. A pattern
with an unclosed or empty class, a reversed range or an unescaped trailing backslash is malformed and matches nothing.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"\\(?P<escaped>.)|\[(?P<negated>\^?+)(?P<members>(?:\\.|[^\]\\])++)\]|(?P<sign>[*?\[\\])|(?P<plain>.)",
    re.DOTALL,
)
_MEMBER = re.compile(r"\\?+(.)(?:-\\?+(.))?", re.DOTALL)

# Padding for keys and patterns, so that even a single literal character at either end yields a trigram.
_START, _END = "\x02\x02", "\x03\x03"


class KeyPattern(NamedTuple):
    prefix: str
    """The literal prefix of every match, used for Parquet predicate pushdown."""
    regex: str


def _escape_char(character: str) -> str:
    return (
        character
        if character.isascii() and character.isalnum()
        else rf"\x{{{ord(character):x}}}"
    )


def translate(pattern: str | None) -> KeyPattern | None:
    """Translate a pattern to its literal prefix and a Java regular expression, or None if it is malformed."""
    if pattern is None:
        return None
    prefix, segments, in_prefix = "", [""], True
    for token in _TOKEN.finditer(pattern):
        character = token["escaped"] or token["plain"]
        in_prefix = in_prefix and character is not None
        if character:
            segments[-1] += _escape_char(character)
            prefix += character if in_prefix else ""
        elif token["members"]:
            ranges = [
                (low, high or low) for low, high in _MEMBER.findall(token["members"])
            ]
            if any(low > high for low, high in ranges):
                return None
            members = "".join(
                f"{_escape_char(low)}-{_escape_char(high)}" for low, high in ranges
            )
            segments[-1] += f"[{token['negated']}{members}]"
        elif token["sign"] == "?":
            segments[-1] += "."
        elif token["sign"] == "*":
            segments.append("")
        else:
            return None
    # A segment between two stars can safely match its first occurrence. Atomic groups enforce this, preventing
    # the backtracking that makes patterns such as *a*a*a*b slow on long keys.
    middle = "".join(f"(?>.*?{segment})" for segment in segments[1:-1])
    tail = f".*{segments[-1]}" if len(segments) > 1 else ""
    return KeyPattern(prefix, rf"(?s)\A{segments[0]}{middle}{tail}\z")


def matches(text: Column, pattern: str) -> Column:
    """Return whether the string matches a constant pattern."""
    translated = translate(pattern)
    if translated is None:
        return F.lit(False)
    return text.startswith(translated.prefix) & text.rlike(translated.regex)


def translate_column(patterns: Column | str) -> Column:
    """Apply ``translate`` to a column, returning a ``(prefix, regex)`` struct or null for a malformed pattern."""
    return F.udf(translate, "prefix string, regex string", useArrow=True)(patterns)


def matches_translated(text: Column, translated: Column) -> Column:
    """Return whether the string matches its row's pattern, as produced by ``translate_column``."""
    return text.startswith(translated["prefix"]) & F.regexp_like(
        text, translated["regex"]
    )


def key_trigrams(key: Column) -> Column:
    """Return all trigrams of the padded key."""
    padded = F.concat(F.lit(_START), key, F.lit(_END))
    return F.transform(
        F.sequence(F.lit(1), F.length(key) + 2),
        lambda start: F.substr(padded, start, F.lit(3)),
    )


def pattern_trigrams(pattern: str | None) -> list[str]:
    """Return the trigrams that must appear in the ``key_trigrams`` of any key matching a well-formed pattern."""
    if pattern is None:
        return []
    literals = [_START]
    for token in _TOKEN.finditer(pattern):
        if character := token["escaped"] or token["plain"]:
            literals[-1] += character
        else:
            literals.append("")
    literals[-1] += _END
    return sorted(
        {
            literal[start : start + 3]
            for literal in literals
            for start in range(len(literal) - 2)
        }
    )


def pattern_trigrams_column(patterns: Column | str) -> Column:
    return F.udf(pattern_trigrams, "array<string>", useArrow=True)(patterns)
