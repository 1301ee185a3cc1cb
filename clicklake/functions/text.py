"""Text helpers that keep to built-in, JVM-side expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs stay)."""
    return F.trim(_col(c))


def lower_trim(c: Column | str) -> Column:
    return F.lower(trim_spaces(c))


def upper_trim(c: Column | str) -> Column:
    return F.upper(trim_spaces(c))


# Every code point that counts as white space when a landed line is stripped:
# the characters for which Python's str.isspace() holds, derived by rule.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def strip_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space from a line."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _json_value_pattern(depth: int) -> str:
    """Any JSON value nested up to ``depth`` levels, in text that is known to be
    JSON (so opening and closing brackets match)."""
    plain = r'[^\[\]{}"]'
    nested = rf"[\[{{](?:{plain}++|{_STRING})*+[\]}}]"
    for _ in range(depth - 1):
        nested = rf"[\[{{](?:{plain}++|{_STRING}|{nested})*+[\]}}]"
    return rf'(?:{_STRING}|{nested}|[^,\[\]{{}}"\s]++)'


_VALUE = _json_value_pattern(8)


def json_value_text(line: Column, key: str, value_as_string: Column, is_string: Column) -> Column:
    """Text of a top-level value of the JSON object ``line`` in a message: a
    string itself, other JSON as written in the line, and ``None`` for null or
    an absent key.  Values nested deeper than eight levels are given in compact
    form."""
    before = rf"^\{{\s*+(?:{_STRING}\s*+:\s*+{_VALUE}\s*+,\s*+)*?"
    written = F.regexp_extract(line, rf'{before}"{key}"\s*+:\s*+({_VALUE})', 1)
    other = F.when(written != "", written).otherwise(value_as_string)
    return F.when(value_as_string.isNull(), F.lit("None")).when(is_string, value_as_string).otherwise(other)


def python_list_text(arr: Column) -> Column:
    """Render an array of key names like ``['a', 'b']``."""
    return F.concat(F.lit("["),
                    F.array_join(F.transform(arr, lambda k: F.concat(F.lit("'"), k, F.lit("'"))), ", "),
                    F.lit("]"))


