"""JSON documents as Spark variants.

API exports are kept as text and parsed into ``variant`` values on demand, which
keeps unknown keys, explicit nulls and integers of any length. Spark's parser
stops after the first complete value, so documents are parsed as the first element of
an array that ends in a marker: only one whole value puts the marker second. Variants
round numbers beyond 38 digits, so these travel as marked strings and are numbers again when
the value is written. The strict check for quarantine is an Arrow-batched validator that
applies RFC 8259 exactly, to numbers of any length and at any depth.
"""

from __future__ import annotations

import json as _json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from lakeshift.functions.columns import col_

_MARKER = "end of the document"

# Stands before the digits of a long number; Unicode sets such characters aside for internal use.
_LONG_NUMBER = "\ufdd0"
_BACKSLASH, _QUOTE = "\ufdd1", "\ufdd2"
_STRING = '"[^"]*+"'
_LONG_NUMBER_TEXT = r"(?=[0-9.eE+-]{38})-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?!\s*+:)"


def _with_marked_numbers(text: Column) -> Column:
    """``text`` with numbers of 38 or more characters as marked strings.

    Escaped quotes and backslashes are set aside first: then a string ends at the next
    quote, and only what stands between strings is changed."""
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))
    between = F.transform(F.split(plain, _STRING, -1), lambda x: F.regexp_replace(x, _LONG_NUMBER_TEXT, f'"{_LONG_NUMBER}$0"'))
    strings = F.regexp_extract_all(plain, F.lit(_STRING), F.lit(0))
    marked = F.array_join(F.flatten(F.zip_with(between, strings, lambda x, s: F.array(x, F.coalesce(s, F.lit(""))))), "")
    whole = F.replace(F.replace(marked, F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))
    return F.when(text.rlike("[0-9.eE+-]{38}"), whole).otherwise(text)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with a costly ``value`` computed once per row however often
    ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def parse(text: str | Column) -> Column:
    """Parse JSON text to a variant; NULL for text that is not exactly one valid
    value, white space around it allowed."""
    parts = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _with_marked_numbers(col_(text)), F.lit(f',"{_MARKER}"]'))),
                              "$", "array<variant>")
    return once(parts, lambda p: F.when((F.size(p) == 2) & (F.try_variant_get(p[1], "$", "string") == _MARKER), p[0]))


def get(v: Column, path: str) -> Column:
    """Variant at a JSON path, or NULL when the path is missing."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type of a variant: object, array, string, integer, number, boolean, null."""
    s = F.schema_of_variant(v)
    long = F.when(s == "STRING", F.try_variant_get(v, "$", "string"))
    return (F.when(v.isNull(), F.lit(None))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(long.rlike(f"^{_LONG_NUMBER}-?[0-9]+$"), F.lit("integer"))
            .when(long.startswith(_LONG_NUMBER), F.lit("number"))
            .when(s == "STRING", F.lit("string"))
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
                  | s.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integer"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


def as_object(v: Column, path: str = "$") -> Column:
    """Members of the object at ``path`` as ``map<string, variant>``; NULL if it
    is not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def as_array(v: Column, path: str = "$") -> Column:
    """Elements of the array at ``path`` as ``array<variant>``; NULL if it is not
    an array."""
    return F.try_variant_get(v, path, "array<variant>")


def as_string(v: Column, path: str = "$") -> Column:
    """The string at ``path``; NULL if it is missing or not a string."""
    x = get(v, path)
    return F.when(kind(x) == "string", F.try_variant_get(x, "$", "string"))


def as_integer(v: Column, path: str = "$") -> Column:
    """The integer at ``path`` as a long; NULL if it is missing or not an integer."""
    x = get(v, path)
    return F.when(kind(x) == "integer", F.try_variant_get(x, "$", "bigint"))


def integer_or_string_text(v: Column, path: str = "$") -> Column:
    """Text of a string, or the decimal digits of an integer, else NULL."""
    x = get(v, path)
    k = kind(x)
    return F.when(k.isin("string", "integer"), F.ltrim(F.try_variant_get(x, "$", "string"), F.lit(_LONG_NUMBER)))


def to_text(v: Column) -> Column:
    """Serialise a variant, map or array of variants back to JSON text."""
    return F.regexp_replace(F.to_json(v), f'"{_LONG_NUMBER}([^"]*+)"', "$1")


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


# Numbers stay text: their value doesn't matter, and converting long ones fails.
_DECODER = _json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_reject_constant)
_TOKEN = re.compile(r'''[ \t\n\r]*(?:([{}\[\],:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'''
                    r'''|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))[ \t\n\r]*''')


def _valid_at_any_depth(text: str) -> bool:
    """The grammar of JSON checked token by token, with a stack of open brackets."""
    at, opened, wanted = 0, [], "value"
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token:
            return False
        at, sign = token.end(), token[1]
        if sign in ("}", "]"):
            if not opened or opened.pop() != sign or wanted not in ("end", f"first {sign}"):
                return False
            wanted = "end"
        elif sign == ",":
            if wanted != "end" or not opened:
                return False
            wanted = "key" if opened[-1] == "}" else "value"
        elif sign == ":":
            if wanted != "colon":
                return False
            wanted = "value"
        elif wanted in ("key", "first }"):
            if not token[2]:
                return False
            wanted = "colon"
        elif wanted not in ("value", "first ]"):
            return False
        elif sign:
            opened.append("}" if sign == "{" else "]")
            wanted = f"first {opened[-1]}"
        else:
            wanted = "end"
    return wanted == "end" and not opened


def _strictly_valid(text: str | None) -> bool:
    if text is None:
        return False
    try:
        _DECODER.decode(text)
    except RecursionError:
        return _valid_at_any_depth(text)
    except ValueError:
        return False
    return True


@pandas_udf(BooleanType())
def is_strict_json(text: pd.Series) -> pd.Series:
    """True when the text is exactly one valid JSON value (RFC 8259), allowing
    surrounding white space; NaN and Infinity are rejected."""
    return text.map(_strictly_valid).astype(bool)
