"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores anything after the first
value, and rewrites ``1.50`` as ``1.5``. To detect trailing text, each document is wrapped in an
array and followed by a sentinel. The sentinel is the second element only if the input was exactly
one complete document.

The parser's limits on nesting depth, number length and string length are lifted. Input it would
still alter or reject is rewritten before parsing; :func:`restore_raw_json_sql` reverses this.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbclock.functions.expressions import as_column

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# Key for the wrapper and its sentinel element. Randomized so that no document can spoof either.
_SENTINEL = f"frame_{uuid.uuid4().hex}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_BEFORE_COLON = r"\s*+:"

# The parser rejects keys over 50,000 characters, and this limit is not configurable.
_LONG_KEY_LENGTH = 40_000
_LONG_KEY = (
    rf'"(?=(?:[^"\\]|\\.){{{_LONG_KEY_LENGTH}}}+){_STRING[1:]}(?={_BEFORE_COLON})'
)
_BEFORE_KEY = f'"{_SENTINEL}<":'
_AFTER_KEY = f',"{_SENTINEL}>"'


def _rewrite_long_keys(text: Column) -> Column:
    """Split each long-keyed member into two short-keyed members holding its key and its value."""
    long_key_pattern = rf'\G((?:[^"]++|(?!{_LONG_KEY}){_STRING})*+)({_STRING})'
    rewritten = F.regexp_replace(
        text, long_key_pattern, f"$1{_BEFORE_KEY}$2{_AFTER_KEY}"
    )
    return F.when(F.octet_length(text) > _LONG_KEY_LENGTH, rewritten).otherwise(text)


def parse_wrapped_json(text: Column | str, *fields: str) -> Column:
    """Parse text as an object with the DDL ``fields``. See :func:`fits` and :func:`unwrap_json`."""
    payload = F.transform(F.array(text), _rewrite_long_keys)[0]
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_schema = ", ".join([*fields, f"{_SENTINEL} boolean"])
    return F.from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{element_schema}>>, unparsed string",
        _OPTIONS,
    )


def unwrap_json(parsed: Column | str) -> Column:
    """Extract the parsed object from its wrapper. Only meaningful where :func:`fits` is true."""
    return F.get(as_column(parsed)[_SENTINEL], 0)


def fits(parsed: Column | str) -> Column:
    """Check that the input was one valid object whose containers match the schema. Never null."""
    wrapper = as_column(parsed)
    is_single_value = F.get(wrapper[_SENTINEL], 1)[_SENTINEL]
    is_valid = F.isnull(wrapper["unparsed"]) & F.isnotnull(unwrap_json(wrapper))
    return F.coalesce(is_single_value & is_valid, F.lit(False))


def is_json_object(text: str) -> Column:
    """Check that the text is exactly one valid JSON object, with any schema. Never null."""
    # A single-element array binds the parse to a variable, so it runs once and is never pruned.
    return F.exists(F.array(parse_wrapped_json(text)), fits)


def quote_numbers(text: str) -> Column:
    """Quote signed and fractional numbers as tagged strings to preserve their original text.

    Plain integers are parsed unchanged, so most documents need no rewrite. Each match starts
    where the previous one ended and skips string literals, leaving their contents untouched.
    """
    prefix_pattern = rf'(?:[^"\d-]++|{_STRING}|\d++(?![.eE]))*+'
    number_pattern = rf"\G({prefix_pattern})({_NUMBER})(?!{_BEFORE_COLON})"
    may_need_quoting = F.col(text).rlike(r"[-+.eE]\d++\s*+[,}\]]")
    quoted = F.regexp_replace(text, number_pattern, f'$1"{_SENTINEL}#$2"')
    return F.when(may_need_quoting, quoted).otherwise(F.col(text))


def restore_raw_json_sql(value: str) -> str:
    """Build SQL that restores the original numbers and keys in a value parsed as a string."""
    marker_pattern = rf'\A{_SENTINEL}#|"{_SENTINEL}#([^"]*)"|{_BEFORE_KEY}|{_AFTER_KEY}'
    return f"if(contains({value}, '{_SENTINEL}'), regexp_replace({value}, r'{marker_pattern}', '$1'), {value})"
