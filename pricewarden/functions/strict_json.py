"""Strict JSON parsing that rejects the single quotes, NaN and trailing text that Spark accepts.

The parser's size limits do not apply either: values may nest to any depth, and numbers, keys and
strings may have any length.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from pricewarden.functions.numeric import (
    ColumnOrName,
    to_column,
    null_to_false,
    bind_once,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_UNLIMITED_DEPTH_OPTIONS = {**_STRICT_OPTIONS, "maxNestingDepth": str(2**31 - 1)}
# The parser's maximum nesting depth and number length. Shorter text cannot hit any of its limits.
_PARSER_LIMIT = 1000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf"{_STRING_PATTERN}|[\w.+-]++|\S"
# Match from the previous match through the next number outside a string, or the next valid string.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)([0-9-][0-9.eE+-]*+)'
_NEXT_STRING_PATTERN = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)


def normalize_json(text: ColumnOrName) -> Column:
    """Normalize text for Spark's JSON functions; null unless it is exactly one strict JSON value.

    Text within the parser's limits is returned unchanged. Otherwise its numbers and nested
    structures become compact JSON strings, which is how ``extract_text_fields`` returns them anyway.
    """
    is_too_large = (length(text) > _PARSER_LIMIT) & _is_valid_json_any_size(text)
    return when(_is_valid_json(text), to_column(text)).when(
        is_too_large, _flatten_json(text)
    )


def extract_text_fields(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Extract the given top-level keys into a struct of strings.

    For duplicate keys, the last value is used. Non-string values are returned as compact JSON.
    Numbers keep their original formatting: the parser would reformat them, so they are parsed as
    strings, wrapped in markers derived from the text's hash.
    """

    def parse(sentinel: Column) -> Column:
        def fill_template(template: str) -> Column:
            return replace(lit(template), lit("#"), sentinel)

        def strip_markers(fields: Column) -> Column:
            markers = [fill_template(marker) for marker in ('"<#', '#>"', "<#", "#>")]
            return struct(
                *(reduce(replace, markers, fields[key]).alias(key) for key in keys)
            )

        marked_json = regexp_replace(
            text, lit(_NEXT_NUMBER_PATTERN), fill_template('$1"<#$2#>"')
        )
        schema = ", ".join(f"`{key}` string" for key in keys)
        return bind_once(from_json(marked_json, schema, _STRICT_OPTIONS), strip_markers)

    return bind_once(_make_sentinel(text), parse)


def _make_sentinel(text: ColumnOrName) -> Column:
    """Build a sentinel from the text's own hash, so that it does not occur in the text."""
    return concat(lit("x"), F.hex(xxhash64(text)))


def _is_valid_json(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one strict JSON value within the parser's limits.

    ``from_json`` stops reading after the first value, so the text is wrapped in an array and
    followed by a sentinel. The sentinel is the second element only if the text is one whole value.
    """
    wrapped = concat(lit("["), text, lit(',"'), _make_sentinel(text), lit('"]'))
    return null_to_false(
        get(from_json(wrapped, "array<string>", _STRICT_OPTIONS), 1)
        == _make_sentinel(text)
    )


def _is_valid_json_any_size(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one strict JSON value, regardless of size.

    Emptying strings and truncating numbers lets the parser skip over any value. Only a single
    value is valid both as an object member's value and inside an array.
    """
    with_empty_strings = regexp_replace(text, _NEXT_STRING_PATTERN, '$1""')
    skeleton = regexp_replace(with_empty_strings, "([0-9]{2})[0-9]++", "$1")
    sentinel = _make_sentinel(text)

    def is_valid_in(template: str) -> Column:
        wrapped = format_string(
            f'{{"skipped":{template},"seal":"%s"}}', skeleton, sentinel
        )
        return null_to_false(
            from_json(wrapped, "seal string", _UNLIMITED_DEPTH_OPTIONS)["seal"]
            == sentinel
        )

    return is_valid_in("%s") & is_valid_in("[%s]")


def _flatten_json(text: ColumnOrName) -> Column:
    """Convert numbers and nested structures in valid JSON to strings, and blank oversized keys."""

    def trim_ends(value: Column, num_chars: int) -> Column:
        return substring(value, num_chars + 1, length(value) - 2 * num_chars)

    def append_token(acc: Column, token: Column) -> Column:
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        old_depth = acc.depth
        new_depth = acc.depth + depth_delta
        parsed = from_json(
            format_string("[%s]", token), "array<string>", _STRICT_OPTIONS
        )
        compact = when(token.startswith('"'), trim_ends(to_json(parsed), 1)).otherwise(
            token
        )
        escaped = trim_ends(to_json(array(compact)), 2)
        quoted = concat_ws(
            "", when(old_depth <= 1, '"'), escaped, when(new_depth <= 1, '"')
        )
        is_key = acc.text.endswith("{") | acc.text.endswith(",")
        output_token = (
            when((greatest(old_depth, new_depth) > 1) | token.rlike("^[0-9-]"), quoted)
            .when(is_key & (length(token) > _PARSER_LIMIT), '""')
            .otherwise(token)
        )
        return struct(
            new_depth.alias("depth"), concat(acc.text, output_token).alias("text")
        )

    initial = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), initial, append_token
    )["text"]
