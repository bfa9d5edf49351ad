"""Strict parsing of response bodies, with workarounds for the limitations of Spark's JSON parser.

Spark's parser ignores trailing content after the first value, converts long numbers and scientific notation to
doubles, and rejects very long strings and numbers as malformed JSON. The few affected bodies are normalized first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    expr,
    left,
    length,
    lit,
    octet_length,
    overlay,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rtrim,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

PARSER_LIMIT_ERROR = "JSON_BEYOND_PARSER_LIMITS"

# The parser supports keys of 50,000 characters, 1,000 nesting levels and bodies of at least _LARGE_BODY bytes.
_LONG_STRING = 50_000
_DEEP_NESTING = 1_000
_LARGE_BODY = 16_000_000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'
_LONG_OR_EXPONENT_PREFIX = r"-?(?:[0-9.]{38}|[0-9.]++[eE])"
_LONG_OR_EXPONENT_NUMBER = rf"\A(?={_LONG_OR_EXPONENT_PREFIX})(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?\z"

# Numbers whose exponent exceeds this magnitude are left in their original notation.
_MAX_EXPONENT = 10_000


def parse_json_bodies(
    df: DataFrame, body: Column, output_column: str, read_keys: Sequence[str] = ()
) -> DataFrame:
    """Parse ``body`` into the variant ``output_column``, which is null unless the body is exactly one JSON value.

    If ``read_keys`` is given, very long numbers and numbers in scientific notation become plain decimal strings;
    otherwise only their type is preserved. Very long strings are emptied unless their key is in ``read_keys``.
    A body that looks complete but still exceeds the size or nesting limit raises :data:`PARSER_LIMIT_ERROR`
    instead of being treated as malformed.
    """
    needs_rewrite = (octet_length(body) > _LONG_STRING) | body.rlike(
        rf"[:,\[]\s*+{_LONG_OR_EXPONENT_PREFIX}|\A\s*+{_LONG_OR_EXPONENT_PREFIX}"
    )
    # Wrap the body in an array with a sentinel to detect trailing content. The body's hash is a safe sentinel,
    # since a body cannot end with its own hash.
    sentinel = xxhash64("_body").cast("string")
    wrapped = try_parse_json(concat(lit("["), "_body", lit(","), sentinel, lit("]")))
    is_valid = try_variant_get("_framed", "$[1]", "string") == sentinel
    error = raise_error(concat(lit(f"{PARSER_LIMIT_ERROR}: "), left("_body", lit(200))))
    value = when(is_valid, try_variant_get("_framed", "$[0]", "variant")).when(
        _exceeds_parser_limits("_body"), error
    )
    return (
        df.withColumn(
            "_body",
            when(needs_rewrite, _normalize_json_tokens(body, read_keys)).otherwise(
                body
            ),
        )
        .withColumn("_framed", wrapped)
        .withColumn(output_column, value)
        .drop("_body", "_framed")
    )


def _normalize_json_tokens(body: Column, read_keys: Sequence[str]) -> Column:
    """Rewrite the strings and numbers that Spark's parser would reject or read with a loss of precision.

    A token that includes a preceding key from ``read_keys`` or a trailing colon matches neither rewrite pattern,
    so it is left unchanged.
    """
    key_prefix = rf'(?:"(?:{"|".join(read_keys)})"\s*+:\s*+)?' if read_keys else ""
    tokens = regexp_extract_all(
        body, lit(rf'(?s){key_prefix}{_STRING}|[\w.+-]++(?:\s*+:)?|[^"\w.+-]++|".*+'), 0
    )

    def normalize_token(token: Column) -> Column:
        number = (
            concat(lit('"'), _expand_scientific_notation(token), lit('"'))
            if read_keys
            else lit("0")
        )
        is_long_string = (octet_length(token) > _LONG_STRING) & token.rlike(
            _VALID_STRING
        )
        return (
            when(is_long_string, '""')
            .when(token.rlike(_LONG_OR_EXPONENT_NUMBER), number)
            .otherwise(token)
        )

    return array_join(transform(tokens, normalize_token), "")


def _expand_scientific_notation(number: Column) -> Column:
    """Convert a numeric string to plain decimal notation by zero-padding both sides and shifting the decimal point."""
    sign, integer, fraction, exponent = (
        regexp_extract(number, _LONG_OR_EXPONENT_NUMBER, group) for group in range(1, 5)
    )
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    zeros = repeat(lit("0"), F.abs(shift))
    padded = concat(zeros, integer, fraction, zeros)
    point_index = F.abs(shift) + length(integer) + shift
    trimmed = btrim(overlay(padded, lit("."), point_index + 1, 0), lit("0"))
    expanded = concat(sign, rtrim(regexp_replace(trimmed, r"\A\.", "0."), lit(".")))
    return when(shift.between(-_MAX_EXPONENT, _MAX_EXPONENT), expanded).otherwise(
        number
    )


def _exceeds_parser_limits(body: str) -> Column:
    """Check whether a body starts like JSON and has balanced brackets, but exceeds the size or nesting limit."""
    brackets = rf"""split(regexp_replace({body}, r'(?s){_STRING}|".*+|[^"\[\]{{}}]++', ''), '')"""
    return expr(rf"""
        octet_length({body}) >= {2 * _DEEP_NESTING} AND {body} RLIKE r'\A\s*+[\[{{]' AND aggregate(
            {brackets},
            struct(0 AS depth, 0 AS deepest),
            (so_far, bracket) -> struct(so_far.depth + IF(bracket IN ('[', '{{'), 1, -1) AS depth,
                                        greatest(so_far.deepest, so_far.depth) AS deepest),
            last -> last.depth = 0 AND (last.deepest >= {_DEEP_NESTING} OR octet_length({body}) > {_LARGE_BODY}))
    """)
