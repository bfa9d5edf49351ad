"""Parse ticket exports that landed as whole CSV files in a table, one file per row.

Spark's CSV reader takes files or single lines, and accepts number and timestamp formats that the export never writes.
File bodies are therefore split into records by regex, and each field is validated before it is cast. A record is
invalid if it has a number with an exponent, a coordinate that overflows a double, or a total with fractional cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from retail_star.functions.clock import parse_time
from retail_star.functions.numbers import (
    parse_exact_money,
    parse_integer,
    parse_plain_double,
)
from retail_star.sources.csv_files import BYTE_ORDER_MARK

# The parser for each field, in file order. String fields need no parser.
FIELD_PARSERS = {
    "ticket_id": parse_integer,
    "customer_id": parse_integer,
    "store_id": None,
    "store_name": None,
    "lat": parse_plain_double,
    "lon": parse_plain_double,
    "sold_at": parse_time,
    "num_products": parse_integer,
    "total_paid": parse_exact_money,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\n]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n?"


def split_records(files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``record_no`` (1-based) and ``record`` for every non-blank record after the header."""
    body = regexp_replace("body", rf"\A{BYTE_ORDER_MARK}", "")
    lines = regexp_extract_all(body, lit(_RECORD_PATTERN), 0)
    records = array_remove(
        transform(lines, lambda line: regexp_replace(line, r"\r?\n\z", "")), ""
    )
    return files.select(
        "file_name", posexplode(records).alias("record_no", "record")
    ).filter("record_no > 0")


def parse_records(records: DataFrame) -> DataFrame:
    """Add the nine typed fields and ``reason``: the record's first validation error, or null if it is valid."""
    tokenized = records.withColumn(
        "cells",
        regexp_extract_all(concat(lit(","), "record"), lit(f",({_FIELD_PATTERN})"), 1),
    )
    raw_fields = {
        f"{name}_text": _unquote(get("cells", index))
        for index, name in enumerate(FIELD_PARSERS)
    }
    typed_fields = {
        name: (parser or col)(f"{name}_text") for name, parser in FIELD_PARSERS.items()
    }
    reason = when(size("cells") != len(FIELD_PARSERS), "field_count").when(
        isnull("ticket_id_text"), "no_ticket_id"
    )
    for name in filter(FIELD_PARSERS.get, FIELD_PARSERS):
        reason = reason.when(isnotnull(f"{name}_text") & isnull(name), f"bad_{name}")
    return (
        tokenized.withColumns(raw_fields)
        .withColumns(typed_fields)
        .withColumn("reason", reason)
        .drop("cells", *raw_fields)
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return nullif(when(cell.like('"%"'), unquoted).otherwise(cell), lit(""))
