"""Strict parsing of CSV text stored in a string column.

Spark's CSV source uses one header for all files and tolerates malformed quoting, so it cannot validate
fetched files individually. These patterns follow RFC 4180, accepting LF as well as CRLF. All repetition
is possessive, which keeps matching linear and avoids stack overflows for fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
PLAIN_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
FIELD = rf"(?>{QUOTED_FIELD}|{PLAIN_FIELD})"
RECORD = rf"{FIELD}(?:,{FIELD})*+"
LINE_END = r"\r?\n"


def strip_byte_order_mark(content: Column) -> Column:
    """Remove a single leading byte-order mark."""
    return F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def is_well_quoted(content: Column) -> Column:
    """Return whether every quoted field is closed and followed by a comma or the end of the record."""
    return content.rlike(rf"\A{RECORD}(?:{LINE_END}{RECORD})*+\z")


def records(content: Column) -> Column:
    """Split content into raw records, skipping empty lines and stopping at the first quoting error."""
    raw_records = F.regexp_extract_all(
        content, F.lit(rf"\G({RECORD})(?:{LINE_END}|\z)"), 1
    )
    return F.array_remove(raw_records, "")


def raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD}),"), 1
    )


def field_value(raw_field: Column) -> Column:
    """Unquote a field. Empty fields become null, and all other text is preserved exactly."""
    unquoted = F.substring(raw_field, 2, F.length(raw_field) - 2)
    return (
        F.when(raw_field.isin("", '""'), F.lit(None))
        .when(raw_field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(raw_field)
    )
