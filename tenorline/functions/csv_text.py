"""Column expressions for parsing and formatting CSV text when headers differ between files.

Spark's CSV source maps columns by position across all files, which silently swaps values when a
file's header is reordered. These expressions leave the column mapping to the caller.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'


def split_records(text: ColumnOrName) -> Column:
    """Split file contents on LF or CRLF and return the non-empty lines."""
    without_bom = F.regexp_replace(text, f"^{_BYTE_ORDER_MARK}", "")
    return F.array_remove(
        F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def first_record(text: ColumnOrName) -> Column:
    """Return the first line that ``split_records`` would, or null, without splitting the whole file."""
    pattern = rf"^{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving quotes so callers unquote only the fields they use."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(F.contains(record, F.lit('"')), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def to_record(values: ColumnOrName) -> Column:
    """Format a string array as a newline-terminated CSV record. Line breaks in values become spaces."""

    def format_field(value: Column) -> Column:
        escaped = F.replace(F.translate(value, "\r\n", "  "), F.lit('"'), F.lit('""'))
        quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
        return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    return F.concat(
        F.array_join(F.transform(values, format_field), ",", ""), F.lit("\n")
    )
