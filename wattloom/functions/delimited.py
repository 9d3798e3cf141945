"""Parsing of delimited text lines, for input whose schema varies between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def regex_literal(text: str) -> str:
    """Escape text so that it matches literally in a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_cells(line: Column, separator: str) -> Column:
    """Split a line on separators outside double quotes, preserving the quotes."""
    sep_pattern = regex_literal(separator)
    cell = rf'((?:"[^"]*+"|(?!{sep_pattern}).)*+){sep_pattern}'
    quote_aware_cells = regexp_extract_all(
        concat(line, lit(separator)), lit(f"(?s){cell}"), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(
        split(line, sep_pattern)
    )


def unquote(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape doubled quotes."""
    length = F.length(cell)
    unquoted = replace(substring(cell, 2, length - 2), lit('""'), lit('"'))
    return when(
        cell.startswith('"') & cell.endswith('"') & (length > 1), unquoted
    ).otherwise(cell)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some tools add to the header line."""
    return regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")
