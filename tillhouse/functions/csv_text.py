"""CSV parsing and validation according to RFC 4180.

Spark's CSV parser tolerates malformed quoting, so these regexes identify the records that a strict load must
reject. None of them backtracks, so they run in linear time on input of any length.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.functions.dates import parse_file_date
from tillhouse.model import SALES_FILE_MARKERS, SALES_FILE_SUFFIX, Field

# Digits with an optional sign, decimal point and surrounding spaces.
PLAIN_NUMERAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++) *+\z"
_PLAIN_INTEGER = r"\A *+[+-]?\d++ *+\z"

_QUOTED_CONTENT = r'(?>[^"]+|"")*+'
_WELL_FORMED_RECORD = rf'\A(?>[^"\r\n]+|(?<![^,])"{_QUOTED_CONTENT}"(?![^,]))*+\z'
_ENDS_IN_QUOTES = rf'\A(?>[^"]+|(?<=[^,])"|"{_QUOTED_CONTENT}")*+"'
_ANY_FIELD = rf'\G("{_QUOTED_CONTENT}"|(?>[^,]*)),'

# The parser reads "" as null unless nullValue is overridden, so use a sentinel with a Unicode noncharacter.
_PARSER_OPTIONS = {
    "escape": '"',
    "nullValue": chr(0xFFFF) + "null",
    "columnNameOfCorruptRecord": "misshapen",
}
# The parser fails on records with more fields than this. It also drops NULs and a leading byte order mark.
_PARSER_MAX_FIELDS = 20_480
_BYTE_ORDER_MARK = chr(0xFEFF)


def is_sales_file(name: Column) -> Column:
    return reduce(operator.or_, map(name.contains, SALES_FILE_MARKERS)) & name.endswith(
        SALES_FILE_SUFFIX
    )


def is_sound(record: Column) -> Column:
    """Return whether a record is well-formed: quotes enclose whole fields and line breaks occur only in quotes."""
    return record.rlike(_WELL_FORMED_RECORD)


def cells(record: Column) -> Column:
    """Split any record into fields and unquote them. An empty field is null if unquoted, an empty string if quoted.

    A quote that doesn't enclose a whole field is treated as a literal character.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).when(
            field != "", field
        )

    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_ANY_FIELD)), unquote
    )


def parse_well_formed_record(record: Column, num_fields: int) -> Column:
    """Parse a well-formed record of ``num_fields`` fields twice as fast as ``cells``; return null if unsupported."""
    names = [f"cell_{position}" for position in range(num_fields)]
    schema = ", ".join(f"{name} string" for name in (*names, "misshapen"))

    def to_array(parsed: Column) -> Column:
        return F.when(
            parsed["misshapen"].isNull(), F.array(*[parsed[name] for name in names])
        )

    is_parseable = F.octet_length(record).between(1, _PARSER_MAX_FIELDS - 1)
    is_parseable &= ~record.startswith(_BYTE_ORDER_MARK) & ~record.contains("\0")
    return F.when(
        is_parseable, let(F.from_csv(record, schema, _PARSER_OPTIONS), to_array)
    )


def cast_cell(cell: Column, field: Field) -> Column:
    """Cast a cell to the field's type, returning null if it is invalid or too long."""
    if field.is_text:
        return (
            cell
            if field.length is None
            else F.when(F.length(cell) <= field.length, cell)
        )
    if field.is_date:
        return parse_file_date(cell)
    return F.when(
        cell.rlike(_PLAIN_INTEGER if field.is_integer else PLAIN_NUMERAL),
        cell.try_cast(field.dtype),
    )


def ends_in_quotes(line: Column) -> Column:
    """Return whether a line, read as the start of a record, ends inside a quoted field."""
    return line.rlike(_ENDS_IN_QUOTES)


def closes_quotes(line: Column) -> Column:
    """Check whether a line closes a quoted field opened on an earlier line.

    Return null if the field stays open, true if it is closed correctly, and false if the line can't continue it.
    """
    is_continuation = line.rlike(rf"\A{_QUOTED_CONTENT}\z")
    return F.when(~is_continuation, line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,|\r?\z)'))
