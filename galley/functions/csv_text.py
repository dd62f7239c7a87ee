"""Split CSV text into records and fields, with no limit on their number or length.

A field that starts with a quote extends to the next unescaped (not doubled) quote, or to the end of the text. Outside
quotes, LF and CRLF terminate a record. These rules accept any input, so malformed CSV cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# All quantifiers are possessive, which keeps Java's regex engine from recursing or backtracking on long fields.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?+'


def split_records(text: Column, separator: str = ",") -> Column:
    """Split CSV text into records, stripping line terminators and skipping blank lines."""
    field_regex = _field_pattern(separator)
    records = regexp_extract_all(
        text,
        lit(
            rf"({field_regex}(?:{_escape_regex_char(separator)}{field_regex})*+)(?:\r?\n|\z)"
        ),
        1,
    )
    return array_remove(records, "")


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into raw fields, preserving any quotes."""
    pattern = f"{_escape_regex_char(separator)}({_field_pattern(separator)})"
    return regexp_extract_all(concat(lit(separator), record), lit(pattern), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if the value is empty."""
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    unquoted = concat(
        unescaped, regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    )
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _field_pattern(separator: str) -> str:
    return rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^{_escape_regex_char(separator)}\r\n]++|\r(?!\n))*+"


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"
