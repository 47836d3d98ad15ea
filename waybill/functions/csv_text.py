"""Parsing of CSV files stored in a string column, each with its own header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never backtrack, so matching is linear in the field length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
_QUOTED_PARTS_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*)'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def records(content: Column | str) -> Column:
    """Split CSV text into header and records, skipping blank lines and keeping quoted newlines."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def fields(record: Column | str) -> Column:
    """Split a record into fields without unquoting them."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def unquote_field(field: Column) -> Column:
    """Return the unquoted field value, or null if it is empty."""
    quoted, suffix = (
        F.regexp_extract(field, _QUOTED_PARTS_PATTERN, group) for group in (1, 2)
    )
    return (
        F.when(field.isin("", '""', '"'), F.lit(None))
        .when(
            field.startswith('"'),
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
        )
        .otherwise(field)
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, so its record continues on the next line."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
    )


def first_line(content: Column | str) -> Column:
    return F.regexp_extract(content, r"\A(?:[^\r\n]++|\r(?!\n))*+", 0)
