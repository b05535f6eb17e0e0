"""Column expressions for parsing comma-delimited CSV text, with quotes escaped by doubling.

Lines end in LF or CRLF. Empty lines and a leading byte order mark are skipped, and a quote that
does not open a field is treated as a literal character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]+|"")*+"'
_BOM = r"\x{FEFF}"
_AT_FIELD_START = rf"(?<![^,\n{_BOM}])"
# A record consists of unquoted text, quoted fields, literal quotes and bare carriage returns.
_RECORD_PATTERN = rf'(?:\A{_BOM})?+((?:[^"\r\n]+|{_AT_FIELD_START}{_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++)'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*)"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]+|"")*+\z'
)


def records_of(content: Column) -> Column:
    """Split file content into raw records, without line terminators."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN))


def extract_first_record(content: Column) -> Column:
    """Return a file's first record, or an empty string if it has none."""
    return regexp_extract(content, _RECORD_PATTERN, 1)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    unquoted_fields = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner_text = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)
