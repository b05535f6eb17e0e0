"""Strict parsers for string columns. Unparseable values become null."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
)

from quayside.functions.numbers import to_indicator

# Missing-value markers written by spreadsheets and data tools; matches the pandas defaults.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WHITESPACE = r"\p{IsWhite_Space}"
_OUTER_WHITESPACE_PATTERN = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"
_DECIMAL_PATTERN = rf"\A{_WHITESPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_WHITESPACE}*+\z"
_INTEGER_PATTERN = rf"\A{_WHITESPACE}*+([+-]?\d++){_WHITESPACE}*+\z"

ISO_DATE_FORMATS = ("yyyy-MM-dd",)
_DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d{2}",
    "dd": r"\d{2}",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` leaves tabs and no-break spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a header name, replacing each inner space with an underscore."""
    normalized = translate(
        strip(name), string.ascii_uppercase + " ", string.ascii_lowercase + "_"
    )
    # Skip lower() for ASCII names: its first call in a JVM takes seconds to load case tables.
    return when(name.rlike(r"\P{ASCII}"), lower(normalized)).otherwise(normalized)


def is_number_text(text: Column) -> Column:
    """Check for a decimal number, with optional sign, exponent and surrounding whitespace."""
    return text.rlike(_DECIMAL_PATTERN)


def is_integer_text(text: Column) -> Column:
    """Check for a 64-bit integer written without a decimal point or exponent."""
    return (
        get(_extract_matches(text, _INTEGER_PATTERN), 0).try_cast("bigint").isNotNull()
    )


def infer_field_type(field: Column) -> Column:
    """Classify a CSV field as ``null``, ``integer``, ``decimal`` or ``text``."""
    return (
        when(null_if_missing(field).isNull(), "null")
        .when(~is_number_text(field), "text")
        .when(is_integer_text(field), "integer")
        .otherwise("decimal")
    )


def inferred_type(field_type: Column) -> Column:
    """Aggregate: infer a column's type from its field types. Integers with nulls become doubles."""
    return (
        when(bool_and(field_type == "integer"), "bigint")
        .when(bool_and(field_type != "text"), "double")
        .otherwise("string")
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    """Extract the capture group of an anchored pattern as an array of zero or one strings.

    Operating on the array avoids conditionals, each of which would make Spark re-run the regex.
    """
    return regexp_extract_all(text, lit(pattern))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number such as ``14.``, ``+9`` or ``1.35e1``.

    A plain cast would also accept ``12d``, ``0x1p3`` and ``Infinity``.
    """
    numbers = _extract_matches(text, _DECIMAL_PATTERN).cast("array<double>")
    return get(array_remove(array_remove(numbers, math.inf), -math.inf), 0)


def parse_integer(text: Column) -> Column:
    """Parse a decimal number as a 64-bit integer, accepting ``2023.0`` but not ``2023.5``."""

    def to_exact_integer(number: Column) -> Column:
        # Check for a fractional part using the digits and exponent, as any cast would round first.
        digits = regexp_replace(number, r"[eE].*|\D", "")
        n_significant = length(rtrim(digits, lit("0")))
        n_integer_digits = length(regexp_extract(number, r"\A[+-]?(\d*)", 1))
        exponent = zeroifnull(regexp_extract(number, "[eE](.*)", 1).try_cast("double"))
        is_integer = (n_significant <= n_integer_digits + exponent) & (
            F.abs(number.cast("double")) < 1e19
        )
        exact_value = number.try_cast("decimal(38,0)").try_cast("bigint")
        return when(n_significant == 0, 0).when(is_integer, exact_value)

    fallback = get(
        transform(_extract_matches(text, _DECIMAL_PATTERN), to_exact_integer), 0
    )
    return when(text.rlike(r"\A-?\d{1,18}\z"), text.try_cast("bigint")).otherwise(
        fallback
    )


def parse_date(
    text: Column, formats: Sequence[str] = ISO_DATE_FORMATS, strict: bool = False
) -> Column:
    """Parse a valid calendar date using the first of ``formats`` that matches exactly.

    Formats consist of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and separators. The time is
    validated but discarded, and a missing month or day defaults to 1. Parsing is independent of
    time zone and locale. Invalid input returns null, or fails the query if ``strict`` is set.
    Null input always returns null.
    """
    parsed_date = coalesce(*(_parse_date_with_format(text, fmt) for fmt in formats))
    if not strict:
        return parsed_date
    parse_error = raise_error(concat(lit(f"Not a {' or '.join(formats)} date: "), text))
    return when(text.isNotNull(), coalesce(parsed_date, parse_error))


def detect_date_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the format that ``parse_date`` would use for a string; null if none matches."""
    return coalesce(
        *(when(_parse_date_with_format(text, fmt).isNotNull(), fmt) for fmt in formats)
    )


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    tokens = [
        match.group() for match in re.finditer(r"([A-SU-Za-z])\1*|.", date_format)
    ]
    fields = [token for token in tokens if token.isalpha() and token != "T"]
    if "yyyy" not in fields or len(_DATE_FIELD_PATTERNS.keys() & fields) < len(fields):
        raise ValueError(
            f"{date_format!r} is no date format made of {', '.join(_DATE_FIELD_PATTERNS)}."
        )
    pattern = "".join(
        _DATE_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    year_month_day = (
        (
            substring(text, date_format.index(name) + 1, len(name))
            if name in fields
            else lit("01")
        )
        for name in ("yyyy", "MM", "dd")
    )
    iso_text = (
        text if date_format in ISO_DATE_FORMATS else concat_ws("-", *year_month_day)
    )
    return when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the given Spark type: string, double, bigint, int or date."""
    if data_type == "string":
        return text
    if data_type == "double":
        return parse_number(text)
    if data_type in ("bigint", "int"):
        return parse_integer(text).try_cast(data_type)
    if data_type == "date":
        return parse_date(text)
    raise ValueError(f"Cannot read text as {data_type}")


def encode_yes_no(text: Column) -> Column:
    """Return 1 for ``Yes``, ignoring surrounding whitespace, else 0 (even for ``yes`` and null)."""
    return to_indicator(text.rlike(rf"\A{_WHITESPACE}*+Yes{_WHITESPACE}*+\z"))
