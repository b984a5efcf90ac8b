"""Trimming, splitting and number parsing for delimited lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring,
    timestamp_seconds,
    when,
)

# The space and every control character below it. No-break spaces are not trimmed.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Accepted numeric formats. Possessive quantifiers keep matching linear on long fields.
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[fFdD]?"
_HEXADECIMAL_PATTERN = (
    r"0[xX](?:[0-9a-fA-F]++\.?+[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?[0-9]++[fFdD]?"
)
_NUMBER_PATTERN = (
    rf"\A[+-]?(?:{_DECIMAL_PATTERN}|{_HEXADECIMAL_PATTERN}|NaN|Infinity)\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"

# A CSV field is either fully quoted with inner quotes doubled, or has no commas or quotes.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'


def trim(text: Column) -> Column:
    """Strip spaces, tabs and other control characters from both ends.

    Most values need no trimming, and checking both ends is several times faster than stripping.
    """
    needs_trim = (text < "!") | (_last_byte(text) < lit(b"!"))
    return when(needs_trim, btrim(text, lit(TRIM_CHARS))).otherwise(text)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on a comma or tab separator, dropping trailing empty fields."""
    stripped = regexp_replace(line, rf"(?<!{separator}){separator}++\z", "")
    return split(when(line.endswith(separator), stripped).otherwise(line), separator)


def get_field(fields: Column | str, index: int) -> Column:
    """Return the trimmed field at a zero-based index, or null if the index is out of range."""
    return trim(get(fields, index))


def get_csv_field(line: Column, index: int, num_fields: int) -> Column:
    """Extract and unquote one CSV field. Return an empty string if the line fails ``is_csv``."""
    raw = regexp_extract(line, _csv_line_pattern(num_fields), index + 1)
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(raw.startswith('"'), unquoted).otherwise(raw)


def is_csv(line: Column, num_fields: int) -> Column:
    """Return whether the line consists of exactly ``num_fields`` well-formed CSV fields."""
    return line.rlike(_csv_line_pattern(num_fields))


def to_double(text: Column) -> Column:
    """Parse text as a double, or return null if it is invalid.

    ``4.5f``, ``1e2``, ``0x1p2``, ``NaN`` and ``Infinity`` are valid; ``inf`` and ``nan`` are not.
    Such special literals are the only extra values that a plain cast accepts, so text that ends in
    a digit can skip the regex check.
    """
    ends_in_digit = _last_byte(text).between(lit(b"0"), lit(b"9"))
    return when(ends_in_digit | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds (one to ten ASCII digits) as a timestamp, or return null if invalid."""
    return timestamp_seconds(
        when(text.rlike(_EPOCH_SECONDS_PATTERN), text.try_cast("bigint"))
    )


def _last_byte(text: Column) -> Column:
    return substring(text.cast("binary"), -1, 1)


def _csv_line_pattern(num_fields: int) -> str:
    return r"\A" + ",".join([_CSV_FIELD_PATTERN] * num_fields) + r"\z"
