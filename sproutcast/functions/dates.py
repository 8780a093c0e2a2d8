"""Strict date parsing that returns null for invalid values and ignores the Spark session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"

# Date formats used by field teams.
FIELD_DATE_FORMATS = (ISO_DATE_FORMAT, "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy")

UNKNOWN_WEEKDAY = -1
MISSING, UNREADABLE = "missing", "unreadable"

# Matches one date pattern token: a quoted literal, a run of one pattern letter, or any other character.
_FORMAT_TOKEN_PATTERN = re.compile(r"'[^']*'|(?P<letter>[A-Za-z])(?P=letter)*|.")

# Spark's cast alone would also accept padding, short fields and a trailing time.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(value: Column) -> Column:
    """Parse ``value`` as a date, returning null unless it is a valid date in exactly ``yyyy-MM-dd`` format."""
    text = value.cast("string")
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def _format_to_regex(pattern: str) -> str:
    """Convert a date pattern to a validation regex. Spark alone would accept a sign and extra digits in the year."""

    def token_to_regex(match: re.Match) -> str:
        if not match["letter"]:
            return re.escape(match[0].strip("'") or "'")
        is_number = match["letter"] in "yMdHhms" and (
            len(match[0]) == 2 or match[0] == "yyyy"
        )
        return f"[0-9]{{{len(match[0])}}}" if is_number else ".+"

    return rf"\A{_FORMAT_TOKEN_PATTERN.sub(token_to_regex, pattern)}\z"


def _parse_timestamp(text: Column, pattern: str) -> Column:
    timestamp = F.when(
        text.rlike(_format_to_regex(pattern)),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X")),
    )
    # Reject year zero, which is not a valid calendar year.
    return F.when(F.year(to_utc_date(timestamp)).between(1, 9999), timestamp)


def parse_utc(text: Column, formats: Sequence[str] = FIELD_DATE_FORMATS) -> Column:
    """Parse the text as a UTC timestamp using the first format that fully matches, or return null if none does."""
    return F.coalesce(*(_parse_timestamp(text, pattern) for pattern in formats))


def detect_date_format(
    text: Column, formats: Sequence[str] = FIELD_DATE_FORMATS
) -> Column:
    """Return the first matching format, ``missing`` for null or empty text, or ``unreadable`` otherwise."""
    matching_formats = (
        F.when(_parse_timestamp(text, pattern).isNotNull(), pattern)
        for pattern in formats
    )
    return F.coalesce(
        *matching_formats, F.when(text != "", UNREADABLE).otherwise(MISSING)
    )


def normalize_date(text: Column, formats: Sequence[str] = FIELD_DATE_FORMATS) -> Column:
    """Reformat a date string as ``yyyy-MM-dd``, or return null if no format matches."""
    return to_utc_date(parse_utc(text, formats)).cast("string")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def day_of_week(date_col: Column) -> Column:
    """Return the weekday from 0 (Monday) to 6 (Sunday), or -1 for a null date."""
    return F.coalesce(F.weekday(date_col), F.lit(UNKNOWN_WEEKDAY))
