"""Normalize, split and tokenize a session's comma-separated list of topics (course titles)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TOPIC = "unknown"

# A term is a run of Unicode letters, numbers and underscores. Java's \w would cover ASCII only.
TERM_PATTERN = r"[\p{L}\p{N}_]+"

# Matches from the first to the last non-whitespace character (Unicode-aware) in linear time.
_TRIMMED_TEXT_PATTERN = r"(?Us)\S(?:.*\S)?"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def normalize_topics(raw: Column) -> Column:
    """Lowercase a topic list, replacing null with the single topic ``unknown``."""
    return F.lower(F.coalesce(raw.cast("string"), F.lit(UNKNOWN_TOPIC)))


def split_topics(raw: Column) -> Column:
    """Split a normalized topic list on every comma, even in quotes or brackets. Keeps whitespace and empty entries."""
    return F.split(normalize_topics(raw), ",")


def topic_count(raw: Column) -> Column:
    """Count the entries in a topic list as the number of commas plus one."""
    return F.coalesce(F.regexp_count(raw.cast("string"), F.lit(",")), F.lit(0)) + 1


def terms(raw: Column) -> Column:
    """Tokenize a topic list into terms, preserving order and duplicates."""
    return F.regexp_extract_all(normalize_topics(raw), F.lit(TERM_PATTERN), 0)
