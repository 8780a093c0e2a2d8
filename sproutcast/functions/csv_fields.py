"""Parsing for the jobs' CSV dialect: comma-separated, double-quoted, with embedded quotes escaped by doubling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens treated as missing values. These match pandas' default NA values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Column types from narrowest to widest. A column's inferred type is the widest among its fields.
FIELD_TYPES = ("empty", "integer", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_well_quoted(line: Column) -> Column:
    """Return false if a quoted field is unclosed or followed by text, or an unquoted field contains a quote.

    ``from_csv`` would silently repair such lines instead of flagging them as malformed.
    """
    return line.rlike(_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into an array of unquoted fields."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(field: Column) -> Column:
    """Return the field, or null if it is in ``MISSING_TOKENS``."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def type_rank(field: Column) -> Column:
    """Return the index in ``FIELD_TYPES`` of the narrowest type that can represent the untrimmed field."""
    return (
        F.when(F.isnull(null_if_missing(field)), FIELD_TYPES.index("empty"))
        .when(~field.rlike(_DECIMAL_PATTERN), FIELD_TYPES.index("string"))
        .when(field.rlike(_INTEGER_PATTERN), FIELD_TYPES.index("integer"))
        .otherwise(FIELD_TYPES.index("double"))
    )


def parse_flag(field: Column) -> Column:
    """Parse a 0/1 flag, also accepting the ``0.0`` and ``1.0`` that spreadsheets export. Other values become null."""
    return F.when(field.isin("0", "0.0"), 0).when(field.isin("1", "1.0"), 1)
