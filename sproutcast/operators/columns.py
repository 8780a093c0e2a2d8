"""Infer the role of each column in a session table from its name and data type alone."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.dates import FIELD_DATE_FORMATS, parse_utc
from sproutcast.functions.names import named, quoted
from sproutcast.schema import FARMER_NAME, LEAKAGE_COLUMNS, ID, LABELS, TOPIC_COLUMNS

# Sentinel for missing numeric features: far below any real value, so trees can split it off.
MISSING_FEATURE = -999

# Column names containing one of these keywords indicate calendar time, which does not generalise across seasons.
CALENDAR_KEYWORDS = ("day", "date")


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    missing = [name for name in dict.fromkeys(required) if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lack required columns: {', '.join(missing)}")


def find_topic_column(sessions: DataFrame) -> str | None:
    """Return the name of the course title column, or ``None`` if there is none."""
    return next((name for name in TOPIC_COLUMNS if name in sessions.columns), None)


def require_topic_column(sessions: DataFrame) -> str:
    """Return the name of the course title column, or raise ``ValueError`` if there is none."""
    name = find_topic_column(sessions)
    if name is None:
        raise ValueError(
            f"the sessions lack a topic column: {' or '.join(TOPIC_COLUMNS)}"
        )
    return name


@dataclass(frozen=True)
class ColumnRoleRules:
    """Rules that classify columns as id, fold group, label, text, dropped, categorical or numeric.

    Calendar keywords are matched by substring, so a name such as ``subsidy_candidate`` is also dropped. List such
    columns in ``keep`` to use them as features.
    """

    fold_group: str = FARMER_NAME
    labels: tuple[str, ...] = LABELS
    hindsight: tuple[str, ...] = LEAKAGE_COLUMNS
    keep: tuple[str, ...] = ()

    def roles(self, sessions: DataFrame) -> dict[str, str]:
        """Map each column name to its role, in schema order."""
        fixed_roles = {
            ID: "id",
            self.fold_group: "fold_group",
            find_topic_column(sessions): "text",
        }
        fixed_roles |= dict.fromkeys(self.labels, "label")
        return {
            name: fixed_roles.get(name) or self._attribute_role(name, dtype)
            for name, dtype in sessions.dtypes
        }

    def columns(self, sessions: DataFrame, *roles: str) -> list[str]:
        """Return the names of the columns with any of the given roles, in schema order."""
        return [name for name, role in self.roles(sessions).items() if role in roles]

    def select(self, sessions: DataFrame, *roles: str) -> DataFrame:
        """Select the columns with any of the given roles."""
        return sessions.select(*map(quoted, self.columns(sessions, *roles)))

    def _attribute_role(self, name: str, dtype: str) -> str:
        is_leaky = name in self.hindsight or any(
            keyword in name.lower() for keyword in CALENDAR_KEYWORDS
        )
        if name in TOPIC_COLUMNS or (is_leaky and name not in self.keep):
            return "dropped"
        return "categorical" if dtype == "string" else "numeric"


def find_date_columns(sessions: DataFrame) -> list[str]:
    """Return the string columns whose names end in ``date``."""
    return [
        name
        for name, dtype in sessions.dtypes
        if dtype == "string" and name.endswith("date")
    ]


def parse_date_columns(
    sessions: DataFrame, formats: Sequence[str] = FIELD_DATE_FORMATS
) -> DataFrame:
    """Parse the columns from ``find_date_columns`` as UTC timestamps; invalid values become null."""
    return sessions.withColumns(
        {name: parse_utc(named(name), formats) for name in find_date_columns(sessions)}
    )


def cast_labels(sessions: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Cast the labels to integers. Any value other than 0 or 1, including null, fails the job when evaluated."""

    def validate_and_cast(label: str) -> Column:
        value = F.col(label).try_cast("double")
        error = F.raise_error(f"{label} must be 0 or 1 in every training session")
        return F.when(value.isin(0.0, 1.0), value.cast("int")).otherwise(error)

    return sessions.withColumns({label: validate_and_cast(label) for label in labels})


def fill_missing(
    features: DataFrame, columns: Sequence[str], value: int = MISSING_FEATURE
) -> DataFrame:
    """Replace null and NaN in the given numeric columns, preserving their types."""
    return features.fillna(value, [quoted(name) for name in columns])
