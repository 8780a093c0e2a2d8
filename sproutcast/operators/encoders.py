"""Categorical encoders: ordinal codes for tree models and one-hot features for linear models.

Group and trainer cardinality grows with the data, so category tables stay distributed and are applied by join.
``StringIndexer`` would collect every value in one process. Values are matched exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.names import named
from sproutcast.relational.lookups import Lookup, LookupTable, join_lookups
from sproutcast.relational.ordering import with_rank
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import ID

CATEGORY_KEY = ("column_name", "category")

# Placeholder category for nulls when assigning codes. It is sorted like any other value.
MISSING_CATEGORY = "nan"


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``category``, retaining the ``keep`` columns."""
    return df.unpivot(
        list(keep),
        [named(name).cast("string").alias(name) for name in columns],
        *CATEGORY_KEY,
    )


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's categories in code-point order, and count their rows."""
    counts = (
        unpivot_categories(df, columns)
        .fillna({"category": MISSING_CATEGORY})
        .groupBy(*CATEGORY_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    ranked = with_rank(counts, ["column_name"], [F.col("category")])
    return ranked.select(
        *CATEGORY_KEY, (F.col("rank_no") - 1).cast("int").alias("code"), "n_rows"
    )


def apply_category_codes(
    df: DataFrame,
    codes: LookupTable,
    columns: Sequence[str],
    extra_lookups: Sequence[Lookup] = (),
) -> DataFrame:
    """Replace each column with its code from ``fit_category_codes``. Unseen categories become null.

    ``extra_lookups`` see the unencoded categories and share their shuffles with the code lookups.
    """
    # Add an explicit null entry so the join key is the raw column, as in any other lookup on that column.
    category_keys = F.expr(
        f"explode(if(category = '{MISSING_CATEGORY}', array(category, NULL), array(category)))"
    )
    codes = replace(codes, rows=codes.rows.withColumn("category", category_keys))
    temp_cols = {name: f"_code_{i}" for i, name in enumerate(columns)}
    lookups = [
        codes.lookup(
            {"category": named(name).cast("string")}, {temp_cols[name]: "code"}, name
        )
        for name in columns
    ]
    encoded = join_lookups(df, [*extra_lookups, *lookups]).drop(*temp_cols)
    return encoded.withColumnsRenamed(
        {temp_col: name for name, temp_col in temp_cols.items()}
    )


@dataclass(frozen=True)
class ModeImputer:
    """Fills each attribute's nulls with its training mode, which is stored as a string."""

    types: dict[str, str]
    modes: dict[str, str]

    def filled(self, name: str) -> Column:
        """Return the imputed attribute cast to its training type. Nulls remain if training had no non-null value."""
        mode = F.lit(self.modes.get(name)).cast(self.types[name])
        return F.when(named(name).isNull(), mode).otherwise(
            named(name).try_cast(self.types[name])
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.filled(name) for name in self.types})


@dataclass(frozen=True)
class ValueCounts:
    """Value frequencies of selected attributes in the training data, including nulls."""

    rows: DataFrame
    types: dict[str, str]

    @classmethod
    def of(
        cls, training: DataFrame, attributes: Sequence[str], weight: str | None = None
    ) -> "ValueCounts":
        """Count values in a single scan. ``weight`` names a column holding the number of sessions per row."""
        values = unpivot_categories(training, attributes, [weight] if weight else [])
        counts = values.groupBy(*CATEGORY_KEY).agg(
            (F.sum(weight) if weight else F.count("*")).alias("n_rows")
        )
        types = dict(training.dtypes)
        return cls(checkpoint(counts), {name: types[name] for name in attributes})

    def imputer(self) -> ModeImputer:
        """Build an imputer from each attribute's mode, breaking ties by the smallest value."""
        mode_agg = F.min_by(
            "category", F.struct(-F.col("n_rows"), *self._value_order())
        )
        modes = (
            self.rows.where(F.col("category").isNotNull())
            .groupBy("column_name")
            .agg(mode_agg)
        )
        return ModeImputer(self.types, dict(modes.collect()))

    def indicators(self, imputer: ModeImputer) -> DataFrame:
        """Return one row per attribute value, with its row count after imputation and its ``feature_index``.

        Indices are zero-based and ordered by attribute, then by ascending value.
        """
        position = F.array_position(F.lit(list(self.types)), F.col("column_name")).cast(
            "int"
        )
        mode = F.element_at(
            F.lit([imputer.modes.get(name) for name in self.types]), position
        )
        values = (
            self.rows.withColumn("category", F.coalesce("category", mode))
            .where(F.col("category").isNotNull())
            .groupBy(*CATEGORY_KEY)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        ranked = with_rank(values, [], [position, *self._value_order()])
        return ranked.select(
            *CATEGORY_KEY,
            "n_rows",
            (F.col("rank_no") - 1).cast("int").alias("feature_index"),
        )

    def _value_order(self) -> list[Column]:
        """Return sort keys that order numbers numerically and strings by code point."""
        is_numeric = F.col("column_name").isin(
            [name for name, dtype in self.types.items() if dtype != "string"]
        )
        return [
            F.when(is_numeric, F.col("category").try_cast("double")),
            F.col("category"),
        ]


def look_up_attributes(
    df: DataFrame,
    imputer: ModeImputer,
    lookup_table: LookupTable,
    value_col: str,
    spread_by: Sequence[str] = (ID,),
    few: bool = False,
) -> DataFrame:
    """Look up ``value_col`` for each imputed attribute and add the results as an array column of the same name.

    An attribute value missing from the lookup table produces a null element.
    """
    temp_cols = {name: f"_entry_{i}" for i, name in enumerate(imputer.types)}
    lookups = [
        lookup_table.lookup(
            {"category": imputer.filled(name).cast("string")},
            {temp_col: value_col},
            name,
        )
        for name, temp_col in temp_cols.items()
    ]
    return (
        join_lookups(df, lookups, spread_by, few)
        .withColumn(value_col, F.array(*temp_cols.values()))
        .drop(*temp_cols.values())
    )


def one_hot(
    df: DataFrame, imputer: ModeImputer, indicators: LookupTable, keep: Sequence[str]
) -> DataFrame:
    """One-hot encode in long format, with one row per active indicator. Values unseen in training produce no row."""
    entries = F.arrays_zip(
        F.lit(list(imputer.types)).alias("column_name"),
        F.array(*(imputer.filled(name).cast("string") for name in imputer.types)).alias(
            "category"
        ),
        "feature_index",
    )
    indexed = look_up_attributes(df, imputer, indicators, "feature_index")
    return indexed.select(*keep, F.inline(entries)).where(
        F.col("feature_index").isNotNull()
    )
