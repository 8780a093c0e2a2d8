"""Build an all-numeric feature table from raw sessions, excluding absolute dates and columns that leak the target."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.dates import day_of_week, parse_iso_date
from sproutcast.functions.names import named, quoted
from sproutcast.functions.text import topic_count
from sproutcast.operators.columns import (
    ColumnRoleRules,
    fill_missing,
    find_topic_column,
    require_columns,
)
from sproutcast.operators.encoders import apply_category_codes, fit_category_codes
from sproutcast.operators.history import HistoryColumns, TrackRecords
from sproutcast.operators.tfidf import TERM_VECTOR, VOCABULARY_SIZE, Vocabulary
from sproutcast.relational.lookups import Lookup, LookupTable, join_lookups
from sproutcast.relational.reshape import union_with_tag
from sproutcast.runtime import files
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.schema import ID, ORIGIN, TRAINING_DAY, Entity, Horizon

WEEKDAY = "training_day_of_week"
TOPIC_COUNT = "topic_count"
FEATURES_COL = "_features"


def add_weekday_and_topic_count(
    sessions: DataFrame, date_col: str | None, text_col: str | None
) -> DataFrame:
    """Add the weekday and the number of topics, each only if its source column is given."""
    if date_col:
        sessions = sessions.withColumn(
            WEEKDAY, day_of_week(parse_iso_date(F.col(date_col)))
        )
    if text_col:
        sessions = sessions.withColumn(TOPIC_COUNT, topic_count(F.col(text_col)))
    return sessions


@dataclass(frozen=True)
class FeatureSpec:
    """Feature configuration that is fixed before fitting."""

    rules: ColumnRoleRules = ColumnRoleRules()
    history: HistoryColumns = HistoryColumns()
    vocabulary_size: int = VOCABULARY_SIZE


@dataclass(frozen=True)
class InputLayout:
    """The feature input columns and passthrough columns of the sessions table."""

    carried: list[str]
    attributes: list[str]
    categorical: list[str]
    day: str | None
    text: str | None

    @classmethod
    def of(
        cls, sessions: DataFrame, rules: ColumnRoleRules = ColumnRoleRules()
    ) -> "InputLayout":
        sessions = sessions.drop(ORIGIN)
        return cls(
            carried=[ORIGIN, *rules.columns(sessions, "id", "fold_group", "label")],
            attributes=rules.columns(sessions, "categorical", "numeric"),
            categorical=rules.columns(sessions, "categorical"),
            day=TRAINING_DAY if TRAINING_DAY in sessions.columns else None,
            text=find_topic_column(sessions),
        )


@dataclass(frozen=True)
class FeatureModel:
    """Fitted feature state: historical rates, topic vocabulary and category codes."""

    layout: InputLayout
    records: TrackRecords
    vocabulary: Vocabulary | None
    codes: LookupTable | None

    @classmethod
    def fit(
        cls, history: DataFrame, sessions: DataFrame, spec: FeatureSpec = FeatureSpec()
    ) -> "FeatureModel":
        """Fit rates on ``history``, and the vocabulary and codes on ``sessions`` without using their labels."""
        layout = InputLayout.of(sessions, spec.rules)

        def fit_vocabulary() -> Vocabulary | None:
            return (
                Vocabulary.fit(sessions, layout.text, spec.vocabulary_size)
                if layout.text
                else None
            )

        def fit_codes() -> LookupTable | None:
            if not layout.categorical:
                return None
            return LookupTable.build(
                fit_category_codes(sessions, layout.categorical), "column_name"
            )

        fit_tasks = [
            lambda: TrackRecords.fit(history, spec.history),
            fit_vocabulary,
            fit_codes,
        ]
        return cls(layout, *run_concurrently(sessions.sparkSession, fit_tasks))

    @property
    def names(self) -> list[str]:
        """Feature names, in the order of the table's columns and the vector's elements."""
        return [
            *self._scalar_names,
            *(self.vocabulary.feature_names if self.vocabulary else []),
        ]

    def transform(self, sessions: DataFrame) -> DataFrame:
        """Return one row per session: origin, id, fold group and labels where present, then a column per feature.

        Missing numeric values and categories unseen during fitting become -999.
        """
        df = self._with_scalars(sessions)
        output_cols = [
            name for name in self.layout.carried if name in sessions.columns
        ] + self._scalar_names
        if self.vocabulary:
            return self.vocabulary.dense_weights(df, self.layout.text, output_cols)
        return df.select(*map(quoted, output_cols))

    def vectors(
        self,
        sessions: DataFrame,
        keep: Sequence[str] = (),
        extra_lookups: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Return each session's id, ``keep`` columns and ``FEATURES_COL`` vector, treating category codes as numeric.

        ``keep`` may include outputs of ``extra_lookups``, which share their shuffles with the feature lookups.
        Most term weights are zero and training reads every stored element on each pass, so vectors are sparse
        whenever that representation is smaller.
        """
        df = self._with_scalars(sessions, extra_lookups)
        feature_exprs = [named(name).cast("double") for name in self._scalar_names]
        if self.vocabulary:
            if self.vocabulary.terms:
                df, feature_exprs = self.vocabulary.vectorize(df, self.layout.text), [
                    *feature_exprs,
                    F.col(TERM_VECTOR),
                ]
            feature_exprs += [F.lit(0.0)] * (
                self.vocabulary.size - len(self.vocabulary.terms)
            )
        input_cols = {f"_part_{i}": expr for i, expr in enumerate(feature_exprs)}
        assembler = VectorAssembler(
            inputCols=list(input_cols), outputCol=FEATURES_COL, handleInvalid="keep"
        )
        return assembler.transform(df.withColumns(input_cols)).select(
            ID, *keep, FEATURES_COL
        )

    @property
    def _scalar_names(self) -> list[str]:
        derived_sources = {WEEKDAY: self.layout.day, TOPIC_COUNT: self.layout.text}
        return [
            *self.layout.attributes,
            *self.records.columns.names,
            *filter(derived_sources.get, derived_sources),
        ]

    def _with_scalars(
        self, sessions: DataFrame, extra_lookups: Sequence[Lookup] = ()
    ) -> DataFrame:
        """Add all features except the term weights, which are added last to keep them out of the joins."""
        layout = self.layout
        source_cols = [
            layout.day,
            layout.text,
            *(entity.column for entity in self.records.columns.entities),
        ]
        require_columns(
            sessions,
            filter(None, [ID, *layout.attributes, *source_cols]),
            "the sessions",
        )

        numeric_cols = [
            name for name in layout.attributes if name not in layout.categorical
        ]
        df = sessions.withColumns(
            {name: named(name).cast("double") for name in numeric_cols}
        )
        lookups = [*self.records.lookups(), *extra_lookups]
        df = (
            apply_category_codes(df, self.codes, layout.categorical, lookups)
            if self.codes
            else join_lookups(df, lookups)
        )
        df = add_weekday_and_topic_count(
            self.records.fall_back(df), layout.day, layout.text
        )
        return fill_missing(df, self._scalar_names)

    def save(self, path: str) -> None:
        self.records.rates.rows.write.parquet(f"{path}/rates")
        if self.codes:
            self.codes.rows.write.parquet(f"{path}/codes")
        metadata = {
            "layout": asdict(self.layout),
            "history": asdict(self.records.columns),
            "vocabulary": asdict(self.vocabulary) if self.vocabulary else None,
        }
        files.write_json(
            self.records.rates.rows.sparkSession, f"{path}/features.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        metadata = files.read_json(spark, f"{path}/features.json")
        layout = InputLayout(**metadata["layout"])
        history_columns = HistoryColumns(
            entities=tuple(
                Entity(**entity) for entity in metadata["history"]["entities"]
            ),
            horizons=tuple(
                Horizon(**horizon) for horizon in metadata["history"]["horizons"]
            ),
            counted=tuple(
                Entity(**entity) for entity in metadata["history"]["counted"]
            ),
        )

        return cls(
            layout,
            TrackRecords.stored(spark.read.parquet(f"{path}/rates"), history_columns),
            Vocabulary(**metadata["vocabulary"]) if metadata["vocabulary"] else None,
            (
                LookupTable.stored(spark.read.parquet(f"{path}/codes"), "column_name")
                if layout.categorical
                else None
            ),
        )


def build_features(
    history: DataFrame,
    train: DataFrame,
    test: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Build the feature table for train and test sessions, tagged by ``origin``.

    The vocabulary and codes are fitted on both sets, so every test category has a code. To score sessions
    that arrive later, fit a ``FeatureModel`` on the training sessions alone.
    """
    sessions = union_with_tag({"train": train, "test": test})
    return FeatureModel.fit(history, sessions, spec).transform(sessions)
