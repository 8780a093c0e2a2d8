"""Tests for feature engineering, covering hand-computed examples and leakage prevention."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sproutcast.operators.columns import ColumnRoleRules
from sproutcast.operators.encoders import ValueCounts, fit_category_codes
from sproutcast.operators.features import FEATURES_COL, FeatureModel, build_features
from sproutcast.operators.history import (
    HistoryColumns,
    TrackRecords,
    add_point_in_time_history,
)
from sproutcast.operators.tfidf import Vocabulary
from sproutcast.queries.features import BUILD_FEATURES_SQL, pilot_features
from sproutcast.schema import DAYS_7, FARMER, LABELS
from sproutcast.sources.tables import PERIOD_TABLES, load_periods
from tests.made_up import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_pandas_table,
    collect_sorted_rows,
    table,
)

FARMERS_ONLY = HistoryColumns(entities=(FARMER,), horizons=(DAYS_7,))
SESSIONS_SCHEMA = (
    f"id string, farmer_name string, training_day string, {DAYS_7.label} int"
)


@pytest.fixture(scope="module")
def periods(spark, untidy_dir):
    return load_periods(spark, untidy_dir)


@pytest.fixture(scope="module")
def model(periods) -> FeatureModel:
    history, train, _ = periods
    return FeatureModel.fit(history, train)


def test_unseen_and_null_names_fall_back_to_global_rate(spark):
    outcomes = [("a", 1), ("a", 0), ("b", 0), ("b", 0), (None, 1)]
    history = table(
        spark,
        SESSIONS_SCHEMA,
        [("past", name, None, label) for name, label in outcomes],
    )
    sessions = table(
        spark, "id string, farmer_name string", zip("1234", ["a", "b", "z", None])
    )
    expected = [
        ("1", "a", 2, 0.5),
        ("2", "b", 2, 0.0),
        ("3", "z", 0, 0.4),
        ("4", None, 0, 0.4),
    ]
    assert_same_rows(TrackRecords.fit(history, FARMERS_ONLY).attach(sessions), expected)


def test_point_in_time_history_excludes_labels_until_horizon_elapses(spark):
    history = table(spark, SESSIONS_SCHEMA, [("past", "a", "2024-01-01", 1)])
    sessions = table(
        spark,
        SESSIONS_SCHEMA,
        [(day, "a", f"2024-01-{day}", None) for day in ("01", "08", "09", "99")],
    )
    features = add_point_in_time_history(sessions, history, FARMERS_ONLY).select(
        "id", *FARMERS_ONLY.names
    )
    assert collect_sorted_rows(features) == [
        ("01", 0, None),
        ("08", 1, None),
        ("09", 1, 1.0),
        ("99", 0, None),
    ]


def test_tfidf_weights_match_expected_values(spark):
    texts = ["dairy feed, dairy health", "feed", None, "poultry health"]
    documents = table(spark, "id int, text string", enumerate(texts))
    vocabulary = Vocabulary.fit(documents, "text", size=6)
    assert vocabulary.terms == ["dairy", "feed", "health", "poultry", "unknown"]
    assert vocabulary.idf == pytest.approx(
        [1.916291, 1.510826, 1.510826, 1.916291, 1.916291], abs=1e-6
    )
    first, *_, last = collect_sorted_rows(
        vocabulary.dense_weights(documents, "text", ["id"])
    )
    assert first == pytest.approx((0, 0.873439, 0.344315, 0.344315, 0, 0, 0), abs=1e-6)
    assert last == pytest.approx((3, 0, 0, 0.619130, 0.785288, 0, 0), abs=1e-6)


def test_category_codes_follow_code_point_order_and_include_null(spark):
    codes = fit_category_codes(
        table(spark, "kind string", [("b",), ("B",), (None,), ("z",)]), ["kind"]
    )
    assert collect_sorted_rows(codes.select("category", "code")) == [
        ("B", 0),
        ("b", 1),
        ("nan", 2),
        ("z", 3),
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    df = table(
        spark,
        "kind string, size int",
        [("b", 10), ("a", 9), (None, None), (None, None)],
    )
    assert ValueCounts.of(df, ["kind", "size"]).imputer().modes == {
        "kind": "a",
        "size": "9",
    }


def test_columns_with_date_like_names_are_dropped_unless_allowlisted(spark):
    sessions = table(spark, "id string, PayDay int, candidate int, age string", [])
    assert ColumnRoleRules().columns(sessions, "dropped") == ["PayDay", "candidate"]
    assert ColumnRoleRules(keep=("candidate",)).columns(sessions, "dropped") == [
        "PayDay"
    ]


def test_labels_and_leakage_columns_do_not_affect_features(periods):
    history, train, test = periods
    flipped_df = train.withColumns(
        {name: 1 - F.col(name) for name in (*LABELS, "has_second_training")}
    )
    before, after = (
        build_features(history, sessions, test).drop(*LABELS)
        for sessions in (train, flipped_df)
    )
    assert_same_rows(after, before, tolerance=0)


def test_feature_vector_matches_feature_columns_in_order(periods, model):
    test = periods[-1]
    vectors = collect_sorted_rows(
        model.vectors(test).select("id", vector_to_array(FEATURES_COL))
    )
    assert vectors == [
        (key, values)
        for key, *values in collect_sorted_rows(
            model.transform(test).select("id", *model.names)
        )
    ]


def test_loaded_model_reproduces_features_and_encodes_unseen_categories(
    spark, periods, model, tmp_path
):
    test = periods[-1].withColumn("county", F.lit("never seen"))
    model.save(str(tmp_path))
    features = FeatureModel.load(spark, str(tmp_path)).transform(test)
    assert_same_rows(features, model.transform(test), tolerance=0)
    assert collect_sorted_rows(features.select("county").distinct()) == [(-999,)]


def test_pilot_schema_adds_extra_features_and_omits_weekday(
    spark, untidy_dir, tmp_path
):
    pilot = pd.concat(
        read_pandas_table(untidy_dir, f"pilot_{period}_sessions")
        for period in ("train", "test")
    )
    codes = pilot.value_chain.map({"eggs": 0, "milk": 1, None: 2})
    features = pilot_features(spark, untidy_dir)
    pilot_columns = ["value_chain", "herd_size"]
    assert_same_rows(
        features.select("id", *pilot_columns),
        zip(pilot.id, codes, pilot.herd_size.astype(float).fillna(-999)),
    )

    column_mapping = {"first_training_date": "training_day", "topics": "topics_list"}
    tables = {
        name: pq.read_table(f"{untidy_dir}/pilot_{name}.parquet")
        for name in PERIOD_TABLES[1:]
    }
    tables = {
        name: arrow_table.rename_columns(column_mapping)
        for name, arrow_table in tables.items()
    }
    tables["prior_sessions"] = pq.read_table(f"{untidy_dir}/prior_sessions.parquet")
    reference_sql = (
        f"SELECT * EXCLUDE (training_day_of_week) FROM ({BUILD_FEATURES_SQL})"
    )
    assert_matches_sql(
        features.drop(*pilot_columns).toArrow(),
        reference_sql,
        write_tables(tmp_path, tables),
    )


def test_supports_column_names_with_dots_and_spaces(periods):
    history, *tables = periods
    column_mapping = {"ward": "ward no.", "belong_to_cooperative": "co.op"}
    features = build_features(
        history, *(sessions.withColumnsRenamed(column_mapping) for sessions in tables)
    )
    assert set(column_mapping.values()) <= set(features.columns)
    assert_same_rows(features, build_features(*periods))


def test_text_features_are_skipped_without_topics_column(periods):
    history, train, test = (sessions.drop("topics_list") for sessions in periods)
    assert (
        build_features(history, train, test).toPandas().columns[-1]
        == "training_day_of_week"
    )


def test_column_with_string_type_in_one_table_is_encoded_in_both(periods):
    history, train, test = periods
    numeric_df, string_df = (
        test.withColumn("age", F.lit(35).cast(dtype)) for dtype in ("bigint", "string")
    )
    assert_same_rows(
        build_features(history, train, numeric_df),
        build_features(history, train, string_df),
    )


def test_feature_vectors_are_sparse(model, periods):
    vectors = [row[FEATURES_COL] for row in model.vectors(periods[1]).collect()]
    assert {vector.size for vector in vectors} == {len(model.names)}
    assert (
        sum(len(vector.values) for vector in vectors)
        < len(vectors) * len(model.names) / 2
    )
