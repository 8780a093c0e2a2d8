"""Tests for tie and null handling on five synthetic sessions, with hand-computed expected values."""

import math

import pyarrow as pa
import pytest

from sproutcast.queries.catalog import all_queries
from sproutcast.schema import LABELS
from tests import made_up
from tests.support import assert_same_rows

# Rows are (id, training day, label). The same label applies to every horizon.
TRAIN = [
    ("a", "2024-01-05", 1),
    ("b", "2024-01-20", 0),
    ("c", "2024-03-01", 1),
    ("d", "05/03/2024", 0),
    ("e", None, 0),
]

# At the 7-day horizon, b and c tie and e has a NaN score. ID x has no matching session.
SCORES = {
    "id": ["a", "b", "c", "d", "e", "x"],
    "pred_07": [0.9, 0.5, 0.5, 0.1, math.nan, 1.0],
    "pred_90": [0.2, 0.6, 0.7, 0.3, 0.5, 1.0],
    "pred_120": [0.95, 0.8, 0.8, 0.8, 0.8, 1.0],
}

# Query name -> (filter predicate, select expressions, expected rows).
EXAMPLES = {
    "confusion_counts": ("horizon = 7", ["*"], [(7, 1, 0, 1, 2)]),
    "precision_recall_curve": (
        "horizon = 7",
        ["* EXCEPT (horizon)"],
        [
            (0.9, 1, 0, 1.0, 0.5, 0.0),
            (0.5, 2, 1, 2 / 3, 1.0, 0.5),
            (0.1, 2, 2, 0.5, 1.0, 1.0),
        ],
    ),
    "reliability_table": (
        "horizon = 7",
        ["decile", "observed_rate"],
        [(1, 0.0), (3, 0.0), (6, 1.0), (8, 1.0)],
    ),
    "class_weights": (
        "horizon = 7 AND id < 'c'",
        ["*"],
        [("a", 7, 1, 15.0, 5 / 4), ("b", 7, 0, 1.0, 5 / 6)],
    ),
    "post_processing_effect": (
        "horizon = 90",
        ["stage", "n_rows", "raised", "auc"],
        [("raw", 4, 0, 0.5), ("monotone", 4, 1, 1.0), ("dampened", 4, 1, 1.0)],
    ),
    "submission_check": (
        "true",
        ["*"],
        [
            ("a", "not_monotone"),
            ("d", "not_in_template"),
            ("e", "missing_score"),
            ("x", "certain"),
        ]
        + [("x", "not_in_test"), ("y", "no_scores"), ("y", "not_in_test")],
    ),
    "month_shift": (
        "month_no <= 3",
        ["month_no", "n_train", "train_share", "train_rate_07"],
        [(1, 2, 2 / 3, 0.5), (2, 0, 0.0, None), (3, 1, 1 / 3, 1.0)],
    ),
    "label_validation": (
        "table_name = 'prior_sessions'",
        ["* EXCEPT (table_name)"],
        [(3, 1, 1, 1, 1, 1, False)],
    ),
    "topic_stats": ("true", ["*"], [("hay", 11, 10 / 12)]),
    "repair_training_days": (
        "origin = 'train' AND id > 'c'",
        ["day_format", "training_day", "training_day_of_week", "month_no"],
        [("dd/MM/yyyy", "2024-03-05", 1, 3), ("missing", None, -1, None)],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    train_table = made_up.sessions_table(
        [
            {"id": key, "training_day": day} | dict.fromkeys(LABELS, label)
            for key, day, label in TRAIN
        ]
    )
    prior_values = [
        ("p", ",".join(["Hay", "bees"] * 10), (1, 0, 1)),
        ("p", "\xa0hay ", (0, 0, 0)),
        (None, "hay", (0, None, 0)),
    ]
    prior_rows = [
        {"id": key, "topics_list": topics} | dict(zip(LABELS, labels))
        for key, topics, labels in prior_values
    ]
    tables = dict.fromkeys(["train_sessions", "pilot_train_sessions"], train_table) | {
        "test_sessions": train_table.drop_columns(made_up.TRAIN_ONLY_COLUMNS),
        "prior_sessions": made_up.sessions_table(prior_rows),
        "horizon_scores": pa.table(SCORES),
        "submission_template": pa.table({"id": ["a", "b", "c", "e", "x", "y"]}),
    }
    return made_up.write_tables(tmp_path_factory.mktemp("examples"), tables)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_values(spark, example_dir, name):
    predicate, select_exprs, expected = EXAMPLES[name]
    assert_same_rows(
        all_queries()[name](spark, example_dir)
        .where(predicate)
        .selectExpr(*select_exprs),
        expected,
    )
