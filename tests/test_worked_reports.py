"""Tests for profiling and audit reports on a few synthetic sessions, with hand-computed expected values."""

from math import exp, log, pi, sqrt

import pyarrow as pa
import pytest

from sproutcast.operators.features import TOPIC_COUNT
from sproutcast.queries.catalog import all_queries
from sproutcast.schema import LABELS
from tests import made_up
from tests.support import assert_same_rows

# Each session tuple holds these columns, followed by one label that applies to every horizon.
COLUMNS = (
    "id",
    "farmer_name",
    "trainer",
    "group_name",
    "gender",
    "training_day",
    "topics_list",
)
TRAIN = [
    ("a", "Ann", "T1", "G1", "F", "2024-01-05", "Hay, bees, HAY", 1),
    ("b", "Ann", "T1", "G1", "F", "2024-03-05", "hay", 0),
    ("c", "Bo", "T2", None, "M", "05/03/2024", None, 1),
    ("d", None, "T1", "G2", None, None, "hay,", 0),
]
TEST = [
    ("s", "ann", "T1", "G1", "F", "2025-02-01", " hay\xa0, goats", None),
    ("t", "Bo", None, "G3", "f", "2025-02-09", "goats", None),
]
HISTORY = [
    *[("p", "Ann", "T1", "G1", None, "2024-01-05", "a,b,c,d,e,f,f,x", 0)] * 10,
    ("q", "Bo", None, None, None, "2025-02-09", "A,b,c,d,e,f" + ",g" * 11, 1),
    (None, None, "T2", "G3", None, "09/03/2025", "e e", None),
    ("r", None, None, None, None, None, "z", 1),
]

# Rows are (id, fold, seed, score_a, score_b) at the 7-day horizon. Model B ranks d above one positive per seed, so
# calibration pools those two rows at 0.5. ID x has no matching session.
SCORE_LOG_ROWS = [
    *(
        ("a", 0, 42, 0.9, 0.9),
        ("c", 0, 42, 0.8, 0.2),
        ("d", 0, 42, 0.1, 0.5),
        ("b", 1, 42, 0.3, 0.5),
    ),
    *(
        ("a", 0, 888, 0.9, 0.2),
        ("c", 0, 888, 0.8, 0.9),
        ("d", 0, 888, 0.1, 0.5),
        ("b", 1, 888, 0.3, 0.5),
    ),
    ("x", 1, 42, 0.7, 0.7),
]

# Synthetic CSV files, including intentionally malformed lines.
FILES = {
    "wide.csv": [
        " n ,x,t,e",
        "+1,1.0, 2,NA",
        "-2,1e3,3,",
        "3,too few",
        'four,"open,5,',
        "",
    ],
    "narrow.csv": ["only", "", "7"],
}

# The valid training dates fall in January and March.
BANDWIDTH = 1.5 * sqrt(2) * 2**-0.2
EDGE_DENSITY = (exp(-(3**2) / 2) + exp(-((3 + 2 / BANDWIDTH) ** 2) / 2)) / (
    2 * BANDWIDTH * sqrt(2 * pi)
)

# Query name -> (filter predicate, expected rows).
EXAMPLES = {
    "month_density": (
        "point_no IN (0, 199)",
        [
            ("train", 0, 1 - 3 * BANDWIDTH, BANDWIDTH, EDGE_DENSITY),
            ("train", 199, 3 + 3 * BANDWIDTH, BANDWIDTH, EDGE_DENSITY),
        ],
    ),
    "attribute_drift": (
        "column_name IN ('gender', 'trainer', 'age')",
        [
            ("gender", 3, 2, 0.5, 0.5),
            ("trainer", 2, 2, 0.5, 0.5),
            ("age", 1, 1, 0.0, 0.0),
        ],
    ),
    "feature_drift": (
        f"feature = '{TOPIC_COUNT}'",
        [(TOPIC_COUNT, 7 / 4, 3 / 2, 3.5 / 8)],
    ),
    "topic_shift": (
        "true",
        [("hay", 3, 1, 0.75, 0.5, "kept"), ("goats", 0, 2, 0.0, 1.0, "new")]
        + [(topic, 1, 0, 0.25, 0.0, "retired") for topic in ("bees", "unknown", "")],
    ),
    "notable_topics": (
        "true",
        [(topic, 11, 1 / 11, True, True) for topic in "abcd"]
        + [("f", 21, 1 / 21, True, False), ("g", 11, 1.0, False, True)],
    ),
    "keyword_adoption_rates": (
        "true",
        [
            (term, 12 if term == "e" else 11, 1 / 11, 1 / 11, 1 / 11, 6 / 11)
            for term in "abcdef"
        ],
    ),
    "history_coverage": (
        "true",
        [
            ("train", "farmer", 4, 1, 0, 3, 1),
            ("train", "trainer", 4, 0, 0, 4, 1),
            ("train", "group", 4, 1, 1, 2, 1),
        ]
        + [
            ("test", "farmer", 2, 0, 1, 1, 1),
            ("test", "trainer", 2, 1, 0, 1, 0),
            ("test", "group", 2, 0, 0, 2, 0),
        ],
    ),
    "fold_audit": ("true", [(7, 0, 3, 2, 1, 0, 3, 1), (7, 1, 1, 0, 3, 2, 1, 1)]),
    "calibration_plateaus": (
        "true",
        [(7, "raw", 8, 8 / 28, 0.5), (7, "calibrated", 8, 8 / 28, 0.5)]
        + [(7, "blended", 8, 4 / 28, 0.25), (7, "averaged", 4, 1 / 6, 0.5)],
    ),
    "blend_weight_search": (
        "a_percent = 20 AND geometric_percent != 70",
        [
            (7, 20, 0, 1.0, -(2 * log(0.8) + log(1 - 0.4)) / 4),
            (
                7,
                20,
                100,
                1.0,
                -(2 * log((1 + 0.5**0.8) / 2) + log(1 - 1e-3 * 0.5**0.8)) / 4,
            ),
        ],
    ),
    "leakage_screen": (
        "horizon = 7 AND column_name IN ('herd_size', 'subsidy_candidate', 'belong_to_cooperative')",
        [("herd_size", 7, 2.5 / 4, 2.5 / 4), ("subsidy_candidate", 7, 0.0, 1.0)]
        + [("belong_to_cooperative", 7, 0.5, 0.5)],
    ),
    "infer_column_types": (
        "true",
        [
            ("wide.csv", "n", "integer", 2, 0),
            ("wide.csv", "x", "double", 2, 0),
            ("wide.csv", "t", "string", 2, 0),
        ]
        + [("wide.csv", "e", "empty", 0, 2), ("narrow.csv", "only", "integer", 1, 0)],
    ),
}


def sessions(rows: list[tuple]) -> pa.Table:
    return made_up.sessions_table(
        [dict(zip(COLUMNS, row)) | dict.fromkeys(LABELS, row[-1]) for row in rows]
    )


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    pilot_table = sessions(TRAIN)
    numeric_cols = {
        "herd_size": [None, 3, 3, -1000],
        "subsidy_candidate": [0, 1, 0, 1],
        "days_to_second_training": [9] * 4,
    }
    for name, values in numeric_cols.items():
        pilot_table = pilot_table.append_column(name, pa.array(values, pa.int32()))
    score_schema = dict(
        horizon="int32",
        id="string",
        fold="int32",
        random_state="int32",
        score_a="double",
        score_b="double",
    )
    upload_lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "uploaded_at": made_up.make_timestamp(0),
        }
        for name, lines in FILES.items()
        for line_no, text in enumerate(lines, 1)
    ]
    tables = {
        "prior_sessions": sessions(HISTORY),
        "train_sessions": sessions(TRAIN),
        "test_sessions": sessions(TEST).drop_columns(made_up.TRAIN_ONLY_COLUMNS),
        "pilot_train_sessions": pilot_table,
        "validation_scores": pa.Table.from_struct_array(
            pa.array([(7, *row) for row in SCORE_LOG_ROWS], pa.struct(score_schema))
        ),
        "upload_lines": pa.Table.from_pylist(upload_lines * 2),
    }
    return made_up.write_tables(tmp_path_factory.mktemp("reports"), tables)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_computed_values(spark, example_dir, name):
    predicate, expected = EXAMPLES[name]
    assert_same_rows(all_queries()[name](spark, example_dir).where(predicate), expected)
