"""Test table generators. All names, texts and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sproutcast.schema import HORIZON_SCORE_SCHEMA, LABELS, SESSION_SCHEMA

SESSION_ARROW_SCHEMA = to_arrow_schema(SESSION_SCHEMA)
TRAIN_ONLY_COLUMNS = ["has_second_training", *LABELS]

_INVALID_DATES = [
    None,
    "",
    "tbc",
    "2024-02-30",
    "2024-3-5",
    " 2024-03-05",
    "2024-03-05\n",
    "0000-01-01",
    "+2024-03-05",
]
_ALTERNATE_FORMAT_DATES = [
    "05/03/2024",
    "5/3/2024",
    "31/04/2024",
    "2024-03-10 02:30:00",
    "2024-03-05 24:00:00",
    "2024-03-05T10",
]
_EDGE_CASE_TOPICS = [
    *(
        None,
        "",
        ",",
        "a,,b,",
        "NA",
        "Feed, feed ,FEED",
        "['Dairy', 'Bees']",
        'say "hay", back\\slash',
    ),
    *(
        "\tcalf care\u00a0,\ngoats ",
        "cafe\u0301, Café, m² plot",
        "土壌 test_kit, 🐄",
        "!?",
        "hay, " * 1500,
    ),
]
_WORDS = [f"{stem}{index}" for stem in ("dairy", "bee", "goat") for index in range(22)]

_EDGE_CASE_CSV_LINES = [
    *(
        "",
        "U1,too few",
        'U2,"open,0,hay',
        'U3,"shut"early,0,hay',
        'U4,in"side,0,hay',
        "U5,Ann,2,hay",
        "U6,Ann, 1,hay",
    ),
    *(
        'U7,"Ann ""A"", Jr",1.0,"hay, bees"',
        'NA,"NA",#N/A,',
        "U8, Ann ,0.0,a,too many",
        '"","","",""',
        "U7,Bo,0,x",
    ),
]


def make_timestamp(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def sessions_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SESSION_ARROW_SCHEMA)


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_dirty_sessions(rng: random.Random, prefix: str, count: int) -> list[dict]:
    """Generate sessions with a hot key in a third of the rows, nulls, near-duplicate names, invalid dates and edge-case text."""
    choice = rng.choice

    def sample_category(column: str, cardinality: int) -> str | None:
        edge_case = choice(
            [
                None,
                "",
                "nan",
                "all",
                f"{column} 1 ",
                f"{column.upper()} 1",
                f"{column} of {prefix}",
                "\uffff",
                "🐄",
            ]
        )
        return choice(
            [f"Hot {column}"] * 2
            + [f"{column} {rng.randrange(cardinality)}"] * 3
            + [edge_case]
        )

    def make_session(index: int) -> dict:
        day = date(2024, 1, 1) + timedelta(
            days=choice([0, 7, 8, 30, 59, 90, 91, 120, 121, 290, 365])
        )
        lag_days = choice([3, 50, 100, 999, 999, 999, 999])
        return {
            "id": f"{prefix}{index}",
            "training_day": choice(
                [day.isoformat()] * 3
                + [choice(_INVALID_DATES + _ALTERNATE_FORMAT_DATES)]
            ),
            "belong_to_cooperative": choice([0, 1, None]),
            "topics_list": choice(
                [", ".join(rng.sample(_WORDS, 3))] * 2 + [choice(_EDGE_CASE_TOPICS)]
            ),
            "has_second_training": choice([int(lag_days < 999), None]),
            "updated_at": make_timestamp(
                24 * choice([31, 60, 121, 400]) + choice([-1, 0])
            ),
            **{
                column: sample_category(column, 30)
                for column in ("farmer_name", "group_name", "ward")
            },
            **{
                column: sample_category(column, 2)
                for column in ("gender", "registration", "age", "county", "subcounty")
            },
            "trainer": sample_category("trainer", 5),
            **{
                label: int(lag_days <= horizon)
                for label, horizon in zip(LABELS, (7, 90, 120))
            },
        }

    return [make_session(index) for index in range(count)]


def _make_dirty_history(rng: random.Random) -> list[dict]:
    rows = _make_dirty_sessions(rng, "P", 300)
    for row in rng.sample(rows, 90):
        row[rng.choice(["id", *LABELS])] = None
    corrected = [row | {LABELS[0]: 1, LABELS[2]: 0} for row in rows[:15]]
    newer_versions = [
        row | {"gender": None, "updated_at": make_timestamp(20_000)}
        for row in rows[10:25]
    ]
    return rows + corrected + newer_versions + rows[40:42] * 30


def _make_pilot_table(rng: random.Random, prefix: str, count: int) -> pa.Table:
    table = sessions_table(_make_dirty_sessions(rng, prefix, count)).drop_columns(
        "updated_at"
    )
    table = table.rename_columns(
        {"training_day": "first_training_date", "topics_list": "topics"}
    )
    extra_columns = {
        "registration_date": (
            pa.string(),
            ["2023-11-05", *_INVALID_DATES, *_ALTERNATE_FORMAT_DATES],
        ),
        "value_chain": (pa.string(), ["milk", "eggs", None]),
        "herd_size": (pa.int32(), [0, 2, 10, -999, None]),
        "subsidy_candidate": (pa.int32(), [1]),
        "days_to_second_training": (pa.int32(), [None, None, 12]),
    }
    for column, (data_type, values) in extra_columns.items():
        table = table.append_column(
            column,
            pa.array(
                [values[index % len(values)] for index in range(count)], data_type
            ),
        )
    return table


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_uploads_table(history: list[dict]) -> pa.Table:
    columns = SESSION_ARROW_SCHEMA.names[1:-1]
    history_lines = [
        csv_line(row[column] for column in ["id", *columns]) for row in history[:40]
    ]
    files = {
        "full.csv": [
            csv_line(["ID", *columns]),
            *(line for line in history_lines if "\n" not in line),
        ],
        "odd.csv": [
            '" ID ",farmer_name\t,\u00a0adopted_within_07_days,topics',
            *_EDGE_CASE_CSV_LINES,
        ],
        "numbers.csv": [
            "topics,acres,ID,herd,note,topics_list",
            "x,1e3,P1,+4,NA,y",
            "x,.5,P1,-0,,z",
            "x,7,P2,1,null,",
        ],
        "only header.csv": ["ID,ward"],
    }
    lines = [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
            "uploaded_at": make_timestamp(24 * 121),
        }
        for file_name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return pa.Table.from_pylist(lines + lines[::3])


def _make_score_log(
    rng: random.Random, fold_assignments: list[tuple[str, int]]
) -> pa.Table:
    def sample_score() -> float:
        return rng.choice(
            [0.25, 0.25, round(rng.random(), 2), rng.random() ** 8, 0.0, 1.0]
        )

    key_fields = {
        "id": pa.string(),
        **dict.fromkeys(["horizon", "fold", "random_state"], pa.int32()),
    }
    rows = [
        {
            "id": session_id,
            "horizon": horizon,
            "fold": fold,
            "random_state": seed,
            "score_a": sample_score(),
            "score_b": sample_score(),
        }
        for (session_id, fold), horizon, seed in product(
            fold_assignments, (7, 90, 120), (42, 888)
        )
        if rng.random() < 0.85
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(key_fields | {"score_a": pa.float64(), "score_b": pa.float64()})
    )


def make_dirty_tables() -> dict[str, pa.Table]:
    """Generate a small version of every table, with hot keys, nulls, duplicates, ties and unmatched IDs."""
    rng = random.Random(7)
    history = _make_dirty_history(rng)
    train = _make_dirty_sessions(rng, "T", 120)
    test = _make_dirty_sessions(rng, "S", 60)
    train_ids = [row["id"] for row in train]
    test_ids = [row["id"] for row in test]

    def sample_score() -> float | None:
        edge_case = rng.choice([0.0, 0.5, 1.0, None, float("nan")])
        return rng.choice(
            [0.1, 0.1, rng.random(), rng.random(), round(rng.random(), 1), edge_case]
        )

    scores = [
        {
            "id": session_id,
            "pred_07": sample_score(),
            "pred_90": sample_score(),
            "pred_120": sample_score(),
            "scored_at": make_timestamp(743 + index % 3),
        }
        for index, session_id in enumerate([*train_ids[3:], *test_ids[2:], "stranger"])
    ]
    validation_folds = [
        (session_id, index % 3)
        for index, session_id in enumerate([*train_ids[2:], "stranger"])
    ] + [(train_ids[0], 9)]
    template = [
        {"id": session_id, "target_logloss": 0.0, "target_auc": 0.0}
        for session_id in [*test_ids[:-3], "stranger", "lost"]
    ]
    return {
        "prior_sessions": sessions_table(history),
        "train_sessions": sessions_table(train),
        "test_sessions": sessions_table(test).drop_columns(TRAIN_ONLY_COLUMNS),
        "pilot_train_sessions": _make_pilot_table(rng, "A", 80),
        "pilot_test_sessions": _make_pilot_table(rng, "B", 30).drop_columns(
            [*TRAIN_ONLY_COLUMNS, "days_to_second_training"]
        ),
        "upload_lines": _make_uploads_table(history),
        "validation_scores": _make_score_log(rng, validation_folds),
        "fold_scores": _make_score_log(
            rng, [*product(test_ids[:8], (0, 1, 9, 14)), (test_ids[8], 14)]
        ),
        "horizon_scores": pa.Table.from_pylist(
            scores, to_arrow_schema(HORIZON_SCORE_SCHEMA)
        ),
        "submission_template": pa.Table.from_pylist(template),
    }


def true_chance(session: dict) -> float:
    """Return the ground-truth adoption probability, which is higher for every fifth group and for dairy topics."""
    is_high_adoption_group = int(session["group_name"].split()[1]) % 5 == 0
    return (
        0.02 + 0.4 * is_high_adoption_group + 0.3 * ("Dairy" in session["topics_list"])
    )


def make_sessions_with_signal(
    prefix: str, count: int, year: int, seed: int
) -> list[dict]:
    rng = random.Random(seed)

    def make_session(index: int) -> dict:
        farmer_id = rng.randrange(400)
        row = {
            "id": f"{prefix}{index}",
            "farmer_name": rng.choice([f"Farmer {farmer_id}"] * 19 + [None]),
            "training_day": (
                date(year, 1, 1) + timedelta(days=rng.randrange(365))
            ).isoformat(),
            "group_name": f"Group {farmer_id % 30}",
            "trainer": f"Trainer {farmer_id % 7}",
            "belong_to_cooperative": rng.choice([0, 1, None]),
            "topics_list": ", ".join(
                rng.sample(["Dairy feed", *(f"{word} care" for word in _WORDS[-9:])], 2)
            ),
            "updated_at": make_timestamp(index),
            **{
                column: rng.choice("abc")
                for column in (
                    "gender",
                    "registration",
                    "age",
                    "county",
                    "subcounty",
                    "ward",
                )
            },
        }
        scaled_draw = rng.random() / true_chance(row)
        labels = {
            label: int(scaled_draw < threshold)
            for label, threshold in zip(LABELS, (0.6, 0.85, 1))
        }
        return row | labels | {"has_second_training": labels[LABELS[-1]]}

    return [make_session(index) for index in range(count)]


def make_tables_with_signal() -> dict[str, pa.Table]:
    return {
        "prior_sessions": sessions_table(
            make_sessions_with_signal("P", 3000, 2023, seed=1)
        ),
        "train_sessions": sessions_table(
            make_sessions_with_signal("T", 1500, 2024, seed=2)
        ),
        "test_sessions": sessions_table(
            make_sessions_with_signal("S", 400, 2025, seed=3)
        ).drop_columns(TRAIN_ONLY_COLUMNS),
    }
