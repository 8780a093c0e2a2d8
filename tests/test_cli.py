"""End-to-end CLI tests that read and write files on disk."""

import json
import math
import shlex
import subprocess
import sys
from dataclasses import asdict
from pathlib import Path

import pandas as pd
import pytest

from sproutcast import cli
from sproutcast.models.ensemble import EnsembleConfig
from sproutcast.plans.selection import CANDIDATES
from tests.support import read_pandas_table

FAST_TRAINING_ARGS = "--folds 2 --seeds 5 --rounds 2 --rate 0.3"
HORIZON_HEADER = [
    "ID",
    *(
        f"Target_{tag}_{metric}"
        for tag in ("07", "90", "120")
        for metric in ("AUC", "LogLoss")
    ),
]
TEMPLATE_HEADER = ["ID", "Target_LogLoss", "Target_AUC"]


@pytest.fixture(scope="module")
def inputs(untidy_dir, tmp_path_factory) -> dict[str, str]:
    """Return input paths by name. The three periods are written as CSV with padded headers and an ``ID`` column."""
    paths = {path.stem: str(path) for path in Path(untidy_dir).iterdir()}
    for period in ("prior", "train", "test"):
        paths[period] = str(tmp_path_factory.mktemp("csv") / f"{period}.csv")
        sessions = read_pandas_table(untidy_dir, f"{period}_sessions").rename(
            columns={"id": "ID"}
        )
        sessions.rename(columns=" {} ".format).to_csv(paths[period], index=False)
    return paths | {"data": untidy_dir}


@pytest.fixture
def run(spark, inputs, tmp_path):
    """Return a CLI runner that substitutes paths for the ``{out}`` and input name placeholders."""
    return lambda command: cli.run_command(
        spark,
        cli.build_parser().parse_args(
            shlex.split(command.format(out=tmp_path, **inputs))
        ),
    )


def read_csv_parts(directory: Path, separator: str = ",") -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part, sep=separator, dtype=str) for part in directory.glob("*.csv")
    )


def test_forecast_uses_default_ensemble_config():
    args = cli.build_parser().parse_args(
        "forecast --history a --train b --test c --output d".split()
    )
    assert cli._build_settings(args) == EnsembleConfig()


def test_forecast_from_csv_files(run, tmp_path):
    run(
        "forecast --history {prior} --train {train} --test {test} --output {out}/scores --single-file "
        + FAST_TRAINING_ARGS
    )
    output_df = read_csv_parts(tmp_path / "scores")
    assert list(output_df.columns) == HORIZON_HEADER and len(output_df.dropna()) == 60
    assert json.loads((tmp_path / "scores.work/settings.json").read_text())[
        "boosting"
    ] == {"rounds": 2, "rate": 0.3}


def test_train_then_score(run, tmp_path):
    run(
        "train --history {prior_sessions} --train {train_sessions} --model-dir {out}/model --horizons 7 120 "
        + FAST_TRAINING_ARGS
    )
    run("score --model-dir {out}/model --sessions {test} --output {out}/scores")
    scores = pd.read_parquet(tmp_path / "scores")
    assert (
        list(scores.columns) == ["id", "pred_07", "pred_120"]
        and len(scores.dropna()) == 60
    )


def test_learning_curve_log_is_tab_separated(run, tmp_path):
    run(
        "learning-curve --history {prior} --train {train} --test {test} --cutoff 2024-10-01 --output {out} --rounds 3"
    )
    assert list(read_csv_parts(tmp_path / "losses", "\t").round_no) == ["0", "1", "2"]


@pytest.mark.parametrize(
    "line, header, n_rows",
    [
        (
            "baseline --train {train} --test {test} --template {submission_template}",
            TEMPLATE_HEADER,
            59,
        ),
        (
            "fill-template --template {submission_template} --scores {horizon_scores}",
            TEMPLATE_HEADER,
            59,
        ),
        ("finalize --sessions {test} --scores {horizon_scores}", HORIZON_HEADER, 60),
        (
            "finish-run --held-out-log {validation_scores} --test-log {fold_scores} --train {train}",
            HORIZON_HEADER,
            9,
        ),
    ],
)
def test_submission_commands_write_expected_header_and_row_count(
    run, tmp_path, line, header, n_rows
):
    run(line + " --output {out}")
    output_df = read_csv_parts(tmp_path)
    assert (list(output_df.columns), len(output_df)) == (header, n_rows)


@pytest.mark.parametrize(
    "line, column",
    [
        ("features --history {prior} --train {train} --test {test}", "tfidf_49"),
        ("evaluate-baseline --train {train} --cutoff 2024-10-01", "metric_value"),
        (
            "check-delivery --template {submission_template} --sessions {test} --scores {horizon_scores}",
            "problem",
        ),
        ("query --name roc_auc --data-dir {data}", "auc"),
    ],
)
def test_table_commands_write_parquet(run, tmp_path, line, column):
    run(line + " --output {out}")
    assert pd.read_parquet(tmp_path)[column].notna().any()


def test_profile_writes_every_section(run, tmp_path):
    run("profile --history {prior} --train {train} --test {test} --output {out}")
    sections = {
        "months",
        "month_density",
        "overlap",
        "horizons",
        "topics",
        "notable_topics",
        "overall",
    }
    assert {
        directory.name
        for directory in tmp_path.iterdir()
        if len(pd.read_parquet(directory))
    } == sections


def test_stored_tables_can_be_exported_for_other_jobs(run, tmp_path):
    run("ingest --uploaded {upload_lines} --output {out}/uploads --export {out}/a")
    run(
        "upsert-history --history {prior} --uploaded {upload_lines} --output {out}/history --export {out}/b"
    )
    run("merge-rates --batches {out}/b {out}/b/ --output {out}/rates --export {out}/c")
    uploads, history, rates = (pd.read_parquet(tmp_path / name) for name in "abc")
    assert sorted(uploads.farmer_name[uploads.id == "U7"]) == ['Ann "A", Jr', "Bo"]
    assert list(history.farmer_name[history.id == "U7"]) == ["Bo"]
    assert list(rates.prior_count[rates.entity == "Bo"]) == [1]


def test_watch_once_stops_after_processing_available_data(spark, run, inputs, tmp_path):
    spark.read.parquet(inputs["test_sessions"]).write.parquet(f"{tmp_path}/inbox")
    run(
        "watch-session-features --source {out}/inbox --history {prior} --output {out}/job --once --export {out}/copy"
    )
    assert len(pd.read_parquet(tmp_path / "copy")) == 60


def test_cli_reports_missing_column_and_exits_with_error(inputs, tmp_path):
    options = [
        "--train",
        inputs["test_sessions"],
        "--test",
        inputs["test_sessions"],
        "--output",
        str(tmp_path),
    ]
    command = [sys.executable, "-m", "sproutcast", "baseline", *options]
    result = subprocess.run(
        command,
        capture_output=True,
        text=True,
        timeout=300,
        cwd=Path(cli.__file__).parents[1],
    )
    assert result.returncode == 1
    assert (
        "error: the training sessions lack required columns: adopted_within_07_days"
        in result.stderr
    )


def test_single_file_output_can_be_overwritten_and_evaluated(run, tmp_path):
    for sessions in ("{test}", "{train}"):
        run(
            f"finalize --sessions {sessions} --scores {{horizon_scores}} --output {{out}}/scores.csv"
        )
    assert list(pd.read_csv(tmp_path / "scores.csv").columns) == HORIZON_HEADER
    run("evaluate --delivered {out}/scores.csv --labels {train} --output {out}/report")
    assert (
        pd.read_parquet(tmp_path / "report").eval("n_rows + n_unscored").tolist()
        == [120] * 3
    )


def test_evaluate_uses_separate_auc_and_log_loss_columns_for_baseline_schema(
    run, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "ID,Target_LogLoss,Target_AUC\na,0.5,0.9\nb,0.5,0.1\nc,0.5,0.9\nd,,\nx,1,1\n"
    )
    (tmp_path / "labels.csv").write_text(
        "ID,adopted_within_07_days\na,1\nb,0\nc,0\nd,1\ne,0\n"
    )
    run(
        "evaluate --delivered {out}/in.csv --labels {out}/labels.csv --output {out}/report"
    )
    (row,) = pd.read_parquet(tmp_path / "report").to_numpy().tolist()
    assert row == pytest.approx([7, 3, 1, 2, 1, 0.75, 0.5, 1, 1, 1, 1 / 3, math.log(2)])


@pytest.mark.parametrize(
    "scores, label, complaint",
    [
        ("a,0,0\na,1,1", 1, "repeat the id a"),
        ("a,0,0\nx,0,1.5", 1, "must lie in"),
        ("a,0,0", 2, "must be 0 or 1"),
    ],
)
def test_evaluate_rejects_invalid_input(run, tmp_path, scores, label, complaint):
    (tmp_path / "in.csv").write_text(f"ID,Target_LogLoss,Target_AUC\n{scores}\n")
    (tmp_path / "labels.csv").write_text(f"ID,adopted_within_07_days\na,{label}\n")
    with pytest.raises(Exception, match=complaint):
        run(
            "evaluate --delivered {out}/in.csv --labels {out}/labels.csv --output {out}/report"
        )


def test_features_and_repair_days_parse_same_date_formats(run, tmp_path):
    period_args = "--history {prior} --train {train} --test {test}"
    formats = "dd/MM/yyyy 'yyyy-MM-dd HH:mm:ss'"
    run(f"repair-days {period_args} --formats {formats} --output {{out}}/repaired")
    run(f"features {period_args} --day-formats {formats} --output {{out}}/features")
    repaired_df = pd.read_parquet(tmp_path / "repaired/train_sessions.parquet")
    joined_df = repaired_df.merge(pd.read_parquet(tmp_path / "features"), on="id")
    actual = set(zip(joined_df.training_day, joined_df.training_day_of_week))
    assert {(None, -1)} < actual <= {(None, -1), ("2024-03-05", 1), ("2024-03-10", 6)}


def test_query_trains_with_given_settings_and_learner(run, tmp_path):
    (tmp_path / "learner.json").write_text(
        json.dumps(asdict(CANDIDATES["row_sampled"]))
    )
    run(
        "query --name learning_curve --data-dir {data} --rounds 3 --learner-b {out}/learner.json --output {out}/curve"
    )
    assert len(pd.read_parquet(tmp_path / "curve")) == 3
