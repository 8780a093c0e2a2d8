"""Forecast whether training sessions lead to adoption within 7, 90 and 120 days.

An input is a Parquet path, a .csv file with a header row or a directory of them, or table:NAME for a catalog table.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from sproutcast.functions.dates import FIELD_DATE_FORMATS, ISO_DATE_FORMAT
from sproutcast.functions.probability import Blend
from sproutcast.models.boosting import LearnerConfig
from sproutcast.models.ensemble import QUICK, EnsembleConfig
from sproutcast.plans import (
    baseline,
    deliver,
    forecast,
    ingest,
    live,
    measure,
    profile,
    repair,
    saved_scoring,
    selection,
    single_learner,
)
from sproutcast.plans.reporting import log
from sproutcast.queries.catalog import all_queries
from sproutcast.runtime.session import start_session
from sproutcast.schema import HORIZONS, Horizon
from sproutcast.sources.outputs import write_table


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    training: EnsembleConfig,
) -> None:
    """Run a predefined query on a data directory, and write its result or show the first rows."""
    query = all_queries()[name]
    result = query(
        spark,
        data_dir,
        *([training] if "settings" in inspect.signature(query).parameters else []),
    )
    if output:
        write_table(result, output)
    else:
        result.show(truncate=40)


# Each command's options come from its function's parameters, and its help text from the first docstring line.
_MERGE_JOBS = {
    "ingest": ingest.run_ingest,
    "upsert-history": ingest.run_history_upsert,
    "merge-rates": ingest.run_rates_merge,
}
_BATCH_JOBS = {
    "repair-days": repair.run_day_repair,
    "profile": profile.run_profile,
    "baseline": baseline.run_baseline,
    "evaluate-baseline": baseline.run_baseline_evaluation,
    "features": forecast.run_features,
    "learning-curve": single_learner.run_learning_curve,
    "select-learner": selection.run_selection,
    "forecast": forecast.run_forecast,
    "backtest": forecast.run_backtest,
    "train": saved_scoring.run_training,
    "score": saved_scoring.run_scoring,
    "finish-run": deliver.run_from_logs,
    "finalize": deliver.run_finalize,
    "fill-template": deliver.run_fill_template,
    "check-delivery": deliver.run_delivery_check,
    "evaluate": measure.run_evaluation,
    "query": run_query,
}
_STREAMING_JOBS = {
    "watch-session-versions": live.watch_session_versions,
    "watch-entity-rates": live.watch_entity_rates,
    "watch-monthly-adoption": live.watch_monthly_adoption,
    "watch-cold-starts": live.watch_cold_starts,
    "watch-session-features": live.watch_session_features,
    "watch-baseline-scores": live.watch_baseline_scores,
    "watch-loss": live.watch_loss,
}
COMMANDS: dict[str, Callable[..., Any]] = _MERGE_JOBS | _BATCH_JOBS | _STREAMING_JOBS

_OPTIONS: dict[str, dict[str, Any]] = {
    "history": {"help": "past sessions with their labels"},
    "train": {"help": "labelled sessions to learn from"},
    "test": {"help": "sessions to be scored"},
    "sessions": {"help": "sessions to be scored"},
    "scores": {"help": "id and pred_07, pred_90, pred_120"},
    "template": {"help": "the ids to be delivered"},
    "held_out_log": {"help": "a training run's learner scores for held-out sessions"},
    "test_log": {"help": "a training run's learner scores for test sessions"},
    "uploaded": {"help": "a folder of CSV files, or a table of their lines"},
    "batches": {"nargs": "+", "help": "tables of labelled sessions, each merged once"},
    "source": {"help": "the folder in which Parquet files arrive"},
    "outcomes": {"help": "the folder in which labelled sessions arrive"},
    "model_dir": {"help": "the folder of the saved ensemble"},
    "delivered": {"help": "a delivered file of scores"},
    "labels": {"help": "ids with their outcomes"},
    "formats": {
        "nargs": "+",
        "default": FIELD_DATE_FORMATS,
        "help": "date patterns to try (default: %(default)s)",
    },
    "day_formats": {
        "nargs": "+",
        "default": (ISO_DATE_FORMAT,),
        "help": "how days are written (default: %(default)s)",
    },
    "output": {
        "help": "the folder for the result; a delivery named *.csv becomes one file"
    },
    "work_dir": {
        "help": "the folder for finished folds and reports (default: OUTPUT.work)"
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day to hold out, as YYYY-MM-DD",
    },
    "horizons": {
        "nargs": "+",
        "type": lambda days: Horizon(int(days)),
        "default": HORIZONS,
        "help": "days to train",
    },
    "single_file": {
        "action": "store_true",
        "default": False,
        "help": "write one sorted file; for small results",
    },
    "files_per_batch": {
        "type": int,
        "default": 1000,
        "help": "the most files in one batch (default: %(default)s)",
    },
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "a folder with one NAME.parquet per table"},
}


def _add_boosting_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--quick",
        action="store_true",
        help="start from small trial settings, not the full recipe",
    )
    command.add_argument("--rounds", type=int, help="trees per learner")
    command.add_argument("--rate", type=float, help="learning rate")


def _add_blend_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--weight-a", type=float, help="the first learner's weight in the blend"
    )
    command.add_argument(
        "--geometric-share", type=float, help="the geometric mean's share of the blend"
    )


def _add_fold_options(command: argparse.ArgumentParser) -> None:
    _add_boosting_options(command)
    command.add_argument("--folds", type=int, help="cross-validation folds")


def _load_learner(path: str) -> LearnerConfig:
    return LearnerConfig(**json.loads(Path(path).read_text()))


def _add_ensemble_options(command: argparse.ArgumentParser) -> None:
    _add_fold_options(command)
    _add_blend_options(command)
    for name in ("a", "b"):
        command.add_argument(
            f"--learner-{name}",
            type=_load_learner,
            help="a learner.json, as select-learner writes it",
        )
    command.add_argument(
        "--seeds", type=int, nargs="+", help="one repetition of every fit per seed"
    )
    command.add_argument(
        "--fits-at-once", type=int, help="how many learners are fitted side by side"
    )
    command.add_argument(
        "--match-horizons",
        action="store_true",
        help="show each horizon only its own history rates",
    )


def _add_query_options(command: argparse.ArgumentParser) -> None:
    _add_ensemble_options(command)
    command.add_argument(
        "--full", dest="quick", action="store_false", help="train with the full recipe"
    )
    command.set_defaults(quick=True)


def _apply_overrides(defaults: Any, chosen: argparse.Namespace, *names: str) -> Any:
    return replace(
        defaults,
        **{
            name: getattr(chosen, name)
            for name in names
            if getattr(chosen, name) is not None
        },
    )


def _build_trial(chosen: argparse.Namespace) -> single_learner.TrialConfig:
    config = QUICK if chosen.quick else EnsembleConfig()
    return single_learner.TrialConfig(
        boosting=_apply_overrides(config.boosting, chosen, "rounds", "rate")
    )


def _build_blend(chosen: argparse.Namespace) -> Blend:
    return _apply_overrides(Blend(), chosen, "weight_a", "geometric_share")


def _build_settings(chosen: argparse.Namespace) -> EnsembleConfig:
    config = _apply_overrides(
        QUICK if chosen.quick else EnsembleConfig(),
        chosen,
        "folds",
        "fits_at_once",
        "match_horizons",
    )
    seeds = tuple(chosen.seeds or config.seeds)
    learners = (
        chosen.learner_a or config.learners[0],
        chosen.learner_b or config.learners[1],
    )
    return replace(
        config,
        seeds=seeds,
        boosting=_build_trial(chosen).boosting,
        learners=learners,
        blend=_build_blend(chosen),
    )


def _build_selection_config(chosen: argparse.Namespace) -> selection.SelectionConfig:
    config = _apply_overrides(
        QUICK if chosen.quick else EnsembleConfig(), chosen, "folds"
    )
    return selection.SelectionConfig(
        folds=config.folds, boosting=_build_trial(chosen).boosting
    )


# Job parameters built from several CLI options, mapped to (function that adds the options, value builder).
_COMPOSITE_OPTIONS = {
    "settings": (_add_ensemble_options, _build_settings),
    "training": (_add_query_options, _build_settings),
    "contest": (_add_fold_options, _build_selection_config),
    "trial": (_add_boosting_options, _build_trial),
    "blend": (_add_blend_options, _build_blend),
}


def _get_job_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sproutcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        command = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in _get_job_parameters(job):
            if parameter.name in _COMPOSITE_OPTIONS:
                _COMPOSITE_OPTIONS[parameter.name][0](command)
            else:
                option = _OPTIONS[parameter.name]
                required = (
                    "default" not in option and parameter.annotation != str | None
                )
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}", required=required, **option
                )
        if name not in _BATCH_JOBS:
            command.add_argument(
                "--export",
                help="afterwards, copy the stored table to this folder as plain Parquet",
            )
        if name in _STREAMING_JOBS:
            command.add_argument(
                "--once",
                action="store_true",
                help="stop when all files that have arrived are done",
            )
    return parser


def run_command(spark: SparkSession, chosen: argparse.Namespace) -> None:
    """Run a parsed command in the given Spark session."""
    job = COMMANDS[chosen.command]
    names = [parameter.name for parameter in _get_job_parameters(job)]
    result = job(
        spark,
        *(
            (
                _COMPOSITE_OPTIONS[name][1](chosen)
                if name in _COMPOSITE_OPTIONS
                else getattr(chosen, name)
            )
            for name in names
        ),
    )
    if chosen.command in _STREAMING_JOBS:
        result = result.catch_up() if chosen.once else result.keep_running()
    if getattr(chosen, "export", None):
        write_table(result, chosen.export)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    with start_session(f"sproutcast {args.command}") as spark:
        try:
            run_command(spark, args)
        except (ValueError, FileExistsError, FileNotFoundError) as error:
            parser.exit(1, f"{parser.prog}: error: {error}\n")
