"""Train and save an ensemble in one job, then run batch scoring from the saved model folder in another."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sproutcast.models.ensemble import EnsembleConfig
from sproutcast.models.saved_ensemble import Ensemble
from sproutcast.plans.forecast import report_training
from sproutcast.runtime import files
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.schema import HORIZONS, Horizon
from sproutcast.sources.outputs import write_table
from sproutcast.sources.tables import read_input


def run_training(
    spark: SparkSession,
    history: str,
    train: str,
    model_dir: str,
    settings: EnsembleConfig = EnsembleConfig(),
    horizons: Sequence[Horizon] = HORIZONS,
) -> Ensemble:
    """Fit an ensemble and save it, with its fold report, to a new or empty folder."""
    if files.count_glob_matches(spark, f"{model_dir}/*"):
        raise FileExistsError(f"{model_dir} is not empty")
    ensemble, training_run = Ensemble.fit(
        read_input(spark, history), read_input(spark, train), horizons, settings
    )
    run_concurrently(
        spark,
        [
            partial(report_training, training_run, model_dir),
            partial(ensemble.save, model_dir),
        ],
    )
    return ensemble


def run_scoring(
    spark: SparkSession, model_dir: str, sessions: str, output: str
) -> DataFrame:
    """Score sessions with a saved ensemble, and write a table with the id and one ``pred_NN`` column per horizon."""
    return write_table(
        Ensemble.load(spark, model_dir).score(read_input(spark, sessions)), output
    )
