"""Jobs that export existing scores in the delivery format, without training."""

from pyspark.sql import DataFrame, SparkSession

from sproutcast.functions.probability import Blend
from sproutcast.operators.blending import Calibrators, average_folds, join_labels
from sproutcast.operators.delivery import (
    fill_template,
    finalize,
    find_delivery_errors,
    pivot_horizons,
    with_delivery_headers,
)
from sproutcast.runtime.scratch import checkpoint
from sproutcast.schema import DAYS_7, ID
from sproutcast.sources.csv_files import write_csv
from sproutcast.sources.outputs import write_table
from sproutcast.sources.tables import read_inputs


def export_scores(df: DataFrame, output: str, single_file: bool = False) -> DataFrame:
    """Write scores as CSV with the recipient's column headers, and return exactly the rows written.

    A rerun overwrites the previous output, but only after all new scores have been computed.
    """
    checkpointed = checkpoint(df)
    write_csv(with_delivery_headers(checkpointed), output, single_file)
    return checkpointed


def join_session_scores(sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join the ``pred_NN`` scores onto the session ids. Unmatched sessions get nulls."""
    return sessions.select(ID).join(scores, ID, "left")


def run_finalize(
    spark: SparkSession,
    sessions: str,
    scores: str,
    output: str,
    single_file: bool = False,
) -> DataFrame:
    """Export the sessions' scores, made monotonic across horizons and clipped away from 0 and 1."""
    scored = join_session_scores(*read_inputs(spark, sessions, scores))
    return export_scores(finalize(scored), output, single_file)


def run_fill_template(
    spark: SparkSession,
    template: str,
    scores: str,
    output: str,
    single_file: bool = False,
) -> DataFrame:
    """Export the template with the 7-day score in both of its target columns."""
    filled = fill_template(*read_inputs(spark, template, scores), DAYS_7.score)
    return export_scores(filled, output, single_file)


def run_from_logs(
    spark: SparkSession,
    held_out_log: str,
    test_log: str,
    train: str,
    output: str,
    blend: Blend = Blend(),
    single_file: bool = False,
) -> DataFrame:
    """Finish a training run from its score logs: calibrate, blend, average, finalize and export."""
    held_out, test, sessions = read_inputs(spark, held_out_log, test_log, train)
    probabilities = average_folds(
        Calibrators.fit(join_labels(held_out, sessions)).blended(test, blend)
    )
    return export_scores(finalize(pivot_horizons(probabilities)), output, single_file)


def run_delivery_check(
    spark: SparkSession, template: str, sessions: str, scores: str, output: str
) -> DataFrame:
    """Write a table of the ids and scores that fail delivery validation."""
    return write_table(
        find_delivery_errors(*read_inputs(spark, template, sessions, scores)), output
    )
