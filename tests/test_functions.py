"""Tests for column expressions on edge cases where Spark's built-ins behave differently. All text is synthetic."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sproutcast.functions import dates, probability, text
from sproutcast.functions.probability import Blend
from tests.support import eval_column_function

NAN = float("nan")


def test_day_of_week_requires_strict_iso_date(spark):
    valid = {"2024-01-01": 0, "2024-01-07": 6, "2024-02-29": 3}
    invalid = [
        "2023-02-29",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01 10:00:00",
        "0000-01-01",
        "",
        None,
    ]
    weekdays = eval_column_function(
        spark,
        lambda day: dates.day_of_week(dates.parse_iso_date(day)),
        "string",
        [*valid, *invalid],
    )
    assert weekdays == [*valid.values(), *[-1] * len(invalid)]


def test_parse_utc_accepts_only_supported_formats(spark):
    valid = {
        "2024-03-05": datetime(2024, 3, 5),
        "05/03/2024": datetime(2024, 3, 5),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "5/3/2024",
        "31/04/2024",
        "2024-03-05 24:00:00",
        "2024-03-05 ",
        "2024-03-05Z",
        "+12024-03-05",
        "",
        None,
    ]
    assert eval_column_function(
        spark, dates.parse_utc, "string", [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_topic_count_treats_every_comma_as_delimiter(spark):
    assert eval_column_function(
        spark, text.topic_count, "string", ["A, B", "a,,b,", '"a,b"', "", None]
    ) == [2, 4, 2, 1, 1]


def test_tokenization_and_strip_match_python(spark):
    unicode_texts = ["Café m² x_1", "cafe\u0301s 土壌", "İSTANBUL ΟΔΟΣ"]
    texts = [
        *unicode_texts,
        "\t\u00a0 a \n b \u2003\r\n",
        "\u00a0",
        "",
        "a" + " " * 50_000 + "b ",
    ]
    assert eval_column_function(spark, text.terms, "string", texts) == [
        re.findall(r"\w+", value.lower()) for value in texts
    ]
    assert eval_column_function(spark, text.strip, "string", texts) == [
        value.strip() for value in texts
    ]


def test_clip_returns_null_for_missing_scores(spark):
    assert eval_column_function(
        spark, probability.clip, "double", [0.0, 0.3, 2.0, NAN, None]
    ) == [1e-15, 0.3, 1.0, None, None]


def test_hard_label_threshold_is_exclusive(spark):
    assert eval_column_function(
        spark, probability.hard_label, "double", [0.5, 0.5000001, NAN]
    ) == [0, 1, None]


def test_cross_entropy_is_finite_for_zero_probability(spark):
    losses = eval_column_function(
        spark,
        lambda score: probability.cross_entropy(score, F.lit(1)),
        "double",
        [0.0, 0.25],
    )
    assert losses == pytest.approx([52 * math.log(2), math.log(4)])


def test_blends_match_expected_values(spark):
    def compute_blends(score):
        a, b = probability.clip(score), F.lit(0.4)
        return F.array(
            Blend().arithmetic(a, b), Blend().geometric(a, b), Blend().hybrid(a, b)
        )

    nonzero_score_blends, zero_score_blends = eval_column_function(
        spark, compute_blends, "double", [0.1, 0.0]
    )
    assert nonzero_score_blends == pytest.approx([0.28, 0.229740, 0.244818], abs=1e-6)
    assert zero_score_blends[2] == pytest.approx(0.0720004, abs=1e-7)


def test_cumulative_max_is_monotonic_and_propagates_nulls(spark):
    def apply_cumulative_max(scores):
        return F.array(*probability.cumulative_max([scores[0], scores[1], scores[2]]))

    scores = [[0.3, 0.2, 0.5], [0.3, NAN, 0.5], [None, 0.2, 0.5]]
    assert eval_column_function(
        spark, apply_cumulative_max, "array<double>", scores
    ) == [[0.3, 0.3, 0.5], [0.3, None, None], [None] * 3]


def test_parse_utc_returns_null_for_signed_or_five_digit_years(spark):
    texts = ["+02024-01-05", "05/01/+02024", "+2024-01-05 10:00:00", "02024-01-05"]
    assert eval_column_function(spark, dates.parse_utc, "string", texts) == [None] * 4
