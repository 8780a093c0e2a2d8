"""Column expressions for probabilities. Missing scores propagate through every function."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are clipped this far from 0 before blending. Out-of-fold scores are clipped this far from both 0 and 1.
SCORE_FLOOR = 1e-15

# Log loss clips scores one machine epsilon away from 0 and 1.
LOG_LOSS_EPSILON = 2.0**-52

# Delivered scores are scaled by this factor and shifted into [0.0005, 0.9995].
DAMPEN_FACTOR = 0.999
DAMPEN_SHIFT = 0.0005

DECISION_THRESHOLD = 0.5


def nan_to_null(score: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(score, F.lit(None))


def clip(score: Column, low: float = SCORE_FLOOR, high: float = 1.0) -> Column:
    """Clip a score to ``[low, high]``, preserving nulls. Using ``greatest`` would turn null into ``low``."""
    return (
        F.when(score < low, low)
        .when(score <= high, score)
        .when(nan_to_null(score) > high, high)
    )


def hard_label(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0."""
    return (nan_to_null(score) > threshold).cast("int")


def cross_entropy(score: Column, label: Column) -> Column:
    """Compute log loss against a 0/1 label, or the mean log loss of a group if ``label`` is its positive rate."""
    clipped = clip(score, LOG_LOSS_EPSILON, 1 - LOG_LOSS_EPSILON)
    return (label - 1) * F.log1p(-clipped) - label * F.log(clipped)


def cumulative_max(scores: Sequence[Column]) -> list[Column]:
    """Return the running maximum across score columns. Results are null from the first missing score onward."""
    running_max = [nan_to_null(scores[0])]
    all_present = running_max[0].isNotNull()
    for count, score in enumerate(scores[1:], start=2):
        all_present = all_present & nan_to_null(score).isNotNull()
        running_max.append(F.when(all_present, F.greatest(*scores[:count])))
    return running_max


def dampen(score: Column) -> Column:
    """Rescale a score slightly away from 0 and 1 to bound its log loss while preserving rank order."""
    return score * DAMPEN_FACTOR + DAMPEN_SHIFT


@dataclass(frozen=True)
class Blend:
    """Weighted blend of two learners' clipped scores.

    The arithmetic mean ranks well. The geometric mean is high only where both learners agree, which
    limits log loss when positives are rare. The hybrid is a weighted mean of the two.
    """

    weight_a: float | Column = 0.4
    geometric_share: float | Column = 0.7

    def arithmetic(self, a: Column, b: Column) -> Column:
        return a * self.weight_a + b * (1 - self.weight_a)

    def geometric(self, a: Column, b: Column) -> Column:
        return F.pow(a, self.weight_a) * F.pow(b, 1 - self.weight_a)

    def hybrid(self, a: Column, b: Column) -> Column:
        share = self.geometric_share
        return self.geometric(a, b) * share + self.arithmetic(a, b) * (1 - share)
