"""Sample weights that compensate for class imbalance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.relational.reshape import explode_variants
from sproutcast.schema import HORIZONS, ID, Horizon

# Positive class weight for the tree models.
POSITIVE_WEIGHT = 15.0


def boosted_weight(label: Column, positive_weight: float = POSITIVE_WEIGHT) -> Column:
    return F.when(label == 1, positive_weight).otherwise(1.0)


def balanced_weight(label: Column, n_rows: Column, positives: Column) -> Column:
    """Return a sample weight such that each class's weights sum to half the row count."""
    return n_rows / (2.0 * F.when(label == 1, positives).otherwise(n_rows - positives))


def class_weights(
    sessions: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Return one row per session and horizon, with its label, ``boosted_weight`` and ``balanced_weight``."""
    n_rows, *positives = sessions.agg(
        F.count("*"), *(F.count_if(F.col(h.label) == 1) for h in horizons)
    ).first()
    variants = (
        {"horizon": h.days, "label": F.col(h.label), "positives": n}
        for h, n in zip(horizons, positives)
    )
    label = F.col("label")
    return sessions.select(ID, explode_variants(variants)).select(
        ID,
        "horizon",
        "label",
        boosted_weight(label).alias("boosted_weight"),
        balanced_weight(label, F.lit(n_rows), F.col("positives")).alias(
            "balanced_weight"
        ),
    )
