"""Data-parallel training of gradient-boosted trees, or any other MLlib classifier, on imbalanced labels."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.operators.features import FEATURES_COL
from sproutcast.operators.weights import POSITIVE_WEIGHT, boosted_weight
from sproutcast.runtime import files

BOOSTED_TREES = "GBTClassifier"
FOREST = "RandomForestClassifier"


@dataclass(frozen=True)
class LearnerConfig:
    """Tree hyperparameters. For the same seed, learners with different ``stream`` values sample different features.

    ``row_share`` is the row subsampling rate per tree, and ``bins`` is the maximum number of bins per feature.
    ``classifier`` names any probabilistic classifier in ``pyspark.ml.classification``. It receives the settings it
    supports, plus any extra ``options`` keyed by MLlib parameter name, such as ``cacheNodeIds``.
    """

    depth: int
    min_leaf_rows: int = 1
    feature_share: float = 0.4
    positive_weight: float = POSITIVE_WEIGHT
    stream: int = 0
    row_share: float = 1.0
    bins: int = 32
    classifier: str = BOOSTED_TREES
    options: Mapping[str, Any] = field(default_factory=dict)


LEARNER_A = LearnerConfig(depth=4, min_leaf_rows=10)
LEARNER_B = LearnerConfig(depth=5, stream=1)


@dataclass(frozen=True)
class BoostingConfig:
    """Number of boosting rounds and learning rate. Use a learning curve to see where more trees stop helping."""

    rounds: int = 1500
    rate: float = 0.01


def _select_weighted_rows(
    df: DataFrame, label: str, positive_weight: float
) -> DataFrame:
    weight = boosted_weight(F.col(label), positive_weight)
    return df.select(FEATURES_COL, F.col(label).alias("label"), weight.alias("weight"))


@dataclass(frozen=True)
class TreeScorer:
    """A scorer backed by a fitted MLlib model."""

    model: classification.ProbabilisticClassificationModel

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the uncalibrated probability of the positive class."""
        model = self.model
        params = {
            model.probabilityCol: output_col,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        return model.transform(df, params).withColumn(
            output_col, vector_to_array(output_col)[1]
        )

    def losses(
        self, df: DataFrame, label: str, positive_weight: float = POSITIVE_WEIGHT
    ) -> list[float]:
        """Return the weighted mean log loss after each boosting round. MLlib reports twice this value."""
        return [
            loss / 2
            for loss in self.model.evaluateEachIteration(
                _select_weighted_rows(df, label, positive_weight)
            )
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(path)


@dataclass(frozen=True)
class ConstantScorer:
    """A fallback scorer that predicts a constant rate when the training data contains a single class."""

    rate: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, F.lit(self.rate))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/constant.json", self.rate)


Scorer = TreeScorer | ConstantScorer


def load_scorer(spark: SparkSession, path: str) -> Scorer:
    if files.exists(spark, f"{path}/constant.json"):
        return ConstantScorer(files.read_json(spark, f"{path}/constant.json"))
    class_name = (
        spark.read.json(f"{path}/metadata", "class string")
        .first()[0]
        .rpartition(".")[2]
    )
    return TreeScorer(
        getattr(classification, class_name).read().session(spark).load(path)
    )


def fit_trees(
    fitting: DataFrame,
    label: str,
    learner: LearnerConfig,
    boosting: BoostingConfig,
    seed: int,
) -> TreeScorer:
    """Fit the learner with one tree or iteration per round. MLlib truncates lineage in the shared checkpoint folder."""
    params = {
        "featuresCol": FEATURES_COL,
        "weightCol": "weight",
        "maxDepth": learner.depth,
        "maxBins": learner.bins,
        "minInstancesPerNode": learner.min_leaf_rows,
        "featureSubsetStrategy": str(float(learner.feature_share)),
        "subsamplingRate": learner.row_share,
        "maxIter": boosting.rounds,
        "numTrees": boosting.rounds,
        "stepSize": boosting.rate,
        "seed": seed + (learner.stream << 32),
    }
    estimator = getattr(classification, learner.classifier)()
    supported_params = {
        name: value for name, value in params.items() if estimator.hasParam(name)
    }
    estimator.setParams(**(supported_params | dict(learner.options)))
    return TreeScorer(
        estimator.fit(_select_weighted_rows(fitting, label, learner.positive_weight))
    )


def fit_scorer(
    fitting: DataFrame,
    label: str,
    positive_rate: float,
    learner: LearnerConfig,
    boosting: BoostingConfig,
    seed: int,
) -> Scorer:
    """Fit with ``fit_trees``, or return a ``ConstantScorer`` if ``positive_rate`` indicates a single class."""
    if positive_rate in (0, 1):
        return ConstantScorer(float(positive_rate))
    return fit_trees(fitting, label, learner, boosting, seed)
