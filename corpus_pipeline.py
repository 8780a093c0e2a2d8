"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes all rows of ``docs``.
The four filter stages return a subset of the input rows and preserve all columns, regardless of their names. Null and
duplicate ids are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sproutcast.llm.decontamination import drop_contaminated
from sproutcast.llm.exact_dedup import drop_exact_duplicates
from sproutcast.llm.language_id import LanguageModel, filter_by_language
from sproutcast.llm.near_dedup import NearDedupOptions
from sproutcast.llm.queries import packing_manifest
from sproutcast.llm.staging import materialize
from sproutcast.sources.tables import load_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top language probability exceeds 0.5, using a model fitted on rows with a non-null ``lang``.

    Texts that are null or contain no letters are dropped. If no document has a ``lang``, all other rows are kept.
    """
    return filter_by_language(docs, LanguageModel.fit(docs), min_score=0.5)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words must match exactly."""
    return NearDedupOptions(threshold=0.8, shingle_size=5).drop(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and offset. A null or empty text counts as one token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
