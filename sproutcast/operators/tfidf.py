"""TF-IDF features for course titles. Courses change between seasons, but the terms in their titles are stable."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorSizeHint,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.functions.names import build_named_expressions, quoted
from sproutcast.functions.text import terms
from sproutcast.relational.reshape import pushdown_barrier
from sproutcast.runtime import files

VOCABULARY_SIZE = 50
WEIGHTS = "_weights"
TERM_VECTOR = "_unit"


@dataclass(frozen=True)
class Vocabulary:
    """Up to ``size`` of the most frequent terms, in code-point order, with their counts."""

    size: int
    documents: int
    terms: list[str]
    occurrences: list[int]
    n_documents: list[int]

    @classmethod
    def fit(
        cls, documents: DataFrame, text_col: str, size: int = VOCABULARY_SIZE
    ) -> "Vocabulary":
        """Select the ``size`` most frequent terms, breaking ties lexicographically."""
        # Explode each distinct text into its tokens, its distinct terms, and an empty sentinel that counts documents.
        tokens = (
            documents.groupBy(text_col)
            .agg(F.count("*").alias("copies"))
            .select("copies", terms(F.col(text_col)).alias("used"))
            .selectExpr(
                "copies",
                "size(used) AS uses",
                "posexplode(used || array_distinct(used) || array(''))",
            )
            .toDF("copies", "uses", "place", "term")
        )
        count_aggs = build_named_expressions(
            occurrences="sum(copies) FILTER (WHERE place < uses)",
            n_documents="sum(copies) FILTER (WHERE place >= uses)",
        )
        ranked = (
            tokens.groupBy("term")
            .agg(*count_aggs)
            .orderBy(F.expr("term <> ''"), F.desc("occurrences"), "term")
        )
        top_rows = ranked.take(size + 1)
        term_rows = sorted(top_rows[1:])
        return cls(
            size=size,
            documents=top_rows[0].n_documents if top_rows else 0,
            terms=[row.term for row in term_rows],
            occurrences=[row.occurrences for row in term_rows],
            n_documents=[row.n_documents for row in term_rows],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls(**files.read_json(spark, path))

    @property
    def idf(self) -> list[float]:
        """Smoothed inverse document frequencies. MLlib's ``IDF`` lacks the final ``+ 1``."""
        return [
            math.log((1 + self.documents) / (1 + doc_freq)) + 1
            for doc_freq in self.n_documents
        ]

    @property
    def feature_names(self) -> list[str]:
        return [f"tfidf_{index}" for index in range(self.size)]

    def as_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "term": pa.array(self.terms, pa.string()),
            "term_index": pa.array(range(len(self.terms)), pa.int32()),
            "occurrences": pa.array(self.occurrences, pa.int64()),
            "n_documents": pa.array(self.n_documents, pa.int64()),
            "idf": pa.array(self.idf, pa.float64()),
        }
        return spark.createDataFrame(pa.table(columns))

    def vectorize(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add the sparse ``TERM_VECTOR`` column, with one TF-IDF weight per term. Requires a non-empty vocabulary."""
        stages = [
            CountVectorizerModel.from_vocabulary(
                self.terms, inputCol="_terms", outputCol="_counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(self.idf),
                inputCol="_counts",
                outputCol="_scaled",
            ),
            Normalizer(p=2.0, inputCol="_scaled", outputCol=TERM_VECTOR),
            VectorSizeHint(
                inputCol=TERM_VECTOR, size=len(self.terms), handleInvalid="optimistic"
            ),
        ]
        vectorized = PipelineModel(stages).transform(
            documents.withColumn("_terms", terms(F.col(text_col)))
        )
        return vectorized.drop("_terms", "_counts", "_scaled")

    def weigh(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add the ``WEIGHTS`` array of L2-normalized TF-IDF weights, without a shuffle.

        The array always has ``size`` elements: absent terms are 0, and a smaller vocabulary is zero-padded.
        """
        padding = F.array_repeat(F.lit(0.0), self.size - len(self.terms))
        if not self.terms:
            return documents.withColumn(WEIGHTS, padding)
        weights = pushdown_barrier(F.concat(vector_to_array(TERM_VECTOR), padding))
        return (
            self.vectorize(documents, text_col)
            .withColumn(WEIGHTS, weights)
            .drop(TERM_VECTOR)
        )

    def dense_weights(
        self, documents: DataFrame, text_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per document, with ``keep_cols`` and a column for each of the ``feature_names``."""
        feature_exprs = (
            f"get({WEIGHTS}, {index}) AS {name}"
            for index, name in enumerate(self.feature_names)
        )
        return self.weigh(documents, text_col).selectExpr(
            *map(quoted, keep_cols), *feature_exprs
        )

    def sparse_weights(
        self, documents: DataFrame, text_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per document and vocabulary term it contains: ``keep_cols``, term_index, term and weight."""
        term = F.split(F.lit(" ".join(self.terms)), " ")[F.col("term_index")]
        return (
            self.weigh(documents, text_col)
            .select(*keep_cols, F.posexplode(WEIGHTS).alias("term_index", "weight"))
            .where("weight > 0")
            .select(*keep_cols, "term_index", term.alias("term"), "weight")
        )
