"""Language identification using multinomial naive Bayes over hashed character n-grams.

Fitting counts the n-grams of all labelled texts within each task, then merges the partial counts in one shuffle.
The resulting log-probability matrix is broadcast, so scoring needs no shuffle. Texts are case-folded, and every
run of characters other than letters and marks is collapsed to one space.

The model includes an *unknown* background class with a uniform n-gram distribution. It is never predicted, but
absorbs the probability mass of texts that fit none of the trained languages, such as those in another script.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.llm.arrays import GOLDEN_GAMMA, is_run_start, returning_memory, mix64
from sproutcast.llm.documents import wrap_rows_in_struct, text_or_empty
from sproutcast.llm.staging import collect_as_arrow
from sproutcast.llm.words import RaggedArray, normalize_code_points, text_portions
from sproutcast.relational.reshape import pushdown_barrier
from sproutcast.runtime.shipping import ship_library

UNDETERMINED = "und"

# Size limit for the matrix (64 MB). With 64 or more languages, the bucket count is reduced to fit.
MAX_CELLS = 1 << 24

# Cap each n-gram's likelihood ratio in favour of the unknown class so that names and codes do not outweigh prose.
MAX_SURPRISE = 4

_CELLS_AT_ONCE = 1 << 20
_GUESS = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def _iter_ngram_buckets(
    texts: Sequence[str], max_n: int, bits: int
) -> Iterator[RaggedArray]:
    """For each n up to ``max_n``, yield every text's n-gram hash buckets as a row-wise sparse count matrix."""
    code_points, bounds = normalize_code_points(texts, "LM")
    keep_mask = code_points != 0
    keep_mask = keep_mask | np.append(True, keep_mask[:-1])
    # Adjacent texts share one separator space, and no n-gram crosses it.
    bounds = np.cumsum(keep_mask)[bounds] - 1
    char_hashes = mix64(code_points[keep_mask] + GOLDEN_GAMMA)
    remaining_chars = np.repeat(bounds[1:] + 1, np.diff(bounds)) - np.arange(bounds[-1])
    ngrams = char_hashes[:-1]
    for n in range(1, max_n + 1):
        starts = np.flatnonzero(remaining_chars >= n)
        yield RaggedArray(
            (ngrams[starts] >> np.uint64(64 - bits)).view(np.int64),
            np.searchsorted(starts, bounds),
        )
        next_hashes = char_hashes[n:]
        ngrams = ngrams[: len(next_hashes)] * GOLDEN_GAMMA + next_hashes


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier. ``log_likelihoods`` has a row per hash bucket and a column per language, unknown last."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest: int

    @classmethod
    def fit(
        cls, docs: DataFrame, max_n: int = 4, bits: int = 18, smoothing: float = 0.1
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of every row with a non-null ``lang``, including duplicate rows.

        N-grams of 1 to ``max_n`` characters are hashed into ``2 ** bits`` buckets. Buckets unseen in training score
        the same for all trained languages. With no labelled rows, the model predicts every text as undetermined.
        """
        ship_library(docs.sparkSession)
        labelled = docs.select(
            text_or_empty().alias("text"), F.col("lang").cast("string")
        ).where("lang IS NOT NULL")
        doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
        languages = tuple(doc_counts)
        bits = min(bits, (MAX_CELLS // (len(languages) + 1)).bit_length() - 1)

        @returning_memory
        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partial_counts = np.zeros((len(languages), 1 << bits), np.int64)
            for batch in batches:
                for lang in pc.unique(batch["lang"]).to_pylist():
                    lang_counts = partial_counts[languages.index(lang)]
                    for texts in text_portions(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    ):
                        for ngrams in _iter_ngram_buckets(texts, max_n, bits):
                            np.add.at(lang_counts, ngrams.values, 1)
            cells = np.flatnonzero(partial_counts)
            yield pa.record_batch({"cell": cells, "n": partial_counts.ravel()[cells]})

        cell_counts = collect_as_arrow(
            labelled.mapInArrow(count_ngrams, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
        )
        counts = np.zeros((len(languages), 1 << bits), np.float32)
        counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
        seen = counts.any(axis=0)
        totals = counts.sum(axis=1, keepdims=True) + np.float32(
            smoothing * max(seen.sum(), 1)
        )
        log_probs = np.log((counts + np.float32(smoothing)) / totals)
        max_log_probs = log_probs.max(axis=0, initial=-np.inf)
        unknown_log_probs = np.minimum(
            max_log_probs + math.log(MAX_SURPRISE), -bits * math.log(2)
        )
        log_likelihoods = np.vstack(
            [np.where(seen, log_probs, max_log_probs), unknown_log_probs]
        )
        # The unknown class gets a pseudocount of one document.
        log_priors = np.log(
            np.array([*doc_counts.values(), 1]) / (sum(doc_counts.values()) + 1)
        )
        return cls(
            languages, log_priors, np.ascontiguousarray(log_likelihoods.T), max_n
        )

    def log_posteriors(self, texts: Sequence[str]) -> np.ndarray:
        """Return the log posterior probability of each trained language for each text."""
        scores = np.tile(self.log_priors, (len(texts), 1))
        block_size = max(_CELLS_AT_ONCE // len(self.log_priors), 1)
        for ngrams in _iter_ngram_buckets(
            texts, self.longest, len(self.log_likelihoods).bit_length() - 1
        ):
            text_indices = np.repeat(np.arange(len(texts)), np.diff(ngrams.bounds))
            for offset in range(0, len(text_indices), block_size):
                starts = np.flatnonzero(
                    is_run_start(text_indices[offset : offset + block_size])
                )
                terms = self.log_likelihoods.take(
                    ngrams.values[offset : offset + block_size], axis=0
                )
                scores[text_indices[offset + starts]] += np.add.reduceat(
                    terms, starts, dtype=np.float64
                )
        scores -= scores.max(axis=1, keepdims=True)
        return scores[:, :-1] - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def _guesses(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_probs = self.log_posteriors(texts)
        # A score of exactly 0 is reserved for undetermined texts.
        scores = np.maximum(np.exp(log_probs.max(axis=1)), np.finfo(float).tiny)
        return [
            (
                (self.languages[lang_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, lang_index, score in zip(texts, log_probs.argmax(axis=1), scores)
        ]

    def guess(self, spark: SparkSession) -> Column:
        """Return a struct column with the predicted language of ``text`` (``lang_pred``) and its probability (``score``).

        Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with score 0. A
        text in none of the trained languages gets the most likely of them, with a score near 0.
        """
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(column: pa.Array) -> pa.Array:
            return pa.array(
                [
                    pred
                    for texts in text_portions(column)
                    for pred in broadcast_model.value._guesses(texts)
                ],
                _GUESS,
            )

        return predict_language(text_or_empty())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, using only its full text. See ``LanguageModel.guess``."""
    return docs.select("doc_id", model.guess(docs.sparkSession).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any) with probability at least ``min_score``.

    Null texts and texts without letters are always dropped. A model with no trained languages keeps all other rows.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    is_allowed = F.col("guess.lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    scored = wrap_rows_in_struct(
        docs, pushdown_barrier(model.guess(docs.sparkSession)).alias("guess")
    )
    return scored.where(
        is_allowed & (F.col("guess.score") > 0) & (F.col("guess.score") >= min_score)
    ).select("row.*")
