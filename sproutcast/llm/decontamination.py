"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows ``k`` word edits is split into ``k + 1`` segments. Each edit affects at most one, so any passage
within ``k`` edits contains a segment verbatim. Tasks look up every text position in the segment index, then verify the
region around each hit with Myers' bit-parallel edit distance. The search never shuffles documents. The benchmark
is broadcast in blocks of bounded size, with one scan of the documents per block.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.llm.arrays import GOLDEN_GAMMA, ragged_indices
from sproutcast.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key_documents,
    text_or_empty,
    exclude_keys,
)
from sproutcast.llm.hash_index import HashIndex
from sproutcast.llm.staging import materialize
from sproutcast.llm.words import RaggedArray, hash_words, text_portions
from sproutcast.relational.lookups import broadcast_if_small
from sproutcast.relational.ordering import running_sums
from sproutcast.runtime.shipping import ship_library


def find_closest_passage(
    masks: Mapping[int, int], length: int, text: Iterable[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from a pattern to any passage of ``text``, and the first such passage's end.

    Bit ``i`` of ``masks[symbol]`` is set if the pattern has that symbol at position ``i``. Uses Myers' algorithm, which
    encodes each column of the distance matrix as two bit vectors of positive and negative vertical deltas.
    """
    full_mask = (1 << length) - 1
    high_bit = 1 << (length - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = length
    best = (length, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return best


def _iter_ngrams_by_size(
    words: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    ngrams = words
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            yield size, ngrams
        ngrams = ngrams[:-1] * GOLDEN_GAMMA + words[size:]


class BenchmarkIndex:
    """Search index for one benchmark block, holding the items' word hashes and one hash index per segment length."""

    def __init__(self, texts: Sequence[str], error_rate: float):
        self._words = hash_words(texts)
        self._lengths = np.diff(self._words.bounds)
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(np.int64)
        item, segment_idx = ragged_indices(np.minimum(self._budgets + 1, self._lengths))
        start, stop = (
            (segment_idx + shift) * self._lengths[item] // (self._budgets[item] + 1)
            for shift in (0, 1)
        )
        self._pieces = {}
        for size, ngrams in _iter_ngrams_by_size(
            self._words.values, np.unique(stop - start).tolist()
        ):
            has_size = stop - start == size
            self._pieces[size] = (
                HashIndex(ngrams[self._words.bounds[item[has_size]] + start[has_size]]),
                item[has_size],
                start[has_size],
            )

    def _regions(self, words: RaggedArray) -> Iterator[list[int]]:
        """Yield ``[row, item, start, stop]`` for the candidate word ranges around segment hits, merging overlaps."""
        hits = [np.empty((0, 4), np.int64)]
        for size, ngrams in _iter_ngrams_by_size(words.values, list(self._pieces)):
            index, items, offsets = self._pieces[size]
            positions, segments = index.find(ngrams)
            row = words.row_at(positions)
            item = items[segments]
            aligned_start = positions - offsets[segments]
            start = np.maximum(aligned_start - self._budgets[item], words.bounds[row])
            stop = np.minimum(
                aligned_start + self._lengths[item] + self._budgets[item],
                words.bounds[row + 1],
            )
            hits.append(np.column_stack([row, item, start, stop]))
        region = None
        for hit in np.unique(np.concatenate(hits), axis=0).tolist():
            if region and hit[:2] == region[:2] and hit[2] <= region[3]:
                region[3] = max(region[3], hit[3])
                continue
            if region:
                yield region
            region = hit
        if region:
            yield region

    def matches(self, texts: Sequence[str]) -> list[tuple[int, int, int, int, int]]:
        """Return ``(row, item, item length, edits, end word)`` for the best match of each item found in each text."""
        words, best_matches = hash_words(texts), {}
        for row, item, start, stop in self._regions(words):
            pattern = self._words.row(item).tolist()
            masks = {}
            for position, word in enumerate(pattern):
                masks[word] = masks.get(word, 0) | 1 << position
            edits, end = find_closest_passage(
                masks, len(pattern), words.values[start:stop].tolist()
            )
            if edits <= self._budgets[item]:
                match = (len(pattern), edits, start + end - int(words.bounds[row]))
                best_matches[row, item] = min(
                    best_matches.get((row, item), match), match
                )
        return [(*pair, *match) for pair, match in best_matches.items()]


def _search_benchmark_block(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index, item_ids = block.value
    for batch in batches:
        matches, row_offset = [], 0
        for texts in text_portions(batch["text"]):
            matches += [
                (row_offset + row, *match) for row, *match in index.matches(texts)
            ]
            row_offset += len(texts)
        rows, items, n_words, edits, end_word = (
            np.array(matches, np.int64).reshape(-1, 5).T.copy()
        )
        match_columns = {
            "item_id": item_ids.take(items),
            "n_words": n_words,
            "edits": edits,
            "end_word": end_word,
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in (*DOC_KEY, "doc_id")}
            | match_columns
        )


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must lie in [0, 1)")
    spark = docs.sparkSession
    keyed_docs = key_documents(docs)
    ship_library(spark)
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    with_cumulative_bytes = running_sums(
        items,
        [],
        [F.col("item_id"), F.col("text")],
        {"bytes": F.octet_length("text") + 16},
    )
    items = materialize(
        with_cumulative_bytes.selectExpr(
            "item_id", "text", f"bytes div {block_bytes} AS block"
        ),
        "benchmark-blocks",
    )

    schema = f"{DOC_KEY_SCHEMA}, doc_id long, item_id long, n_words long, edits long, end_word long"
    block_matches = []
    for block_id in [
        row.block for row in items.select("block").distinct().collect()
    ] or [0]:
        block_items = items.where(F.col("block") == block_id).toArrow()
        index = BenchmarkIndex(block_items["text"].to_pylist(), error_rate)
        block = spark.sparkContext.broadcast(
            (index, block_items["item_id"].combine_chunks())
        )
        block_matches.append(
            materialize(
                keyed_docs.mapInArrow(partial(_search_benchmark_block, block), schema),
                "benchmark-matches",
            )
        )
        block.destroy()
    return reduce(DataFrame.union, block_matches)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``item_id``, the item's ``n_words``, and the ``edits``
    and ``end_word`` of the best-matching passage (the first on ties).

    ``benchmark`` has an integer ``item_id`` and a ``text``. An item matches if its word-level edit distance to a
    passage is at most ``error_rate`` (default 0.2) times its word count, rounded down, ignoring case and punctuation.
    Texts that are null or have no words never match, on either side. Duplicate items count once, while duplicate
    documents each get their own rows. A broadcast block holds at most ``block_bytes`` (default 8 MB) plus one item.
    """
    return _matches(docs, benchmark, **options).drop(*DOC_KEY)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the matched ``item_ids`` and their ``fewest_edits``.

    Clean rows have empty ``item_ids`` and null ``fewest_edits``. Empty input gives no rows. See ``find_benchmark_items``.
    """
    matches = _matches(docs, benchmark, **options).groupBy(*DOC_KEY)
    matches = matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )
    flagged = key_documents(docs).join(broadcast_if_small(matches), DOC_KEY, "left")
    return flagged.selectExpr(
        "doc_id",
        "fewest_edits IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "fewest_edits",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns. See ``find_benchmark_items``."""
    return exclude_keys(
        docs,
        broadcast_if_small(
            _matches(docs, benchmark, **options).select(*DOC_KEY).distinct()
        ),
    )
