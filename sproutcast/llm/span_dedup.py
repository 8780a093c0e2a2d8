"""Remove every passage of at least a given length that occurs more than once, using a partitioned suffix array.

A suffix array of the whole corpus would shuffle many times its size. But only the first ``min_bytes`` of a suffix,
its *window*, matter here, and equal windows have equal anchors (see ``anchors``). So the array is built in buckets:

1. Count the anchors. The windows around an anchor that occurs once are unique and need no sorting.
2. Extract each remaining run of windows as one *excerpt*. Deduplicate the excerpts and split skewed buckets.
3. Deep-shallow sort each bucket's suffixes (see ``suffix_sort``). Suffixes with no ties are unique.
4. Join the unique windows back to their documents and remove the bytes covered by any other window.

Joining back the unique windows rather than the duplicates means no step has to look up the copies of a common passage.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.llm.anchors import Stretches, count_anchor_positions, iter_anchor_runs
from sproutcast.llm.arrays import (
    is_run_start,
    from_byte_buffers,
    sizes_to_offsets,
    to_byte_buffers,
    iter_chunk_slices,
)
from sproutcast.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, key_documents
from sproutcast.llm.staging import materialize, get_shuffle_partitions
from sproutcast.llm.suffix_sort import rank_suffixes
from sproutcast.llm.words import RaggedArray
from sproutcast.relational.lookups import broadcast_if_small
from sproutcast.runtime.shipping import ship_library

# Min and max of the bucket split threshold, which is otherwise half the average number of rows per task.
BUCKET_SIZES = (200, 100_000)

_SORTED_AT_ONCE = 20_000
_CUT_AT_ONCE = 4 << 20

# A run of windows is packed into one long: start offset * 2^32 + window count.
_RUN = 1 << 32
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, run long"

# ``lead`` is the anchor's offset in the excerpt. The document key and ``start`` are valid only if ``copies`` is 1.
_EXCERPT_SCHEMA = (
    f"bucket long, lead long, excerpt binary, copies long, {DOC_KEY_SCHEMA}, start long"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in any document.

    All occurrences are removed, even if they overlap or share a document. Returns for every row: ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (``start`` and ``length`` in UTF-8 bytes), the ``kept`` bytes, and their
    decoded ``text``, where a truncated character becomes U+FFFD. Null text is treated as empty, repeated rows count
    as duplicates of each other, ids may be null or non-unique, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    ship_library(docs.sparkSession)
    texts = key_documents(docs)
    anchors = texts.drop("doc_id").mapInArrow(
        partial(_count_anchors, min_bytes), f"anchor long, copies long, {_RUN_SCHEMA}"
    )
    singleton_runs = materialize(
        _sum_copies_by_key(anchors, "anchor")
        .where("copies = 1")
        .select(*DOC_KEY, "run"),
        "lone-anchors",
    )

    excerpts = _join_runs(texts.drop("doc_id"), singleton_runs).mapInArrow(
        partial(_extract_excerpts, min_bytes), _EXCERPT_SCHEMA
    )
    buckets = (
        _split_skewed_buckets(excerpts, min_bytes)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    unique_runs = materialize(
        buckets.mapInArrow(partial(_find_unique_runs, min_bytes), _RUN_SCHEMA),
        "unmatched-windows",
    )

    texts_with_runs = _join_runs(texts, singleton_runs.unionByName(unique_runs)).drop(
        *DOC_KEY
    )
    cleaned = texts_with_runs.mapInArrow(
        partial(_remove_spans, min_bytes), _RESULT_SCHEMA
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _sum_copies_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. Where the total is 1, the other columns retain that row's values."""
    other_cols = [name for name in rows.columns if name not in (*keys, "copies")]
    return rows.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in other_cols),
    )


def _join_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    # A document's runs are spread across partitions, so map-side aggregation would not shrink the shuffle.
    runs_by_doc = (
        runs.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )
    return texts.join(runs_by_doc, DOC_KEY, "left")


def _get_unique_run_bounds(
    batch: pa.RecordBatch, texts: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the batch's ``runs`` in its flat byte buffer, in ascending order."""
    local_starts, sizes = np.divmod(batch["runs"].flatten().to_numpy(), _RUN)
    starts = local_starts + np.repeat(
        texts.bounds[:-1], batch["runs"].value_lengths().fill_null(0).to_numpy()
    )
    return starts, starts + sizes


def _take_key_columns(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in DOC_KEY}


def _count_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = RaggedArray(*to_byte_buffers(batch["text"]))
        for anchor_runs in iter_anchor_runs(texts, window):
            anchors, first_indices, copies = np.unique(
                anchor_runs.anchor_hash, return_index=True, return_counts=True
            )
            rows, starts, stops, *_ = anchor_runs.where(first_indices)
            packed_runs = (starts - texts.bounds[rows]) * _RUN + stops - starts
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "copies": copies,
                    **_take_key_columns(batch, rows),
                    "run": packed_runs,
                }
            )


def _extract_excerpts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = RaggedArray(*to_byte_buffers(batch["text"]))
        unique_starts, unique_stops = _get_unique_run_bounds(batch, texts)
        covered_until = np.append(0, unique_stops)
        for anchor_runs in iter_anchor_runs(texts, window):
            candidates = anchor_runs.where(
                anchor_runs.stop
                > covered_until[
                    np.searchsorted(unique_starts, anchor_runs.first, "right")
                ]
            )
            if len(candidates.row):
                yield _deduplicate_excerpts(batch, texts, candidates, window)


def _deduplicate_excerpts(
    batch: pa.RecordBatch, texts: RaggedArray, found: Stretches, window: int
) -> pa.RecordBatch:
    byte_ranges = zip(found.first.tolist(), (found.stop + window - 1).tolist())
    # Copy the bytes: Arrow never releases a memoryview, which would leak the whole batch.
    encoded = pa.array(
        [texts.values[start:end].tobytes() for start, end in byte_ranges], pa.binary()
    ).dictionary_encode()
    _, first_indices, copies = np.unique(
        encoded.indices.to_numpy(), return_index=True, return_counts=True
    )
    rows, starts, _, anchor_offsets, anchor_hashes = found.where(first_indices)
    columns = {
        "bucket": anchor_hashes,
        "lead": anchor_offsets - starts,
        "excerpt": encoded.dictionary,
        "copies": copies,
    }
    return pa.record_batch(
        columns
        | _take_key_columns(batch, rows)
        | {"start": starts - texts.bounds[rows]}
    )


def _split_skewed_buckets(excerpts: DataFrame, window: int) -> DataFrame:
    """Deduplicate the excerpts and split oversized buckets.

    A common line that appears in many contexts makes its anchor a hot key with many distinct excerpts. These are split
    into narrower excerpts with longer keys and, if necessary, into single windows keyed by their full content.
    """
    excerpts = materialize(
        _sum_copies_by_key(excerpts, "bucket", "lead", "excerpt"), "excerpts"
    )
    max_bucket_size = np.clip(
        excerpts.count() // (2 * get_shuffle_partitions(excerpts)), *BUCKET_SIZES
    ).item()
    unskewed_excerpts = excerpts.limit(0)
    for width in (math.isqrt(count_anchor_positions(window)), 1):
        skewed_buckets = broadcast_if_small(
            excerpts.groupBy("bucket")
            .count()
            .where(F.col("count") > max_bucket_size)
            .select("bucket")
        )
        if skewed_buckets.isEmpty():
            break
        unskewed_excerpts = unskewed_excerpts.unionByName(
            excerpts.join(skewed_buckets, "bucket", "left_anti")
        )
        narrow_excerpts = _split_excerpts(
            excerpts.join(skewed_buckets, "bucket", "left_semi"), window, width
        )
        excerpts = materialize(
            _sum_copies_by_key(narrow_excerpts, "bucket", "lead", "excerpt"),
            "narrow-excerpts",
        )
    return unskewed_excerpts.unionByName(excerpts)


def _split_excerpts(excerpts: DataFrame, window: int, width: int) -> DataFrame:
    """Split each excerpt into parts, binning its windows by anchor offset into ranges of size ``width``.

    A part's bucket key hashes the bytes around the anchor common to that range, so equal windows still share a bucket.
    """
    min_lead_expr = f"(lead + {window} - length(excerpt))"
    parts = excerpts.selectExpr(
        "*",
        f"explode(sequence({min_lead_expr} div {width} * {width}, lead, {width})) AS part",
    )
    parts = parts.selectExpr(
        "*",
        f"least(lead, part + {width - 1}) AS high",
        f"greatest({min_lead_expr}, part) AS low",
    )
    return parts.selectExpr(
        f"xxhash64(part, substring(excerpt, int(lead - part + 1), {window - width + 1})) AS bucket",
        "high AS lead",
        f"substring(excerpt, int(lead - high + 1), int({window} + high - low)) AS excerpt",
        "copies",
        *DOC_KEY,
        "start + lead - high AS start",
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by bucket so that no bucket crosses a batch boundary."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _SORTED_AT_ONCE:
            combined = pa.concat_batches(pending)
            buckets = combined["bucket"].to_numpy()
            last_bucket_start = np.searchsorted(buckets, buckets[-1])
            pending = [combined.slice(last_bucket_start)]
            yield combined.slice(0, last_bucket_start)
    if pending:
        yield pa.concat_batches(pending)


def _find_unique_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are unique in their bucket, and therefore in the corpus."""
    n_positions = count_anchor_positions(window)
    for batch in filter(len, _align_batches_to_buckets(batches)):
        data, offsets = to_byte_buffers(batch["excerpt"])
        lead = batch["lead"].to_numpy()
        is_singleton = batch["copies"].to_numpy() == 1
        bucket_ids = np.cumsum(is_run_start(batch["bucket"].to_numpy()))
        n_windows = np.diff(offsets) - window + 1
        is_unique = (np.arange(n_positions + 1) < n_windows[:, None]) & is_singleton[
            :, None
        ]
        needs_sort = (np.bincount(bucket_ids)[bucket_ids] > 1) & (
            np.bincount(bucket_ids, is_singleton)[bucket_ids] > 0
        )
        # Equal windows have the same anchor position, so each position gets its own suffix array.
        for position in range(n_positions):
            rows = np.flatnonzero(
                needs_sort & (lead >= position) & (lead - position < n_windows)
            )
            window_offsets = lead[rows] - position
            ranks = rank_suffixes(
                data, offsets[rows] + window_offsets, bucket_ids[rows], window
            )
            is_unique[rows, window_offsets] &= np.bincount(ranks)[ranks] == 1
        starts, stops = (
            np.flatnonzero(np.diff(is_unique.ravel(), prepend=False)).reshape(-1, 2).T
        )
        rows, window_offsets = np.divmod(starts, n_positions + 1)
        packed_runs = (
            (batch["start"].to_numpy()[rows] + window_offsets) * _RUN + stops - starts
        )
        yield pa.record_batch(_take_key_columns(batch, rows) | {"run": packed_runs})


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for chunk in iter_chunk_slices(
            np.diff(to_byte_buffers(input_batch["text"])[1]), _CUT_AT_ONCE
        ):
            batch = input_batch[chunk]
            texts = RaggedArray(*to_byte_buffers(batch["text"]))
            starts, ends = _find_duplicate_spans(
                texts, *_get_unique_run_bounds(batch, texts), window
            )
            rows = texts.row_at(starts)
            n_bytes = np.diff(texts.bounds)
            spans = pa.StructArray.from_arrays(
                [starts - texts.bounds[rows], ends - starts], ["start", "length"]
            )
            span_offsets = np.searchsorted(starts, texts.bounds)
            boundaries = np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), texts.bounds[-1:]]
            )
            retained_bytes = texts.values[
                np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "spans": pa.ListArray.from_arrays(
                        span_offsets.astype(np.int32), spans
                    ),
                    "kept": from_byte_buffers(
                        retained_bytes,
                        texts.bounds - sizes_to_offsets(ends - starts)[span_offsets],
                    ),
                }
            )


def _find_duplicate_spans(
    texts: RaggedArray, unique_starts: np.ndarray, unique_stops: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal spans covered by windows outside the unique runs."""
    eligible_rows = np.flatnonzero(np.diff(texts.bounds) >= window)
    starts = np.sort(np.concatenate([texts.bounds[eligible_rows], unique_stops]))
    stops = np.sort(
        np.concatenate([texts.bounds[eligible_rows + 1] - window + 1, unique_starts])
    )
    starts, ends = starts[starts < stops], stops[starts < stops] + window - 1
    is_span_start = is_run_start(texts.row_at(starts))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]
