"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines within edit distance ``k`` reduce to the same *variant* by deleting at most ``k`` characters from each.

1. Deduplicate identical lines, keeping the earliest occurrence.
2. Filter candidates: lines within ``k`` edits must share one of ``k + 1`` segments. A line with no shared segment
   has no near-duplicate, so its hundreds of variants need not be generated.
3. Emit the hashes of every candidate's variants and join on them.
4. Lines that produce a variant by deleting at the same gaps are all within ``k`` edits of each other. Verify each
   line's edit distance against only the earliest line in its group, which avoids an all-pairs comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.llm.arrays import GOLDEN_GAMMA, mix64
from sproutcast.llm.documents import DOC_KEY, key_documents
from sproutcast.llm.staging import materialize, get_shuffle_partitions
from sproutcast.llm.words import TEXT_CHUNK_SIZE, to_code_points, get_modular_powers
from sproutcast.relational.lookups import left_join_lookup
from sproutcast.runtime.shipping import ship_library

# Identifies a line by its position in the corpus. Earlier lines sort first.
_LINE_KEY = [*DOC_KEY, "line_no"]

_NON_BLANK_PATTERN_SQL = r"'(?U)\\S'"
_SPLIT_LINES_SQL = r"split(text, '\n')"


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line within ``max_edits`` character edits of any earlier line, even one that was itself removed.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by line number. Blank lines are always
    kept. Returns ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` (zero-based) and the remaining ``text``
    for every row. Null text is treated as empty, which is one blank line. Rows with the same id and text count as
    one document and get the same result; other rows that share an id are ordered by text hash. Empty input returns
    no rows. A candidate line of ``n`` characters generates about ``n ** max_edits`` variants.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    ship_library(docs.sparkSession)
    texts = key_documents(docs)
    lines = texts.selectExpr(
        *DOC_KEY, f"posexplode({_SPLIT_LINES_SQL}) AS (line_no, line)"
    ).where(f"line RLIKE {_NON_BLANK_PATTERN_SQL}")
    hashed_lines = lines.select(
        F.unhex(F.md5("line")).alias("digest"),
        F.struct(*_LINE_KEY, _hash_segments(max_edits).alias("segments")).alias("line"),
    )
    distinct = materialize(
        hashed_lines.groupBy("digest")
        .agg(F.min("line").alias("line"))
        .select("line.*"),
        "distinct-lines",
    )

    retained_keys = distinct.select(*_LINE_KEY)
    if max_edits:
        retained_keys = retained_keys.join(
            _find_near_duplicate_lines(
                _find_candidate_lines(texts, distinct), max_edits
            ),
            _LINE_KEY,
            "left_anti",
        )
    joined = texts.join(
        _collect_line_numbers(retained_keys), DOC_KEY, "left"
    ).selectExpr("doc_id", f"{_SPLIT_LINES_SQL} AS lines", "line_nos")
    non_blank_sql = f"filter(sequence(0, size(lines) - 1), n -> lines[n] RLIKE {_NON_BLANK_PATTERN_SQL})"
    annotated = joined.withColumn(
        "removed_lines",
        F.expr(f"array_except({non_blank_sql}, coalesce(line_nos, array()))"),
    )
    remaining_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), n -> lines[n])"
    return annotated.selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        rf"array_join({remaining_sql}, '\n') AS text",
    )


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    return (
        line_keys.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("line_no").alias("line_nos"))
    )


def _hash_segments(max_edits: int) -> Column:
    """Hash segments of ``line`` so that any two lines within ``max_edits`` share at least one hash.

    The shorter line is split evenly into ``max_edits + 1`` segments. At least one segment is unedited and has no
    more edits on either side than there are segments on that side, which bounds its shift in the longer line.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        shorter_length = f"greatest(n - {length_diff}, 0L)"
        for index in range(max_edits + 1):
            start, stop = (
                f"({shorter_length} * {boundary} div {max_edits + 1})"
                for boundary in (index, index + 1)
            )
            segments_after = max_edits - index
            for shift in range(
                max(-index, length_diff - segments_after),
                min(index, length_diff + segments_after) + 1,
            ):
                segment = f"substring(line, int({start} + {shift + 1}), int({stop} - {start}))"
                hashes.append(f"xxhash64({shorter_length}, {index}, {segment})")
    return F.expr(
        f"transform(array(bigint(length(line))), n -> array_distinct(array({', '.join(hashes)})))[0]"
    )


def _find_candidate_lines(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment with another line, with ``rank`` increasing in corpus order."""
    segments = distinct.select(*_LINE_KEY, F.explode("segments").alias("segment"))
    shared_segments = materialize(
        segments.groupBy("segment").count().where("count > 1"), "shared-segments"
    )
    # Any number of lines can share a prefix, so salt hot segments. Lines per variant are bounded by the alphabet size.
    candidate_line_nos = _collect_line_numbers(
        left_join_lookup(segments, shared_segments, ["segment"], _LINE_KEY)
        .where("count > 1")
        .select(*_LINE_KEY)
    )
    extract_lines_sql = "inline(transform(line_nos, n -> struct(n AS line_no, make_valid_utf8(lines[n]) AS line)))"
    lines = texts.join(candidate_line_nos, DOC_KEY).selectExpr(
        *DOC_KEY, "line_nos", f"explode(array({_SPLIT_LINES_SQL})) AS lines"
    )
    ordered = materialize(
        lines.selectExpr(*DOC_KEY, extract_lines_sql), "suspect-lines"
    ).orderBy(*_LINE_KEY)
    return materialize(
        ordered.withColumn("rank", F.monotonically_increasing_id()), "ranked-lines"
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the line keys of candidates within ``max_edits`` of an earlier candidate."""
    gap_cols = [f"gap_{i}" for i in range(max_edits)]
    schema = ", ".join(
        ["rank long", "variant long", "size int", *(f"{gap} int" for gap in gap_cols)]
    )
    repartitioned = candidates.select("rank", "line").repartition(
        get_shuffle_partitions(candidates), "rank"
    )
    variants = repartitioned.mapInArrow(partial(_emit_variants, max_edits), schema)
    shared_variants = (
        variants.groupBy("variant")
        .agg(F.expr("min(rank) < max(rank) AS shared"))
        .where("shared")
    )
    shared_variants = materialize(shared_variants.select("variant"), "shared-variants")
    matched = materialize(
        variants.join(shared_variants, "variant", "left_semi"), "met-variants"
    )

    # Expand each unused deletion to every gap so that it can match an insertion in the other line.
    for gap in gap_cols:
        matched = matched.withColumn(
            gap, F.expr(f"explode(if({gap} < 0, sequence(0, size), array({gap})))")
        )
    members = matched.select(
        "rank",
        "variant",
        F.xxhash64("size", F.sort_array(F.array(*gap_cols))).alias("gaps"),
    )
    groups = members.groupBy("variant", "gaps").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    )
    groups = materialize(groups.where("earliest < latest"), "earliest-lines")
    pairs = (
        members.join(groups, ["variant", "gaps"])
        .where("earliest < rank")
        .select("rank", "earliest")
        .distinct()
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_within_edit_distance(*pair, max_edits)
                for pair in zip(left.to_pylist(), right.to_pylist())
            ],
            "bool",
        )

    earlier_lines = candidates.selectExpr("rank AS earliest", "line AS earlier_line")
    verified = (
        pairs.join(earlier_lines, "earliest")
        .join(candidates, "rank")
        .where(is_near_duplicate("line", "earlier_line"))
    )
    return materialize(verified.select(*_LINE_KEY), "near-repeats")


def iter_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, gaps)`` blocks for all variants of ``line`` with up to ``max_edits`` characters deleted.

    A gap is a deletion's offset in the variant. Each hash takes constant time: ``prefix_sums[d]`` holds the
    cumulative hash terms with every character shifted ``d`` positions to the left.
    """
    char_hashes = mix64(to_code_points(line) + GOLDEN_GAMMA)
    length = len(line)
    powers = get_modular_powers(length + max_edits)
    prefix_sums = np.zeros((max_edits + 1, length + 1), np.uint64)
    for shift in range(max_edits + 1):
        np.cumsum(
            char_hashes * powers[max_edits - shift :][:length],
            out=prefix_sums[shift, 1:],
        )
    # deltas[d, i] is the hash contribution of deleting position i after d earlier deletions.
    deltas = prefix_sums[:-1, :-1] - prefix_sums[1:, 1:]

    yield prefix_sums[0, -1:], np.empty((1, 0), np.int32)
    for count in range(1, min(max_edits, length) + 1):
        for leading in combinations(range(length - 1), count - 1):
            last = np.arange(leading[-1] + 1 if leading else 0, length)
            positions = np.column_stack(
                [*(np.full(len(last), position) for position in leading), last]
            )
            yield deltas[np.arange(count), positions].sum(axis=1) + prefix_sums[
                count, -1
            ], positions - np.arange(count)


def _emit_variants(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of line rank, variant hash, variant length and gaps, with -1 for unused deletions."""

    def to_record_batch(blocks: list[np.ndarray]) -> pa.RecordBatch:
        rank, variant, size, *gaps = np.concatenate(blocks, axis=1)
        gap_cols = {f"gap_{i}": gap.astype(np.int32) for i, gap in enumerate(gaps)}
        return pa.record_batch(
            {"rank": rank, "variant": variant, "size": size.astype(np.int32)} | gap_cols
        )

    blocks, num_buffered = [], 0
    for batch in batches:
        for rank, line in zip(batch["rank"].to_pylist(), batch["line"].to_pylist()):
            for hashes, gaps in iter_deletion_variants(line, max_edits):
                block = np.full((3 + max_edits, len(hashes)), -1, np.int64)
                block[0], block[1], block[2] = (
                    rank,
                    hashes.view(np.int64),
                    len(line) - gaps.shape[1],
                )
                block[3 : 3 + gaps.shape[1]] = gaps.T
                blocks.append(block)
                num_buffered += len(hashes)
                if num_buffered >= TEXT_CHUNK_SIZE:
                    yield to_record_batch(blocks)
                    blocks, num_buffered = [], 0
    if blocks:
        yield to_record_batch(blocks)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    if not left or not right:
        return True
    return any(
        is_within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in ((left[1:], right[1:]), (left[1:], right), (left, right[1:]))
    )
