"""Pack document chunks into as few training sequences as possible.

Only the histogram of chunk lengths is collected to the driver. The plan built from it (see ``packing_plan``) specifies
which lengths share a sequence. Chunks of equal length are interchangeable, so a join assigns the ``n``-th chunk of each
length to the ``n``-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.names import named
from sproutcast.llm.documents import wrap_rows_in_struct
from sproutcast.llm.packing_plan import PackingLayout, plan_packing
from sproutcast.llm.staging import materialize
from sproutcast.relational.ordering import with_rank

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "last_rank",
    "each",
    "first_sequence",
    "first_offset",
)
_SLOT_ARROW_TYPE = pa.struct(dict.fromkeys(_SLOT_FIELDS, "int64"))


def _iter_slots(layouts: Sequence[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield one row per layout and chunk length. The row count is bounded by the capacity, not the number of chunks."""
    rank_offsets, first_sequence = Counter(), 0
    for chunk_counts, n_sequences in layouts:
        offset = 0
        for length, per_sequence in sorted(chunk_counts.items(), reverse=True):
            yield length, rank_offsets[length] + 1, rank_offsets[
                length
            ] + per_sequence * n_sequences, per_sequence, first_sequence, offset
            rank_offsets[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and a contiguous ``offset``, replacing columns with those names.

    Each row's ``length`` must be between 1 and ``capacity``. Duplicate rows each get their own slot, and empty input
    returns no rows. Rows of equal length are assigned in hash order, so documents are not packed together just because
    they have adjacent ids.
    """
    chunks = chunks.drop("sequence_id", "offset")
    sort_keys = {
        "length": F.coalesce(F.col("length").cast("long"), F.lit(0)),
        "lot": F.xxhash64(*(named(name).cast("string") for name in chunks.columns)),
        "row_no": F.monotonically_increasing_id(),
    }
    rows = materialize(
        wrap_rows_in_struct(
            chunks, *(column.alias(name) for name, column in sort_keys.items())
        ),
        "pieces",
    )
    layouts = plan_packing(
        dict(rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()),
        capacity,
    )
    slots = rows.sparkSession.createDataFrame(
        pa.Table.from_struct_array(
            pa.array(list(_iter_slots(layouts)), _SLOT_ARROW_TYPE)
        )
    )

    ranked = with_rank(rows, ["length"], [F.col("lot"), F.col("row_no")])
    slot_assignments = ranked.join(F.broadcast(slots), "length").where(
        "rank_no BETWEEN first_rank AND last_rank"
    )
    return slot_assignments.selectExpr(
        "row.*",
        "first_sequence + (rank_no - first_rank) div each AS sequence_id",
        "first_offset + (rank_no - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build training sequences from packed token chunks. Return ``sequence_id``, the concatenated ``ids``, and the
    chunks' ``doc_ids`` and ``lengths`` in the same order, from which an attention mask can be built.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concat_ids_expr = (
        "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
