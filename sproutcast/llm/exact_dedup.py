"""Exact deduplication using an extendible hash index on shared storage and only built-in Spark functions.

1. Hash each text to a key and sum the bytes per key.
2. Build a *directory* that maps key prefixes to buckets. A bucket over capacity splits on its next bit, and the
   directory doubles whenever a split exceeds its global depth.
3. Assign each partition (``owner``) a range of buckets. Its task chains the texts under each key, compares them
   byte for byte, and writes its part of the index, so a hash collision never merges distinct texts.
4. Splitting cannot separate the duplicates of a very frequent text. Salt these hot keys across *overflow pages* in
   different partitions, then merge the pages' chains, again by byte comparison.

Texts are shuffled only once.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.llm.documents import (
    DOC_KEY,
    keep_one_per_key,
    key_documents,
    lower_ascii,
)
from sproutcast.llm.staging import materialize, get_shuffle_partitions
from sproutcast.relational.lookups import broadcast_if_small

# The directory has at most 2 ** MAX_DEPTH one-byte slots. Buckets at that depth grow instead of splitting.
MAX_DEPTH = 20

_BITS_PER_PASS = 10


@dataclass
class Directory:
    """Extendible hash directory with one slot per ``depth``-bit key prefix, storing its bucket's local depth."""

    key_bits: int
    local_depths: bytearray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def split(self, prefix: int, local_depth: int) -> None:
        """Split the bucket for keys whose leading ``local_depth`` bits equal ``prefix``."""
        if local_depth == self.depth:
            doubled = bytearray(2 * len(self.local_depths))
            doubled[0::2] = doubled[1::2] = self.local_depths
            self.local_depths = doubled
        num_slots = 1 << (self.depth - local_depth)
        self.local_depths[prefix * num_slots : (prefix + 1) * num_slots] = (
            bytes([local_depth + 1]) * num_slots
        )

    def bucket(self, key: Column) -> Column:
        """Return the bucket id for ``key``, which is the index of the bucket's first slot."""
        slot = F.shiftright(key, self.key_bits - self.depth)
        local_depth = F.ascii(
            F.substring(F.lit(bytes(self.local_depths)), slot.cast("int") + 1, 1).cast(
                "string"
            )
        )
        return slot - slot % F.call_function(
            "shiftleft", F.lit(1), self.depth - local_depth
        )

    @classmethod
    def grow(cls, loads: DataFrame, key_bits: int, capacity: float) -> "Directory":
        """Build a directory by splitting buckets until each fits ``capacity`` or reaches the depth limit.

        ``loads`` gives the ``load`` per ``key``. Each pass aggregates it by a prefix several bits longer, which
        allows one directory doubling per added bit.
        """
        directory, overfull, depth = cls(key_bits, bytearray(1)), [0], 0
        max_depth = min(MAX_DEPTH, key_bits)
        while overfull and depth < max_depth:
            pass_depth = min(depth + _BITS_PER_PASS, max_depth)
            prefix_loads = dict(
                loads.groupBy(F.shiftright("key", key_bits - pass_depth))
                .sum("load")
                .collect()
            )
            while overfull and depth < pass_depth:
                bucket_loads = _coarsen_bucket_loads(prefix_loads, pass_depth - depth)
                overfull = [
                    prefix for prefix in overfull if bucket_loads[prefix] > capacity
                ]
                for prefix in overfull:
                    directory.split(prefix, depth)
                overfull, depth = [
                    2 * prefix + bit for prefix in overfull for bit in (0, 1)
                ], depth + 1
        return directory


def _coarsen_bucket_loads(loads: Mapping[int, int], bits: int) -> Mapping[int, int]:
    totals = defaultdict(int)
    for prefix, load in loads.items():
        totals[prefix >> bits] += load
    return totals


def build_index(
    docs: DataFrame,
    ignore_case: bool = True,
    bucket_bytes: int = 64 << 20,
    key_bits: int = 62,
) -> DataFrame:
    """Write and return the hash index, with one entry per input row and a sorted key range per file.

    ``link`` is the position of an entry's text in the chain of distinct texts for its ``key`` and ``page``.
    ``keep_id``, ``group_size`` and ``leads`` describe its duplicate group within that page. ``text`` is retained
    only for the leading entry of each group on an overflow page.
    """
    num_partitions = get_shuffle_partitions(docs)
    texts = key_documents(docs).withColumn(
        "text", lower_ascii(F.col("text")) if ignore_case else F.col("text")
    )
    entries = texts.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits)
    )

    # An entry's other fields take about 64 bytes.
    loads = materialize(
        entries.groupBy("key").agg(F.sum(F.octet_length("text") + 64).alias("load")),
        "key-loads",
    )
    skew_threshold = (loads.agg(F.sum("load")).first()[0] or 0) / (4 * num_partitions)
    # The threshold is a quarter of the mean partition load, so there are fewer than 4 * num_partitions hot keys.
    hot_keys = loads.where(F.col("load") > skew_threshold).select(
        "key", F.ceil(F.col("load") / skew_threshold).alias("pages")
    )
    directory = Directory.grow(
        loads.where(F.col("load") <= skew_threshold),
        key_bits,
        min(bucket_bytes, skew_threshold),
    )

    page = F.pmod(
        F.xxhash64("id_key", F.spark_partition_id()), F.coalesce("pages", F.lit(1))
    )
    base_partition = F.shiftright(F.col("bucket") * num_partitions, directory.depth)
    partitioned = (
        entries.join(F.broadcast(hot_keys), "key", "left")
        .withColumns({"bucket": directory.bucket(F.col("key")), "page": page})
        .withColumn(
            "owner", ((base_partition + F.col("page")) % num_partitions).cast("int")
        )
        .repartitionById(num_partitions, "owner")
    )

    chain_window = Window.partitionBy("owner", "key", "page").orderBy("text")
    is_first = F.rank().over(chain_window) == F.row_number().over(chain_window)
    chained = partitioned.withColumns(
        {"link": F.dense_rank().over(chain_window), "new": is_first}
    )
    # Only the first entry of each duplicate group carries the digest, and it retains the text only on overflow pages.
    with_digests = chained.withColumns(
        {
            "text_sha256": F.when(F.col("new"), F.sha2("text", 256)),
            "text": F.when(F.col("new") & F.col("pages").isNotNull(), F.col("text")),
        }
    )
    id_window = Window.partitionBy("owner", "key", "page", "link").orderBy(
        F.desc_nulls_last("doc_id"), "text_key"
    )
    group_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_leader = F.row_number().over(id_window) == 1
    index = with_digests.select(
        *("bucket", "key", "page", "link", *DOC_KEY, "doc_id"),
        F.max("doc_id").over(group_window).alias("keep_id"),
        F.count("*").over(group_window).alias("group_size"),
        is_leader.alias("leads"),
        F.max("text_sha256").over(group_window).alias("text_sha256"),
        F.when(is_leader, F.max("text").over(group_window)).alias("text"),
    )
    return materialize(index, "hash-index")


def _merge_overflow_chains(index: DataFrame) -> DataFrame:
    """Merge the index's duplicate groups across each key's overflow pages."""
    id_window = Window.partitionBy("key", "text").orderBy(
        F.desc_nulls_last("keep_id"), "text_key", "page"
    )
    group_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = index.where("text IS NOT NULL").select(
        *("key", "page", "link"),
        F.max("keep_id").over(group_window).alias("merged_keep_id"),
        F.sum("group_size").over(group_window).alias("merged_size"),
        (F.row_number().over(id_window) == 1).alias("page_leads"),
    )
    return index.join(
        broadcast_if_small(merged), ["key", "page", "link"], "left"
    ).selectExpr(
        *DOC_KEY,
        "doc_id",
        "coalesce(merged_keep_id, keep_id) AS keep_id",
        "coalesce(merged_size, group_size) AS group_size",
        "leads AND coalesce(page_leads, true) AS kept",
        "text_sha256",
    )


def find_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256`` per row.

    Texts are compared byte for byte, by default after ASCII lowercasing; null is treated as empty. Exactly one row
    per duplicate group is kept, even if rows are identical: one with the largest ``doc_id``, with null ranked lowest.
    Empty input returns no rows. ``options`` are passed to ``build_index``.
    """
    return _merge_overflow_chains(build_index(docs, **options)).drop(*DOC_KEY)


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    return keep_one_per_key(
        docs, _merge_overflow_chains(build_index(docs, **options)).where("kept")
    )
