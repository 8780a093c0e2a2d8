"""Cluster near-duplicate documents using DartMinHash LSH for candidates and exact similarity for verification.

1. Identical texts are deduplicated into one *node*, whose signature (see ``darts``) is split into bands.
2. The smallest node in each band bucket is its *leader*. All buckets with the same leader form a *candidate group*,
   so each text is shuffled once per leader rather than once per band or per pair.
3. One task computes exact similarities within a candidate group and emits only a spanning forest of the matches.
4. The connected components of these forests are the duplicate clusters.

An *oversized group* is a candidate group too large for one task. It is handled in three steps, none of which loses a
match. Its members are first compared with one central *hub*, which resolves a large set of close copies in linear
time. They are then regrouped by their rarest shingles (prefix filtering), which splits groups that only share
boilerplate. Groups that are still too large are split into blocks and compared pairwise, skipping pairs of blocks
that already match the same hub.

A single text, bucket, leader, hub or cluster may cover much of the corpus, so every join on these salts its hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.llm.arrays import sizes_to_offsets, returning_memory, mix64
from sproutcast.llm.components import connected_components
from sproutcast.llm.darts import compute_dart_signatures
from sproutcast.llm.documents import DOC_KEY, keep_one_per_key, key_documents
from sproutcast.llm.hash_index import HashIndex
from sproutcast.llm.shingles import (
    SIMILARITY_EPSILON,
    meets_jaccard_threshold,
    build_adjacency_matrix,
    build_token_sets,
    build_weighted_shingles,
)
from sproutcast.llm.staging import collect_as_arrow, materialize
from sproutcast.llm.words import get_modular_powers, text_portions
from sproutcast.relational.lookups import left_join_lookup
from sproutcast.runtime.shipping import ship_library

# When sizing blocks, a text counts as one extra document per this many bytes.
_BYTES_PER_DOCUMENT = 16_384

# Maximum number of common tokens to broadcast. The rest are treated as rare, which does not lose matches.
MAX_COMMON_TOKENS = 500_000

_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class NearDedupOptions:
    """Settings for near-duplicate detection.

    Two texts match if their weighted Jaccard similarity over word shingles is at least ``threshold``. A match with
    similarity ``s`` is missed with probability ``(1 - s ** band_size) ** bands``: by default 6 in 100,000 at 0.8, and
    3 in ten million at 0.85. There are no false positives. A task compares at most about twice ``block_size``
    documents at a time.
    """

    threshold: float = 0.8
    shingle_size: int = 5
    bands: int = 32
    band_size: int = 6
    block_size: int = 256

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_size, self.bands, self.band_size, self.block_size) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a duplicate cluster, returning ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

        A cluster is a connected component of matching documents. Its id is its smallest ``doc_id`` (null only if all
        are null), and that document is kept. Null text is treated as empty, and a text without words only matches
        identical texts. Rows with the same id and text are one document and get the same result, although each counts
        toward the size. Other ties on id are broken by a hash of the text. Empty input returns no rows.
        """
        return self._classes(docs).drop(*DOC_KEY)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, returning exactly one row per cluster: the kept document with all its columns."""
        return keep_one_per_key(
            docs,
            materialize(
                self._classes(docs).where("kept").select(*DOC_KEY), "kept-documents"
            ),
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        ship_library(docs.sparkSession)
        texts = key_documents(docs)
        digest = F.unhex(F.sha2("text", 256))
        load = 1 + F.octet_length("text") / _BYTES_PER_DOCUMENT
        signatures = texts.withColumns(
            {"digest": digest, "load": load, "buckets": self._bands(F.col("text"))}
        )
        signatures = materialize(signatures.drop("text"), "signatures")
        first_doc = F.min(F.struct(*DOC_KEY, "doc_id", "load", "buckets")).alias(
            "first"
        )
        nodes = (
            signatures.groupBy("digest")
            .agg(first_doc, F.count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

        roots = connected_components(self._links(texts, nodes))
        nodes_with_root = (
            nodes.drop("buckets")
            .join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        canonical_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("keeper")
        clusters = nodes_with_root.groupBy("root").agg(
            canonical_doc, F.sum("copies").alias("class_size")
        )
        # Most clusters are singletons, which need no lookup entry.
        clusters = materialize(clusters.where("class_size > 1"), "classes")
        clustered_texts = left_join_lookup(
            nodes_with_root.select("digest", "root"), clusters, ["root"], ["digest"]
        ).where("class_size > 1")
        clustered_texts = materialize(clustered_texts.drop("root"), "classed-texts")
        return left_join_lookup(
            signatures.select(*DOC_KEY, "doc_id", "digest"),
            clustered_texts,
            ["digest"],
            DOC_KEY,
        ).selectExpr(
            *DOC_KEY,
            "doc_id",
            "if(keeper IS NULL, doc_id, keeper.doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "keeper IS NULL OR id_key = keeper.id_key AND text_key = keeper.text_key AS kept",
        )

    def _bands(self, text: Column) -> Column:
        """Return one hash per LSH band of the text's signature, or an empty array for a text without words."""
        signature_length = self.bands * self.band_size

        @F.arrow_udf("array<long>")
        def hash_bands(column: pa.Array) -> pa.Array:
            hash_batches = []
            for texts in text_portions(column, per_text=8 * signature_length):
                ranks = compute_dart_signatures(
                    build_weighted_shingles(texts, self.shingle_size),
                    len(texts),
                    signature_length,
                )
                has_words = np.isfinite(ranks[:, 0])
                terms = mix64(ranks[has_words].view(np.uint64)) * get_modular_powers(
                    signature_length
                )
                hashes = terms.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
                hash_batches.append(
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(has_words * self.bands).astype(np.int32),
                        hashes,
                    )
                )
            return pa.concat_arrays(hash_batches)

        return hash_bands(text)

    def _links(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return edges that produce the same connected components as the full set of matches."""
        members = _count_shared_buckets(nodes)
        candidate_keys = nodes.select(*DOC_KEY, "node").join(
            members, "node", "left_semi"
        )
        candidate_texts = materialize(
            texts.dropDuplicates(DOC_KEY)
            .join(candidate_keys, DOC_KEY)
            .select("node", "text"),
            "candidate-texts",
        )

        group_sizes = members.groupBy("leader").agg(
            F.sum("load").alias("total"), F.sum("shared").alias("pull")
        )
        oversized_groups = materialize(
            group_sizes.where(F.col("total") > self.block_size), "crowds"
        )
        members = left_join_lookup(members, oversized_groups, ["leader"], ["node"])
        tile_assignments = members.where("total IS NULL").selectExpr(
            "leader", "-1L AS tile", "node", "node AS label"
        )
        if oversized_groups.isEmpty():
            return self._compare(tile_assignments, candidate_texts)
        labelled_members = self._hang_on_hubs(
            members.where("total IS NOT NULL"), candidate_texts
        )
        prefix_buckets = materialize(
            labelled_members.select(
                "node", "load", self._rare_buckets(labelled_members).alias("buckets")
            ),
            "rare-buckets",
        )
        regrouped = _count_shared_buckets(prefix_buckets).join(
            labelled_members.select("node", "label"), "node"
        )
        tile_assignments = tile_assignments.unionByName(
            self._tiles(materialize(regrouped, "regrouped"))
        )
        return self._compare(tile_assignments, candidate_texts).union(
            labelled_members.select("node", "label")
        )

    def _hang_on_hubs(
        self, members: DataFrame, candidate_texts: DataFrame
    ) -> DataFrame:
        """Return each member with its text and a ``label``: its hub if the two match, otherwise its own node id.

        A member's hub is whichever of its leaders shares the most bands in total with that leader's group. Each hub's
        members are hash-partitioned into parts of about one block, and the hub's text is replicated to every part.
        """

        @F.arrow_udf("boolean")
        def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
            matches = []
            for start in range(0, len(left), _TEXT_BATCH_SIZE):
                token_sets = (
                    build_token_sets(
                        side.slice(start, _TEXT_BATCH_SIZE), self.shingle_size
                    )
                    for side in (left, right)
                )
                for left_tokens, right_tokens in zip(*token_sets):
                    intersection_size = len(
                        np.intersect1d(left_tokens, right_tokens, assume_unique=True)
                    )
                    matches.append(
                        meets_jaccard_threshold(
                            intersection_size,
                            len(left_tokens) + len(right_tokens),
                            self.threshold,
                        )
                    )
            return pa.array(matches, pa.bool_())

        hubs = members.groupBy("node", "load").agg(
            F.max_by("leader", F.struct("pull", "leader")).alias("hub")
        )
        hubs = materialize(hubs, "hubs")
        part_counts = materialize(
            hubs.groupBy("hub").agg(
                F.ceil(F.sum("load") / self.block_size).alias("parts")
            ),
            "hub-parts",
        )
        salted_members = left_join_lookup(
            hubs, part_counts, ["hub"], ["node"]
        ).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        hub_texts = candidate_texts.toDF("hub", "hub_text").join(part_counts, "hub")
        hub_texts = hub_texts.selectExpr(
            "hub", "hub_text", "explode(sequence(0, parts - 1)) AS part"
        )
        pairs = (
            salted_members.join(candidate_texts, "node")
            .repartition("hub", "part")
            .join(hub_texts.hint("merge"), ["hub", "part"])
        )
        label = F.when(is_match("text", "hub_text"), F.col("hub")).otherwise(
            F.col("node")
        )
        return materialize(
            pairs.select("node", "load", "text", label.alias("label")), "crowd-members"
        )

    def _common_tokens(self, members: DataFrame) -> pa.Table:
        """Collect each frequent ``token``, its approximate count (``uses``) and one node containing it (``holder``)."""

        @returning_memory
        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                token_sets = build_token_sets(batch["text"], self.shingle_size)
                node_ids = np.repeat(
                    batch["node"].to_numpy(), [len(tokens) for tokens in token_sets]
                )
                unique_tokens, first_indices, counts = np.unique(
                    np.concatenate(token_sets), return_index=True, return_counts=True
                )
                # Members of a hub are co-located, so a common token repeats within a batch.
                yield pa.record_batch(
                    {
                        "token": unique_tokens,
                        "uses": counts,
                        "holder": node_ids[first_indices],
                    }
                ).filter(counts > 1)

        batch_counts = members.select("node", "text").mapInArrow(
            count_tokens, "token long, uses long, holder long"
        )
        total_counts = batch_counts.groupBy("token").agg(
            F.sum("uses").alias("uses"), F.min("holder").alias("holder")
        )
        common_tokens = total_counts.where(F.col("uses") > self.block_size // 16)
        return collect_as_arrow(
            common_tokens.orderBy(F.desc("uses"), "token").limit(MAX_COMMON_TOKENS)
        )

    def _rare_buckets(self, members: DataFrame) -> Column:
        """Bucket each member by its rarest tokens (prefix filtering), so matching texts share at least one bucket.

        Matching texts share at least a ``threshold`` fraction of each text's tokens. Under any global token order,
        their first shared token therefore falls within the first ``1 - threshold`` fraction, plus one, of both.
        Sorting common tokens last only keeps the buckets small; matches do not depend on which tokens count as common.
        Common tokens with the same ``holder`` share a bucket.
        """
        common_tokens = self._common_tokens(members)
        tokens, counts, node_ids = (
            column.to_numpy() for column in common_tokens.columns
        )
        broadcast_lookup = members.sparkSession.sparkContext.broadcast(
            (HashIndex(tokens.view(np.uint64)), counts, node_ids)
        )

        def get_prefix_buckets(tokens: np.ndarray) -> np.ndarray:
            index, counts, node_ids = broadcast_lookup.value
            positions, entries = index.find(tokens.view(np.uint64))
            frequencies = np.zeros_like(tokens)
            buckets = tokens.copy()
            frequencies[positions], buckets[positions] = (
                counts[entries],
                node_ids[entries],
            )
            prefix_length = (
                len(tokens)
                - math.ceil(len(tokens) * self.threshold - SIMILARITY_EPSILON)
                + 1
            )
            return np.unique(buckets[np.lexsort((tokens, frequencies))[:prefix_length]])

        @F.arrow_udf("array<long>")
        def assign_prefix_buckets(column: pa.Array) -> pa.Array:
            return pa.array(
                map(get_prefix_buckets, build_token_sets(column, self.shingle_size)),
                pa.list_(pa.int64()),
            )

        return assign_prefix_buckets("text")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Replicate each member to the tiles (pairs of blocks) needed to compare it with every potential new match.

        Members with a group's most common label fill its last blocks, which are not paired with each other.
        """
        label_sizes = members.groupBy("leader", "label").agg(
            F.sum("load").alias("load"), F.count("*").alias("n")
        )
        layouts = label_sizes.groupBy("leader").agg(
            F.max(F.struct("load", "n", "label")).alias("core"),
            F.sum("load").alias("total"),
            F.sum("n").alias("n"),
        )
        layouts = layouts.where("n > core.n").selectExpr(
            "leader",
            "core.label AS core",
            f"least(ceil((total - core.load) / {self.block_size}), n - core.n) AS open_blocks",
            f"least(ceil(core.load / {self.block_size}), core.n) AS core_blocks",
        )
        block_expr = "if(label = core, open_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), open_blocks))"
        partners_expr = (
            "explode(sequence(0, open_blocks - 1 + if(label = core, 0, core_blocks)))"
        )
        tile_expr = "least(block, partner) * (open_blocks + core_blocks) + greatest(block, partner)"
        members_with_layout = left_join_lookup(
            members, materialize(layouts, "layouts"), ["leader"], ["node"]
        )
        block_assignments = members_with_layout.where("core IS NOT NULL").selectExpr(
            "*", f"{block_expr} AS block"
        )
        block_pairs = block_assignments.selectExpr("*", f"{partners_expr} AS partner")
        return block_pairs.selectExpr("leader", f"{tile_expr} AS tile", "node", "label")

    def _compare(
        self, tile_assignments: DataFrame, candidate_texts: DataFrame
    ) -> DataFrame:
        """Compare the texts in each tile and return edges between labels that connect all matching members."""

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            labels = roots = tile["label"].to_numpy()
            token_sets = build_token_sets(
                tile["text"].combine_chunks(), self.shingle_size
            )
            adjacency = build_adjacency_matrix(token_sets, self.threshold) | (
                labels[:, None] == labels
            )
            while (
                (min_roots := np.where(adjacency, roots, roots.max()).min(axis=1))
                < roots
            ).any():
                roots = min_roots
            node, label = np.unique(
                np.stack([labels, roots])[:, roots < labels], axis=1
            )
            return pa.table({"node": node, "label": label})

        return (
            tile_assignments.join(candidate_texts, "node")
            .groupBy("leader", "tile")
            .applyInArrow(build_spanning_forest, "node long, label long")
        )


def _count_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Count the buckets ``shared`` by each ``node`` and bucket ``leader``, ignoring buckets with only one node."""
    entries = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    leaders = materialize(buckets.where("leader < last").drop("last"), "bucket-leaders")
    entries_with_leader = left_join_lookup(
        entries, leaders, ["bucket"], ["node"]
    ).where("leader IS NOT NULL")
    return materialize(
        entries_with_leader.groupBy("leader", "node", "load").agg(
            F.count("*").alias("shared")
        ),
        "neighbourhoods",
    )
