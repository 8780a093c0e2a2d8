import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sproutcast.llm.exact_dedup import Directory, build_index, find_exact_duplicates
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, table

ROWS = [
    *((doc_id, random_text(doc_id % 40, 30)) for doc_id in range(100)),
    *((doc_id, "A very common text. " * 100) for doc_id in range(100, 300)),
    *[(299, "A VERY common text. " * 100)] * 9,
    *enumerate(
        ["\xc9cole X", "\xc9COLE x", "\xe9cole x", "\u212a", "k", "K", "k "], 300
    ),
    *edge_case_rows(),
]


@pytest.mark.parametrize(
    "options",
    [{}, {"key_bits": 3}, {"bucket_bytes": 100}],
    ids=["plain", "colliding", "deep"],
)
def test_duplicate_groups_match_bytewise_comparison(spark, options):
    groups, expected = defaultdict(list), []
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        digest = hashlib.sha256(text).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    assert_same_rows(find_exact_duplicates(documents(spark, ROWS), **options), expected)


def test_directory_doubles_to_split_only_overflowing_buckets(spark):
    loads_df = table(
        spark,
        "key long, load long",
        [(0b0000, 6), (0b0010, 6), (0b0100, 3), (0b1000, 4), (0b1111, 4)],
    )
    directory = Directory.grow(loads_df, key_bits=4, capacity=10)
    assert list(directory.local_depths) == [3, 3, 2, 2, 1, 1, 1, 1]
    buckets_df = spark.range(16).select("id", directory.bucket(F.col("id")))
    assert_same_rows(buckets_df, enumerate([0, 0, 1, 1, *[2] * 4, *[4] * 8]))


def test_hot_key_is_distributed_across_all_partitions(spark):
    index_df = build_index(
        documents(
            spark, [(None, "same")] * 300 + [(doc_id, "same") for doc_id in range(300)]
        )
    )
    rows_per_file = [
        row["count"]
        for row in index_df.groupBy(F.col("_metadata.file_name")).count().collect()
    ]
    assert len(rows_per_file) == 3 and max(rows_per_file) < 450
