"""Test the skew-handling utilities that spread hot keys and large groups across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sproutcast.relational import frequent
from sproutcast.relational.lookups import LookupTable, join_lookups, left_join_lookup
from sproutcast.relational.ordering import running_sums, with_rank
from tests.support import assert_same_rows, table

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def largest_task_share(df, column: str) -> float:
    partition_stats = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max(column))
        .collect()
    )
    return max(size for _, size, _ in partition_stats) / sum(
        size for _, size, _ in partition_stats
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_running_sums_match_sequential_reference(spark, configure, tasks):
    configure("spark.sql.shuffle.partitions", tasks)
    rng = random.Random(tasks)
    rows = [
        (rng.choice(["hot", "hot", None, "a", f"own {n}"]), n, rng.randrange(-3, 9))
        for n in range(400)
    ]
    expected = []
    for key in {key for key, _, _ in rows}:
        group = [row for row in reversed(rows) if row[0] == key]
        sums = list(accumulate(amount for _, _, amount in group))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        ]

    source_df = table(spark, "key string, place int, amount int", rows)
    assert_same_rows(
        running_sums(source_df, ["key"], [F.desc("place")], {"sum": F.col("amount")}),
        expected,
    )


def test_large_group_is_ranked_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    ranked_df = with_rank(
        spark.range(20_000).withColumn("key", F.col("id") * 0), ["key"], [F.desc("id")]
    )
    assert ranked_df.where("rank_no <> 20000 - id OR group_size <> 20000").isEmpty()
    assert largest_task_share(ranked_df, "rank_no") < 0.3


@pytest.fixture
def skewed_join(spark):
    """Return a function that builds a join where a third of the rows share one key and a third have a null key."""
    name_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS name"
    )
    df = spark.range(9000).selectExpr("id", name_expr)
    lookup_df = table(
        spark,
        "name string, value int",
        [("hot", -1), *((str(n), n) for n in range(0, 9000, 2))],
    )
    lookup = LookupTable.build(lookup_df).lookup(
        {"name": F.col("name")}, {"found": "value"}
    )
    return lambda: join_lookups(df, [lookup])


def test_broadcast_and_shuffle_lookups_return_same_rows(skewed_join, configure):
    cases = [
        lambda n: ("hot", -1),
        lambda n: (None, None),
        lambda n: (str(n), None if n % 2 else n),
    ]
    expected = [(n, *cases[n % 3](n)) for n in range(9000)]
    assert_same_rows(skewed_join(), expected)
    configure(BROADCAST_THRESHOLD_KEY, -1)
    assert_same_rows(skewed_join(), expected)


@pytest.mark.parametrize("limit, broadcast", [("1MB", True), ("20KB", False)])
def test_lookup_is_broadcast_only_within_threshold(
    skewed_join, configure, capsys, limit, broadcast
):
    configure(BROADCAST_THRESHOLD_KEY, limit)
    skewed_join().explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_hot_and_null_keys_are_spread_across_partitions(skewed_join, configure):
    configure(BROADCAST_THRESHOLD_KEY, -1)
    configure("spark.sql.shuffle.partitions", 24)
    assert largest_task_share(skewed_join(), "found") < 0.15


def test_duplicate_rows_are_spread_across_partitions(spark, configure):
    configure(BROADCAST_THRESHOLD_KEY, -1)
    configure("spark.sql.shuffle.partitions", 24)
    duplicates_df = spark.range(9000, numPartitions=30).selectExpr(
        "string(id * 0) AS id"
    )
    lookup_table = LookupTable.build(table(spark, "name string, value int", [("0", 1)]))
    joined_df = join_lookups(
        duplicates_df, [lookup_table.lookup({"name": F.col("id")}, {"found": "value"})]
    )
    assert (
        joined_df.where("found = 1").count() == 9000
        and largest_task_share(joined_df, "found") < 0.3
    )


@pytest.mark.parametrize("limit", ["1MB", -1])
def test_left_join_lookup_returns_matched_values_or_nulls(spark, configure, limit):
    configure(BROADCAST_THRESHOLD_KEY, limit)
    df = table(
        spark,
        "id int, digest binary",
        [(n, b"\xff" if n else b"other") for n in range(30)],
    )
    lookup_df = table(spark, "digest binary, size int", [(b"\xff", 29), (b"\xfe", 1)])
    joined_df = left_join_lookup(df, lookup_df, ["digest"], ["id"]).drop("digest")
    assert_same_rows(joined_df, [(n, 29 if n else None) for n in range(30)])


@pytest.mark.parametrize(
    "wrapped", ["text", "binary(text)", "array(text)", "struct(text)", "map(1, text)"]
)
def test_table_size_estimate_includes_nested_columns(spark, wrapped):
    df = (
        spark.range(3)
        .selectExpr("repeat(string(id), 1000) AS text")
        .selectExpr(f"{wrapped} AS value")
    )
    assert 3000 < LookupTable.stored(df).sizes[None] < 3200


def test_two_stage_sketch_merge_counts_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(frequent, "FAN_IN", 2)
    df = spark.range(700, numPartitions=7)
    actual = frequent.frequent_values(
        df, [F.expr("least(id, 10)"), F.expr("string(id < 100)")], count=1, tracked=100
    )
    assert actual == (700, [{10: 690}, {"false": 600}])
