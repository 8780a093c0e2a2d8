import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
)
from tests.support import assert_same_rows

# Synthetic benchmark item.
BENCHMARK_ITEM = random_text("item", 25)
ROWS = [
    (1, "An exact copy. " * 9),
    (2, "an EXACT copy. " * 9),
    (3, random_text("near", 200)),
    (4, replace_random_words(random_text("near", 200), 0, 2)),
    (5, f"{random_text(5, 80)} {BENCHMARK_ITEM} {random_text(6, 80)}"),
    *edge_case_rows(),
]
# Ids that each filter stage drops from the previous stage's output.
DROPPED_IDS_BY_STAGE = {
    "language_id": [9000, 9001, 9002, 9003, 9004, None],
    "exact_dedup": [1, 9006],
    "near_dedup": [4],
    "decontamination": [5],
}


def write_data_dir(spark, data_dir, rows) -> str:
    documents(spark, rows).withColumn("lang", F.lit("en")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, ROWS)
    original_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = [(doc_id,) for doc_id, _ in ROWS]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        if name in DROPPED_IDS_BY_STAGE:
            for doc_id in DROPPED_IDS_BY_STAGE[name]:
                expected_ids.remove((doc_id,))
            assert docs_df.dtypes == original_df.dtypes and set(
                docs_df.collect()
            ) <= set(original_df.collect())
            assert_same_rows(docs_df.select("doc_id"), expected_ids)
    assert_same_rows(docs_df.where("piece = 0").select("doc_id"), expected_ids)


def test_downstream_stages_handle_unfiltered_input(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, edge_case_rows(long_words=10))
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    common_ids = [
        (doc_id,) for doc_id in (9003, 9004, 9005, 9006, 9007, 9007, None, 9008, 9009)
    ]
    assert_same_rows(
        stages["exact_dedup"](spark, docs_df, data_dir).select("doc_id"),
        [(9002,), *common_ids],
    )
    assert_same_rows(
        stages["near_dedup"](spark, docs_df, data_dir).select("doc_id"),
        [(9000,), *common_ids],
    )
    assert_same_rows(stages["decontamination"](spark, docs_df, data_dir), docs_df)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_data_dir(spark, tmp_path, [])
        ).collect()
        == []
    )
