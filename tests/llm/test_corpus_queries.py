"""Tests for the predefined corpus queries on sample and empty tables."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sproutcast.llm import queries
from tests.llm.corpus import split_words
from tests.support import assert_matches_sql, assert_same_rows, read_pandas_table


@pytest.fixture(scope="module")
def no_documents_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-documents")
    for name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("name", queries.QUERIES)
def test_empty_tables_return_no_rows(spark, no_documents_dir, name):
    assert queries.QUERIES[name](spark, no_documents_dir).collect() == []


def test_exact_duplicates(spark, medium_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, medium_dir).toArrow(),
        queries.EXACT_DUPLICATES_SQL,
        medium_dir,
    )


def test_warc_round_trip(spark, medium_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, medium_dir).toArrow(),
        queries.WARC_ROUND_TRIP_SQL,
        medium_dir,
    )


def test_url_verdicts(spark, medium_dir):
    rule_verdict = F.expr("if(rule IS NULL, NULL, verdict)")
    result = (
        queries.url_verdicts(spark, medium_dir)
        .withColumn("verdict", rule_verdict)
        .toArrow()
    )
    assert_matches_sql(
        result.select(range(5)), queries.URL_RULE_VERDICTS_SQL, medium_dir
    )
    assert max(result["n_bad"].to_pylist()) > 0


def test_language_prediction_is_accurate_on_holdout_set(spark, medium_dir):
    docs = (
        queries.predicted_languages(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .merge(read_pandas_table(medium_dir, "documents"))
    )
    assert docs.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (docs.lang == docs.lang_pred)[docs.held_out].mean() > 0.97


def test_flags_all_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(split_words(text))
        for text in read_pandas_table(medium_dir, "benchmark").text
    ]
    docs = read_pandas_table(medium_dir, "documents")
    expected = [
        (doc.doc_id,)
        for doc in docs.itertuples()
        if any(map(" ".join(split_words(doc.text)).__contains__, items))
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_dir)
        .where("contaminated")
        .select("doc_id"),
        expected,
    )


def test_packed_chunk_checksums_match_token_ids(spark, small_dir):
    tokenizer = Tokenizer.from_str(queries.VOCABULARY.definition())
    docs = read_pandas_table(small_dir, "documents")
    token_ids = {
        doc.doc_id: [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1]
        for doc in docs.itertuples()
    }
    chunks = queries.packed_sequences(spark, small_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.doc_id][chunk.start :][:4096], "<u4")
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) <= n_tokens / 4096 + 2
