import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sproutcast.llm import queries, span_dedup
from sproutcast.llm.suffix_sort import rank_suffixes
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
)
from tests.support import assert_same_rows, read_pandas_table


def brute_force(rows, window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            {"start": run.start(), "length": len(run[0])}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 29, b"ab" * 20, b"\0", b"\xff", b"b"]), max_size=25
    ),
    st.integers(1, 70),
)
def test_suffix_ranks_match_naive_sort(parts, depth):
    text = b"".join(parts) + b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    keys = [(start // 150, text[start : start + depth]) for start in starts.tolist()]
    ranks = rank_suffixes(np.frombuffer(text, np.uint8), starts, starts // 150, depth)
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


def test_removes_only_repeated_spans(spark):
    passage = (
        random_text("passage", 90)
        .replace("\xe9", "e")
        .replace("\xf1", "n")
        .replace("\xfc", "u")
    )
    rows = [
        (1, f"A{passage[:200]}B"),
        (2, f"C{passage[:200]}D{passage[250:449]}E"),
        (3, f"F{passage[250:449]}G"),
        (4, random_text(4, 50) + random_text(5, 20) + random_text(4, 50)),
        (5, "z" * 200),
        (6, "y" * 201),
        (7, "ab" * 100_000),
        *(
            (10 + index, replace_random_words(random_text("base", 400), index, index))
            for index in range(12)
        ),
        (30, replace_random_words(random_text("long", 30_000), 1, 300)),
        *edge_case_rows(),
    ]
    cleaned = span_dedup.remove_repeated_spans(documents(spark, rows)).toArrow()
    assert_same_rows(cleaned.drop_columns("text"), brute_force(rows, 200))
    texts = dict(zip(cleaned["doc_id"].to_pylist(), cleaned["text"].to_pylist()))
    assert [texts[1], texts[3], texts[5], texts[6]] == ["AB", rows[2][1], "z" * 200, ""]


@pytest.mark.parametrize("window", [3, 21, 200])
def test_splits_oversized_buckets_without_missing_duplicates(
    spark, monkeypatch, window
):
    monkeypatch.setattr(span_dedup, "BUCKET_SIZES", (5, 5))
    rng = random.Random(0)
    line = random_text("line", window // 5 + 1)

    def make_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(window)))

    prefix_lengths = rng.choices([window - 2, window // 2, None], k=300)
    rows = [
        (doc_id, make_noise() + line[:length] + make_noise())
        for doc_id, length in enumerate(prefix_lengths)
    ]
    cleaned = span_dedup.remove_repeated_spans(documents(spark, rows), window)
    assert_same_rows(cleaned.drop("text"), brute_force(rows, window))


def test_repeated_spans_query_matches_brute_force_on_sample_documents(
    spark, medium_dir
):
    docs = read_pandas_table(medium_dir, "documents")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            zip(docs.doc_id, docs.text), 200
        )
    ]
    assert_same_rows(queries.repeated_spans(spark, medium_dir), expected)
