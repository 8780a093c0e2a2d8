import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from sproutcast.llm.components import connected_components
from sproutcast.llm.darts import WeightedSets, compute_dart_signatures
from sproutcast.llm.near_dedup import NearDedupOptions
from sproutcast.llm.queries import near_duplicates
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
    split_words,
)
from tests.support import assert_same_rows, read_pandas_table, table

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"


def brute_force(rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    shingle_sets = {doc_id: set(counts) for doc_id, counts in shingles.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            shingle_sets[left_id] & shingle_sets[right_id]
            and 5 * (left & right).total() >= 4 * (left | right).total()
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


@pytest.mark.parametrize(
    "n_elements, scale", [(1, 1), (3, 0.01), (40, 1), (40, 500), (20_000, 3)]
)
def test_signature_match_rate_approximates_weighted_jaccard(n_elements, scale):
    rng = np.random.default_rng(n_elements)
    elements = rng.integers(2**64, size=n_elements, dtype=np.uint64)
    weights = scale * rng.random((2, n_elements))
    sets = WeightedSets(
        np.repeat([0, 2], n_elements), np.tile(elements, 2), weights.ravel()
    )
    left, empty, right = compute_dart_signatures(sets, 3, 4096)
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert np.isfinite(left).all() and np.isinf(empty).all()
    assert np.array_equal(
        left, compute_dart_signatures(sets.where(sets.owner == 0), 1, 4096)[0]
    )


def test_connected_components_on_long_chain_star_and_cycle(spark, configure):
    configure(BROADCAST_THRESHOLD_CONF, -1)
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((199, leaf) for leaf in range(100, 199)),
        *pairwise([300, 301, 302, 300]),
        (9, 9),
    ]
    expected = [
        (node, node // 100 * 100)
        for node in (*range(1, 40), *range(101, 200), 301, 302)
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges * 2)), expected
    )


@pytest.mark.parametrize(
    "block_size, broadcast_limit", [(256, "10MB"), (4, "10MB"), (4, -1)]
)
def test_clusters_match_brute_force(spark, configure, block_size, broadcast_limit):
    configure(BROADCAST_THRESHOLD_CONF, broadcast_limit)
    texts = [
        replace_random_words(random_text("crowd", 150), index, index % 7)
        for index in range(60)
    ]
    texts += [
        f"{random_text('boilerplate', 70)} {random_text(index, 4 + index)}"
        for index in range(30)
    ]
    texts += [
        " ".join(random_text("drift", 200).split()[start : start + 100])
        for start in range(0, 100, 9)
    ]
    texts += [
        replace_random_words(
            random_text(index // 2, 120), index, index % 2 * (1 + index % 5)
        )
        for index in range(30)
    ]
    texts += [
        "again " * 44,
        "again " * 54,
        "again " * 100,
        "Two words",
        "two, WORDS!",
        "two",
        texts[0],
        texts[0],
    ]
    texts += [random_text("copied", 30)] * 80
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    assert_same_rows(
        NearDedupOptions(block_size=block_size).classes(documents(spark, rows)),
        brute_force(rows),
    )


def test_near_duplicates_query_matches_brute_force_on_sample_documents(
    spark, medium_dir
):
    docs = read_pandas_table(medium_dir, "documents")
    expected = brute_force(zip(docs.doc_id, docs.text))
    assert sum(is_canonical for *_, is_canonical in expected) < docs.text.nunique()
    assert_same_rows(near_duplicates(spark, medium_dir), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (None, replace_random_words(random_text("long", 30_000), 1, 100)),
    ]
    clustered = [
        (9000, 9000, 4, True),
        (9001, 9000, 4, False),
        (9002, 9000, 4, False),
        (None, 9000, 4, False),
    ]
    clustered += [
        (9006, 9006, 2, True),
        (9006, 9006, 2, True),
        (9009, 9009, 2, True),
        (None, 9009, 2, False),
    ]
    singletons = [
        (doc_id, doc_id, 1, True)
        for doc_id in (9003, 9004, 9005, 9007, 9007, 9008, None)
    ]
    assert_same_rows(
        NearDedupOptions().classes(documents(spark, rows)), clustered + singletons
    )
