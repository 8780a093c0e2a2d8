import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sproutcast.llm.packing import assemble_sequences, pack_sequences
from sproutcast.llm.packing_plan import (
    pack_best_fit_decreasing,
    solve_bounded_knapsack,
    plan_packing,
    solve_configurations,
)
from sproutcast.llm.tokens import Vocabulary, tokenize_and_chunk
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table

WHITESPACE_TEXT = "It's  A\u0301 \u0301x\xa0y\x1cz\x85 \u039f\u03a3 <|endoftext|>a<|endoftext|> 'll\u2028 2024\x0b."
ROWS = [
    *((doc_id, random_text(doc_id, doc_id * 3)) for doc_id in range(40)),
    (50, WHITESPACE_TEXT),
    *edge_case_rows(),
]


def count_sequences(layouts) -> int:
    return sum(layout.sequences for layout in layouts)


@given(
    st.lists(
        st.tuples(st.integers(1, 20), st.integers(0, 9), st.integers(0, 4)),
        min_size=1,
        max_size=4,
    )
)
def test_bounded_knapsack_maximizes_value(items):
    sizes, values, limits = np.array(items).T
    counts = solve_bounded_knapsack(sizes, values.astype(float), limits, 20)
    candidates = itertools.product(*(range(limit + 1) for limit in limits))
    assert counts @ sizes <= 20 and (counts <= limits).all()
    assert counts @ values == max(
        candidate @ values for candidate in candidates if candidate @ sizes <= 20
    )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 50), st.integers(1, 10**12) | st.integers(1, 5), max_size=12
    )
)
def test_plan_packs_every_chunk_once_within_capacity(histogram):
    packed_counts = Counter()
    for chunks, n_sequences in plan_packing(histogram, 50):
        assert (
            0 < sum(length * count for length, count in chunks.items()) <= 50
            and n_sequences > 0
        )
        packed_counts.update(
            {length: count * n_sequences for length, count in chunks.items()}
        )
    assert packed_counts == histogram


def test_linear_program_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {2058: 600, 1044: 600, 1034: 600, 1004: 1200}
    usage = solve_configurations(
        np.array(list(histogram)), np.array(list(histogram.values())), 4096
    )
    assert sum(usage.values()) == pytest.approx(900)
    assert count_sequences(plan_packing(histogram, 4096)) == 900
    assert count_sequences(pack_best_fit_decreasing([], histogram, 4096)) == 1100


def test_lognormal_lengths_pack_with_negligible_padding():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 4096 + 1 for _ in range(100_000)]
    assert (
        count_sequences(plan_packing(Counter(lengths), 4096))
        <= 1.001 * sum(lengths) / 4096
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, file):
    vocabulary = Vocabulary(file, end_id=1)
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    expected = []
    for doc_id, text in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 128):
            chunk = ids[start : start + 128]
            expected.append((doc_id, start // 128, start, len(chunk), chunk.tobytes()))
    assert_same_rows(
        tokenize_and_chunk(documents(spark, ROWS), vocabulary, 128), expected
    )


def test_sequences_contain_every_chunk_at_contiguous_offsets(spark):
    chunks = tokenize_and_chunk(
        documents(spark, ROWS), Vocabulary("word_bpe_49k.json", end_id=1), 128
    )
    packed = pack_sequences(with_conflicting_columns(chunks), 128)
    assert packed.columns == [
        *chunks.columns,
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    assert_same_rows(packed.select(*chunks.columns), chunks)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    sequence_lengths = Counter()
    for chunk in sorted(packed.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 128 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= sequence_lengths.total() / 128 + 3


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_sequences(table(spark, "length long", [(3,), (length,)]), 8)
