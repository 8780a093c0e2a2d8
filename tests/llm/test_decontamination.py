from hypothesis import given, settings
from hypothesis import strategies as st

from sproutcast.llm.decontamination import (
    BenchmarkIndex,
    find_benchmark_items,
    flag_contaminated,
)
from tests.llm.corpus import (
    documents,
    edit_distances,
    edge_case_rows,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table

TEXTS = st.lists(st.lists(st.sampled_from("abc"), max_size=25), max_size=4)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (1, random_text("one", 20)),
    *[(2, random_text("two", 100))] * 2,
    (3, None),
    (4, "?"),
    (None, random_text("no id", 9)),
]
ROWS = [
    (
        1,
        f"{random_text(1, 30_000)}\n{BENCHMARK_ITEMS[0][1].upper().replace(' ', ', ')}",
    ),
    (
        2,
        f"{random_text(2, 5)} {replace_random_words(BENCHMARK_ITEMS[0][1], 0, 4)} {replace_random_words(BENCHMARK_ITEMS[1][1], 0, 20)} {random_text(3, 5)}",
    ),
    (
        3,
        f"{replace_random_words(BENCHMARK_ITEMS[0][1], 0, 5)} {replace_random_words(BENCHMARK_ITEMS[1][1], 0, 21)}",
    ),
    (None, BENCHMARK_ITEMS[5][1]),
    *edge_case_rows(),
]


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, st.sampled_from([0, 0.25, 0.5]))
def test_index_finds_all_matches_within_max_edit_distance(items, texts, max_edit_rate):
    expected = []
    for text_idx, text in enumerate(texts):
        for item_idx, item in enumerate(items):
            distances = edit_distances(item, text, anywhere=True)
            if item and min(distances) <= len(item) * max_edit_rate:
                expected.append(
                    (
                        text_idx,
                        item_idx,
                        len(item),
                        min(distances),
                        distances.index(min(distances)),
                    )
                )
    index = BenchmarkIndex([" ".join(item) for item in items], max_edit_rate)
    assert sorted(index.matches([" ".join(text) for text in texts])) == expected


def test_finds_benchmark_items_across_multiple_blocks(spark):
    benchmark_df = with_conflicting_columns(
        table(spark, "item_id long, text string", BENCHMARK_ITEMS)
    )
    matches_df = find_benchmark_items(
        documents(spark, ROWS), benchmark_df, block_bytes=200
    ).drop("end_word")
    assert_same_rows(
        matches_df, [(1, 1, 20, 0), (2, 1, 20, 4), (2, 2, 100, 20), (None, None, 9, 0)]
    )


def test_returns_contamination_flag_for_every_row(spark):
    flagged_df = flag_contaminated(
        documents(spark, [*ROWS, ROWS[1]]),
        table(spark, "item_id long, text string", BENCHMARK_ITEMS),
    )
    expected = [
        (1, True, [1], 0),
        (2, True, [1, 2], 4),
        (2, True, [1, 2], 4),
        (None, True, [], 0),
    ]
    assert_same_rows(
        flagged_df,
        expected
        + [(doc_id, False, [], None) for doc_id, _ in [ROWS[2], *edge_case_rows()]],
    )
