import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sproutcast.llm.line_dedup import (
    iter_deletion_variants,
    remove_repeated_lines,
    is_within_edit_distance,
)
from tests.llm.corpus import documents, edit_distances, edge_case_rows, random_text
from tests.support import assert_same_rows

SHORT_TEXTS = st.text("ab\0\N{GRINNING FACE}", max_size=7)


@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 3))
def test_edit_distance_check_matches_reference(left, right, edits):
    assert is_within_edit_distance(left, right, edits) == (
        edit_distances(left, right)[-1] <= edits
    )


@given(SHORT_TEXTS)
def test_deletion_variant_hash_matches_hash_of_resulting_string(line):
    deletions = [
        positions
        for count in range(3)
        for positions in combinations(range(len(line)), count)
    ]
    variants = [
        "".join(char for index, char in enumerate(line) if index not in positions)
        for positions in deletions
    ]
    hashes = [value for block, _ in iter_deletion_variants(line, 2) for value in block]
    assert hashes == [
        next(iter_deletion_variants(variant, 2))[0][0] for variant in variants
    ]
    assert len(set(hashes)) == len(set(variants))


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removes_only_lines_within_edit_distance_of_earlier_line(spark, edits):
    rng = random.Random(edits)
    seen = set()
    rows = []
    expected = []
    for doc_id in range(60):
        lines = [
            "".join(rng.choices("ab \xe9", k=rng.randint(0, 6 + 3 * edits)))
            for _ in range(5)
        ]
        removed = []
        for index, line in enumerate(lines):
            if line.strip():
                if any(
                    edit_distances(line, seen_line)[-1] <= edits for seen_line in seen
                ):
                    removed.append(index)
                seen.add(line)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed
        ]
        rows.append((doc_id, "\n".join(lines)))
        expected.append((doc_id, 5, len(removed), removed, "\n".join(retained_lines)))
    assert_same_rows(remove_repeated_lines(documents(spark, rows), edits), expected)


def test_distinguishes_lines_with_common_prefix_without_broadcast_join(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = [
        f"{'Posted in the archive under':<40}{random_text(seed, 20)[:30]}"
        for seed in range(90)
    ]
    rows = list(enumerate([*lines, lines[7][:-1], lines[8]]))
    cleaned = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(cleaned.select("doc_id", "text"), [*enumerate([*lines, "", ""])])


def test_handles_edge_case_rows_and_frequent_near_duplicate_line(spark):
    long_line = random_text("long", 30_000)
    footer = random_text("footer", 12)
    unchanged_rows = [
        (doc_id, (text or "").count("\n") + 1, 0, [], text or "")
        for doc_id, text in edge_case_rows()
    ]
    typo_rows = [
        (index, f"{random_text(index, 9)}\n\n{footer[:index]}#{footer[index:]}")
        for index in range(1, 60)
    ]
    rows = [
        (0, footer),
        *typo_rows,
        *edge_case_rows(),
        (9999, long_line[:70_000] + long_line[70_001:]),
        (None, footer),
    ]
    expected = [
        (doc_id, 3, 1, [2], f"{random_text(doc_id, 9)}\n") for doc_id, _ in typo_rows
    ]
    expected += [
        (0, 1, 0, [], footer),
        *unchanged_rows,
        (9999, 1, 1, [0], ""),
        (None, 1, 1, [0], ""),
    ]
    assert_same_rows(remove_repeated_lines(documents(spark, rows)), expected)
