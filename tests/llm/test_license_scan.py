from collections import Counter
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from sproutcast.llm.license_scan import LicenseMatcher, scan_licenses
from sproutcast.llm.license_templates import (
    PERMISSIVE,
    LicenseTemplate,
    build_default_templates,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
)
from tests.support import assert_same_rows

WORDS = st.sampled_from("abc")
TEXTS = st.lists(st.lists(WORDS, max_size=14), max_size=3)


def dice(passage: list[str], template: list[str]) -> float:
    left = Counter(pairwise(passage))
    right = Counter(pairwise(template))
    return 2 * (left & right).total() / (left.total() + right.total())


@settings(deadline=None, max_examples=200)
@given(st.lists(WORDS, min_size=2, max_size=9), TEXTS, st.sampled_from([0.5, 0.8]))
def test_length_pruning_has_no_false_negatives(template, texts, threshold):
    matcher = LicenseMatcher(
        [LicenseTemplate("own", PERMISSIVE, " ".join(template))], threshold
    )
    for text, notices in zip(
        texts, matcher.find([" ".join(text) for text in texts]), strict=True
    ):
        passages = [
            text[start:stop] for start, stop in combinations(range(len(text) + 1), 2)
        ]
        best_score = max((dice(passage, template) for passage in passages), default=0)
        assert bool(notices) == (best_score >= threshold)
        for notice in notices:
            assert (
                threshold
                <= notice.dice
                == dice(text[notice.first_word :][: notice.n_words], template)
            )


def test_each_default_template_matches_only_its_own_license():
    templates = build_default_templates()
    texts = [
        f"{random_text(1, 30)}. {template.text.upper()}\n{random_text(2, 30)}"
        for template in templates
    ]
    actual = [
        [(notice.license, notice.dice) for notice in notices]
        for notices in LicenseMatcher(templates, 0.9).find(texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in templates]


def test_matches_reworded_license_text():
    mit_text = max(
        (
            template.text
            for template in build_default_templates()
            if template.license == "MIT"
        ),
        key=len,
    )
    [[notice]] = LicenseMatcher(build_default_templates(), 0.9).find(
        [replace_random_words(" ".join(mit_text.split()), 1, 3)]
    )
    assert notice.license == "MIT" and 0.9 <= notice.dice < 1


def test_reports_most_restrictive_license_per_document(spark):
    rows = [
        (
            1,
            f"Released under the MIT License.\n{random_text(1, 30_000)}\nLicensed under CC BY-NC 4.0.",
        ),
        (
            2,
            "This work is licensed under the GNU General\n * Public License, version 3.",
        ),
        (3, "It is licensed under the laws of the land, and all rights are yours."),
        *edge_case_rows(),
    ]
    scanned = scan_licenses(documents(spark, rows)).selectExpr(
        "* EXCEPT (notices)", "notices.license AS named"
    )
    expected = [
        (1, "CC-BY-NC-4.0", "non-commercial", 1.0, ["MIT", "CC-BY-NC-4.0"]),
        (2, "GPL-3.0", "copyleft", 1.0, ["GPL-3.0"]),
    ]
    assert_same_rows(
        scanned, expected + [(doc_id, None, None, None, []) for doc_id, _ in rows[2:]]
    )
