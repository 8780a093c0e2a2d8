import math
import re
from collections import Counter

import pytest

from sproutcast.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language,
)
from sproutcast.sources.tables import load_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table

LABELLED = [
    ("the cat sat on the mat", "en"),
    ("the cat sat on the mat", "en"),
    ("What is this, then?", "en"),
    ("le chat est l\xe0", "fr"),
    ("qu'est-ce que c'est", "fr"),
    (None, "fr"),
    ("zzz the the", None),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        with_conflicting_columns(table(spark, "text string, lang string", LABELLED)),
        bits=22,
    )


def char_ngrams(text: str | None) -> list[str]:
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", (text or "").casefold()), ""])
    return [
        padded[start : start + n]
        for n in (1, 2, 3, 4)
        for start in range(len(padded) - max(n - 1, 1))
    ]


def reference_prediction(text: str | None) -> tuple[str, float]:
    counts = {"en": Counter(), "fr": Counter()}
    for example, lang in LABELLED[:-1]:
        counts[lang].update(char_ngrams(example))
    vocabulary = counts["en"] | counts["fr"]
    scores = {}
    for lang, lang_counts in counts.items():
        total = lang_counts.total() + 0.1 * len(vocabulary)
        scores[lang] = sum(
            math.log((lang_counts[ngram] + 0.1) / total)
            for ngram in char_ngrams(text)
            if ngram in vocabulary
        )
    best = max(scores, key=scores.get)
    return (
        (best, 1 / sum(math.exp(score - scores[best]) for score in scores.values()))
        if char_ngrams(text)
        else ("und", 0.0)
    )


def test_predictions_match_naive_bayes_without_feature_hashing(spark, model):
    rows = [
        *enumerate(["THE", "est", "t", "...a", "at, le!", "\u4e2d", "\u0301"]),
        *edge_case_rows(long_words=3000),
    ]
    expected = [(doc_id, *reference_prediction(text)) for doc_id, text in rows]
    assert_same_rows(
        identify_languages(documents(spark, rows), model), expected, tolerance=1e-4
    )


def test_filter_scores_full_text_and_drops_unwanted_languages(spark, model):
    rows = [
        (1, "the cat " * 50_000 + "est-ce que " * 90_000),
        (2, "the mat"),
        (3, "12"),
        (4, None),
        (5, "\u4e2d"),
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        filter_by_language(docs, model, min_score=0.9, wanted=["fr"]),
        docs.where("doc_id = 1"),
    )
    assert_same_rows(
        filter_by_language(docs, model, min_score=0).select("doc_id"),
        [(1,), (2,), (5,)],
    )


def test_filter_drops_unseen_scripts_but_keeps_unseen_words_and_sample_documents(
    spark, medium_dir
):
    samples = load_table(spark, medium_dir, "documents")
    model = LanguageModel.fit(samples)
    unseen_script_texts = [
        "Кошка сидит на ковре и смотрит в окно.",
        "猫坐在垫子上看着窗外。",
        "Η γάτα κάθεται στο χαλί. " * 5000,
    ]
    mixed_script_text = (
        f"{samples.where('n_chars > 500').first().text} {unseen_script_texts[0]}"
    )
    known_script_texts = [
        mixed_script_text,
        "Quick zephyrs blow, vexing daft Jim.",
        random_text("random letters", 300),
    ]
    docs = documents(
        spark, list(enumerate([*known_script_texts, *unseen_script_texts]))
    )
    assert_same_rows(
        filter_by_language(docs, model).select("doc_id"), [(0,), (1,), (2,)]
    )
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} <= set(
        model.languages
    )
    assert filter_by_language(docs, model, min_score=0).count() == 6
    assert filter_by_language(samples, model).count() == samples.count()


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = table(
        spark,
        "doc_id long, text string, lang string",
        [(1, "words", None), (2, "12", None)],
    )
    empty_model = LanguageModel.fit(docs)
    assert_same_rows(
        identify_languages(docs, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_same_rows(filter_by_language(docs, empty_model), [(1, "words", None)])
