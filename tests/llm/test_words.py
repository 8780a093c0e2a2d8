import pyarrow as pa

from sproutcast.llm.words import hash_words, text_portions
from tests.llm.corpus import random_text, split_words


def test_words_map_one_to_one_to_hashes():
    texts = [
        "",
        random_text(1, 500),
        "...",
        random_text(2, 200_000).upper(),
        "a",
        "b a",
    ]
    hashes = hash_words(texts)
    assert [len(row) for row in hashes.rows()] == [
        len(split_words(text)) for text in texts
    ]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashes.values.tolist())))
        == len(set(words))
        == len(set(hashes.values.tolist()))
    )


def test_hashes_ignore_case_unicode_composition_and_punctuation():
    normalized, raw = hash_words(
        ["strasse caf\xe9 2", " STRA\xdfE, Cafe\u0301 (2)!"]
    ).rows()
    assert normalized.tolist() == raw.tolist()


def test_each_ideograph_is_a_word():
    joined, spaced = hash_words(["abc\u4e2d\u6587d", "abc \u4e2d \u6587 d"]).rows()
    assert joined.tolist() == spaced.tolist() and len(joined) == 4


def test_replaces_invalid_utf8_bytes():
    # Synthetic text with a deliberately invalid UTF-8 byte.
    column = pa.array([b"skipped", b"ab\xffc", b""]).view(pa.string())[1:]
    assert list(text_portions(column)) == [["ab\ufffdc", ""]]
