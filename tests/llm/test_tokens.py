"""Test that cached per-word encoding produces the tokenizer's token IDs with less work. All texts are synthetic."""

import itertools
import json
import string
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sproutcast.llm.tokens import Vocabulary, _Encoder

# Letters that normalization decomposes into a base letter and a combining mark.
UNSTABLE_CHARS = "İक़"
FRAGMENTS = [
    *UNSTABLE_CHARS,
    *"aSe\xe9\xc9Σя中가̸́\xa0 7'.=|_",
    *("'LL", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Vocabulary("word_bpe_49k.json", end_id=1).definition()


def assert_matches_tokenizer(
    encoder: _Encoder, definition: str, *batches: list[str]
) -> None:
    tokenizer = Tokenizer.from_str(definition)
    for texts in batches:
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts)).rows()]
        assert actual == [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def test_words_are_batched_and_tokenized_once_regardless_of_case_or_punctuation(
    definition,
):
    words = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=3)]
    encoder = _Encoder(definition)
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    assert_matches_tokenizer(
        encoder,
        definition,
        [" ".join(words)],
        [f"{word}, {word.title()}." for word in words],
    )
    texts = [
        text
        for call in encoder._tokenizer.encode_batch_fast.call_args_list
        for text in call.args[0]
    ]
    assert sorted(" ".join(texts).split()) == [",", ".", *words]
    assert len(texts) < len(words) / 50


def test_matches_tokenizer_on_mixed_letters_marks_and_special_tokens(definition):
    words = ["".join(parts) for parts in itertools.product(FRAGMENTS, repeat=3)]
    stable_words = [word for word in words if not set(word) & set(UNSTABLE_CHARS)]
    assert_matches_tokenizer(
        _Encoder(definition), definition, [""], stable_words, words, words[:5]
    )


def test_matches_tokenizer_on_letters_with_and_without_trailing_punctuation(definition):
    letters = filter(str.isalpha, map(chr, range(0x3400)))
    texts = [
        f"A{letter} {letter}{mark}"
        for letter, mark in zip(letters, itertools.cycle(string.punctuation))
    ]
    batches = (texts[start : start + 200] for start in range(0, len(texts), 200))
    assert_matches_tokenizer(_Encoder(definition), definition, *batches)


@pytest.mark.parametrize(
    "change", [{"normalizer": None}, {"pre_tokenizer": {"type": "WhitespaceSplit"}}]
)
def test_matches_tokenizer_without_lowercasing_or_punctuation_splitting(
    definition, change
):
    custom_definition = json.dumps(json.loads(definition) | change)
    assert_matches_tokenizer(
        _Encoder(custom_definition), custom_definition, ["Maize, maize. MAIZE maize"]
    )


def test_added_special_tokens_are_matched_verbatim(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(["STOP", "etc."])
    assert_matches_tokenizer(
        _Encoder(tokenizer.to_str()), tokenizer.to_str(), ["STOP stop, etc. etc"]
    )
