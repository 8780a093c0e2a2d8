"""Turn documents into pieces of token ids that fit a training sequence."""

import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sproutcast.llm.arrays import (
    from_byte_buffers,
    sizes_to_offsets,
    ragged_indices,
    to_byte_buffers,
    iter_chunk_slices,
    returning_memory,
)
from sproutcast.llm.documents import text_or_empty
from sproutcast.llm.words import RaggedArray
from sproutcast.runtime.shipping import ship_library

ID_TYPE = np.dtype("<u4")

_BYTES_AT_ONCE = 4 << 20
_REMEMBERED_WORDS = 500_000

_SPACING_PROBE = " One two,\tthree\r\n\n 4  it's\x0b\x0cfive. "

# The steps by which word-level BPE tokenizers fold case, and part runs of letters from everything else.
_LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _LETTER_RUNS},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Some other letters end in a combining mark once they are normalised, and that joins the punctuation after it.
_ENDS_IN_STABLE_LETTER = "[A-Za-z\u00df-\u00f6\u00f8-\u00ff\u03b1-\u03c9\u0430-\u044f]$"

_WORDS_PER_LINE = 100


@dataclass(frozen=True)
class Vocabulary:
    """The file of a ``tokenizers`` tokenizer, and the id that ends each document.

    A relative path starts in the folder ``$TOKENIZER_DIR``. Executors receive the file's content, not its path.
    """

    path: str
    end_id: int

    def definition(self) -> str:
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.path).read_text("utf-8")


@dataclass(frozen=True)
class _WordRules:
    """Of a word-level BPE tokenizer: which ids end a word, and the ``marks`` that it parts from letters before them."""

    ends_word: np.ndarray
    marks: str

    @classmethod
    def of(cls, definition: str) -> "_WordRules | None":
        """None for a tokenizer that is not known to fold case, to split at letters' ends and to mark those ends."""
        steps = json.loads(definition)
        model = steps["model"]
        added = [token["content"] for token in steps.get("added_tokens", [])]
        suffix = model.get("end_of_word_suffix")
        if not (
            suffix
            and steps.get("normalizer")
            == {"type": "Sequence", "normalizers": _NORMALIZERS}
            and steps.get("pre_tokenizer")
            == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            and all(byte + suffix in model["vocab"] for byte in ByteLevel.alphabet())
            and all(set(token) & set(string.punctuation) for token in added)
        ):
            return None
        ends_word = np.zeros(max(model["vocab"].values()) + 1, bool)
        ends_word[
            [
                number
                for token, number in model["vocab"].items()
                if token.endswith(suffix)
            ]
        ] = True
        return cls(ends_word, "".join(set(string.punctuation).difference("_", *added)))


class _TokenCache:
    """Words and their ids as Arrow columns, which take a fraction of the memory of Python objects."""

    def __init__(self):
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def ids(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Each word's ids. Only the distinct words that are not remembered are passed to ``encode``."""
        known = len(self._words)
        # Words are numbered as they first appear, so the known ones keep their places.
        coded = pa.concat_arrays(
            [self._words, words.cast(pa.large_string())]
        ).dictionary_encode()
        places = coded.indices[known:]
        ids = pa.concat_arrays([self._ids, encode(coded.dictionary[known:])])
        self._words, self._ids = coded.dictionary, ids
        if known > _REMEMBERED_WORDS:
            used = pc.unique(places)
            self._words, self._ids = coded.dictionary.take(used), ids.take(used)
        return ids.take(places)


class _Encoder:
    """Encodes columns of texts. If the tokenizer ignores white space, each distinct word is encoded only once.

    Under ``_WordRules``, words that differ only in their capitals or closing punctuation share that work too.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._rules = _WordRules.of(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole, *by_word = self._ids(
            pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()])
        ).to_pylist()
        self._word_by_word = whole == b"".join(by_word)
        self._words = _TokenCache()
        self._parts = _TokenCache()

    def _ids(self, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.large_binary())]
        for part in iter_chunk_slices(np.diff(to_byte_buffers(texts)[1]) + 64, 1 << 16):
            some = texts[part].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                )
            ]
            flat = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            bounds = sizes_to_offsets(list(map(len, ids)))
            parts.append(
                from_byte_buffers(flat, bounds * ID_TYPE.itemsize).cast(
                    pa.large_binary()
                )
            )
        return pa.concat_arrays(parts)

    def _ids_of_letter_runs(self, runs: pa.Array) -> pa.Array:
        """Encode many runs to a line, as the tokenizer takes as long to begin a text as to encode a word."""
        data, bounds = to_byte_buffers(runs)
        firsts = np.append(np.arange(0, len(runs), _WORDS_PER_LINE), len(runs))
        lines = from_byte_buffers(
            np.insert(data, bounds[1:], ord(" ")), bounds[firsts] + firsts
        )
        ids = to_byte_buffers(self._ids(lines.cast(pa.string())))[0].view(ID_TYPE)
        ends = np.flatnonzero(self._rules.ends_word[ids]) + 1
        if len(ends) != len(runs):
            # Normalising has broken some run in two.
            return self._ids(runs)
        return from_byte_buffers(ids, np.append(0, ends) * ID_TYPE.itemsize).cast(
            pa.large_binary()
        )

    def _ids_of_parts(self, parts: pa.Array) -> pa.Array:
        is_run = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        runs = self._ids_of_letter_runs(parts.filter(is_run))
        others = self._ids(parts.filter(~is_run))
        places = np.where(is_run, np.cumsum(is_run), len(runs) + np.cumsum(~is_run)) - 1
        return pa.concat_arrays([runs, others]).take(places)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Where the rules allow, a word is encoded in two parts: up to its last letter, and its closing marks."""
        if self._rules is None:
            return self._ids(words)
        data, bounds = to_byte_buffers(words)
        stems = pc.ascii_rtrim(words, self._rules.marks)
        stems = pc.if_else(
            pc.match_substring_regex(stems, _ENDS_IN_STABLE_LETTER), stems, words
        )
        cuts = np.repeat(bounds, 2)[:-1]
        cuts[1::2] += pc.binary_length(stems).to_numpy()
        parts = from_byte_buffers(data, cuts).cast(pa.string())
        parts = pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)
        ids, bounds = to_byte_buffers(self._parts.ids(parts, self._ids_of_parts))
        return from_byte_buffers(ids, bounds[::2]).cast(pa.large_binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._word_by_word:
            data, bounds = to_byte_buffers(self._ids(texts))
            return RaggedArray(data.view(ID_TYPE), bounds // ID_TYPE.itemsize)
        split = pc.ascii_split_whitespace(texts)
        data, bounds = to_byte_buffers(
            self._words.ids(split.flatten(), self._ids_of_words)
        )
        return RaggedArray(
            data.view(ID_TYPE), bounds[split.offsets.to_numpy()] // ID_TYPE.itemsize
        )


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Each row's token ids and the end id, cut into pieces of ``capacity`` ids; only its last piece may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the ids before it), ``length`` and the ``ids`` as little-endian
    32-bit integers. A null or empty text is one piece that holds the end id. Repeated rows each get their pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    ship_library(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary.definition())

    @returning_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(definition.value)
        for batch in batches:
            for part in iter_chunk_slices(
                np.diff(to_byte_buffers(batch["text"])[1]), _BYTES_AT_ONCE
            ):
                ids, bounds = encoder.encode(batch["text"][part])
                ids = np.insert(ids, bounds[1:], vocabulary.end_id)
                totals = np.diff(bounds) + 1
                row, piece = ragged_indices(-(-totals // capacity))
                length = np.minimum(totals[row] - piece * capacity, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][part].take(row),
                        "piece": piece.astype(np.int32),
                        "start": piece * capacity,
                        "length": length,
                        "ids": from_byte_buffers(
                            ids, sizes_to_offsets(length) * ID_TYPE.itemsize
                        ),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )
