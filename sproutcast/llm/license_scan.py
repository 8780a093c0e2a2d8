"""Detect licence notices anywhere in a text by Dice similarity to templates over word bigrams.

For a passage with ``p`` bigrams and a template with ``t``, of which ``c`` are shared, Dice is ``2c / (p + t)``. To
reach a threshold ``d``, a passage needs at least ``t d / (2 - d)`` shared bigrams and at most ``t (2 - d) / d`` in
total. These size bounds prune nearly all passage-template pairs before scoring. The templates are serialized in
the task closure, so the scan needs no shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.llm.documents import text_or_empty
from sproutcast.llm.hash_index import HashIndex
from sproutcast.llm.license_templates import (
    KINDS,
    LicenseTemplate,
    build_default_templates,
)
from sproutcast.llm.words import RaggedArray, hash_ngrams, hash_words, text_portions
from sproutcast.runtime.shipping import ship_library

_EPSILON = 1e-9
_NOTICES_SCHEMA = "array<struct<license: string, kind: string, dice: double, first_word: long, n_words: long>>"
_NOTICE_ARROW_TYPE = pa.struct(
    dict(
        license="string",
        kind="string",
        dice="double",
        first_word="int64",
        n_words="int64",
    )
)


class Notice(NamedTuple):
    license: str
    kind: str
    dice: float
    first_word: int
    n_words: int

    def overlaps(self, other: "Notice") -> bool:
        return -self.n_words < self.first_word - other.first_word < other.n_words


class LicenseMatcher:
    """Matches texts against an index of template bigrams at a fixed Dice threshold."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must lie in (0, 1]")
        words = hash_words([template.text for template in templates])
        self._templates = list(templates)
        self._min_dice = min_dice
        self._bigrams = [Counter(hash_ngrams(row, 2).tolist()) for row in words.rows()]
        if (
            not templates
            or not all(self._bigrams)
            or not {template.kind for template in templates} <= set(KINDS)
        ):
            raise ValueError(
                f"templates must be given, each with two words or more and a kind out of {KINDS}"
            )
        self._sizes = np.diff(words.bounds) - 1
        self._fewest = np.ceil(
            self._sizes * min_dice / (2 - min_dice) - _EPSILON
        ).astype(np.int64)
        self._most = np.floor(
            self._sizes * (2 - min_dice) / min_dice + _EPSILON
        ).astype(np.int64)
        self._index = HashIndex(
            np.array(
                [bigram for counts in self._bigrams for bigram in counts], np.uint64
            )
        )
        self._owners = np.repeat(
            np.arange(len(templates)), [len(counts) for counts in self._bigrams]
        )

    def find(self, texts: Sequence[str]) -> list[list[Notice]]:
        """Return each text's notices sorted by position, resolving overlaps by the highest evidence score."""
        results = [[] for _ in texts]
        for *_, row, notice in sorted(self._matches(hash_words(texts))):
            if not any(map(notice.overlaps, results[row])):
                results[row].append(notice)
        return [
            sorted(notices, key=lambda notice: notice.first_word) for notices in results
        ]

    def _matches(self, words: RaggedArray) -> Iterator[tuple[float, int, int, Notice]]:
        """Yield the best match per template and start position, prefixed with keys that sort the best first."""
        bigrams = hash_ngrams(words.values, 2)
        positions, entries = self._index.find(bigrams)
        order = np.argsort(self._owners[entries], kind="stable")
        positions = positions[order]
        template_ids = self._owners[entries[order]]
        rows = words.row_at(positions)
        window_ends = np.minimum(
            positions + self._most[template_ids], words.bounds[rows + 1] - 1
        )
        stops = np.searchsorted(
            template_ids * len(words.values) + positions,
            template_ids * len(words.values) + window_ends,
        )
        for start in np.flatnonzero(
            stops - np.arange(len(positions)) >= self._fewest[template_ids]
        ):
            hits = positions[start : stops[start]]
            template_id = template_ids[start]
            row = int(rows[start])
            dice, size = self._best_passage(
                template_id, (hits - hits[0] + 1).tolist(), bigrams[hits].tolist()
            )
            if dice >= self._min_dice - _EPSILON:
                license_id, kind, _ = self._templates[template_id]
                notice = Notice(
                    license_id, kind, dice, int(hits[0] - words.bounds[row]), size + 1
                )
                # The evidence score is matched minus unmatched bigrams. Ties go to the stricter licence.
                evidence = round((size + self._sizes[template_id]) * (1.5 * dice - 1))
                yield -evidence, -KINDS.index(kind), row, notice

    def _best_passage(
        self, template_id: int, sizes: list[int], bigrams: list[int]
    ) -> tuple[float, int]:
        """Return the Dice score and size of the best passage, given the candidates' ``sizes`` and final ``bigrams``."""
        unmatched = dict(self._bigrams[template_id])
        template_size = int(self._sizes[template_id])
        num_matched, best = 0, (0.0, 0)
        for size, bigram in zip(sizes, bigrams):
            if unmatched[bigram]:
                unmatched[bigram] -= 1
                num_matched += 1
                best = max(best, (2 * num_matched / (size + template_size), size))
        return best


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.9,
) -> DataFrame:
    """Return each row's ``doc_id``, ``notices``, and the ``license``, ``kind`` and ``dice`` of its strictest notice.

    Any span of words can match; case, punctuation and line breaks are ignored. Ties in strictness are broken by
    highest Dice score, then earliest position. If nothing matches, as for a null or empty text, ``notices`` is empty
    and the three summary columns are null. Duplicate rows get the same result, and empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    matcher = LicenseMatcher(
        build_default_templates() if templates is None else templates, min_dice
    )

    @F.arrow_udf(_NOTICES_SCHEMA)
    def find_notices(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                notices
                for texts in text_portions(column)
                for notices in matcher.find(texts)
            ],
            pa.list_(_NOTICE_ARROW_TYPE),
        )

    def add_sort_keys(notice: Column) -> Column:
        strictness = F.array_position(F.lit(list(KINDS)), notice.kind)
        return F.struct(
            strictness, notice.dice, -notice.first_word, notice.alias("notice")
        )

    scanned = docs.select("doc_id", find_notices(text_or_empty()).alias("notices"))
    strictest = F.array_max(F.transform("notices", add_sort_keys)).notice
    return scanned.select(
        "doc_id",
        *(strictest[name].alias(name) for name in ("license", "kind", "dice")),
        "notices",
    )
