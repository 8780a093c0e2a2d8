"""Split off the few rows of a large table that need a shuffle, without shuffling the rest.

The wanted keys are stored in a Bloom filter: a table of 64-bit words, small enough to broadcast. It has no false
negatives but some false positives, so the rows that pass still need an exact check.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.runtime.scratch import checkpoint

KEY_HASH = "_key_hash"

# This load factor keeps the false positive rate under 1%. At MAX_WORDS the filter stops growing and the rate rises.
KEYS_PER_WORD = 4
MAX_WORDS = 2**20

# The low 18 bits of a hash select three bits within a word, and the remaining bits select the word.
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned({KEY_HASH}, {shift}) & 63))"
    for shift in (0, 6, 12)
)


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias(KEY_HASH)


def split_by_keys(
    rows: DataFrame, keys: Sequence[str], wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key_hash`` may be in ``wanted`` and the rest. Scans ``wanted`` twice."""
    n_words = min(max(math.ceil(wanted.count() / KEYS_PER_WORD), 1), MAX_WORDS)
    word_index = F.expr(f"shiftrightunsigned({KEY_HASH}, 18) % {n_words}")
    bloom_df = checkpoint(
        wanted.groupBy(word_index.alias("_word")).agg(
            F.expr(f"bit_or({_BITS}) AS _bits")
        )
    )
    joined_df = rows.select("*", key_hash(keys)).join(
        F.broadcast(bloom_df), word_index == F.col("_word"), "left"
    )
    might_match = F.expr(f"(({_BITS}) & ~coalesce(_bits, 0L)) = 0")
    temp_cols = (KEY_HASH, "_word", "_bits")
    return joined_df.where(might_match).drop(*temp_cols), joined_df.where(
        ~might_match
    ).drop(*temp_cols)
