"""Small synthetic corpora for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_RNG = random.Random(0)
_LETTERS = string.ascii_lowercase + "\xe9\xf1\xfc"
VOCABULARY = sorted(
    {"".join(_RNG.choices(_LETTERS, k=_RNG.randint(2, 8))) for _ in range(3000)}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id_key",
    "text_key",
    "key",
    "bucket",
    "node",
    "line",
    "count",
    "guess",
    "host",
    "content",
    "a.`b`",
)


def random_text(seed: object, n_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text`` with out-of-vocabulary words."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").casefold())


def edge_case_rows(long_words: int = 30_000) -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, wordless and very long texts, null and duplicate ids, and duplicate rows.

    Ids start at 9000.
    """
    return [
        (9000, None),
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (9004, "12 + 3 = ?!"),
        (9005, "x"),
        (9006, random_text("twice", 60)),
        (9006, random_text("twice", 60)),
        (9007, random_text("one version", 60)),
        (9007, random_text("another version", 60)),
        (None, random_text("without id", 60)),
        (None, None),
        (9008, "\N{GRINNING FACE} \0 \r\n" + random_text("controls", 10)),
        (9009, random_text("long", long_words)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, with extra columns to test for name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def edit_distances(pattern, text, anywhere: bool = False) -> list[int]:
    """Return the last row of the Levenshtein matrix.

    Each entry is the distance to a prefix of ``text`` or, with ``anywhere``, to the closest substring ending there.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
