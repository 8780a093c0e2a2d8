"""Content fingerprints that let a rerun detect input it has already processed."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutcast.functions.names import named


def fingerprint(rows: DataFrame, *context: object, distinct: bool = False) -> str:
    """Return an order-independent hash of the rows, combined with any ``context``. ``distinct`` ignores duplicates.

    Row hashes are summed as decimals to avoid overflow, so duplicate rows cannot cancel each other out.
    """
    columns = list(map(named, rows.columns))
    hash_df = rows.select(F.xxhash64(*columns, *map(F.isnull, columns)).alias("hash"))
    totals = (
        (hash_df.distinct() if distinct else hash_df)
        .selectExpr("count(*)", "sum(hash::decimal(28, 0))")
        .first()
    )
    return hashlib.sha256(repr((*totals, *context)).encode()).hexdigest()[:24]
