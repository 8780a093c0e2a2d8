"""Document table schema shared by all corpus operators, and helpers for filtering rows by document key.

A document table has an integer ``doc_id`` and a ``text`` column. Both are nullable, ids need not be unique, and
other columns may have any name: operators read only these two, and filters pass the rest through unchanged.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutcast.functions.names import named

# Composite key that identifies documents even when ids are null or duplicated. Null ids sort last.
DOC_KEY = ["id_key", "text_key"]
DOC_KEY_SCHEMA = "id_key long, text_key long"

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("id_key"),
        F.xxhash64(text_or_empty(), doc_id.isNull()).alias("text_key"),
    ]


def key_documents(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns, ``doc_id`` and ``text`` (empty if null) for every row."""
    return docs.select(
        *_key_columns(),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text")
    )


def wrap_rows_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so that ``columns`` can be added without name collisions."""
    return docs.select(F.struct(*map(named, docs.columns)).alias("row"), *columns)


def keep_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``DOC_KEY`` in ``keys``, breaking ties deterministically by content hash."""
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("content"))
    non_text_cols = [
        named(name).cast("string") for name in docs.columns if name != "text"
    ]
    rows = wrap_rows_in_struct(
        docs,
        *_key_columns(),
        F.xxhash64(F.isnull("text"), *non_text_cols).alias("content")
    )
    return (
        rows.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .join(keys, DOC_KEY, "left_semi")
        .select("row.*")
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``keys``."""
    return (
        wrap_rows_in_struct(docs, *_key_columns())
        .join(keys, DOC_KEY, "left_anti")
        .select("row.*")
    )
