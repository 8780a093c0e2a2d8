"""Run each corpus operator with its production settings on a directory containing one ``NAME.parquet`` per table.

Queries that can be expressed in plain SQL have a DuckDB reference statement, and tests check that the results match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.llm.decontamination import flag_contaminated
from sproutcast.llm.exact_dedup import find_exact_duplicates
from sproutcast.llm.language_id import LanguageModel, identify_languages
from sproutcast.llm.license_scan import scan_licenses
from sproutcast.llm.line_dedup import remove_repeated_lines
from sproutcast.llm.near_dedup import NearDedupOptions
from sproutcast.llm.packing import pack_sequences
from sproutcast.llm.span_dedup import remove_repeated_spans
from sproutcast.llm.tokens import Vocabulary, tokenize_and_chunk
from sproutcast.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, url_path
from sproutcast.llm.warc import build_page_inventory, read_warc, write_warc
from sproutcast.runtime.scratch import scratch_folder
from sproutcast.sources.tables import load_table, load_tables

SEQUENCE_LENGTH = 4096
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1)

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(docs, VOCABULARY, SEQUENCE_LENGTH)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into as few 4,096-token sequences as possible and return their positions."""
    return packing_manifest(load_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation.

    A page's path, such as ``/en/42.html``, contains its document id. If that document has labels, the page counts as a
    labelled outcome for its host: bad if the document is toxic or low quality.
    """
    pages, labels = load_tables(spark, data_dir, "pages", "labels")
    url_doc_id = F.regexp_extract(
        url_path(F.col("url")), "^/[^/]*/([0-9]+)", 1
    ).try_cast("long")
    doc_outcomes = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 0 OR toxic = 1) AS bad")
    )
    return classify_urls(
        pages,
        pages.select("url", url_doc_id.alias("doc_id")).join(doc_outcomes, "doc_id"),
        URL_RULES,
    )


# The verdict is null when no rule matches and the decision falls back to host reputation.
URL_RULE_VERDICTS_SQL = f"""
    WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
    located AS (
        SELECT row_number() OVER () AS row_no, page_id,
            if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
            regexp_extract(rest, '^[^/?#]*') AS authority,
            translate(authority, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(rest[length(authority) + 1:], '^[^?#]*') AS path
        FROM pages)
    SELECT page_id, page.host, page.path, rules.host || rules.path AS rule, verdict
    FROM located page LEFT JOIN rules
        ON (page.host = rules.host OR ends_with(page.host, '.' || rules.host)) AND starts_with(page.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte spans and return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_spans(
        load_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are within one character edit of an earlier line in the corpus."""
    return remove_repeated_lines(
        load_table(spark, data_dir, "documents"), max_edits=1
    ).drop("removed_lines")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the most restrictive one."""
    scan_results = scan_licenses(load_table(spark, data_dir, "documents"))
    licenses_expr = (
        "array_join(array_sort(array_distinct(notices.license)), ' ') AS licenses"
    )
    return scan_results.selectExpr(
        "doc_id", "license", "kind", "dice", "size(notices) AS n_notices", licenses_expr
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 over five-word shingles."""
    return NearDedupOptions(threshold=0.8, shingle_size=5).classes(
        load_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items with up to 20% of their words edited, and report the first item."""
    return flag_contaminated(
        *load_tables(spark, data_dir, "documents", "benchmark")
    ).selectExpr(
        "doc_id",
        "contaminated",
        "size(item_ids) AS n_items",
        "get(item_ids, 0) AS first_item",
        "fewest_edits",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the one to keep in each group."""
    return find_exact_duplicates(load_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(folded) AS text_sha256
    FROM (
        SELECT doc_id,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM documents)
    WINDOW equal AS (PARTITION BY folded)
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads of 1,000 bytes or more, and read them back."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(load_table(spark, data_dir, "pages"), warc_dir, revisit_bytes=1000)
    return build_page_inventory(read_warc(spark, warc_dir))


WARC_ROUND_TRIP_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS original,
            strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS revisits
        FROM pages)
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training based on a checksum of the id."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(docs, LanguageModel.fit(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


QUERIES = {
    query.__name__: query
    for query in (
        *(
            warc_round_trip,
            url_verdicts,
            predicted_languages,
            license_notices,
            exact_duplicates,
        ),
        *(
            near_duplicates,
            deduplicated_lines,
            repeated_spans,
            benchmark_contamination,
            packed_sequences,
        ),
    )
}
