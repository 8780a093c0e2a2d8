"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts in the middle of an archive cannot distinguish a record from a payload that looks like one, such as
a nested archive. The reader therefore verifies the chain of record boundaries first:

1. Tasks scan their splits for the format's magic bytes, and emit the offsets of each candidate and its successor.
2. Valid records are those reachable from the start of the file. Pointer jumping finds them, first within each split
   and then across splits, in a number of iterations that is logarithmic in the file's split count.
3. Tasks read the records in their splits, starting from the verified entry offsets.

Tasks open the files through ``pyarrow.fs``: folders may be on a shared mount, HDFS, S3, GCS or Azure storage.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sproutcast.llm.staging import materialize, get_shuffle_partitions
from sproutcast.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    encode_record,
    read_record_at,
)
from sproutcast.relational.lookups import LookupTable, join_lookups
from sproutcast.runtime import files
from sproutcast.runtime.shipping import ship_library

PAGE_ID_FIELD = "WARC-Page-ID"

# The standard profile for revisit records that omit an already archived payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_URI_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 20

_RECORD_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Hadoop-style path to a file system and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _open_buffered(path: str) -> BinaryIO:
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES)


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    compressed: bool = True,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new or empty folder, one file per task.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``revisit_bytes`` are
    deduplicated: the row with the largest ``page_id`` becomes a response and the others become revisits of it. Null ids
    sort lowest, and rows that tie for the largest id are all responses. A null id or URL is omitted from the header.
    Whitespace and control characters in a URL are percent-encoded. Files are renamed into place only once complete, so
    task retries do not create duplicates.
    """
    spark = pages.sparkSession
    ship_library(spark)
    folder = files.make_folder(spark, folder)
    if files.count_glob_matches(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("content", F.sha2("payload", 256))
    by_hash = df.where(F.length("payload") >= revisit_bytes).groupBy("content")
    duplicates = (
        by_hash.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    originals = LookupTable.stored(materialize(duplicates, "repeated-payloads"))
    df = join_lookups(
        df,
        [originals.lookup({"content": F.col("content")}, {"original": "original"})],
        ["page_id"],
    )

    stamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    written_paths = df.mapInArrow(
        partial(_write_file, folder, compressed, stamp), "path string"
    )
    written_paths.write.format("noop").save(mode="append")


def _make_record_id(page_id: int | None, content_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {content_hash}').urn}>"


def _encode_page_record(page: dict, compressed: bool, stamp: str) -> bytes:
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"]),
        "WARC-Date": stamp,
        "WARC-Target-URI": page["url"]
        and _UNSAFE_URI_PATTERN.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(page['payload']).hexdigest()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original"], page["content"]) if is_revisit else None
        ),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
        compressed,
    )


def _write_file(
    folder: str, compressed: bool, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    context, (fs, output_dir) = TaskContext.get(), _resolve_filesystem(folder)
    filename = f"part-{context.partitionId():05d}.warc" + ".gz" * compressed
    temp_path = f"{output_dir}/_{filename}.{context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                file.write(_encode_page_record(page, compressed, stamp))
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"]})


def read_warc(spark: SparkSession, path: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Read all WARC records, uncompressed or individually gzipped, from a file, folder or glob pattern.

    Returns the file's ``path``, the record's ``offset``, ``record_type``, ``record_id`` and ``url``, all its header
    ``fields`` keyed by lowercase name, and its ``payload``. Empty files and folders produce no rows. A truncated or
    malformed record raises an error that reports the path and byte offset.
    """
    ship_library(spark)
    archives = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", "length AS size")
        .where("size > 0")
    )
    archives = materialize(archives, "archives")
    max_file_size = archives.agg(F.max("size")).first()[0] or 1
    num_partitions = get_shuffle_partitions(archives)

    splits = archives.selectExpr(
        "*", f"explode(sequence(0, size - 1, {split_bytes})) AS first"
    )
    candidates = splits.repartition(num_partitions, "path", "first").mapInArrow(
        partial(_find_candidates, split_bytes),
        "path string, offset long, successor long, exit long",
    )
    entries = _find_split_entry_offsets(
        archives,
        materialize(candidates, "warc-candidates"),
        (max_file_size - 1) // split_bytes,
    )
    read_fn = partial(_read_records, split_bytes)
    return entries.repartition(num_partitions, "path", "offset").mapInArrow(
        read_fn, from_arrow_schema(pa.schema(_RECORD_ARROW_TYPE))
    )


def _find_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate records with their ``successor`` and ``exit`` (where the chain leaves the split)."""
    magic_patterns = [
        re.compile(re.escape(magic)) for magic in (PLAIN_MAGIC, GZIP_MAGIC)
    ]
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_buffered(split["path"]) as file:
            file.seek(split["first"])
            data = file.read(split_bytes + len(PLAIN_MAGIC))
            positions = sorted(
                match.start()
                for pattern in magic_patterns
                for match in pattern.finditer(data)
            )
            starts = (split["first"] + pos for pos in positions if pos < split_bytes)
            links = [
                (start, record.end)
                for start in starts
                if (record := read_record_at(file, start, split["size"], False))
            ]
        if links:
            offsets, successors = np.array(links).T.copy()
            columns = {
                "offset": offsets,
                "successor": successors,
                "exit": successors[_find_chain_ends(offsets, successors)],
            }
            yield pa.record_batch(
                {"path": pa.repeat(split["path"], len(links))} | columns
            )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of the last candidate in each candidate's chain, using pointer jumping."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers


def _find_split_entry_offsets(
    archives: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Return the offset of the first valid record in each split of each file.

    Only the start of a file and the candidates' exit offsets can be entry points. After ``n`` iterations, all offsets
    fewer than ``2^n`` hops from the start have been reached, and every pointer spans ``2^n`` hops.
    """
    reachable = archives.selectExpr("path", "0L AS offset")
    possible_entries = reachable.union(candidates.select("path", "exit").distinct())
    pointers = candidates.join(
        possible_entries, ["path", "offset"], "left_semi"
    ).selectExpr("path", "offset", "exit AS target")
    for _ in range(max_hops.bit_length()):
        pointers = materialize(pointers, "warc-jumps")
        targets = pointers.join(reachable, ["path", "offset"], "left_semi").select(
            "path", "target"
        )
        reachable = materialize(reachable.union(targets), "warc-entries")
        first_hop = pointers.toDF("path", "offset", "via")
        second_hop = pointers.toDF("path", "via", "target")
        pointers = first_hop.join(second_hop, ["path", "via"]).drop("via")
    return reachable.join(archives, "path").where("offset < size")


def _read_records(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = entry["path"]
        offset = entry["offset"]
        file_size = entry["size"]
        split_end = min(offset - offset % split_bytes + split_bytes, file_size)
        rows = []
        buffered_bytes = 0
        with _open_buffered(path) as file:
            while offset < split_end:
                if not (record := read_record_at(file, offset, file_size)):
                    raise ValueError(
                        f"{path} has no complete WARC record at byte {offset}"
                    )
                header_values = map(
                    record.fields.get,
                    ("warc-type", "warc-record-id", "warc-target-uri"),
                )
                rows.append(
                    (path, offset, *header_values, record.fields, record.payload())
                )
                offset, buffered_bytes = record.end, buffered_bytes + len(record.block)
                if offset >= split_end or buffered_bytes >= 4 * _BUFFER_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, _RECORD_ARROW_TYPE)
                    )
                    rows, buffered_bytes = [], 0


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Summarize each response and revisit written by ``write_warc``: ``page_id``, the ``payload_bytes`` and SHA-1
    ``payload_digest`` of the payload as read, ``record_type``, and for a revisit the page it ``refers_to``.

    A revisit takes its payload size and digest from the response it references, or nulls if that response is missing.
    """
    summary_cols = ["page_id", "payload_bytes", "payload_digest"]
    summaries = records.where("record_type IN ('response', 'revisit')").selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "coalesce(fields['warc-refers-to'], record_id) AS holder",
    )
    summaries = materialize(summaries, "warc-inventory")
    responses, revisits = (
        summaries.where(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    referenced = responses.join(
        revisits.select("holder").distinct(), "holder", "left_semi"
    ).distinct()
    value_cols = dict(zip(["refers_to", *summary_cols[1:]], summary_cols))
    lookup = LookupTable.stored(materialize(referenced, "revisited")).lookup(
        {"holder": F.col("holder")}, value_cols
    )
    resolved = join_lookups(revisits.drop(*summary_cols[1:]), [lookup], ["page_id"])
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        *summary_cols, "record_type", "refers_to"
    )
