import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from sproutcast.llm.warc import build_page_inventory, read_warc, write_warc
from sproutcast.llm.warc_format import encode_record
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_same_rows, table

# All pages and archives, including the corrupt ones, are synthetic.


def make_resource_record(uri: str, block: bytes) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Target-URI": uri}, block, compressed=False
    )


def stored(record: bytes) -> bytes:
    """Wrap a record in an uncompressed gzip member so its content, including any magic bytes, appears verbatim."""
    return gzip.compress(record, compresslevel=0)


@pytest.mark.parametrize("compressed", [True, False])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, compressed):
    large = "\xe9" * 500
    small = "x" * 999
    nested = make_resource_record("inner", b"inner").decode() * 30
    cases = [(1, large, 30), (30, large, None), (30, large, None), (None, large, 30)]
    cases += [(4, small, None), (5, small, None), (6, None, None), (7, "", None)]
    cases += [(8, nested, 9), (9, nested, None), (None, random_text(1, 200_000), None)]
    urls = {1: None, 4: "http://a.test/\r\nWARC-Type: forged", 5: "http://a.test/\xe9"}
    rows = [(page_id, urls.get(page_id, ""), html) for page_id, html, _ in cases]
    pages = table(spark, "page_id long, url string, html string", rows)
    output_dir = tmp_path / "with space"
    write_warc(with_conflicting_columns(pages), str(output_dir), compressed=compressed)

    records = read_warc(spark, str(output_dir))
    expected = []
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_same_rows(build_page_inventory(records), expected)
    assert {row.url for row in records.collect()} == {
        None,
        "",
        "http://a.test/%0D%0AWARC-Type:%20forged",
        urls[5],
    }
    content = b"".join(file.read_bytes() for file in output_dir.iterdir())
    assert (gzip.decompress(content) if compressed else content).count(
        large.encode()
    ) == 2
    with pytest.raises(FileExistsError):
        write_warc(pages, str(output_dir))


@pytest.mark.parametrize("split_bytes", [150, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = []
    fragments = [
        b"WARC/1.1\r\n\x1f\x8b\x08" * 9,
        b"WARC/1.0\r\nContent-Length: 99999\r\n\r\n",
    ]
    for file_name, encode in (("plain.warc", bytes), ("members.warc.gz", stored)):
        embedded = encode(make_resource_record("inner", b"text")) * 4
        # The last embedded record ends at the same offset as its enclosing record, so a real record follows it.
        blocks = [b"", embedded, *fragments, embedded[:-4], b"end"]
        content = b""
        for block in blocks:
            expected.append((file_name, len(content), block))
            content += encode(make_resource_record(file_name, block))
        (tmp_path / file_name).write_bytes(content)
    (tmp_path / "empty.warc").touch()
    assert_same_rows(
        read_warc(spark, str(tmp_path), split_bytes).select("url", "offset", "payload"),
        expected,
    )


def test_raises_on_truncated_record(spark, tmp_path):
    record = make_resource_record("page", b"text")
    (tmp_path / "cut.warc").write_bytes(record * 2 + record[:-1])
    with pytest.raises(
        PythonException,
        match=f"cut.warc has no complete WARC record at byte {2 * len(record)}",
    ):
        read_warc(spark, str(tmp_path), split_bytes=100).collect()
