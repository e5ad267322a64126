"""Test WARC round trips, the on-disk format and deliberately corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import tracemalloc

import pytest
from pyspark.errors import PythonException

from tests.llm.support import sort_rows, read_table_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardhouse.llm import queries, warc
from wardhouse.llm.corpus import SCHEMAS

RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://a.test/ x\r\nWARC-Type: revisit",
        "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n",
    ),
    (5, "http://a.test/李", "李𝒜\x00" * 40_000),
    (4, "http://a.test/copy", "李𝒜\x00" * 40_000),
    (6, "http://a.test/exact", "x" * 2000),
    (7, f"data:,{'x' * 2_000_000}", "long url"),
    (None, "http://a.test/nameless", "nameless"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        min_id = min(
            other_id for other_id, other_payload in payloads if other_payload == payload
        )
        type_and_reference = (
            ("response", None) if min_id == page_id else ("revisit", min_id)
        )
        yield page_id, len(payload), digest(payload), *type_and_reference


def create_records_df(spark, rows, **options):
    return warc.build_page_records(
        with_conflicting_columns(create_df(spark, SCHEMAS["pages"], rows)), **options
    )


def build_raw_record(record_id, block, *fields):
    header_lines = [
        "WARC/1.0",
        f"warc-record-id: {record_id}",
        f"content-length: {len(block)}",
        *fields,
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives") / "a b%41"
    chunks_df = create_records_df(spark, PAGES * 2, chunk_bytes=1000)
    return (
        folder,
        warc.write_archives(chunks_df, str(folder), archive_bytes=700).collect(),
    )


def test_sample_page_records_match_reference(spark, sample_folder):
    expected = expected_records(
        read_table_rows(sample_folder, "pages", "page_id", "url", "html")
    )
    assert collect_sorted_rows(
        queries.archived_pages(spark, sample_folder), *RECORD_COLUMNS
    ) == sort_rows(expected)


def test_edge_case_and_duplicate_pages_are_stored_once(spark, written):
    records_df = warc.list_records(warc.read_archives(spark, str(written[0])))
    assert collect_sorted_rows(records_df, *RECORD_COLUMNS) == sort_rows(
        expected_records(PAGES)
    )


def test_chunks_include_cumulative_payload_digest(spark, written):
    chunks_df = warc.read_archives(spark, str(written[0]), chunk_bytes=70_001)
    assert chunks_df.filter("problem IS NOT NULL").isEmpty()
    page_chunks = (
        chunks_df.filter(warc.warc_field("Page-ID") == "4").sort("chunk_no").collect()
    )
    payload = b""
    for i, chunk in enumerate(page_chunks):
        payload += chunk.payload
        assert (chunk.chunk_no, chunk.is_last) == (i, i == 4)
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            digest(payload),
        )
    assert payload.decode() == PAGES[4][2]


def test_index_offsets_locate_independently_readable_records(written):
    folder, index = written
    assert len(index) == len(PAGES)
    assert 1 < len(list(folder.iterdir())) == len({entry.archive for entry in index})
    for record_id, archive, offset, length in index:
        record = gzip.decompress(
            (folder / archive).read_bytes()[offset : offset + length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Record-ID"]) == ("WARC/1.1", record_id)
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        payload = block[:-4].partition(b"\r\n\r\n")[2]
        if fields["WARC-Type"] == "response":
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        else:
            assert not payload and fields["WARC-Refers-To"] in {
                entry.record_id for entry in index
            }


def test_read_write_round_trip_preserves_records(spark, written, tmp_path):
    warc.write_archives(warc.read_archives(spark, str(written[0]), 333), str(tmp_path))
    before_df, after_df = (
        warc.read_archives(spark, str(path)) for path in (written[0], tmp_path)
    )
    assert collect_sorted_rows(after_df.drop("archive")) == collect_sorted_rows(
        before_df.drop("archive")
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(before_df, str(tmp_path))


def test_large_duplicate_groups_respect_min_revisit_bytes(spark, as_if_large, tmp_path):
    rows = [(n, None, "four" if n % 3 else "two") for n in range(300)]
    warc.write_archives(
        create_records_df(spark, rows, min_revisit_bytes=4), str(tmp_path)
    )
    records_df = warc.list_records(warc.read_archives(spark, str(tmp_path)))
    expected = [(n, 1 if n % 3 and n > 1 else None) for n in range(300)]
    assert collect_sorted_rows(records_df, "page_id", "refers_to") == expected


@pytest.mark.parametrize(
    "missing, complaint", [(0, "lacks chunk 0"), (1, "declared length")]
)
def test_write_rejects_record_with_missing_chunk(spark, tmp_path, missing, complaint):
    chunks_df = create_records_df(spark, PAGES[5:6], chunk_bytes=1000).filter(
        f"chunk_no != {missing}"
    )
    with pytest.raises(PythonException, match=complaint):
        warc.write_archives(chunks_df, str(tmp_path))
    assert not list(tmp_path.glob("*.gz"))


def test_reads_external_archives_and_flags_corruption(spark, tmp_path):
    valid_record = build_raw_record("a", b"text")
    bad_digest_record = build_raw_record("b", b"x", "WARC-Payload-Digest: sha1:AA")
    (tmp_path / "1.warc").write_bytes(
        valid_record + bad_digest_record + build_raw_record("c", b"cut short")[:-8]
    )
    (tmp_path / "2.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-20]
    )
    (tmp_path / "3.warc").write_bytes(b"not an archive")
    chunks_df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        chunks_df, "archive", "record_id", "payload", "left(problem, 7)"
    ) == [
        ("1.warc", None, None, "damaged"),
        ("1.warc", "a", b"text", None),
        ("1.warc", "b", b"x", "payload"),
        ("2.warc.gz", None, None, "damaged"),
        ("2.warc.gz", "a", b"text", None),
        ("3.warc", None, None, "damaged"),
    ]
    assert collect_sorted_rows(
        warc.list_records(chunks_df), "problem"
    ) == collect_sorted_rows(chunks_df, "problem")


def test_reads_large_record_with_bounded_memory(tmp_path):
    payload = random.Random(0).randbytes(1 << 20) * 40
    (tmp_path / "large.warc.gz").write_bytes(
        gzip.compress(build_raw_record("a", payload), 1)
    )
    tracemalloc.start()
    chunks = warc._read_partition(
        tmp_path.as_uri(), 1 << 18, [{"archive": "large.warc.gz"}]
    )
    digests = [chunk["digest_so_far"] for chunk in chunks]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (len(digests), digests[-1]) == (160, digest(payload))
    assert peak_bytes < len(payload) / 10


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_archives(create_records_df(spark, []), str(tmp_path)).isEmpty()
    assert warc.list_records(warc.read_archives(spark, str(tmp_path))).isEmpty()
