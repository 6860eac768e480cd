"""Tests for WARC bundle round trips, the file format and single-record lookups."""

from __future__ import annotations

import io
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    frame,
    generate_prose,
    run_reference_sql,
    with_conflicting_columns,
)
from tillroll.llm.jobs import archived_pages
from tillroll.llm.seekable import SeekableReader, SeekableWriter
from tillroll.llm.warc import (
    read_archive_index,
    fetch_records,
    read_archive,
    write_archive,
)
from tillroll.operators.skew import BROADCAST_SETTING

# Every third page has the same long payload.
PAGES = [
    (n, f"https://example.org/{n}", generate_prose(n % 3 and n, 200)) for n in range(60)
]


@pytest.fixture(params=["broadcast", "shuffled"])
def archive(request, spark, configure, tmp_path) -> str:
    if request.param == "shuffled":
        configure(BROADCAST_SETTING, 0)
    pages_df = with_conflicting_columns(frame(spark, PAGES, "pages"))
    path = str(tmp_path / "archive")
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    write_archive(
        pages_df, path, captured_at=captured_at, frame_bytes=5000, bundle_bytes=20_000
    )
    return path


def test_archived_pages_match_reference_sql(spark, any_corpus):
    assert_same_table(
        archived_pages(spark, any_corpus),
        run_reference_sql("archived_pages", any_corpus),
    )


def test_payloads_round_trip_and_revisits_resolve_to_original_record(spark, archive):
    records_df = read_archive(spark, archive)
    revisit_ids = {n for n in range(57) if n % 3 == 0}
    assert_same_rows(
        records_df.select("page_id", "url", "payload", "refers_to"),
        [
            (n, url, None, 57) if n in revisit_ids else (n, url, html.encode(), None)
            for n, url, html in PAGES
        ],
    )
    fetched_df = fetch_records(
        records_df.selectExpr("refers_to_record AS record_id"), archive
    )
    assert_same_rows(
        fetched_df.select("page_id", "payload"), [(57, PAGES[0][2].encode())]
    )


def test_bundles_are_valid_warc_and_index_offsets_locate_records(
    spark, archive, tmp_path
):
    index = read_archive_index(spark, archive).collect()
    assert (
        max(entry.frame for entry in index) > 0
        and max(entry.offset for entry in index) > 0
    )
    for path in (tmp_path / "archive" / "bundles").iterdir():
        entries = [entry for entry in index if entry.bundle == path.name]
        stream = io.BytesIO(path.read_bytes())
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(stream, read_across_frames=True)
            .read()
        )
        assert (
            decompressed.count(b"WARC-Date: 2025-01-02T03:04:05Z\r\n")
            == len(entries)
            > 0
        )
        reader = SeekableReader(pa.BufferReader(path.read_bytes()))
        for entry in entries:
            version, _, id_header, *_ = reader.frame(entry.frame)[entry.offset :].split(
                b"\r\n"
            )
            assert version == b"WARC/1.1"
            assert id_header.decode() == f"WARC-Record-ID: {entry.record_id}"


def test_seek_table_has_standard_layout_and_detects_corruption():
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, 3)
    assert [writer.add(b"first"), writer.add(b"second")] == [0, 1]
    writer.finish()
    content = sink.getvalue().to_pybytes()
    assert struct.unpack("<IBI", content[-9:]) == (2, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", content[-41:-33]) == (0x184D2A5E, 33)

    # Simulate corruption in the first frame.
    corrupt_reader = SeekableReader(
        pa.BufferReader(content.replace(b"first", b"worst"))
    )
    assert corrupt_reader.frame(1) == b"second"
    with pytest.raises(ValueError, match="damaged"):
        corrupt_reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))
