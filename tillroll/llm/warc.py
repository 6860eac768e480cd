"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

Records are grouped into frames, which compress far better than individual records, and each bundle
ends with a seek table. An archive is a directory of ``bundles/*.warc.zst`` and a Parquet ``index``
that maps each record ID to its bundle, frame, and offset within that frame. Only bundles listed in
the index belong to the archive; a failed task may leave orphaned bundles behind.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    nullif,
    sha1,
    unhex,
)

from tillroll.llm.packing import (
    Batches,
    chunk_by_size,
    create_output_dir,
    map_to_rows,
    make_part_filename,
    iter_rows,
)
from tillroll.llm.seekable import SeekableReader, SeekableWriter
from tillroll.llm.side_tables import lookup_join_wide_rows
from tillroll.llm.texts import text_or_empty
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import qualify_path
from tillroll.sources.scratch import store
from tillroll.sources.task_files import new_file, open_file

_INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset bigint"
)
_RECORDS_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 * 2**10,
    bundle_bytes: int = 2**31,
    level: int = 3,
) -> None:
    """Write a record for each ``(page_id, url, html)`` row to a new directory at ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID gets a response record and the others get revisit records. Rows tied for the largest ID are
    all responses, and null IDs sort lowest. Null HTML becomes an empty payload, a missing URL
    becomes ``about:blank``, and invalid URI characters are percent-encoded. Record IDs are derived
    from the page ID and payload. Frame and bundle sizes are in uncompressed bytes. Empty input
    produces an archive with no bundles.
    """
    folder = create_output_dir(pages.sparkSession, path)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        unhex(sha1(payload)).alias("digest"),
        length(payload).alias("n_bytes"),
        payload.alias("payload"),
    )
    dedup_keys = ["digest", "n_bytes"]
    groups = hashed_pages.where(col("n_bytes") >= min_revisit_bytes).groupBy(dedup_keys)
    payload_stats = groups.agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    originals = store(payload_stats.where(col("n") > 1).drop("n"))

    joined = lookup_join_wide_rows(hashed_pages, originals, dedup_keys, "left")
    records = joined.select(*hashed_pages.columns, nullif("original", "page_id"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles, folder, date, frame_bytes, bundle_bytes, level
    )
    map_to_rows(records, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    originals.discard()


def read_archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(record_id, page_id, bundle, frame, offset)`` for every record."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records using the bundles' seek tables. A corrupt bundle fails the job.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full payload. A revisit has
    a null ``payload`` and references its response in ``refers_to`` and ``refers_to_record``.
    """
    bundles = read_archive_index(spark, path).select("bundle").distinct()
    read_partition = partial(_read_bundles, qualify_path(spark, path))
    return map_to_rows(
        bundles.repartition(get_shuffle_partitions(spark)),
        read_partition,
        _RECORDS_SCHEMA,
    )


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only their frames. Output is as in ``read_archive``."""
    spark = record_ids.sparkSession
    locations = read_archive_index(spark, path).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    frames = locations.groupBy("bundle", "frame").agg(collect_list("offset"))
    read_partition = partial(_read_records_at_offsets, qualify_path(spark, path))
    return map_to_rows(
        frames.sortWithinPartitions("bundle", "frame"), read_partition, _RECORDS_SCHEMA
    )


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
    batches: Batches,
) -> Iterator[tuple]:
    def record_size(record: tuple) -> int:
        return len(record[-1])

    records = (_build_record(date, *row) for row in iter_rows(batches))
    for bundle_index, bundle_records in enumerate(
        chunk_by_size(records, bundle_bytes, record_size)
    ):
        bundle = make_part_filename(bundle_index, "warc.zst")
        with new_file(f"{folder}/bundles/{bundle}") as file:
            writer = SeekableWriter(file, level)
            for frame_records in map(
                list, chunk_by_size(bundle_records, frame_bytes, record_size)
            ):
                frame_index, offset = (
                    writer.add(b"".join(content for *_, content in frame_records)),
                    0,
                )
                for record_id, page_id, content in frame_records:
                    yield record_id, page_id, bundle, frame_index, offset
                    offset += len(content)
            writer.finish()


def _read_bundles(folder: str, batches: Batches) -> Iterator[tuple]:
    for (bundle,) in iter_rows(batches):
        with open_file(f"{folder}/bundles/{bundle}") as file:
            reader = SeekableReader(file)
            for frame in map(reader.frame, range(reader.n_frames)):
                offset = 0
                while offset < len(frame):
                    record, offset = _parse_record(frame, offset)
                    yield record


def _read_records_at_offsets(folder: str, batches: Batches) -> Iterator[tuple]:
    for bundle, frames in groupby(iter_rows(batches), itemgetter(0)):
        with open_file(f"{folder}/bundles/{bundle}") as file:
            reader = SeekableReader(file)
            for _, frame_index, offsets in frames:
                frame = reader.frame(frame_index)
                yield from (_parse_record(frame, offset)[0] for offset in offsets)


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}').urn}>"


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    digest: bytes,
    n_bytes: int,
    payload: bytes,
    original_page_id: int | None,
) -> tuple[str, int | None, bytes]:
    """Serialize a page as a WARC record and return its record ID, page ID and bytes."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": n_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if original_page_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or _PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original_page_id, digest)
        fields["Refers-To-Page-ID"] = original_page_id
    return (
        fields["WARC-Record-ID"],
        page_id,
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE,
    )


def _parse_record(frame: bytes, offset: int) -> tuple[tuple, int]:
    """Return the record at ``offset`` as a ``_RECORDS_SCHEMA`` row, and the next record's offset."""
    fields, block_start = _parse_header(frame, offset)
    http_headers, payload_start = _parse_header(frame, block_start)
    block_end = block_start + int(fields["Content-Length"])
    if fields["WARC-Type"] == "response":
        payload = frame[payload_start:block_end]
        n_bytes = len(payload)
        digest = hashlib.sha1(payload).digest()
    else:
        payload = None
        n_bytes = int(http_headers["Content-Length"])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    page_id, original_page_id = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    metadata = (
        fields["WARC-Record-ID"],
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
    )
    row = (
        *metadata,
        original_page_id,
        fields.get("WARC-Refers-To"),
        n_bytes,
        digest.hex(),
        payload,
    )
    return row, block_end + len(_BLANK_LINE)


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(frame: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = frame.index(_BLANK_LINE, offset)
    lines = frame[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
