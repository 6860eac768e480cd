"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

A single document is too short to compress well, and one stream of many documents does not allow
random access. A dictionary trained on id arrays gives small frames that decompress independently.

A store is a directory containing:

* ``dictionary``: the Zstandard dictionary;
* ``shards/*.ids.zst``: a skippable frame with the dictionary's SHA-256, then one frame of
  little-endian ids per document, in ascending ``doc_id`` (readable with ``zstd -d -D dictionary``);
* ``index``: Parquet with each document's shard, byte range, and global token offset ``start``;
* ``manifest.json``: id type, end id and hashes, written last.

Only shards listed in the index belong to the store; a failed task may leave orphaned shards.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.llm.packing import (
    Batches,
    chunk_by_size,
    create_output_dir,
    map_to_rows,
    make_part_filename,
    iter_rows,
)
from tillroll.llm.texts import text_or_empty
from tillroll.llm.tokenizing import TextEncoder, max_token_id
from tillroll.llm.training import seeded_sample
from tillroll.operators.ordered import add_window_columns
from tillroll.operators.skew import lookup_join
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import qualify_path
from tillroll.sources.scratch import store
from tillroll.sources.task_files import new_file, open_file

_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SHORT_DOCUMENT_BYTES = 8 * 2**10
_READ_BYTES = 2 * 2**20
_WRITE_RESULT_SCHEMA = (
    "doc_id bigint, part int, start bigint, n_tokens bigint, "
    "shard string, offset bigint, n_bytes bigint"
)
_READ_RESULT_SCHEMA = "doc_id bigint, start bigint, ids binary"

EncodedDocuments = Iterator[tuple[int | None, np.ndarray]]


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store, holding its path and manifest fields."""

    path: str
    id_type: str
    end_id: int
    tokenizer_sha256: str
    dictionary_sha256: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open the store at ``path``. Raises if an incomplete write left it without a manifest."""
        store_dir = qualify_path(spark, path)
        with open_file(f"{store_dir}/manifest.json") as file:
            return cls(store_dir, **json.loads(file.read()))

    def index(self, spark: SparkSession) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, shard, offset, n_bytes)`` for every document."""
        return spark.read.parquet(f"{self.path}/index")

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """Read documents as ``(doc_id, start, ids)``, optionally filtering the index by ``where``.

        ``ids`` holds little-endian unsigned 32-bit integers. Only the selected frames are read. A
        corrupt frame, or a shard or dictionary from another store, fails the job.
        """
        index = self.index(spark)
        selected = index if where is None else index.where(where)
        read_block = floor(col("offset") / _READ_BYTES).alias("stretch")
        ranges = selected.select(
            "shard", read_block, "offset", "n_bytes", "doc_id", "start"
        )
        partitioned = ranges.repartition(
            get_shuffle_partitions(spark), "shard", "stretch"
        )
        return map_to_rows(
            partitioned.sortWithinPartitions("shard", "offset"),
            self._read_ranges,
            _READ_RESULT_SCHEMA,
        )

    def _read_ranges(self, batches: Batches) -> Iterator[tuple]:
        decompressor = zstandard.ZstdDecompressor(dict_data=self._dictionary())
        for (shard, _), group in groupby(iter_rows(batches), itemgetter(0, 1)):
            ranges = [row[2:] for row in group]
            read_start = ranges[0][0]
            read_end = ranges[-1][0] + ranges[-1][1]
            with open_file(f"{self.path}/shards/{shard}") as file:
                if file.read(len(self._header)) != self._header:
                    raise ValueError(f"{shard} was written with another dictionary")
                buffer = memoryview(file.read_at(read_end - read_start, read_start))
            for offset, n_bytes, doc_id, start in ranges:
                ids = decompressor.decompress(buffer[offset - read_start :][:n_bytes])
                yield doc_id, start, np.frombuffer(ids, self.id_type).astype(
                    "<u4"
                ).tobytes()

    def write_shards(
        self, documents: EncodedDocuments, shard_bytes: int, level: int
    ) -> Iterator[tuple]:
        """Write the current task's documents and yield index rows with task-local token offsets."""
        compressor = zstandard.ZstdCompressor(
            level, self._dictionary(), write_checksum=True
        )
        frames = (
            (doc_id, len(ids), compressor.compress(ids)) for doc_id, ids in documents
        )
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_idx, chunk in enumerate(
            chunk_by_size(frames, shard_bytes, lambda row: len(row[-1]))
        ):
            shard = make_part_filename(shard_idx, "ids.zst")
            with new_file(f"{self.path}/shards/{shard}") as file:
                offset = file.write(self._header)
                for doc_id, n_tokens, frame in chunk:
                    yield doc_id, partition_id, start, n_tokens, shard, offset, len(
                        frame
                    )
                    offset += file.write(frame)
                    start += n_tokens

    @property
    def _header(self) -> bytes:
        return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, 32) + bytes.fromhex(
            self.dictionary_sha256
        )

    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        with open_file(f"{self.path}/dictionary") as file:
            content = file.read()
        if _sha256(content) != self.dictionary_sha256:
            raise ValueError(f"{self.path} was written with another dictionary")
        return zstandard.ZstdCompressionDict(content)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    dictionary_bytes: int = 64 * 2**10,
    dictionary_documents: int = 1_000,
    shard_bytes: int = 512 * 2**20,
    level: int = 3,
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write a store to the new directory ``path``.

    The dictionary is trained on the short documents in a hash-based sample of size
    ``dictionary_documents``. An empty or null text is encoded as just the end id. Rows with
    duplicate ids are all written, ordered by text hash, and null ids sort last. Empty input
    produces a store without shards. ``docs`` is scanned several times, so it should be a table.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    store_dir = create_output_dir(spark, path)
    id_type = "<u2" if max(max_token_id(definition), end_id) < 2**16 else "<u4"
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})
    encode = partial(_encode_documents, tokenizer_broadcast, id_type, end_id)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))

    dictionary = _train_dictionary(
        texts, encode, dictionary_documents, dictionary_bytes
    )
    with new_file(f"{store_dir}/dictionary") as file:
        file.write(dictionary)
    target = TokenStore(
        store_dir, id_type, end_id, _sha256(definition.encode()), _sha256(dictionary)
    )

    # Use the input partition id as the last key so that even exact duplicates spread across tasks.
    order = asc_nulls_last("doc_id"), "digest", "origin"
    keyed = texts.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    ordered = (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(texts.columns)
    )
    entries = map_to_rows(
        ordered,
        lambda batches: target.write_shards(encode(batches), shard_bytes, level),
        _WRITE_RESULT_SCHEMA,
    )
    _write_index(entries, f"{store_dir}/index")

    manifest = {key: value for key, value in asdict(target).items() if key != "path"}
    with new_file(f"{store_dir}/manifest.json") as file:
        file.write(json.dumps(manifest, indent=2).encode())
    return target


def _encode_documents(
    shared: Broadcast, id_type: str, end_id: int, batches: Batches
) -> EncodedDocuments:
    # Workers keep broadcast values between tasks, so the encoder and its cache are reused.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    encode = shared.value["encoder"]
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
        ):
            yield doc_id, np.concatenate(
                [ids, [end_id]], dtype=id_type, casting="unsafe"
            )


def _train_dictionary(
    texts: DataFrame,
    encode: Callable[[Batches], EncodedDocuments],
    n_docs: int,
    n_bytes: int,
) -> bytes:
    def train(batches: Batches) -> Iterator[tuple[bytes]]:
        samples = [ids.tobytes() for _, ids in encode(batches)]
        try:
            content = zstandard.train_dictionary(
                n_bytes, samples, k=200, d=8
            ).as_bytes()
        except zstandard.ZstdError:
            # Too few samples to train on: fall back to a raw-content dictionary.
            content = b"".join(samples)[:n_bytes]
        yield (content,)

    is_short = octet_length("text") <= _SHORT_DOCUMENT_BYTES
    sample = seeded_sample(
        texts.withColumn("text", when(is_short, col("text"))), n_docs, 0
    )
    result = map_to_rows(sample.dropna(subset="text"), train, "content binary").first()
    return bytes(result.content) if result else b""


def _write_index(entries: DataFrame, path: str) -> None:
    """Write the index, converting task-local token offsets to global offsets."""
    materialized = store(entries)
    totals = store(materialized.frame.groupBy("part").agg(F.sum("n_tokens").alias("n")))
    running_totals = add_window_columns(
        totals.frame, [], ["part"], running={"end": col("n")}
    )
    base_offsets = running_totals.select("part", (col("end") - col("n")).alias("base"))
    start = (col("start") + col("base")).alias("start")
    index = lookup_join(materialized.frame, base_offsets, ["part"])
    index.select(
        "doc_id", start, "n_tokens", "shard", "offset", "n_bytes"
    ).write.parquet(path)
    materialized.discard()


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
