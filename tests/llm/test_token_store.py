"""Tests for the token store, using full-text tokenization as the reference."""

from __future__ import annotations

import io
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, read_records
from tests.llm.corpus import (
    frame,
    generate_prose,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tillroll.llm.jobs import token_ids
from tillroll.llm.token_store import TokenStore, write_token_store
from tillroll.llm.tokenizing import TextEncoder

DOCUMENTS = [(n, generate_prose(n, 20 + n % 50)) for n in reversed(range(400))]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000«“、é🛒.,1a'",
    "  ",
    " the",
    "'s",
    "ll",
]


@cache
def both_encoders(name: str) -> tuple[TextEncoder, Tokenizer]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return TextEncoder(tokenizer.to_str()), tokenizer


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def written(spark, tmp_path) -> TokenStore:
    docs_df = with_conflicting_columns(frame(spark, DOCUMENTS))
    path = str(tmp_path / "a store")
    size_options = {"dictionary_bytes": 4096, "shard_bytes": 9000}
    return write_token_store(docs_df, path, get_tokenizer_path(), 2, **size_options)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    actual = both_encoders(name)[0](pa.array(["before ", *texts, "after"])[1:-1])
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    texts = ["", "\n\n", "after", "end\n\n", "", "x", " ", "a."]
    actual = both_encoders("byte_bpe_50k.json")[0](pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text) for text in texts
    ]


def test_full_piece_cache_stops_growing_without_changing_token_ids(monkeypatch):
    monkeypatch.setattr("tillroll.llm.tokenizing.REMEMBERED_BYTES", 1000)
    encoder = TextEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    cache_sizes = set()
    for text in (
        generate_prose(1, 300),
        generate_prose(2, 300),
        "",
        generate_prose(1, 300),
    ):
        assert encoder(pa.array([text]))[0].tolist() == reference_token_ids(text)
        cache_sizes.add(len(encoder._known_pieces))
    assert len(cache_sizes) == 1


def test_documents_round_trip_in_doc_id_order(spark, any_corpus):
    rows = sorted(token_ids(spark, any_corpus).collect(), key=lambda row: row.start)
    encoded = [
        (doc["doc_id"], [*reference_token_ids(doc["text"]), 2])
        for doc in read_records(any_corpus, "documents")
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [
            (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for doc_id, ids in encoded
        ],
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    end_offsets = np.cumsum([row.n_tokens for row in rows]).tolist()
    assert [row.start + row.n_tokens for row in rows] == end_offsets


def test_shards_are_valid_zstandard_streams(written, tmp_path):
    store_dir = tmp_path / "a store"
    dictionary = zstandard.ZstdCompressionDict((store_dir / "dictionary").read_bytes())
    shards = [path.read_bytes() for path in sorted((store_dir / "shards").iterdir())]
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        io.BytesIO(b"".join(shards)), read_across_frames=True
    )
    encoded_docs = [
        np.array([*reference_token_ids(text), 2], "<u2").tobytes()
        for _, text in sorted(DOCUMENTS)
    ]
    assert len(shards) > 1 and stream.readall() == b"".join(encoded_docs)
    assert dictionary.dict_id() != 0
    assert sum(map(len, shards)) < 0.8 * sum(
        len(zstandard.compress(ids)) for ids in encoded_docs
    )


def test_read_uses_only_requested_frame_and_detects_corruption(
    spark, written, tmp_path
):
    store = TokenStore.open(spark, str(tmp_path / "a store"))
    entry = store.index(spark).where("doc_id = 18").first()
    shard_path: Path = tmp_path / "a store" / "shards" / entry.shard
    content = bytearray(shard_path.read_bytes())
    # Simulate corruption by flipping a bit in the frame's last byte.
    content[entry.offset + entry.n_bytes - 1] ^= 1
    shard_path.write_bytes(content)

    (adjacent_row,) = store.read(spark, col("doc_id") == 17).collect()
    assert np.frombuffer(adjacent_row.ids, "<u4").tolist() == [
        *reference_token_ids(generate_prose(17, 37)),
        2,
    ]
    with pytest.raises(PythonException, match="checksum"):
        store.read(spark, col("doc_id") == 18).collect()
    (tmp_path / "a store" / "dictionary").write_bytes(b"another")
    with pytest.raises(PythonException, match="another dictionary"):
        store.read(spark).collect()


def test_large_ids_use_uint32_and_existing_store_is_not_overwritten(spark, tmp_path):
    args = (
        frame(spark, [(1, "hello")]),
        str(tmp_path / "wide"),
        get_tokenizer_path(),
        70_000,
    )
    (row,) = write_token_store(*args).read(spark).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [
        *reference_token_ids("hello"),
        70_000,
    ]
    with pytest.raises(FileExistsError):
        write_token_store(*args)
