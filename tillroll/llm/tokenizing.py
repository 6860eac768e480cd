"""Texts to token ids, with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

_PIECES_PER_CALL, _TEXTS_PER_CALL = 64, 64
REMEMBERED_BYTES = 32 * 2**20
# The UTF-8 bytes with which a white-space character can begin.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """Gives the tokenizer's ids, without special tokens: their names in a text are plain text.

    A byte-level tokenizer always starts a token at the space before a word and at the stop after
    it. Texts are cut there, and only the pieces not met before are encoded, which is several
    times faster and gives the same ids. Any other tokenizer gets the texts whole.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._token_bytes = (
            _token_lengths(tokenizer) if _is_plain_byte_level(tokenizer) else None
        )
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each of the texts, of which none may be null."""
        if self._token_bytes is None:
            return [self._ids([text]) for text in texts.to_pylist()]

        texts = texts.cast(pa.large_string())
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        utf8 = np.frombuffer(content, np.uint8)
        is_cut = np.append(
            _word_start_mask(utf8) | _trailing_punctuation_mask(utf8), False
        )
        # White space at the end of a text does not begin the first word of the next text.
        is_cut[bounds[1:] - 1] = False
        is_cut[bounds] = True
        cuts = bounds[0] + np.flatnonzero(is_cut[bounds[0] : bounds[-1] + 1])
        pieces = _build_string_array(cuts, content).dictionary_encode()
        per_piece = self._look_up(pieces.dictionary).take(pieces.indices)
        ends = per_piece.offsets.to_numpy()[np.searchsorted(cuts, bounds[1:])]
        return np.split(per_piece.values.to_numpy(), ends)[:-1]

    def _look_up(self, pieces: pa.LargeStringArray) -> pa.LargeListArray:
        """The ids of distinct pieces. Common ones turn up early, so the first are remembered."""
        places = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        met = places >= 0
        new = np.delete(np.arange(len(pieces)), places[met])
        new_pieces = pieces.take(new)
        new_ids = self._encode_pieces(new_pieces)
        ids = pa.concat_arrays([self._known_ids.filter(met), new_ids])
        if self._known_pieces.nbytes + self._known_ids.nbytes < REMEMBERED_BYTES:
            self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([places[met], new])))

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode runs of pieces as one text each, and part the ids by the bytes they stand for."""
        if len(pieces) == 0:
            return self._known_ids[:0]
        _, offsets, content = pieces.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(pieces) + 1)
        starts_run = ~_word_start_mask(np.frombuffer(content, np.uint8, bounds[-1]))[
            bounds[:-1]
        ]
        starts_run |= np.diff(bounds) == 1
        starts_run[::_PIECES_PER_CALL] = True
        runs = _build_string_array(bounds[np.append(starts_run, True)], content)
        ids = self._ids(runs.to_pylist())
        first_ids = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), bounds, side="right"
        )
        return pa.LargeListArray.from_arrays(first_ids, ids)

    def _ids(self, texts: Sequence[str]) -> np.ndarray:
        calls = (
            texts[at : at + _TEXTS_PER_CALL]
            for at in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        ids = (
            found.ids
            for call in calls
            for found in encode(call, add_special_tokens=False)
        )
        return np.fromiter(chain.from_iterable(ids), np.uint32)


def max_token_id(definition: str) -> int:
    """The largest id that a tokenizer can give."""
    return max(Tokenizer.from_str(definition).get_vocab().values())


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether words are split by the byte-level pattern, and every byte ends up in one token."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, splitter.alphabet())
    )


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """For each byte, whether it is a space or line feed before what is surely no white space."""
    found = (content == ord(" ")) | (content == ord("\n"))
    found[:-1] &= ~_MAY_START_SPACE[content[1:]]
    found[-1:] = False
    return found


def _trailing_punctuation_mask(content: np.ndarray) -> np.ndarray:
    """For each byte, whether it is a full stop or a comma after one of the letters a to z."""
    found = (content == ord(".")) | (content == ord(","))
    found[1:] &= (content[:-1] >= ord("a")) & (content[:-1] <= ord("z"))
    found[:1] = False
    return found


def _build_string_array(bounds: np.ndarray, content: pa.Buffer) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), content
    )
