"""Vectorized word tokenization and word shape extraction for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from feedmill.llm.arrays import (
    map_blocks,
    lengths_to_offsets,
    build_byte_lookup,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    translate,
)

_NON_ASCII = bytes(range(128, 256))
IS_LETTER = build_byte_lookup(string.ascii_letters.encode() + _NON_ASCII)
IS_DIGIT = build_byte_lookup(string.digits.encode())
IS_CAPITAL = build_byte_lookup(string.ascii_uppercase.encode())
IS_BLANK = build_byte_lookup(b" \t\r\v\f")
IN_WORD = IS_LETTER | IS_DIGIT

_BLANK, _LETTER, _DIGIT, _MARK = range(4)
_BYTE_CLASSES = np.select(
    [IS_BLANK, IS_LETTER, IS_DIGIT], [_BLANK, _LETTER, _DIGIT], _MARK
).astype("u1")

# Shape ids: punctuation uses its ASCII code, then numbers by length, then words by case and length.
_MAX_TOKEN_LENGTH = 20
_NUMBERS = 128
_WORDS = 128 + _MAX_TOKEN_LENGTH + 1
_WORD_LENGTHS = (2, 4, 8)
N_SHAPES = _WORDS + 4 * (len(_WORD_LENGTHS) + 1)


def _build_shape_table() -> np.ndarray:
    """Build a shape id lookup keyed by first byte, whether the last byte is uppercase, and length."""
    first_byte, ends_in_capital, length = np.indices((256, 2, _MAX_TOKEN_LENGTH + 1))
    case = np.select(
        [ends_in_capital == 1, IS_CAPITAL[first_byte], first_byte >= 128], [1, 2, 3], 0
    )
    word_shape = _WORDS + 4 * np.searchsorted(_WORD_LENGTHS, length, "right") + case
    return np.select(
        [IS_LETTER[first_byte], IS_DIGIT[first_byte]],
        [word_shape, _NUMBERS + length],
        first_byte,
    ).ravel()


_SHAPES = _build_shape_table()


@dataclass(frozen=True)
class Tokens:
    """The tokens in a batch: letter runs, digit runs, single punctuation marks and line feeds.

    `starts`, `ends` and `text_bounds` are byte offsets into `data`; `bounds` holds the token
    offsets of each text.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    shapes: np.ndarray
    is_filled: np.ndarray

    @cached_property
    def spellings(self) -> pa.Array:
        offsets = lengths_to_offsets(self.ends - self.starts)
        return to_binary_array(self.data[self.is_filled], offsets).view(
            pa.large_string()
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts and compute token shapes. All non-ASCII characters are treated as letters."""
    data, text_offsets = flatten_bytes(texts)
    byte_classes = translate(data, _BYTE_CLASSES)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) | (
        byte_classes[1:] == _MARK
    )
    is_boundary[text_offsets] = True
    in_token = byte_classes != _BLANK
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    last_indices = np.flatnonzero(is_boundary[1:] & in_token)

    def compute_shapes(starts: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        shape_keys = data.take(starts).astype(np.uint16) * 2 + translate(
            data.take(last_indices), IS_CAPITAL
        )
        return _SHAPES.take(
            shape_keys * (_MAX_TOKEN_LENGTH + 1)
            + np.minimum(last_indices - starts + 1, _MAX_TOKEN_LENGTH)
        )

    shapes = map_blocks(compute_shapes, starts, last_indices)
    token_offsets = np.searchsorted(starts, text_offsets)
    return Tokens(
        data, text_offsets, starts, last_indices + 1, token_offsets, shapes, in_token
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into runs of letters, digits and non-ASCII characters."""
    data, text_offsets = flatten_bytes(texts)
    in_word = translate(data, IN_WORD)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
    words = to_binary_array(data[in_word], lengths_to_offsets(lengths)).view(
        pa.large_string()
    )
    return to_list_array(words.cast(pa.string()), np.searchsorted(starts, text_offsets))
