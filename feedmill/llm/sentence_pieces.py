"""SentencePiece encoding and decoding, using a backtracking BPE encoder.

A sequence of pieces is the BPE encoding of its text if and only if re-encoding each adjacent pair
from its characters yields the same two pieces (van Antwerpen and Neubeck, "So many tokens, so
little time", 2024). The encoder therefore tries the longest matching piece, falls back to shorter
ones, and backtracks when none is compatible. Each prefix has only one valid encoding, so failed
positions are recorded in a bitfield and never revisited, which keeps the running time linear.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedmill.llm.arrays import flatten_bytes
from feedmill.llm.subwords import WordCache, apply_bpe_merges
from feedmill.llm.tasks import map_batches, map_texts, broadcast_singleton

SPACE_MARK = "▁"

# These limits keep an encoder below 200 MB. They affect performance only, not the output.
PAIR_CACHE_SIZE = 2**17
WORD_CACHE_SIZE = 300_000
ENCODE_BATCH_BYTES = 1024**2


def _is_compatible_pair(ranks: dict, left: str, right: str) -> bool:
    return apply_bpe_merges(left + right, ranks) == ([left, right] if left else [right])


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        ranks = {
            (piece[:i], piece[i:]): -model.get_score(piece_id)
            for piece, piece_id in vocab.items()
            for i in range(1, len(piece))
            if piece[:i] in vocab and piece[i:] in vocab
        }
        self._fits = lru_cache(PAIR_CACHE_SIZE)(partial(_is_compatible_pair, ranks))
        self._shorter = {
            piece: piece[:i]
            for piece in vocab
            for i in range(1, len(piece))
            if piece[:i] in vocab
        }
        self._packed = {
            piece: struct.pack("i", piece_id) for piece, piece_id in vocab.items()
        }
        self._fallback = [
            struct.pack("i", model.piece_to_id(f"<0x{n:02X}>")) for n in range(256)
        ]
        self._spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        self._words = WordCache(WORD_CACHE_SIZE)
        self._matcher = ahocorasick.Automaton()
        for piece in vocab:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._check_model(list(vocab))

    def _check_model(self, pieces: list[str]) -> None:
        """Validate the model on a probe string, as the library does not expose the model type."""
        probe = "".join(pieces[:256] + pieces[::50]) + "\U0010fffd"
        if self.encode(pa.array([probe]))[0].as_py() != self._model.encode(probe):
            raise ValueError(
                "Need a BPE model with byte fallback and without user-defined pieces"
            )

    def split(self, word: str) -> list[str]:
        """Split normalised text into pieces. Each out-of-vocabulary character is its own piece."""
        longest_match = [*word, ""]
        for last_index, (offset, piece) in self._matcher.iter(word):
            longest_match[last_index - offset] = piece
        is_compatible = self._fits
        next_prefix = self._shorter.get
        length = len(word)
        failed = bytearray(length // 8 + 1)
        pieces = [""]
        position = 0
        candidate = longest_match[0]
        while position < length:
            end = position + len(candidate)
            if not candidate:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                candidate = next_prefix(pieces.pop(), "")
            elif not failed[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], candidate
            ):
                pieces.append(candidate)
                position, candidate = end, longest_match[end]
            else:
                candidate = next_prefix(candidate, "")
        return pieces[1:]

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        get_packed_id = self._packed.get
        for word in words:
            yield b"".join(
                [
                    get_packed_id(p) or self._as_bytes(p)
                    for p in self.split(word.decode())
                ]
            )

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._fallback[byte] for byte in character.encode())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalise = self._model.normalize
        normalised = [
            normalise(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
        is_space = data == ord(" ")
        split_mask = is_space[1:] & ~is_space[:-1] & (not self._spans_words)
        return self._words.encode(data, offsets, split_mask, self._encode_words)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, or to None if any id is out of vocabulary."""
        vocab_size = self._model.get_piece_size()
        texts = []
        for row in pc.fill_null(ids, pa.scalar([], ids.type)):
            piece_ids = row.values.to_numpy(zero_copy_only=False)
            is_valid = ((piece_ids >= 0) & (piece_ids < vocab_size)).all()
            texts.append(self._model.decode(piece_ids.tolist()) if is_valid else None)
        return texts


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    keep_cols: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each full text, matching the sentencepiece library's output without BOS or EOS ids.

    Returns `keep_cols`, `ids` and `n_tokens`; `with_decoded` adds `decoded`, the round-tripped
    text. There is one row per input row, including duplicates and null ids. Null or empty text has
    no token ids, and empty input returns no rows. An output column replaces a passthrough column of
    the same name. Requires no shuffle; only the model file is broadcast.
    """
    codec = broadcast_singleton(
        docs.sparkSession, PieceCodec, Path(model_file).read_bytes()
    )

    def encode_batch(texts: pa.Array) -> list:
        ids = codec().encode(texts)
        return [
            ids,
            ids.value_lengths(),
            *([codec().decode(ids)] if with_decoded else []),
        ]

    schema = "ids array<int>, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(
        docs, encode_batch, schema, keep_cols, batch_bytes=ENCODE_BATCH_BYTES
    )


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    A null or empty list decodes to an empty string. A list with a null or unknown id yields null.
    """
    codec = broadcast_singleton(
        encoded.sparkSession, PieceCodec, Path(model_file).read_bytes()
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [batch["doc_id"], codec().decode(batch["ids"])]

    return map_batches(
        encoded.select("doc_id", "ids"), decode_partition, "doc_id long, text string"
    )
