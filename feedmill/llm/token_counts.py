"""Exact token counting with a byte-level BPE tokenizer compiled to two finite-state transducers.

The first implements the pre-tokenizer regex and marks word boundaries. The second implements the
BPE merges: each state holds the pending bytes whose tokenization depends on later input, and each
transition emits the number of tokens finalized by its byte. Token ids are never produced.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from enum import IntEnum
from functools import cache, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, normalizers

from feedmill.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    is_utf8_continuation,
    translate,
)
from feedmill.llm.subwords import apply_bpe_merges
from feedmill.llm.tasks import map_texts, broadcast_singleton
from feedmill.llm.transducers import CHUNK_LENGTH, as_chunks, compute_outputs, scan

# This byte never occurs in valid UTF-8 and always forms its own word and token, so it serves as
# both a placeholder for special tokens and padding up to a chunk boundary.
SEPARATOR = b"\xff"

MAX_TRANSITIONS = 1_000_000
CHUNKS_PER_SCAN = 8192
COUNT_BITS = 10

CharClass = IntEnum(
    "Kind", "OTHER QUOTE DIGIT SPACE WHITE LETTER STMD RV E L TRAILING END", start=0
)
SplitState = IntEnum(
    "State", "START LETTERS DIGITS OTHERS SPACE WHITE QUOTE WANTS_E WANTS_L", start=0
)
CUT_HERE, CUT_BEFORE = 1, 2

# Literal characters in the pre-tokenizer regex, which matches contractions 's 't 'm 'd 're 've 'll.
LITERAL_CHAR_CLASSES = {
    "'": CharClass.QUOTE,
    " ": CharClass.SPACE,
    "stmd": CharClass.STMD,
    "rv": CharClass.RV,
    "e": CharClass.E,
    "l": CharClass.L,
}
RUN_STATES = {
    **dict.fromkeys(
        (CharClass.LETTER, CharClass.STMD, CharClass.RV, CharClass.E, CharClass.L),
        SplitState.LETTERS,
    ),
    **dict.fromkeys((CharClass.OTHER, CharClass.QUOTE), SplitState.OTHERS),
    CharClass.DIGIT: SplitState.DIGITS,
    CharClass.SPACE: SplitState.SPACE,
    CharClass.WHITE: SplitState.WHITE,
    CharClass.END: SplitState.START,
}
CONTRACTION_TRANSITIONS = {
    (SplitState.QUOTE, CharClass.STMD): SplitState.START,
    (SplitState.QUOTE, CharClass.RV): SplitState.WANTS_E,
    (SplitState.QUOTE, CharClass.L): SplitState.WANTS_L,
    (SplitState.WANTS_E, CharClass.E): SplitState.START,
    (SplitState.WANTS_L, CharClass.L): SplitState.START,
}


def _get_split_transition(
    state: SplitState, char_class: CharClass
) -> tuple[SplitState, int]:
    """Return the next state and flags for a word starting at the current or previous character."""
    if char_class == CharClass.TRAILING:
        return state, 0
    if (state, char_class) in CONTRACTION_TRANSITIONS:
        return CONTRACTION_TRANSITIONS[state, char_class], 0
    if state == SplitState.QUOTE:
        return _get_split_transition(SplitState.OTHERS, char_class)
    if state in (SplitState.WANTS_E, SplitState.WANTS_L):
        next_state, split_flags = _get_split_transition(SplitState.LETTERS, char_class)
        return next_state, split_flags | CUT_BEFORE
    new_word_state = (
        SplitState.QUOTE if char_class == CharClass.QUOTE else RUN_STATES[char_class]
    )
    if state in (SplitState.SPACE, SplitState.WHITE) and char_class != CharClass.END:
        if char_class in (CharClass.SPACE, CharClass.WHITE):
            return new_word_state, 0
        return (
            (RUN_STATES[char_class], CUT_BEFORE)
            if state == SplitState.SPACE
            else (new_word_state, CUT_BEFORE | CUT_HERE)
        )
    return (
        (state, 0)
        if state == RUN_STATES[char_class] != SplitState.START
        else (new_word_state, CUT_HERE)
    )


@cache
def character_kinds() -> np.ndarray:
    """Classify every code point using the Unicode tables of the tokenizer's own regex engine."""
    kinds = np.zeros(0x110000, np.uint8)
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, len(kinds))]))
    for exclude_pattern, char_class in (
        (r"\P{L}+", CharClass.LETTER),
        (r"\P{N}+", CharClass.DIGIT),
        (r"\S+", CharClass.WHITE),
    ):
        chars = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(all_chars)
        kinds[list(map(ord, chars))] = char_class
    for chars, char_class in LITERAL_CHAR_CLASSES.items():
        kinds[list(map(ord, chars))] = char_class
    return kinds


class PreTokenizerTransducer:
    """Finds the word boundaries defined by the byte-level pre-tokenizer regex."""

    def __init__(self, kinds: np.ndarray):
        self._kinds = kinds
        self._byte_kinds = np.array(
            [*kinds[:128], *[CharClass.TRAILING] * 127, CharClass.END], np.uint8
        )
        transitions = np.array(
            [
                _get_split_transition(state, char_class)
                for state in SplitState
                for char_class in CharClass
            ]
        )
        self._targets, self._cuts = transitions.T.copy()

    def _step(
        self, states: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = states * len(CharClass) + kinds
        return self._targets[indices], self._cuts[indices]

    def _classify(self, data: np.ndarray) -> np.ndarray:
        kinds = translate(data, self._byte_kinds)
        multibyte_indices = np.flatnonzero(kinds == CharClass.TRAILING.value)
        code_points = np.frombuffer(
            data[multibyte_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[multibyte_indices[~is_utf8_continuation(data[multibyte_indices])]] = (
            self._kinds[code_points]
        )
        return kinds

    def word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking the last byte of each word."""
        split_flags = compute_outputs(self._step, as_chunks(self._classify(data)))
        is_word_start = np.append(split_flags & CUT_HERE != 0, True)
        prev_char_indices = np.flatnonzero(split_flags >= CUT_BEFORE) - 1
        while (is_continuation := is_utf8_continuation(data[prev_char_indices])).any():
            prev_char_indices -= is_continuation
        is_word_start[prev_char_indices] = True
        return is_word_start[1:]


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: printable ones to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _outline(ranks: dict, symbols: str) -> tuple[int, int]:
    """Apply BPE merges and return the first token's length and the token count."""
    tokens = apply_bpe_merges(symbols, ranks)
    return len(tokens[0]), len(tokens)


class BpeMergeTransducer:
    """Counts BPE tokens in words. Each input symbol is a byte, plus 256 if it ends a word.

    The full transducer is too large to build, so transitions are compiled lazily and the tables
    are reset once they exceed `max_transitions`. Transitions are sparse, so the tables use a
    two-level lookup with one level per nibble.
    """

    def __init__(self, merges: list[tuple[str, str]], max_transitions: int):
        self._outline = lru_cache(2**18)(
            partial(_outline, {pair: rank for rank, pair in enumerate(merges)})
        )
        tokens = map("".join, merges)
        self._unfinished = {
            token[:i] for token in tokens for i in range(len(token))
        } | {""}
        self._alphabet = _byte_alphabet()
        self._max_transitions = max_transitions
        self._reset()

    def _reset(self) -> None:
        capacity = self._max_transitions + 2 * CHUNKS_PER_SCAN * CHUNK_LENGTH
        self._pending, self._states = [""], {"": 0}
        self._rows = np.zeros(16 * capacity, np.int32)
        self._cells = np.zeros(16 * capacity, np.uint32)
        self._final_counts = np.zeros(capacity, np.int32)
        self._n_rows = self._n_transitions = 0

    def _state(self, pending: str) -> int:
        if pending not in self._states:
            self._final_counts[len(self._pending)] = self._outline(pending)[1]
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _settle(self, pending: str) -> tuple[str, int]:
        """Strip leading tokens that later input cannot change; return the remainder and their count.

        For any continuation, a token starts at some position where the suffix of `pending` is a
        proper prefix of a token. The bytes before that position are encoded independently.
        """
        count = 0
        while pending not in self._unfinished:
            first_length = self._outline(pending)[0]
            for i in range(1, len(pending)):
                if (
                    pending[i:] in self._unfinished
                    and self._outline(pending[:i])[0] != first_length
                ):
                    return pending, count
            pending, count = pending[first_length:], count + 1
        return pending, count

    def _compile(self, key: int) -> None:
        pending, count = self._settle(
            self._pending[key >> 8] + self._alphabet[key & 255]
        )
        if not self._rows[key >> 4]:
            self._n_rows += 1
            self._rows[key >> 4] = 16 * self._n_rows
        self._cells[self._rows[key >> 4] + (key & 15)] = (
            self._state(pending) << COUNT_BITS | count
        )
        self._n_transitions += 1

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states << 8 | symbols & 255
        while not (
            transitions := self._cells[self._rows[keys >> 4] + (keys & 15)]
        ).all():
            for key in set(keys[transitions == 0].tolist()):
                self._compile(key)
        next_states = (transitions >> COUNT_BITS).astype(np.intp)
        is_word_end = symbols > 255
        return (
            next_states * ~is_word_end,
            (transitions & 2**COUNT_BITS - 1)
            + self._final_counts[next_states * is_word_end],
        )

    def running_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the cumulative token count before each chunk, followed by the overall total."""
        totals = [np.zeros(1, np.int64)]
        pending = ""
        scan_length = CHUNKS_PER_SCAN * CHUNK_LENGTH
        for start in range(0, len(symbols), scan_length):
            if self._n_transitions > self._max_transitions:
                self._reset()
            chunks = as_chunks(symbols[start : start + scan_length])
            result = scan(self._step, chunks, self._state(pending))
            totals.append(totals[-1][-1] + result.totals)
            pending = self._pending[result.final_state]
        return np.concatenate(totals)


class TokenCounter:
    """Counts tokens using transducers compiled from a tokenizer's JSON definition."""

    def __init__(
        self,
        tokenizer_json: str,
        kinds: np.ndarray,
        max_transitions: int = MAX_TRANSITIONS,
    ):
        merges, self._specials = _parse_tokenizer(tokenizer_json)
        self._split = PreTokenizerTransducer(kinds)
        self._merge = BpeMergeTransducer(merges, max_transitions)

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = texts.cast(pa.binary())
        for special_token in self._specials:
            texts = pc.replace_substring(texts, special_token.encode(), SEPARATOR)
        n_full_chunks, remainder = np.divmod(
            pc.binary_length(texts).to_numpy(), CHUNK_LENGTH
        )
        padding = CHUNK_LENGTH - remainder
        padded = pc.binary_join_element_wise(
            texts, pc.binary_repeat(SEPARATOR, padding), b""
        )
        data, _ = flatten_bytes(padded)
        totals = self._merge.running_counts(
            self._split.word_ends(data) * np.uint16(256) + data
        )
        return np.diff(totals[lengths_to_offsets(n_full_chunks + 1)]) - padding


def _parse_tokenizer(tokenizer_json: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Validate that the tokenizer is plain byte-level BPE and return its merges and special tokens."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    if (
        config["normalizer"]
        or not expected_pre_tokenizer.items() <= (pre_tokenizer or {}).items()
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled")
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    return merges, sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    limit: int = 512,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Count the tokens in each document's full text, matching the tokenizers library exactly.

    Returns the `keep` columns, `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens).
    Special tokens are not added, but each one present in the text counts as one token. There is
    one output row per input row, including duplicates and null ids, so empty input returns no
    rows. Null or empty text has zero tokens. Result columns overwrite `keep` columns of the same
    name. There is no shuffle; only the tokenizer file and a character class table are broadcast.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _parse_tokenizer(tokenizer_json)
    get_counter = broadcast_singleton(
        docs.sparkSession, TokenCounter, tokenizer_json, character_kinds()
    )
    counts_df = map_texts(
        docs,
        lambda texts: [pc.binary_length(texts), get_counter().count(texts)],
        "n_bytes long, n_tokens long",
        keep,
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
