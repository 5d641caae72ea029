"""Personal data (PII) detection using validated regexes, plus a sequence tagger for other cases.

The tagger is a conditional random field (CRF). Its features are word shapes, such as "capitalised"
or "four digits after a hyphen", and a small vocabulary of frequent training words, such as "Mrs".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmill.llm.arrays import to_code_point_offsets
from feedmill.llm.corpus import sample_by_hash, whole_text
from feedmill.llm.crf import LinearChainCRF, fit_crf
from feedmill.llm.tasks import map_texts
from feedmill.llm.words import N_SHAPES, Tokens, tokenize

MAX_EXAMPLES = 5000
MIN_WORD_EXAMPLES = 3
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
WORD_OFFSETS = (-2, -1, 0, 1)
TAGGING_BATCH_BYTES = 1024**2

type Span = tuple[str, int, int]
type Finding = tuple[str, int, int, bool]


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and match validator for each kind. The first two consume or skip a non-matching run
# instead of retrying at each of its characters, which keeps the search linear.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1] is not None,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_valid_ip),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
PREFILTER_PATTERN = "[0-9@]"


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match)
    ]


def _find_line_offsets(tokens: Tokens) -> np.ndarray:
    return np.union1d(tokens.bounds, np.flatnonzero(tokens.shapes == ord("\n")) + 1)


def _extract_features(
    tokens: Tokens, line_offsets: np.ndarray, vocab: pa.Array
) -> tuple[np.ndarray, int]:
    """Return the feature id for each template and token, and the total number of features.

    A template encodes either one neighbour's shape and adjacency to its preceding token, or its
    index in `vocab`. Line feeds and positions outside the line get the padding value 0.
    """
    is_adjacent = np.zeros(len(tokens.starts), bool)
    is_adjacent[1:] = tokens.starts[1:] == tokens.ends[:-1]
    is_adjacent[line_offsets[:-1]] = False
    shape_ids = 1 + 2 * tokens.shapes + is_adjacent
    word_ids = (
        2
        + pc.index_in(pc.ascii_lower(tokens.spellings), vocab).fill_null(-1).to_numpy()
    )
    padding = max(map(abs, SHAPE_OFFSETS + WORD_OFFSETS))
    positions = np.arange(len(shape_ids)) + padding * np.repeat(
        np.arange(1, len(line_offsets)), np.diff(line_offsets)
    )
    features, n_features = [], 0
    for values, cardinality, offsets in (
        (shape_ids, 1 + 2 * N_SHAPES, SHAPE_OFFSETS),
        (word_ids, 2 + len(vocab), WORD_OFFSETS),
    ):
        padded = np.zeros(len(shape_ids) + padding * len(line_offsets), np.int32)
        padded[positions] = values * (tokens.shapes != ord("\n"))
        for offset in offsets:
            features.append(padded.take(positions + offset) + n_features)
            n_features += cardinality
    return np.array(features), n_features


def _get_token_offsets(
    tokens: Tokens, indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert the selected tokens' start or end byte offsets to per-text code point offsets."""
    text_starts = tokens.text_bounds[
        np.searchsorted(tokens.bounds, indices, "right") - 1
    ]
    batch_offsets = to_code_point_offsets(
        tokens.data, np.array([byte_offsets[indices], text_starts])
    )
    return batch_offsets[0] - batch_offsets[1]


@dataclass
class SpanTagger:
    """BIO tagger. Label 0 is outside any span; `2k + 1` begins kind `k`, `2k + 2` continues it."""

    kinds: list[str]
    words: pa.Array
    field: LinearChainCRF

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Return (text index, span) pairs. Each line is tagged as a separate sequence."""
        tokens = tokenize(texts)
        line_offsets = _find_line_offsets(tokens)
        labels = self.field.decode(
            _extract_features(tokens, line_offsets, self.words)[0], line_offsets
        )
        kind_ids = (labels - 1) >> 1
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[1:-1] = (labels[1:] & 1 == 0) & (kind_ids[1:] == kind_ids[:-1])
        is_continuation[line_offsets] = False
        first_tokens = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
        last_tokens = np.flatnonzero((labels > 0) & ~is_continuation[1:])
        has_begin_label = labels[first_tokens] & 1 == 1
        first_tokens, last_tokens = (
            first_tokens[has_begin_label],
            last_tokens[has_begin_label],
        )
        spans = zip(
            [self.kinds[kind_id] for kind_id in kind_ids[first_tokens]],
            _get_token_offsets(tokens, first_tokens, tokens.starts).tolist(),
            _get_token_offsets(tokens, last_tokens, tokens.ends).tolist(),
        )
        return zip(
            (np.searchsorted(tokens.bounds, first_tokens, "right") - 1).tolist(), spans
        )


def train_span_tagger(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanTagger:
    """Train a tagger on up to `max_examples` rows, each with a short `text` and labelled `spans`.

    A span has a `kind` and code point offsets `start` and `end`. Null texts and span lists are
    treated as empty, and spans with null fields are ignored. A tagger trained on no examples
    returns no spans.
    """
    training_df = examples.select(whole_text().alias("text"), "spans")
    rows = sample_by_hash(training_df, max_examples, "text", "spans").collect()
    spans = [
        (text_index, span)
        for text_index, row in enumerate(rows)
        for span in row.spans or []
        if span and None not in (span.kind, span.start, span.end)
    ]
    kinds = sorted({span.kind for _, span in spans})
    tokens = tokenize(pa.array([row.text for row in rows], pa.string()))
    starts = _get_token_offsets(tokens, np.arange(len(tokens.starts)), tokens.starts)
    labels = np.zeros(len(starts), np.intp)
    for text_index, span in spans:
        low, high = tokens.bounds[text_index : text_index + 2]
        first, end = low + np.searchsorted(starts[low:high], [span.start, span.end])
        labels[first:end] = (
            2 * kinds.index(span.kind) + 1 + (np.arange(first, end) > first)
        )

    word_counts = Counter(pc.ascii_lower(tokens.spellings).to_pylist())
    frequent = sorted(
        w for w, n in word_counts.items() if n >= MIN_WORD_EXAMPLES and w.isalpha()
    )
    vocab = pa.array(frequent, pa.large_string())
    line_offsets = _find_line_offsets(tokens)
    features, n_features = _extract_features(tokens, line_offsets, vocab)
    crf = fit_crf(features, labels, line_offsets, n_features, 2 * len(kinds) + 1)
    return SpanTagger(kinds, vocab, crf)


def _merge_spans(checked: list[Span], tagged: list[Span]) -> list[Finding]:
    """Return all validated regex spans plus tagger spans that overlap none, sorted by start."""
    covered = bytearray(max((end for _, _, end in checked), default=0))
    for _, start, end in checked:
        covered[start:end] = b"\1" * (end - start)
    non_overlapping = [
        (*span, False) for span in tagged if covered.find(1, span[1], span[2]) < 0
    ]
    return sorted(
        [(*span, True) for span in checked] + non_overlapping, key=lambda span: span[1]
    )


def _detect_spans(tagger: SpanTagger, texts: pa.Array) -> list[list[Finding]]:
    tagged = [[] for _ in range(len(texts))]
    for text_index, span in tagger.tag(texts):
        tagged[text_index].append(span)
    candidates = pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
    ).to_pylist()
    return list(map(_merge_spans, map(pattern_spans, candidates), tagged))


def _redact_spans(text: str, spans: list[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"<{kind}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def find_personal_data(
    docs: DataFrame,
    tagger: SpanTagger,
    keep: Sequence[str] = ("doc_id",),
    redact: bool = False,
) -> DataFrame:
    """Return each row's `keep` columns and the personal data `spans` detected in its full text.

    A span has a `kind`, code point offsets `start` and `end` (exclusive), and `checked`, which is
    true for validated `PATTERNS` matches. All such matches are reported, along with tagger spans
    that overlap none of them. Spans are sorted by start, then in `PATTERNS` order. `redact` adds
    a `redacted` column containing the text with each span replaced by `<kind>`.

    Each input row produces one output row, including duplicates and rows with null ids. Null or
    empty texts have no spans, and empty input returns no rows. A result column overwrites a `keep`
    column of the same name. No shuffle is needed; only the tagger is broadcast.
    """
    broadcast_detector = docs.sparkSession.sparkContext.broadcast(
        partial(_detect_spans, tagger)
    )

    def annotate(texts: pa.Array) -> list:
        spans = broadcast_detector.value(texts)
        return [
            spans,
            *([list(map(_redact_spans, texts.to_pylist(), spans))] if redact else []),
        ]

    schema = (
        "spans array<struct<kind: string, start: long, end: long, checked: boolean>>"
    )
    schema += ", redacted string" if redact else ""
    return map_texts(docs, annotate, schema, keep, batch_bytes=TAGGING_BATCH_BYTES)
