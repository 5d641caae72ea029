import string
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedmill.llm.corpus import resolve_tokenizer_path
from feedmill.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from feedmill.llm.token_counts import TokenCounter, character_kinds, count_tokens
from feedmill.llm.transducers import CHUNK_LENGTH, as_chunks, scan
from tests.llm.samples import (
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_random_texts,
    with_edge_case_rows,
)
from tests.support import assert_rows

LONG_WORDS = [
    " " + "a" * 20_001,
    "-" * 3000,
    " " * 999 + "x",
    "ab" * 4000,
    "中" * 700,
    "7" * 901,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))


def test_counts_match_reference_tokenizer(spark, library):
    docs = with_edge_case_rows(
        [
            *generate_random_texts(EDGE_CASE_FRAGMENTS, 2000),
            *LONG_WORDS,
            " a" * 512,
            " a" * 513,
        ]
    )
    expected = []
    for doc_id, text in docs:
        n_tokens = len(library.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 512))
    assert_rows(
        count_tokens(documents(spark, docs), resolve_tokenizer_path(BYTE_TOKENIZER)),
        expected,
    )


def test_counts_are_correct_when_transition_tables_reset_mid_word(library, monkeypatch):
    monkeypatch.setattr("feedmill.llm.token_counts.CHUNKS_PER_SCAN", 16)
    texts = generate_random_texts(string.ascii_letters, 5, longest=20_000)
    tokenizer_json = resolve_tokenizer_path(BYTE_TOKENIZER).read_text()
    counter = TokenCounter(tokenizer_json, character_kinds(), max_transitions=100)
    assert list(counter.count(pa.array(texts))) == [
        len(library.encode(text)) for text in texts
    ]


def test_prefix_scan_is_exact_for_non_synchronizing_transducer():
    def step(states, symbols):
        return (states + symbols) % 5, states * symbols

    symbols = np.random.default_rng(2).integers(4, size=37 * CHUNK_LENGTH)
    states = np.array(
        list(
            accumulate(symbols, lambda state, symbol: step(state, symbol)[0], initial=3)
        )
    )
    result = scan(step, as_chunks(symbols), start=3)
    assert [*result.entries, result.final_state] == list(states[::CHUNK_LENGTH])
    totals = np.cumsum(states[:-1] * symbols)
    assert list(result.totals) == list(totals[CHUNK_LENGTH - 1 :: CHUNK_LENGTH])


def test_preserves_passthrough_columns_and_replaces_conflicting_columns(spark):
    docs_df = documents(spark, [(1, "one two")])
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), 1, ["a.b", "n_tokens", "text"]
    )
    assert_rows(counts_df, [("given", "one two", 7, 2, True)])
    assert count_tokens(
        docs_df.limit(0), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(x'61ff62') AS text")
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert counts_df.first().n_tokens == len(
        library.encode("a\N{REPLACEMENT CHARACTER}b")
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER))
