import string

import pytest
from sentencepiece import SentencePieceProcessor

from feedmill.llm.corpus import resolve_tokenizer_path
from feedmill.llm.reports import PIECE_MODEL
from feedmill.llm.sentence_pieces import decode_pieces, encode_pieces
from feedmill.operators.frames import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_random_texts,
    with_edge_case_rows,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model_file():
    return str(resolve_tokenizer_path(PIECE_MODEL))


def test_ids_and_decoded_text_match_sentencepiece(spark, model_file):
    tokenizer = SentencePieceProcessor(model_file=model_file)
    pieces = [
        tokenizer.id_to_piece(piece_id)
        for piece_id in range(tokenizer.get_piece_size())
    ]
    # Runs of spaces are the only case where merge priorities tie.
    space_runs = [
        f"{'x' * (length % 2)}{' ' * length}{'the' * (length % 3)}"
        for length in range(120)
    ]
    long_words = [
        *generate_random_texts(string.ascii_lowercase, 3, longest=30_000),
        "a" * 5001,
        "=" * 999,
    ]
    docs = with_edge_case_rows(
        [
            *generate_random_texts(EDGE_CASE_FRAGMENTS, 1000),
            *generate_random_texts(pieces, 2000, 12),
            *space_runs,
            *long_words,
        ]
    )
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in docs]
    assert_rows(
        encode_pieces(documents(spark, docs), model_file, with_decoded=True),
        [(doc_id, ids, len(ids), tokenizer.decode(ids)) for doc_id, ids in encoded],
    )


def test_encode_decode_round_trip(spark, model_file):
    docs = list(enumerate(["", " two  spaces\n", "naïve 中文 😀 \U0010fffd"]))
    assert_rows(
        decode_pieces(encode_pieces(documents(spark, docs), model_file), model_file),
        docs,
    )


def test_decode_handles_null_and_out_of_range_ids(spark, model_file):
    ids_df = create_literal_df(
        spark, "doc_id long, ids array<int>", enumerate([None, [None], [32_000]])
    )
    assert_rows(decode_pieces(ids_df, model_file), [(0, ""), (1, None), (2, None)])


def test_encode_handles_empty_input_and_null_text(spark, model_file):
    assert encode_pieces(documents(spark, []), model_file).isEmpty()
    assert_rows(encode_pieces(documents(spark, [(1, None)]), model_file), [(1, [], 0)])
