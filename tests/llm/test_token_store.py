from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from feedmill.llm.corpus import resolve_tokenizer_path
from feedmill.llm.grammar import compress
from feedmill.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from feedmill.llm.token_store import TokenStore, write_token_store
from tests.llm.samples import (
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_random_texts,
    generate_prose,
    with_edge_case_rows,
)

END = 1


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=60),
    st.integers(1, 80),
    st.sampled_from([0, 3, 32_768, 100_000]),
    st.data(),
)
def test_compression_round_trips_any_window(pattern, repeats, max_rules, data):
    ids = np.array(pattern * repeats)
    grammar = compress(ids, max_rules)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert list(grammar.expand(0, len(ids))) == list(ids)
    assert list(grammar.expand(start, stop)) == list(ids[start:stop])


@pytest.mark.parametrize("ids", [np.zeros(100_000, int), np.tile(np.arange(500), 200)])
def test_repetitive_input_compresses_to_nested_rules(ids):
    grammar = compress(ids)
    assert len(grammar.sequence) + len(grammar.rules) < len(ids) / 50
    assert grammar.lengths.max() >= 500


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_store_matches_reference_tokenizer_and_is_sorted_by_doc_id(
    spark, tmp_path, name
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    store_dir = str(tmp_path / "store")
    docs = with_edge_case_rows(
        [
            *generate_random_texts(EDGE_CASE_FRAGMENTS, 1500),
            generate_prose(Random(1), 3000),
        ]
    )
    write_token_store(
        documents(spark, docs), resolve_tokenizer_path(name), store_dir, END, 4000
    )
    store = TokenStore(spark, store_dir)
    rows = store.documents().orderBy("start").collect()
    stored = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ]

    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in docs
    ]
    assert Counter(stored) == Counter((doc_id, (*ids, END)) for doc_id, ids in encoded)
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)
    offsets = list(accumulate((row.n_tokens for row in rows), initial=0))
    assert [*(row.start for row in rows), store.n_tokens] == offsets

    all_token_ids = [token_id for _, ids in stored for token_id in ids]
    for start, stop in (
        (0, 1),
        (777, 19_000),
        (offsets[-1] - 30_000, offsets[-1] + 5),
        (9, 9),
    ):
        chunks = store.window(start, stop).orderBy("start").collect()
        assert [
            token_id for chunk in chunks for token_id in chunk.ids
        ] == all_token_ids[start:stop]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_args = resolve_tokenizer_path(WORD_TOKENIZER), str(tmp_path / "store"), END
    store = write_token_store(documents(spark, []), *write_args)
    assert store.documents().isEmpty() and store.window(0, 5).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, [(1, "a")]), *write_args)
