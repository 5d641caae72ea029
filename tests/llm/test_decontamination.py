import re
from random import Random

import numpy as np
import pytest

from feedmill.llm.aho_corasick import AhoCorasickAutomaton
from feedmill.llm.decontamination import drop_contaminated, find_benchmark_passages
from feedmill.operators.frames import create_literal_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_random_texts,
    lower_ascii,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_rows


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_overlap(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = min(len(item_words := tokenize(item_text)), 10)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words) if ngram_size else 0):
            if words[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def make_benchmark_df(spark, items):
    return create_literal_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 900])
def test_overlap_matches_brute_force_ngram_search(spark, automaton_text_bytes):
    rng = Random(6)
    passages = [generate_prose(rng, 20) for _ in range(12)]
    items = [
        *enumerate(passages),
        (100, passages[2]),
        (20, "É 23"),
        (21, "ing"),
        (22, "?!"),
    ]
    items += [(23, None), (None, "the a"), items[0]]

    def sample_excerpt():
        words = rng.choice(passages).split()[rng.randrange(8) :][: rng.randint(8, 16)]
        return rng.choice([" ", ",\n", "_"]).join(
            rng.choice([w, w.upper()]) for w in words
        )

    texts = [
        f"{sample_excerpt()}{noise}{sample_excerpt()}"
        for noise in generate_random_texts(EDGE_CASE_FRAGMENTS, 150, 8)
    ]
    docs = with_edge_case_rows(texts, " ".join(texts))
    input_dfs = documents(spark, docs), make_benchmark_df(spark, items)
    result_df = find_benchmark_passages(
        *input_dfs, automaton_text_bytes=automaton_text_bytes
    )
    assert_rows(
        result_df.drop("spans"),
        [(doc_id, *reference_overlap(text, items)) for doc_id, text in docs],
    )


@pytest.mark.parametrize("seed", range(5))
def test_automaton_finds_nested_and_overlapping_patterns(seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(1, 3, 80)
    text = rng.choice(3, 1500, p=[0.02, 0.49, 0.49])
    starts = rng.integers(68, size=25)
    lengths = rng.integers(1, 13, 25)
    automaton = AhoCorasickAutomaton(symbols, starts, lengths)
    expected = {
        (end - 1, final_state)
        for start, length, final_state in zip(starts, lengths, automaton.finals)
        for end in range(length, len(text) + 1)
        if (text[end - length : end] == symbols[start : start + length]).all()
    }
    assert sorted(zip(*automaton.matches(text))) == sorted(expected)
    assert list(automaton.depths(automaton.finals)) == list(lengths)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "😀 é: WHAT is  the café's name?\n— It is\tLe Rêve! (not the cafés)"
    items = [("q1", "What is the café's name", "le Rêve")]
    benchmark_df = create_literal_df(
        spark, "item_id string, question string, answer string", items
    )
    docs_df = documents(spark, [(1, text)])
    (row,) = find_benchmark_passages(
        docs_df, benchmark_df, ["question", "answer"], window=3
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is  the café's name",
        "Le Rêve",
    ]
    assert (row.n_hit, row.item_ids) == (8, ["q1"])


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_docs = [(1, "the answers"), (1, "the answers"), (2, None), (None, "")]
    docs_df = documents(spark, [*clean_docs, (3, "The Answer!")])
    result_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "the answer")])
    )
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df, [(*doc, *["given"] * len(CONFLICTING_COLUMNS)) for doc in clean_docs]
    )


def test_handles_empty_inputs(spark):
    result_df = find_benchmark_passages(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert_rows(result_df, [(1, 2, 0, [], [])])
    assert find_benchmark_passages(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
