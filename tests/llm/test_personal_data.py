"""All names, addresses and numbers in these tests are synthetic."""

import re
from itertools import pairwise, product

import numpy as np
import pytest

from feedmill.llm import crf
from feedmill.llm.arrays import lengths_to_offsets
from feedmill.llm.crf import LinearChainCRF
from feedmill.llm.personal_data import (
    find_personal_data,
    pattern_spans,
    train_span_tagger,
)
from feedmill.llm.personal_data_examples import (
    EXAMPLE_SCHEMA,
    generate_training_examples,
)
from feedmill.operators.frames import create_literal_df
from tests.llm.samples import documents, generate_random_texts, with_edge_case_rows
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *(
        "a",
        "b_c",
        "@",
        "@x.y",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+49 ",
        "(",
        ")",
        "é",
        "😀",
        "\n",
        "٣",
    ),
    *("1", "25", "255", "256", "0007", "1.2.", "10.0.0.1"),
    *("4111111111111111", "4111 1111 ", "5550100"),
]


def passes_luhn(digits):
    weighted_digits = (
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(weighted_digits))) % 10 == 0


def by_patterns(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 < len(extract_digits(m)) < 20
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 < len(extract_digits(m)) < 16,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_span_tagger(generate_training_examples(spark))


def test_validated_spans_match_regex_reference(spark, tagger):
    docs = with_edge_case_rows(
        [
            *generate_random_texts(TEXT_FRAGMENTS, 600, 25),
            "a@b.c_d@e.f",
            "1.2.3.999.4.5.6.7",
        ]
    )
    spans_expr = "transform(filter(spans, s -> s.checked), s -> concat_ws(' ', s.kind, s.start, s.end))"
    assert_rows(
        find_personal_data(documents(spark, docs), tagger).selectExpr(
            "doc_id", spans_expr
        ),
        [
            (doc_id, [" ".join(map(str, s)) for s in by_patterns(text or "")])
            for doc_id, text in docs
        ],
    )


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "+1(", "a@"])
def test_scans_long_near_matches_in_linear_time(unit):
    assert {kind for kind, _, _ in pattern_spans(unit * 200_000)} <= {"ip"}


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([3, 0, 1, 5, 2, 5])
    model = LinearChainCRF(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(7, size=(2, offsets[-1]))
    emissions, (marginals, _) = model.weights[features].sum(axis=0), model.marginals(
        features, offsets
    )
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = emissions[np.arange(start, end), paths].sum(axis=1)
        scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert list(model.decode(features, offsets)[start:end]) == list(
            paths[scores.argmax()]
        )
        expected = np.average(np.eye(3)[paths], axis=0, weights=np.exp(scores))
        assert marginals[start:end] == pytest.approx(expected)


def reference_viterbi(model, features):
    """Decode a single sequence with the standard Viterbi algorithm."""
    emissions = model.weights[features].sum(axis=0)
    backpointers = []
    best_scores = emissions[0]
    for emission_scores in emissions[1:]:
        candidate_scores = best_scores[:, None] + model.transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0) + emission_scores
    path = [best_scores.argmax()]
    for previous_labels in reversed(backpointers):
        path.append(previous_labels[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("cycle_bonus", [0, 50])
def test_chunked_decoding_matches_reference_viterbi(monkeypatch, cycle_bonus):
    """A bonus on cyclic transitions keeps each lane's best path dependent on its initial state."""
    monkeypatch.setattr(crf, "LANES_PER_SWEEP", 5)
    rng = np.random.default_rng(2)
    offsets = lengths_to_offsets([5000, 0, 256, 1, 257, 2048, 0])
    cyclic_transitions = cycle_bonus * np.roll(np.eye(3), 1, axis=1)
    model = LinearChainCRF(
        rng.integers(-2, 3, (7, 3)) / 8,
        rng.integers(4, size=(3, 3)) + cyclic_transitions,
    )
    features = rng.integers(7, size=(2, offsets[-1]))
    labels = model.decode(features, offsets)
    for start, end in pairwise(np.unique(offsets)):
        assert list(labels[start:end]) == reference_viterbi(
            model, features[:, start:end]
        )


def test_decode_preserves_score_precision_on_long_sequences():
    model = LinearChainCRF(
        np.float32([[40, 0], [0, 0.25]]), np.zeros((2, 2), np.float32)
    )
    features = np.append(np.zeros(400_000, int), 1)[None]
    assert np.array_equal(
        model.decode(features, lengths_to_offsets([features.size])), features[0]
    )


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out_df = generate_training_examples(spark, 600, seed=99).withColumnRenamed(
        "spans", "labelled"
    )
    rows = find_personal_data(held_out_df, tagger, keep=["labelled"]).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.labelled}
    predicted = {(n, *span[:3]) for n, row in enumerate(rows) for span in row.spans}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redacts_pattern_and_tagger_spans(spark, tagger):
    cases = {
        "😀 Dear Maria Quill, call 555-010-0199 now.": "😀 Dear <name>, call <phone> now.",
        "x\nmail a.b@example.com from 10.0.0.1": "x\nmail <email> from <ip>",
        "Released under the Open Sample License, Version 2.0.": None,
        "It ran from 1999-2004 and cost $1,200.50.": None,
    }
    result_df = find_personal_data(
        documents(spark, enumerate(cases)), tagger, ["text"], redact=True
    )
    assert_rows(
        result_df.drop("spans"),
        [(text, redacted or text) for text, redacted in cases.items()],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("a b", [None, (None, 0, 1)])]])
def test_falls_back_to_patterns_without_valid_training_examples(spark, rows):
    tagger = train_span_tagger(create_literal_df(spark, EXAMPLE_SCHEMA, rows))
    (result,) = find_personal_data(
        documents(spark, [(1, "Mr. A B a@b.c")]), tagger
    ).collect()
    assert result.spans == [("email", 8, 13, True)]
    assert find_personal_data(documents(spark, [(1, None)]), tagger).first().spans == []
    assert find_personal_data(documents(spark, []), tagger).isEmpty()
