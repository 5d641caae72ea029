"""All credentials in these tests are fake."""

import re
import string
from itertools import pairwise
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, transform

from feedmill.llm.secret_scan import (
    ALPHABET,
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from feedmill.operators.frames import create_literal_df
from tests.llm.samples import (
    documents,
    generate_random_texts,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_rows

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "token",
        "API_KEY",
        "apikey",
        "secret",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
    ),
    *(
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "x.y/z",
        "AKIA",
        "ZZ99ZZ99",
        "0123456789ab",
        "deadbeef00ff",
    ),
]


def by_patterns(text):
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark, enumerate(generate_prose(Random(seed), 200) for seed in range(20))
    )
    return train_randomness_model(generate_training_samples(corpus_df))


def test_pattern_spans_match_reference_regexes(spark, model):
    docs = with_edge_case_rows(
        [
            *generate_random_texts(TEXT_FRAGMENTS, 400),
            "token=token: abcdefg",
            "token=abcde",
        ]
    )
    pattern_spans = F.filter("spans", lambda span: span.kind != "random")
    formatted_spans = transform(
        pattern_spans, lambda span: concat_ws(" ", span.kind, span.start, span.end)
    )
    assert_rows(
        find_secrets(documents(spark, docs), model).select("doc_id", formatted_spans),
        [
            (doc_id, [" ".join(map(str, span)) for span in by_patterns(text or "")])
            for doc_id, text in docs
        ],
    )


def test_score_is_log_likelihood_ratio_of_smoothed_markov_chains(spark):
    samples = [
        ("ab1", True),
        ("1a", True),
        ("aab", False),
        (None, True),
        ("a", None),
        ("é", True),
    ]
    model = train_randomness_model(
        create_literal_df(spark, "sample string, is_random boolean", samples)
    )

    def compute_log_likelihood(token, train_samples):
        bigrams = [
            bigram for sample in train_samples for bigram in pairwise(f"^{sample}")
        ]
        uniform_prob, total = 1 / len(ALPHABET), 0
        for bigram in pairwise(f"^{token}"):
            context_bigrams = [other for other in bigrams if other[0] == bigram[0]]
            observed_prob = (
                context_bigrams.count(bigram) / len(context_bigrams)
                if context_bigrams
                else uniform_prob
            )
            total += log(0.9 * observed_prob + 0.1 * uniform_prob)
        return total

    (score,) = spark.range(1).select(model.score(lit("aab1-"))).first()
    expected = compute_log_likelihood("aab1-", ["ab1", "1a"]) - compute_log_likelihood(
        "aab1-", ["aab"]
    )
    assert score == pytest.approx(expected, abs=0.005)


def test_detects_unseen_keys_and_ignores_unseen_identifiers(spark, model):
    rng = Random(8)
    alphabets = string.ascii_letters + string.digits, string.ascii_uppercase + "234567"
    keys = ["".join(rng.choices(alphabets[i % 2], k=24 + i % 20)) for i in range(200)]
    words = "render window button history shadow vertical payload monitor thread socket".split()
    naming_styles = (
        "_".join,
        "-".join,
        "".join,
        lambda parts: "".join(map(str.title, parts)),
    )
    identifiers = [
        naming_styles[i % 4](rng.sample(words, 3 + i % 2)) for i in range(200)
    ]
    docs_df = documents(spark, enumerate(f"é {token}." for token in keys + identifiers))
    detections = {
        row.doc_id: row.spans[0]
        for row in find_secrets(docs_df, model).collect()
        if row.spans
    }
    assert (
        sum(
            detections.get(doc_id) == ("random", 2, 2 + len(key))
            for doc_id, key in enumerate(keys)
        )
        >= 195
    )
    assert sum(doc_id >= len(keys) for doc_id in detections) <= 2


def test_handles_empty_input_and_scans_without_python_udfs_or_shuffle(spark, capsys):
    docs_df = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    result_df = find_secrets(
        docs_df, train_randomness_model(generate_training_samples(docs_df))
    )
    assert result_df.isEmpty()
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
