import re
from collections import Counter, defaultdict
from math import ceil, log
from random import Random

import numpy as np
import pytest

from feedmill.llm.block_max import ShardSearcher
from feedmill.llm.search import build_index, search
from feedmill.operators.frames import create_literal_df
from tests.llm.samples import documents, generate_prose, with_edge_case_rows
from tests.support import assert_rows


def tokenize(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def brute_force_search(docs, queries, k):
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)

    def iter_scaled_bm25_scores(tf, terms):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        for term in terms & tf.keys():
            idf = log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            yield ceil(1e6 * idf * tf[term] * 2.2 / (tf[term] + length_norm))

    terms_by_query = defaultdict(set)
    for query_id, text in queries:
        terms_by_query[query_id].update(tokenize(text) if query_id is not None else ())
    for query_id, terms in terms_by_query.items():
        top_k = sorted(
            (-sum(iter_scaled_bm25_scores(tf, terms)), doc_id)
            for doc_id, tf in term_freqs
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score / 1e6)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def make_queries_df(spark, queries):
    return documents(spark, queries).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    ("k", "shard_bytes", "options"),
    [
        (10, 10**7, {}),
        (3, 9000, dict(terms_per_block=400, merge_fan_in=4)),
        (70, 20_000, {}),
    ],
)
def test_search_matches_brute_force(spark, tmp_path, k, shard_bytes, options):
    rng = Random(k)
    texts = [generate_prose(rng, rng.randint(1, 90)) for _ in range(600)]
    docs = with_edge_case_rows([*texts, *[texts[7]] * 25, "Éa-7 ÉA"])
    queries = [
        *docs[::40],
        *docs[-9:],
        docs[7],
        (900, "ka"),
        (901, "unheard"),
        (902, "éa KA ka"),
    ]
    index = build_index(documents(spark, docs), str(tmp_path / "index"), shard_bytes)
    result_df = search(index, make_queries_df(spark, queries), k, **options)
    assert_rows(result_df, brute_force_search(docs, queries, k))


def test_pruning_skips_full_scoring_for_most_documents():
    rng, n_docs = np.random.default_rng(0), 5000
    term_probs = 1 / np.arange(1.2, 400)[:, None]
    has_term = rng.random((len(term_probs), n_docs)) < term_probs
    impacts = has_term * np.ceil(
        -np.log(term_probs) * rng.uniform(500, 2000, has_term.shape)
    )
    impacts = impacts[np.argsort(-has_term.sum(axis=1))].astype(int)
    searcher = ShardSearcher(
        np.count_nonzero(impacts, axis=1),
        impacts.nonzero()[1],
        impacts[impacts > 0],
        n_docs,
    )
    n_matching = 0
    for _ in range(50):
        terms = np.union1d([0, 1, 4, 9], rng.integers(len(impacts), size=12))
        scores = impacts[terms].sum(axis=0)
        top_docs, top_scores = searcher.top(terms, 10)
        assert list(top_docs) == list(np.argsort(-scores, kind="stable")[:10])
        assert list(top_scores) == list(scores[top_docs])
        n_matching += np.count_nonzero(scores)
    assert searcher.n_scored < n_matching / 20


@pytest.mark.parametrize(
    ("docs", "queries"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_index_or_queries_return_no_results(spark, tmp_path, docs, queries):
    index = build_index(documents(spark, docs), str(tmp_path / "index"))
    assert search(
        index, create_literal_df(spark, "query_id long, text string", queries)
    ).isEmpty()


def test_search_handles_shards_with_and_without_terms(spark, tmp_path):
    shards = [[(1, None), (2, "?")], [(3, "a b")]]
    empty_index, populated_index = (
        build_index(documents(spark, shard), f"{tmp_path}/{len(shard)}")
        for shard in shards
    )
    result_df = search(
        empty_index.union(populated_index), make_queries_df(spark, [(0, "a")])
    )
    assert_rows(result_df, brute_force_search(shards[0] + shards[1], [(0, "a")], 10))


@pytest.mark.parametrize("largest", [2**24, 2**28])
def test_score_threshold_prunes_documents_and_preserves_ties(largest):
    rng, n_docs = np.random.default_rng(1), 3000
    has_term = rng.random((300, n_docs)) < 1 / np.arange(1.2, 301)[:, None]
    impacts = has_term * (largest - rng.integers(3, size=has_term.shape))
    impacts = impacts[np.argsort(-has_term.sum(axis=1))]
    searcher = ShardSearcher(
        np.count_nonzero(impacts, axis=1),
        impacts.nonzero()[1],
        impacts[impacts > 0],
        n_docs,
    )
    queries = [np.union1d(range(15), rng.integers(300, size=40)) for _ in range(40)]
    scores_by_query = [impacts[terms].sum(axis=0) for terms in queries]
    pruned_results = searcher.tops(
        queries, 10, [scores.max() + largest // 2 for scores in scores_by_query]
    )
    assert [len(top_docs) for top_docs, _ in pruned_results] == [0] * 40
    assert searcher.n_scored == 0

    thresholds = [np.sort(scores)[-4] for scores in scores_by_query]
    for scores, threshold, (top_docs, top_scores) in zip(
        scores_by_query, thresholds, searcher.tops(queries, 10, thresholds)
    ):
        ranked_docs = np.argsort(-scores, kind="stable")[:10]
        assert list(top_docs) == list(ranked_docs[scores[ranked_docs] >= threshold])
        assert list(top_scores) == list(scores[top_docs])
