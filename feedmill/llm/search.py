"""Exact top-k BM25 search over a corpus, for batches of queries.

The index is partitioned by document into shards of bounded size, so a term found in every document
never becomes a hot key. Queries are grouped into blocks with corpus-wide document frequencies and
cross-joined with the shards. All shards score with the same statistics, so merging their top k
gives the exact global top k. Each task tracks every query's best scores across shards and prunes
documents that score below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from feedmill.llm.arrays import lengths_to_offsets, to_list_array
from feedmill.llm.block_max import SCORE_UNIT, ShardSearcher, build_postings
from feedmill.llm.corpus import whole_text
from feedmill.llm.tasks import (
    BATCH_BYTES,
    map_batches,
    map_texts,
    rebatch,
    write_large_rows,
)
from feedmill.llm.words import split_words
from feedmill.operators.frames import skew_safe_join, materialize_as_table
from feedmill.workspace import Workspace

TOP_K = 10
K1, B = 1.2, 0.75
SHARD_TEXT_BYTES = 40 * 1024**2
# Each shard is re-read and prepared for every block, so blocks must be large to amortise the cost.
TERMS_PER_BLOCK = 2_000_000
MERGE_FAN_IN = 256

SHARD_SCHEMA = (
    "n_docs long, n_words long, doc_ids array<long>, lengths array<int>,"
    " terms array<string>, sizes array<int>, docs binary, counts binary"
)
BLOCK_SCHEMA = (
    "query_ids array<long>, query_terms array<array<int>>, words array<string>,"
    " frequencies array<long>"
)
# `loss` is the negated score, so an ascending sort orders by highest score, then lowest id.
HITS_SCHEMA = "query_id long, shard long, hits array<struct<loss: long, doc_id: long>>"


def _words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.utf8_lower(texts))


def _to_single_row(*columns: np.ndarray | pa.Array) -> list[pa.ListArray]:
    return [to_list_array(values, [0, len(values)]) for values in columns]


def _shards(shard_text_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for shard in rebatch(batches, shard_text_bytes):
        words = [_words(batch["text"]) for batch in rebatch([shard], BATCH_BYTES)]
        doc_lengths = np.concatenate(
            [chunk.value_lengths().to_numpy() for chunk in words]
        )
        postings = build_postings([chunk.values for chunk in words], doc_lengths)
        yield [
            [len(shard)],
            [doc_lengths.sum()],
            *_to_single_row(
                shard["doc_id"], doc_lengths, postings.terms, postings.sizes
            ),
            [postings.docs.tobytes()],
            [postings.counts.tobytes()],
        ]


def build_index(
    docs: DataFrame, output_dir: str, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> DataFrame:
    """Write a full-text inverted index to a new `output_dir`, one row per shard, without a shuffle.

    Words are lower-cased runs of letters, digits and non-ASCII characters. A null or empty text
    counts as a document without words, duplicate rows count as separate documents, and rows with a
    null id are dropped. Empty input returns no rows, and other columns are ignored. Shards store
    no corpus statistics, so the union of two indexes is also a valid index.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", whole_text().alias("text")
    )
    shards = map_batches(texts, partial(_shards, shard_text_bytes), SHARD_SCHEMA)
    return write_large_rows(shards, output_dir)


def _pack_query_block(rows: pa.Table) -> pa.Table:
    words = rows["term"].combine_chunks().dictionary_encode()
    doc_freqs = np.zeros(len(words.dictionary), np.int64)
    doc_freqs[words.indices.to_numpy()] = rows["frequency"].to_numpy()
    encoded = pa.table({"query_id": rows["query_id"], "term": words.indices})
    queries = encoded.group_by("query_id", use_threads=False).aggregate(
        [("term", "distinct")]
    )
    query_ids, terms = (
        queries[name].combine_chunks() for name in ("query_id", "term_distinct")
    )
    column_names = ["query_ids", "query_terms", "words", "frequencies"]
    return pa.table(
        _to_single_row(query_ids, terms, words.dictionary, doc_freqs), column_names
    )


def _build_query_blocks(
    index: DataFrame, queries: DataFrame, terms_per_block: int
) -> DataFrame:
    """Group queries into blocks that include the document frequency of each query term."""
    valid_queries = queries.filter("query_id IS NOT NULL").select(
        col("query_id").cast("long"), "text"
    )
    tokenized = map_texts(
        valid_queries,
        lambda texts: [_words(texts)],
        "words array<string>",
        ["query_id"],
    )
    query_terms = tokenized.select(
        "query_id", explode(array_distinct("words")).alias("term")
    )
    query_terms = materialize_as_table(query_terms)
    index_terms = index.select(inline(arrays_zip("terms", "sizes"))).toDF(
        "term", "size"
    )
    doc_freqs = index_terms.groupBy("term").agg(F.sum("size").alias("frequency"))
    query_doc_freqs = doc_freqs.join(
        query_terms.select("term").distinct(), "term", "left_semi"
    )
    n_blocks = max(ceil(query_terms.count() / terms_per_block), 1)
    block_id = pmod(xxhash64("query_id"), lit(n_blocks))
    joined = skew_safe_join(query_terms, query_doc_freqs, ["term"]).withColumn(
        "block", block_id
    )
    blocks = joined.groupBy("block").applyInArrow(_pack_query_block, BLOCK_SCHEMA)
    return write_large_rows(
        blocks, Workspace(index.sparkSession).new_output("query_blocks")
    )


@dataclass(frozen=True)
class _BM25Scorer:
    n_docs: int
    mean_length: float
    k1: float
    b: float

    def impacts(self, pair: pa.StructScalar, doc_freqs: np.ndarray) -> np.ndarray:
        """Compute each shard posting's score contribution from corpus-wide document frequencies."""
        idf = np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        doc_lengths = pair["lengths"].values.to_numpy()
        length_norms = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        term_freqs = np.frombuffer(pair["counts"].as_buffer(), "<u4")
        impacts = length_norms.take(np.frombuffer(pair["docs"].as_buffer(), "<u2"))
        impacts += term_freqs
        np.divide(term_freqs, impacts, out=impacts)
        impacts *= np.repeat(
            idf * (self.k1 + 1) / SCORE_UNIT, pair["sizes"].values.to_numpy()
        )
        return np.ceil(impacts, out=impacts)


def _search_pair(
    pair: pa.StructScalar, scoring: _BM25Scorer, top_scores: np.ndarray
) -> list:
    """Return one shard's top-k candidates for each query in one block.

    `top_scores` holds each query's best k scores so far in ascending order and is updated in place.
    """
    doc_ids = pair["doc_ids"].values.to_numpy()
    sizes = pair["sizes"].values.to_numpy()
    term_ids = (
        pc.index_in(pair["words"].values, pair["terms"].values).fill_null(-1).to_numpy()
    )
    doc_freqs = np.zeros(len(sizes))
    doc_freqs[term_ids[term_ids >= 0]] = pair["frequencies"].values.to_numpy()[
        term_ids >= 0
    ]
    id_order = np.argsort(doc_ids, kind="stable")
    docs = (
        np.argsort(id_order)
        .astype(np.uint16)
        .take(np.frombuffer(pair["docs"].as_buffer(), "<u2"))
    )
    searcher = ShardSearcher(
        sizes, docs, scoring.impacts(pair, doc_freqs), len(doc_ids)
    )

    query_terms = pair["query_terms"].values
    all_terms = term_ids[query_terms.flatten().to_numpy()].astype(np.int64)
    queries = []
    for start, end in pairwise(
        lengths_to_offsets(query_terms.value_lengths().to_numpy()).tolist()
    ):
        terms = np.sort(all_terms[start:end])
        queries.append(terms[terms.searchsorted(0) :])
    k = top_scores.shape[1]
    results = list(searcher.tops(queries, k, top_scores[:, 0].tolist()))
    hit_indices, scores = map(np.concatenate, zip(*results))
    hits = pa.StructArray.from_arrays(
        [-scores, doc_ids[id_order][hit_indices]], ["loss", "doc_id"]
    )
    hit_offsets = lengths_to_offsets([len(indices) for indices, _ in results])
    new_scores = np.zeros_like(top_scores)
    new_scores[np.arange(k) < np.diff(hit_offsets)[:, None]] = scores
    top_scores[:] = np.sort(np.hstack([top_scores, new_scores]))[:, k:]
    return [
        pair["query_ids"].values,
        np.full(len(results), doc_ids.sum()),
        to_list_array(hits, hit_offsets),
    ]


def _search_pairs(
    scoring: _BM25Scorer, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    scores_by_block = {}
    for batch in batches:
        for pair in batch.to_struct_array():
            ids = pair["query_ids"].values
            top_scores = scores_by_block.setdefault(
                ids[0].as_py(), np.zeros((len(ids), k), np.int64)
            )
            yield _search_pair(pair, scoring, top_scores)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    k1: float = K1,
    b: float = B,
    terms_per_block: int = TERMS_PER_BLOCK,
    merge_fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return the top `k` documents (`rank`, `doc_id`, `score`) for each query (`query_id`, `text`).

    Each distinct word in the text is a query term, and rows that share a `query_id` form one
    query. Each term's score contribution is rounded up to a multiple of 1e-6, and ties go to the
    lower `doc_id`. Only documents matching at least one term are returned. A query returns no rows
    if its id is null, it has no words or the index is empty.
    """
    n_shards, n_docs, n_words = index.agg(
        count("*"), F.sum("n_docs"), F.sum("n_words")
    ).first()
    scoring = _BM25Scorer(n_docs, n_words / n_docs if n_words else 1.0, k1, b)
    blocks = _build_query_blocks(index, queries, terms_per_block)
    # Each task reads one shard partition and one block partition directly; neither is shuffled.
    pairs = index.join(blocks.hint("shuffle_replicate_nl"))
    hits = map_batches(pairs, partial(_search_pairs, scoring, k), HITS_SCHEMA)

    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while n_shards > merge_fan_in:
        n_shards = ceil(n_shards / merge_fan_in)
        merge_group = pmod(xxhash64("shard"), lit(n_shards)).alias("shard")
        hits = hits.groupBy("query_id", merge_group).agg(top_hits)
    ranked = (
        hits.groupBy("query_id").agg(top_hits).select("query_id", posexplode("hits"))
    )
    return ranked.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.doc_id",
        F.round(-col("col.loss") * SCORE_UNIT, 6).alias("score"),
    )
