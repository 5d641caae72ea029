"""Reports that run each operator with its defaults on a data directory's full `documents` table.

Long outputs are reported as digests, so that two runs or two systems can be compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from feedmill.llm.corpus import (
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from feedmill.llm.decontamination import find_benchmark_passages
from feedmill.llm.line_dedup import dedupe_lines
from feedmill.llm.personal_data import PATTERNS, find_personal_data, train_span_tagger
from feedmill.llm.personal_data_examples import generate_training_examples
from feedmill.llm.quality import (
    classify_quality,
    train_quality_model,
    filter_trusted_documents,
)
from feedmill.llm.search import build_index, search
from feedmill.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from feedmill.llm.sentence_pieces import encode_pieces
from feedmill.llm.simhash import simhash_components
from feedmill.llm.token_counts import count_tokens
from feedmill.llm.token_store import write_token_store
from feedmill.workspace import Workspace

__all__ = [
    "decontamination",
    "line_dedup",
    "personal_data",
    "quality_scores",
    "secret_scan",
    "sentence_pieces",
    "simhash_dedup",
    "similar_documents",
    "token_counts",
    "token_store",
]

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
QUERY_SAMPLE_INTERVAL = 50


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _build_span_report(
    found: DataFrame, regex_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter(regex_spans, lambda span: span.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(regex_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of regex-matched secrets, plus all spans, per document."""
    docs = read_documents(spark, data_dir)
    findings = find_secrets(
        docs, train_randomness_model(generate_training_samples(docs))
    )
    regex_spans = F.filter("spans", lambda span: span.kind != "random")
    return _build_span_report(findings, regex_spans, ["assign", "access", "hex"])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of regex-matched personal data, plus all spans, per document."""
    tagger = train_span_tagger(generate_training_examples(spark))
    findings = find_personal_data(read_documents(spark, data_dir), tagger)
    return _build_span_report(
        findings, F.filter("spans", lambda span: span.checked), list(PATTERNS)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report byte and byte-level BPE token counts per document, flagging those over 512 tokens."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer_path)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, common lines dropped and a digest of the text left."""
    kept_digest = sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256")
    deduplicated = dedupe_lines(read_documents(spark, data_dir))
    return deduplicated.select("document.doc_id", "n_lines", "n_dropped", kept_digest)


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_documents(spark, data_dir), model_path, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash_components(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_store(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to `token_store/` and read back each document's offset and checksum."""
    output_dir = Workspace(spark, workspace_dir).new_output("token_store")
    docs = read_corpus_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        output_dir,
        EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity and `keep` flag under a model of the trusted documents."""
    docs = read_documents(spark, data_dir)
    trusted_docs = filter_trusted_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return classify_quality(docs, train_quality_model(trusted_docs))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and from which items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Index all documents in `search_index/` and query it with the text of every 50th `doc_id`."""
    docs = read_documents(spark, data_dir)
    index = build_index(
        docs, Workspace(spark, workspace_dir).new_output("search_index")
    )
    query_docs = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search(index, query_docs.select(col("doc_id").alias("query_id"), "text"))
