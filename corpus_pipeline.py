"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage consumes the previous stage's output. Outputs are checkpointed to the cluster's shared
storage and read back, so losing an executor recomputes at most part of one stage.

All stages process full texts of any length and return empty output for empty input. All but the
last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from feedmill.llm.corpus import (
    read_corpus_table,
    read_documents,
    read_texts,
    resolve_tokenizer_path,
)
from feedmill.llm.decontamination import drop_contaminated
from feedmill.llm.line_dedup import dedupe_lines
from feedmill.llm.quality import (
    drop_low_quality,
    train_quality_model,
    filter_trusted_documents,
)
from feedmill.llm.reports import PIECE_MODEL
from feedmill.llm.sentence_pieces import encode_pieces
from feedmill.llm.simhash import drop_near_duplicates
from feedmill.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score poorly under a language model trained on those labelled good.

    Null and blank texts are also dropped. Duplicate rows, and rows with the same or a null id, are
    kept or dropped together. A null `lang` is treated as a separate language. If no documents are
    labelled good, only blank texts are dropped.
    """
    trusted_docs = filter_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    model = train_quality_model(trusted_docs)
    filtered_docs = drop_low_quality(docs, model)
    # The filter decisions are already materialized, so release the model to free space for texts.
    model.ngrams.discard()
    return filtered_docs


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in only one document.

    Rows are never dropped, even if all their lines are removed, and `n_chars` is updated for
    shortened texts. Null and empty texts are unchanged. Rows with the same or a null id count as
    one document.
    """
    deduped_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        deduped_doc = deduped_doc.withField("n_chars", length("kept_text").cast("long"))
    document = when(col("n_dropped") > 0, deduped_doc).otherwise(col("document"))
    return dedupe_lines(docs).select(inline(array(document)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster (4-word shingles, linked at Hamming distance <= 4).

    The smallest id is kept (nulls first), and only once if its row is duplicated. Null and blank
    texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item.

    Each row is checked independently, so null and empty texts and uncontaminated duplicate rows
    are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece `ids`, token count and decoded text.

    Produces one row per input row. `doc_id` is the only input column retained, and null text is
    treated as empty.
    """
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), with_decoded=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in the data directory `sf_dir`.

    Outputs are written to `corpus/<stage>/` in the workspace. Given the workspace of an interrupted
    run over the same data, the pipeline resumes after the last completed stage.
    """
    workspace = Workspace(spark, workspace_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not workspace.finished_outputs(f"corpus/{name}"):
            stage(spark, docs, sf_dir).write.parquet(
                workspace.new_output(f"corpus/{name}")
            )
        output_path = workspace.finished_outputs(f"corpus/{name}")[-1]
        docs = read_texts(spark, output_path)
    return spark.read.parquet(output_path)
