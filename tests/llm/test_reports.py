"""Validate the full-table reports on sample data against SQL, tokenizer libraries and labels."""

import runpy
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedmill.llm import duckdb_sql, reports
from feedmill.llm.corpus import resolve_tokenizer_path
from tests.llm import test_personal_data, test_search, test_secret_scan, test_simhash
from tests.support import assert_matches_sql, assert_rows, read_table_rows


@pytest.fixture(scope="module")
def docs(sample_dir):
    return sorted(
        (row["doc_id"], row["text"] or "")
        for row in read_table_rows(sample_dir, "documents")
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.line_dedup, duckdb_sql.LINE_DEDUP_SQL),
        (reports.decontamination, duckdb_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["line_dedup", "decontamination"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    assert_matches_sql(report(spark, sample_dir), statement, sample_dir)


@pytest.mark.parametrize(
    ("report", "by_patterns", "kinds"),
    [
        (reports.secret_scan, test_secret_scan.by_patterns, "assign access hex"),
        (reports.personal_data, test_personal_data.by_patterns, "email ip card phone"),
    ],
)
def test_span_report_matches_reference_regexes(
    spark, sample_dir, docs, report, by_patterns, kinds
):
    result_df = report(spark, sample_dir)
    assert result_df.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds.split()),
        "base_sha256",
        "spans",
    ]
    false_positives = 0
    for row, (doc_id, text) in zip(sorted(result_df.collect()), docs, strict=True):
        spans = [":".join(map(str, span)) for span in by_patterns(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in kinds.split()
        ]
        assert row[:-1] == (doc_id, *counts, sha256_hex(",".join(spans)))
        assert [span for span in row.spans.split(",") if span in spans] == spans
        false_positives += bool(row.spans) and not spans
    assert false_positives <= len(docs) / 200


def test_token_counts(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(reports.BYTE_TOKENIZER)))
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in docs
    ]
    assert_rows(
        reports.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in counts],
    )


def test_sentence_pieces(spark, sample_dir, docs):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(reports.PIECE_MODEL))
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for doc_id, ids in ((doc_id, tokenizer.encode(text)) for doc_id, text in docs)
    ]
    assert_rows(reports.sentence_pieces(spark, sample_dir), expected)


def test_simhash_dedup(spark, sample_dir, docs):
    fingerprints = {
        doc_id: test_simhash.reference_simhash(text) for doc_id, text in docs
    }
    min_doc_ids = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    clusters = test_simhash.reference_clusters(min_doc_ids, 4)
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(map(min_doc_ids.get, clusters[fingerprint])),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows(reports.simhash_dedup(spark, sample_dir), expected)


def test_token_store(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(reports.WORD_TOKENIZER)))
    expected, offset = [], 0
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_rows(reports.token_store(spark, sample_dir), expected)


def test_similar_documents(spark, sample_dir, docs):
    expected = test_search.brute_force_search(
        docs, [doc for doc in docs if doc[0] % 50 == 0], 10
    )
    assert_rows(reports.similar_documents(spark, sample_dir), expected)


def test_quality_predictions_match_held_out_labels(spark, training_dir):
    predictions = {
        row.doc_id: row.keep
        for row in reports.quality_scores(spark, training_dir).collect()
    }
    assert len(predictions) == len(read_table_rows(training_dir, "documents"))
    held_out = [
        row
        for row in read_table_rows(training_dir, "labels")
        if row["toxic"] >= row["quality"]
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[row["doc_id"]] == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.93


def test_cli_saves_report(spark, sample_dir, docs, tmp_path, monkeypatch):
    cli_args = ["--data-dir", sample_dir, "--save-to", str(tmp_path / "leaks")]
    monkeypatch.setattr("sys.argv", ["feedmill.llm", "decontamination", *cli_args])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("feedmill.llm", run_name="__main__")
    assert spark.read.parquet(cli_args[-1]).count() == len(docs)
