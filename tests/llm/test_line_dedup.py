import re
from collections import defaultdict
from random import Random

import pytest

from feedmill.llm.line_dedup import LineHistory, dedupe_batch, dedupe_lines, hash_lines
from tests.llm.samples import documents, lower_ascii, with_edge_case_rows
from tests.support import assert_rows

LINE_TEMPLATE = "this line is long enough to be judged, number {}"
OUTPUT_COLUMNS = "document.doc_id", "kept_text", "n_lines", "n_dropped"


def reference_line_dedup(docs):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 40
            or len(doc_ids := doc_ids_by_line[normalize(line)]) < 5
            or max(doc_ids) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_frequent_lines_only_in_document_with_highest_id(spark, batches):
    rng = Random(4)
    lines = [
        *map(LINE_TEMPLATE.format, range(60)),
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "Aé" * 20,
        "aé" * 20,
    ]

    def perturb_line(line):
        return rng.choice(
            [line, line.replace("this", "THIS"), f" \t{line}\r", f"{line}\xa0"]
        )

    texts = [
        "\n".join(map(perturb_line, rng.choices(lines, k=n % 12))) for n in range(1, 70)
    ]
    docs = with_edge_case_rows(texts, long_text="\n".join(lines[:3] * 5000))
    result_df = dedupe_lines(documents(spark, docs), batches=batches)
    assert_rows(result_df.select(*OUTPUT_COLUMNS), reference_line_dedup(docs))


def test_history_resumes_compacts_and_adds_batches_idempotently(spark, workspace):
    dropped_counts = []
    for batch_id in (0, 1, 1, 2, 3, 4):
        history = LineHistory(spark, workspace.root, runs_per_level=2)
        batch_df = documents(
            spark,
            [(batch_id, f"{LINE_TEMPLATE}\n{LINE_TEMPLATE.format(batch_id)}")],
            partitions=1,
        )
        dropped_counts.append(
            dedupe_batch(batch_df, history, str(batch_id), min_documents=3)
            .first()
            .n_dropped
        )
    assert dropped_counts == [0, 0, 0, 1, 1, 1]
    assert list(map(len, history.levels)) == [1, 0, 1]
    assert history.surplus(hash_lines(documents(spark, [(0, LINE_TEMPLATE)]))).isEmpty()


def test_sort_merge_join_does_not_shuffle_or_sort_history_runs(
    spark, workspace, capsys
):
    def make_hashed_lines(start, end):
        text_expr = "repeat('x', 40) || id AS text"
        return hash_lines(spark.range(start, end).selectExpr("id AS doc_id", text_expr))

    history = LineHistory(spark, workspace.root)
    history.add("first", make_hashed_lines(0, 50))
    history.add("second", make_hashed_lines(50, 100))
    unseen_df = history.unseen(make_hashed_lines(40, 103))
    assert unseen_df.count() == 3
    unseen_df.explain()
    plan_nodes = re.findall(
        r"SortMergeJoin|Exchange|Sort \[|Python|Arrow", capsys.readouterr().out
    )
    assert sorted(plan_nodes) == [
        "Exchange",
        "Sort [",
        "SortMergeJoin",
        "SortMergeJoin",
    ]


def test_handles_empty_input(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()
