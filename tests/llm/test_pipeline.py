from random import Random

import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from feedmill.operators.frames import create_literal_df
from feedmill.llm.tasks import distribute_package
from feedmill.session import get_checkpoint_dir
from tests.llm.samples import CONFLICTING_COLUMNS, documents, generate_prose
from tests.support import assert_rows


def write_corpus(spark, output_dir, docs, trusted_ids, questions):
    docs_df = documents(spark, docs).withColumns(
        {
            "lang": expr("if(doc_id = 7, NULL, 'xx')"),
            "source": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
        }
    )
    labels = [(doc_id, 1, 0) for doc_id in trusted_ids]
    tables = {
        "documents": docs_df,
        "labels": create_literal_df(
            spark, "doc_id long, quality int, toxic int", labels
        ),
        "benchmark": create_literal_df(
            spark, "item_id long, text string", enumerate(questions)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_expected_content(spark, tmp_path, workspace):
    rng = Random(9)
    texts = {
        doc_id: generate_prose(rng, 30_000 if doc_id == 8 else 200)
        for doc_id in range(120)
    }
    footer = generate_prose(rng, 15)
    question = generate_prose(rng, 15)
    with_footer = {doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in range(60, 65)}
    docs = [
        *(texts | with_footer).items(),
        *[(200, texts[0].upper().replace(" ", "!! ")), (201, None), (202, "")],
        *[(210, texts[1]), (211, texts[1].replace(" ", "  ")), (2, texts[2])],
        (220, f"{generate_prose(rng, 100)} {question}"),
        (None, null_id_text := generate_prose(rng, 100)),
    ]
    data_dir = write_corpus(
        spark, tmp_path / "data", docs, range(10, 50), [question, None]
    )
    result_df = corpus_pipeline.run_pipeline(spark, data_dir, workspace.root)

    columns = ["doc_id", "text", *CONFLICTING_COLUMNS, "lang", "source", "n_chars"]
    remaining_ids_by_stage = [[210, 211, 220], [210, 211, 220], [220], []]
    for (name, _), remaining_ids in zip(corpus_pipeline.STAGES, remaining_ids_by_stage):
        stage_df = spark.read.parquet(*workspace.finished_outputs(f"corpus/{name}"))
        assert stage_df.columns == columns
        assert stage_df.filter("n_chars <> length(text) OR `a.b` <> 'given'").isEmpty()
        assert_rows(
            stage_df.filter("doc_id >= 200").select("doc_id"), zip(remaining_ids)
        )
    expected = texts | {64: with_footer[64], None: null_id_text}
    assert_rows(result_df.select("doc_id", "decoded"), expected.items())

    resumed_df = corpus_pipeline.run_pipeline(spark, data_dir, workspace.root)
    assert sorted(resumed_df.inputFiles()) == sorted(result_df.inputFiles())


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [3, 3]),
        (corpus_pipeline.remove_common_lines, [1, 2, 3, 3, None]),
        (corpus_pipeline.remove_near_duplicates, [3, None]),
        (corpus_pipeline.remove_benchmark_leaks, [1, 2, 3, 3, None]),
        (corpus_pipeline.encode, [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, stage, kept):
    edge_case_rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, None)]
    data_dir = write_corpus(spark, tmp_path, edge_case_rows, [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert_rows(stage(spark, docs_df, data_dir).select("doc_id"), zip(kept))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_quality_stage_cleans_up_model_checkpoints(spark, tmp_path, workspace):
    docs = [(doc_id, generate_prose(Random(doc_id), 2000)) for doc_id in range(60)]
    data_dir = write_corpus(spark, tmp_path / "data", docs, range(60), [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    checkpoint_dir = get_checkpoint_dir(spark)
    distribute_package(spark)
    size_before = workspace.storage.size(checkpoint_dir)
    filtered_df = corpus_pipeline.filter_quality(spark, docs_df, data_dir)
    assert workspace.storage.size(checkpoint_dir) - size_before < 60_000
    assert_rows(filtered_df.select("doc_id", "text"), docs)
