"""Python worker memory usage must not grow with the number of documents a task reads."""

import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from feedmill.functions import strict_json
from feedmill.session import configure_session
from feedmill.sources.feed_files import read_feed_files

RECORDS = [{"order_id": f"SO-{n}", "quantity": n, "notes": None} for n in range(300)]
MAX_OBJECT_BYTES = 8 * 1024**2


@pytest.fixture
def decoded(monkeypatch):
    """Decode one batch in-process and return the result and peak Python object memory in bytes."""
    monkeypatch.setattr(F, "arrow_udf", lambda function, _: function)

    def run(decode, documents):
        batch = pa.array(documents, pa.string())
        tracemalloc.start()
        try:
            return decode(batch), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    return run


def test_decoding_large_files_uses_bounded_memory(decoded):
    records, peak_bytes = decoded(
        strict_json.file_records, [json.dumps([0, *RECORDS * 10, 0])] * 20
    )
    assert records.value_lengths().to_pylist() == [3000] * 20
    assert peak_bytes < MAX_OBJECT_BYTES


def test_arrow_batch_size_is_bounded_for_large_pages(spark):
    def get_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.repeat(bodies.nbytes, len(bodies))

    configure_session(spark)
    pages_df = spark.range(400, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS body"
    )
    (max_batch_bytes,) = pages_df.select(
        F.max(arrow_udf(get_batch_bytes, "long")("body"))
    ).first()
    assert max_batch_bytes < 9 * 1024**2


def test_decoding_many_small_files_preserves_order_and_uses_bounded_memory(decoded):
    # The malformed file is synthetic test data.
    files = [
        text for n in range(300) for text in (json.dumps(RECORDS[:n]), None, "[1,")
    ]
    records, peak_bytes = decoded(strict_json.file_records, files)
    assert records.value_lengths().to_pylist() == [
        x for n in range(300) for x in (n, None, None)
    ]
    assert records[-3][-1]["cells"].as_py() == ["SO-298", "298", None]
    assert peak_bytes < MAX_OBJECT_BYTES


def test_arrow_batch_size_does_not_grow_with_json_file_count(spark, tmp_path):
    def get_batch_bytes(contents: pa.Array) -> pa.Array:
        return pa.repeat(contents.nbytes, len(contents))

    def measure_max_batch_bytes(n_files: int) -> int:
        spark.range(n_files).select(
            col("id").alias("file_id"),
            lit("orders.json").alias("file_name"),
            lit(json.dumps(RECORDS[:40])).alias("content"),
        ).write.parquet(f"{tmp_path}/{n_files}/landed_files")
        files_df = read_feed_files(spark, f"{tmp_path}/{n_files}", ["json"])
        return files_df.select(
            F.max(arrow_udf(get_batch_bytes, "long")("content"))
        ).first()[0]

    assert measure_max_batch_bytes(6000) < 1.1 * measure_max_batch_bytes(1200)
