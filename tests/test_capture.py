import random
from hashlib import md5
from itertools import pairwise

import pyarrow as pa
import pytest

from feedmill import streaming
from feedmill.plans import housekeeping
from feedmill.plans.intake.encodings import encoding_report
from feedmill.sources.folders import list_files
from feedmill.sources.log_tail import LogTail, read_range
from feedmill.sources.tables import read_table
from tests.support import assert_rows


def append(path, content: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(content)


def test_deep_subtree_is_fully_listed_across_multiple_tasks(spark, tmp_path):
    subtree_sizes = {f"host/logs/2025/02/{day}/app.log": day for day in range(1, 29)}
    file_sizes = subtree_sizes | {
        "empty.csv": 0,
        "host/.hidden/_mark": 0,
        "host/logs/.lock": 0,
    }
    for path, size in file_sizes.items():
        append(tmp_path / path, b"x" * size)
    listing_df = list_files(spark, str(tmp_path))
    assert_rows(listing_df.select("path", "size_bytes"), file_sizes.items())
    task_rows = listing_df.selectExpr("path", "spark_partition_id() AS task").collect()
    assert len({row.task for row in task_rows if row.path in subtree_sizes}) > 1


def test_lines_are_read_exactly_once_across_poll_and_split_boundaries():
    rng = random.Random(6)
    lines = ["", "é😀", "x" * 200_000, *("é" * rng.randrange(90) for _ in range(300))]
    content = "".join(f"{line}\n" for line in lines).encode() + b"unfinished"
    poll_offsets = [
        0,
        2,
        5,
        *sorted(rng.sample(range(6, len(content)), 40)),
        len(content),
    ]
    actual_lines = [
        line
        for poll_start, poll_end in pairwise(poll_offsets)
        for start, end in pairwise([*range(poll_start, poll_end, 997), poll_end])
        for line in read_range(pa.BufferReader(content), start, end)[1]
    ]
    assert actual_lines == lines


def test_tail_resumes_defers_partial_lines_and_resets_on_truncation(
    spark, tmp_path, workspace
):
    def poll():
        (progress,) = streaming.tail_logs(
            spark, workspace.root, log_dir=str(log_path.parent)
        ).collect()
        return progress[1:]

    log_path = tmp_path / "logs" / "a.log"
    append(log_path, b"one\n[ERROR] tw")
    append(log_path.with_suffix(".txt"), b"not a log\n")
    assert poll() == (1, 4, 0, 0, 4)
    append(log_path, b"o\n\n")
    assert poll() == (3, 17, 1, 0, 17)
    log_path.write_bytes(b"new\n")
    assert poll() == (4, 21, 1, 1, 4)


def test_interrupted_poll_is_replayed_before_next_poll(tmp_path, workspace):
    def process_batch(changed_files, poll_id):
        rows = (
            tail.lines(changed_files, bytes_per_range=3)
            .orderBy("path", "end_offset")
            .collect()
        )
        polls.append((poll_id, [row.line for row in rows]))
        if len(polls) == 1:
            raise InterruptedError("stopped for the test")

    tail = LogTail(workspace, "test", str(tmp_path / "logs"))
    polls = []
    append(tmp_path / "logs" / "host" / "deep" / "a.log", b"one\nlonger\nthr")
    with pytest.raises(InterruptedError):
        tail.poll(process_batch)
    append(tmp_path / "logs" / "host" / "deep" / "a.log", b"ee\n")
    tail.poll(process_batch)
    assert polls == [(0, ["one", "longer"]), (0, ["one", "longer"]), (1, ["three"])]


def test_capture_logs_preserves_line_order(spark, tmp_path, workspace):
    for content in (b"first\r\nsec", b"ond\nthird\n"):
        append(tmp_path / "logs" / "host-1" / "etl.log", content)
        streaming.capture_logs(
            spark, workspace.root, log_dir=str(tmp_path / "logs"), table="job_log"
        )
    rows = (
        read_table(spark, workspace.path("tables"), "job_log")
        .orderBy("line_id")
        .collect()
    )
    assert [(row.host, row.log_file, row.line) for row in rows] == [
        ("host-1", "etl.log", line) for line in ("first", "second", "third")
    ]


def run_capture(workspace, landing_dir, settle_seconds=0):
    return streaming.capture_deliveries(
        workspace.spark,
        workspace.root,
        landing_dir=str(landing_dir),
        settle_seconds=settle_seconds,
    )


def test_empty_and_hidden_files_are_captured_after_settle_period(tmp_path, workspace):
    for name in ("empty é.csv", ".hidden"):
        append(tmp_path / "landing" / name, b"")
    assert run_capture(workspace, tmp_path / "landing", settle_seconds=3600).isEmpty()
    files_df = run_capture(workspace, tmp_path / "landing")
    assert_rows(
        files_df.select("folder", "file_name"), [("", "empty é.csv"), ("", ".hidden")]
    )


def test_landed_files_are_loaded_into_warehouse_exactly_once(
    spark, tmp_path, workspace
):
    landing_dir = tmp_path / "landing zone"
    for folder, encoding in (("ftp", "latin-1"), ("drops/2025/02/03", "utf-8")):
        append(
            landing_dir / folder / "customer_100% new.csv",
            "customer_id\nZoë\n".encode(encoding),
        )
        files_df = run_capture(workspace, landing_dir)
        loaded_df = streaming.incremental_sync(
            spark, workspace.path("tables"), workspace.root
        )
    assert_rows(files_df.select("folder"), [("ftp",), ("drops/2025/02/03",)])
    assert_rows(
        loaded_df.select("record_key", "_source_file"),
        [("Zoë", "customer_100% new.csv")] * 2,
    )


def test_encodings_are_detected_and_decoded_losslessly(spark, tmp_path, workspace):
    # The Latin-1 samples resemble UTF-8 but are invalid: a truncated sequence, an overlong
    # encoding, a surrogate, and a valid prefix followed by an invalid byte.
    samples_by_encoding = {
        "ascii": [b"", b"a\r\n\x00\x7f"],
        "utf-8": [
            "\N{BOM}é\N{REPLACEMENT CHARACTER}😀".encode(),
            "Ã©".encode("latin-1"),
        ],
        "latin-1": [
            b"\xe9",
            b"\xc0\xaf",
            b"\xed\xa0\x80",
            b"\xc3\xa9" * 5000 + b"\x80",
        ],
    }
    expected = []
    for encoding, samples in samples_by_encoding.items():
        for content in samples:
            append(tmp_path / "landing" / f"{len(expected)}.csv", content)
            text = content.decode(encoding)
            counts = (
                len(content),
                len(text.encode()),
                sum(not char.isascii() for char in text),
            )
            expected.append((encoding, *counts, md5(text.encode()).hexdigest()))
    for _ in range(2):
        run_capture(workspace, tmp_path / "landing")
    landed_df = spark.read.parquet(workspace.path("tables/landed_files"))
    assert_rows(encoding_report(landed_df).drop("file_id"), expected)
    originals_df = spark.read.parquet(workspace.path("archive/originals"))
    assert_rows(
        originals_df.select("bytes"),
        [(s,) for samples in samples_by_encoding.values() for s in samples],
    )


def test_capture_listing_overwrites_previous_listing(spark, tmp_path, workspace):
    for name in ("a.csv", "deep/b c.csv"):
        append(tmp_path / "hosts" / "host-1" / "output" / name, b"123")
        housekeeping.capture_listing(
            spark, workspace.root, hosts_dir=str(tmp_path / "hosts")
        )
    assert_rows(
        read_table(spark, workspace.path("tables"), "stored_files").drop("modified_at"),
        [("host-1", "output", "a.csv", 3), ("host-1", "output", "deep/b c.csv", 3)],
    )
