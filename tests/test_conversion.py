import csv
from itertools import zip_longest

from feedmill.operators.frames import create_literal_df
from feedmill.plans import conversion
from feedmill.sinks.csv import write_csv_by_layout
from feedmill.sources.tables import read_table
from tests import by_hand
from tests.support import (
    assert_rows,
    make_landed_file,
    local_path,
    read_table_rows,
    write_tables,
)


def read_output_records(workspace, output_name):
    """Read the latest output's CSV part files into sorted records of `(column, value)` pairs."""
    records = []
    for part_path in local_path(workspace.finished_outputs(output_name)[-1]).rglob(
        "part-*"
    ):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        records += [list(zip(header, row, strict=True)) for row in rows]
    return sorted(records)


def with_lineage(file, pairs):
    return [*pairs, ("_load_date", str(file.day)), ("_source_file", file.name)]


def assert_reported_unconverted(workspace, files):
    unconverted_df = workspace.spark.read.parquet(workspace.path("unconverted"))
    assert_rows(
        unconverted_df,
        [(f.id, f.name, f.verdict) for f in files if f.verdict != "valid"],
    )


def test_csv_transform(spark, data_dir, workspace):
    files = [file for file in by_hand.read_feed_files(data_dir) if file.is_csv]
    cleaned_rows = [
        (
            file,
            record.line_no,
            [by_hand.standardize_cell(cell) for cell in record.cells],
        )
        for file in files
        if file.verdict == "valid"
        for record in file.records
    ]
    assert_rows(
        conversion.csv_transform(spark, data_dir, workspace.root),
        [
            (f.id, line_no, by_hand.format_csv_line(cells), f.day, f.name)
            for f, line_no, cells in cleaned_rows
        ],
    )
    assert read_output_records(workspace, "transformed") == sorted(
        with_lineage(file, zip(file.header, cells)) for file, _, cells in cleaned_rows
    )
    assert_reported_unconverted(workspace, files)


def test_csv_transform_with_explicit_delimiter(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, landed_files=[make_landed_file(1, "a.csv", 'a;b\n1,5;"x;y"\n')]
    )
    result_df = conversion.csv_transform(spark, data_dir, delimiter=";")
    assert_rows(result_df.select("cleaned_line"), [('"1,5",x;y',)])


def test_shared_layout_is_split_into_part_files_with_headers(spark, workspace):
    files = [(n, "a", [f"{n}", f"{n}"]) for n in range(20)]
    files_df = create_literal_df(
        spark, "file_id bigint, header_line string, lines array<string>", files
    )
    output_dir = workspace.new_output("parts")
    write_csv_by_layout(files_df, output_dir, lines_per_file=15)
    assert len(list(local_path(output_dir).rglob("part-*"))) == 3
    assert read_output_records(workspace, "parts") == sorted(
        [[("a", f"{n}")] for n in range(20)] * 2
    )


def test_vendor_data_fix(spark, data_dir, workspace):
    expected_rows, expected_contents = [], {}
    for file in by_hand.read_feed_files(data_dir):
        if not file.is_csv:
            continue
        lines = (
            [by_hand.ascii_text(by_hand.format_csv_line(file.header))]
            if file.header
            else []
        )
        for record in file.records:
            if not file.is_filler(record):
                cell_column_pairs = zip_longest(
                    record.cells, file.header[: len(record.cells)]
                )
                cells = by_hand.drop_extra_cells(
                    [by_hand.repair_cell(*pair) for pair in cell_column_pairs],
                    file.header,
                )
                lines.append(by_hand.format_csv_line(cells))
                expected_rows.append(
                    (file.id, record.line_no, lines[-1], len(cells) == len(file.header))
                )
        expected_contents[file.id] = "".join(f"{line}\n" for line in lines)
    assert_rows(
        conversion.vendor_data_fix(spark, data_dir, workspace.root), expected_rows
    )

    originals = read_table_rows(data_dir, "landed_files")
    expected_contents |= {
        r["file_id"]: r["content"]
        for r in originals
        if r["file_name"].endswith(".json")
    }
    repaired_df = read_table(spark, workspace.path("repaired"), "landed_files")
    assert_rows(repaired_df.select("file_id", "content"), expected_contents.items())


def _describe_json_value(value):
    if isinstance(value, by_hand.JsonNumber):
        return "number", None, float(value.text)
    json_types = {str: "string", bool: "boolean", type(None): "null"}
    return json_types.get(type(value), "nested"), by_hand.to_json_text(value), None


def test_json_to_csv(spark, data_dir, workspace):
    files = [file for file in by_hand.read_feed_files(data_dir) if not file.is_csv]
    expected = [
        (file.id, record_no, name, *_describe_json_value(value), file.day, file.name)
        for file in files
        for record_no, record in enumerate(file.records, 1)
        for name, value in record.values.items()
    ]
    assert_rows(conversion.json_to_csv(spark, data_dir, workspace.root), expected)

    flattened_records = []
    for file in files:
        keys = sorted({name for record in file.records for name in record.fields})
        for record in file.records:
            flattened_records.append(
                with_lineage(
                    file, [(key, record.fields.get(key) or "") for key in keys]
                )
            )
    assert read_output_records(workspace, "flattened") == sorted(flattened_records)
    assert_reported_unconverted(workspace, files)


def test_fixed_width_sync_writes_nothing_without_matching_files(
    spark, tmp_path, workspace
):
    data_dir = write_tables(tmp_path, landed_files=[make_landed_file(1, "a.csv", "x")])
    assert conversion.legacy_fixed_width_sync(spark, data_dir, workspace.root).isEmpty()
    assert not local_path(workspace.root).exists()
