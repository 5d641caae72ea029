"""CSV output for records whose schema varies between files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, md5

from feedmill.operators.frames import skew_safe_join

# Writer and reader options that round-trip values exactly and escape quotes by doubling them.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LINES_PER_FILE = 1_000_000


def write_csv_by_layout(
    files: DataFrame, output_dir: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write `(file_id, header_line, lines)` rows as CSV text, one directory per distinct header.

    One output file per input would create too many small files, and one per header would send the
    most common layout to a single task. Instead, inputs that share a header are hashed into parts
    of about `lines_per_file` lines. Each part starts with the header, and inputs are never split.
    """
    files_with_layout = files.withColumn("layout", md5("header_line"))
    part_counts = files_with_layout.groupBy("layout").agg(
        expr(f"sum(size(lines)) DIV {lines_per_file} + 1 AS parts")
    )
    is_first = "row_number() OVER (PARTITION BY layout, part ORDER BY file_id) = 1"
    (
        skew_safe_join(files_with_layout, part_counts, ["layout"])
        .withColumn("part", expr("pmod(xxhash64(file_id), parts)"))
        .withColumn(
            "text", expr(f"concat_ws('\\n', if({is_first}, header_line, NULL), lines)")
        )
        .filter("text <> ''")
        .sortWithinPartitions("layout", "part", "file_id")
        .select("layout", "part", "text")
        .write.partitionBy("layout", "part")
        .text(output_dir)
    )
