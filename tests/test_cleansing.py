from datetime import date

from feedmill.feeds import FEEDS, TRANSACTIONS, Feed
from feedmill.operators.frames import create_literal_df, materialize_as_table
from feedmill.plans import cleansing
from feedmill.plans.cleansing.tables import deduplicate_rows
from feedmill.plans.cleansing.values import NAME_COLUMNS
from feedmill.sources.tables import read_table
from tests import by_hand
from tests.support import assert_rows, local_path, read_table_rows, work_done


def get_single_output_path(workspace, output_name):
    (output_dir,) = local_path(workspace.path(output_name)).iterdir()
    return str(output_dir)


def test_transliterate_customers(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "customer_data"):
        names = [row[column] for column in NAME_COLUMNS]
        joined_names = "".join(filter(None, names))
        unmapped_count = by_hand.ascii_text(joined_names).count(
            "?"
        ) - joined_names.count("?")
        expected.append(
            (
                row["customer_id"],
                row["_load_date"],
                *map(by_hand.ascii_text, names),
                unmapped_count,
            )
        )
    assert_rows(cleansing.transliterate_customers(spark, data_dir), expected)


def test_null_word_scrub_cleans_and_retains_every_row(spark, awkward_dir, workspace):
    cleansing.null_word_scrub(spark, awkward_dir, workspace.root)
    for feed in FEEDS:
        expected = [
            (
                *(by_hand.scrub(row[column]) for column in feed.columns),
                row["_load_date"],
                row["_source_file"],
            )
            for row in read_table_rows(awkward_dir, feed.table)
        ]
        assert_rows(
            read_table(
                spark, get_single_output_path(workspace, "scrubbed"), feed.table
            ),
            expected,
        )


def test_deduplication_compares_and_preserves_exact_bytes(spark):
    # Synthetic test data: delimiters, null markers, non-ASCII text and deliberately invalid UTF-8.
    strings = [
        "",
        " ",
        "null",
        "\t",
        " \t",
        r"\N",
        "\\",
        "\n",
        "\0",
        "\ufeff",
        "\ufffd",
        "é",
        "😀",
    ]
    invalid_utf8 = [b"\xff", b"\xfe", b"\xc3", b"\xa9", b"\xc0\x80", b"\xed\xa0\x80"]
    values = [None, *map(str.encode, strings), *invalid_utf8]
    pairs = [(a, b) for a in values for b in values]
    earliest_load = date(2025, 2, 1), None
    loads = [
        (date(2025, 2, 2), None),
        (date(2025, 2, 1), ""),
        earliest_load,
        earliest_load,
    ]

    def cast_columns(df, data_type):
        return df.withColumns({column: df[column].cast(data_type) for column in "ab"})

    schema = "a binary, b binary, _load_date date, _source_file string"
    input_df = create_literal_df(
        spark, schema, [pair + load for load in loads for pair in pairs]
    )
    deduplicated_df = deduplicate_rows(
        materialize_as_table(cast_columns(input_df, "string")),
        Feed("t", "t_", ("a", "b")),
    )
    assert deduplicated_df.columns == input_df.columns
    assert_rows(
        cast_columns(deduplicated_df, "binary"),
        [pair + earliest_load for pair in pairs],
    )


def test_deduplication_shuffles_less_than_full_repartition(spark, training_dir):
    transactions_df = read_table(spark, training_dir, TRANSACTIONS.table)
    with work_done(spark) as repartition_metrics:
        materialize_as_table(transactions_df.repartition(TRANSACTIONS.key))
    with work_done(spark) as dedupe_metrics:
        materialize_as_table(deduplicate_rows(transactions_df, TRANSACTIONS))
    assert (
        0 < dedupe_metrics["shuffle_bytes"] < 0.9 * repartition_metrics["shuffle_bytes"]
    )


def test_deduplication_is_idempotent(spark, awkward_dir, workspace):
    first_run = cleansing.dedupe_warehouse(spark, awkward_dir, workspace.root).collect()
    assert any(row.rows_removed for row in first_run)
    assert_rows(
        cleansing.dedupe_warehouse(
            spark, get_single_output_path(workspace, "deduplicated")
        ),
        [
            (r.table_name, r.load_date, r.rows_after, 0, r.rows_after)
            for r in first_run
            if r.rows_after
        ],
    )
