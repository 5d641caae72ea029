import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from feedmill.functions import dates, delimited, numbers, phones, strict_json, text
from feedmill.operators.frames import create_literal_df
from tests import by_hand


def apply_to_values(spark, function, values):
    df = create_literal_df(spark, "value string", [[value] for value in values])
    return dict(df.select("value", function(col("value"))).collect())


EXAMPLES = {
    text.scrubbed: {" a b\t": "a b", "n/A": None, "none of it": "none of it", " ": " "},
    text.to_ascii: {
        "Zoë’s Straße": "Zoe's Strasse",
        "e\u0301😀": "e?",
        "Đ": "?",
        None: None,
    },
    numbers.read_amount: {
        "($1,234,567.80)": Decimal("-1234567.80"),
        "-0.005": Decimal("-0.01"),
        "1e3": None,
        "9999999999999999.995": None,
    },
    numbers.read_whole_number: {"(1,200)": -1200, "2.0": None, "2147483648": None},
    numbers.read_boolean: {" TRUE": True, "false": False, "yes": None},
    dates.read_date: {
        "2/3/2025": date(2025, 2, 3),
        "13/2/2025": date(2025, 2, 13),
        "3-fEb-2025": date(2025, 2, 3),
        "2/29/2025": None,
    },
    dates.read_instant: {
        "2025-03-01T01:00:00+05:30": datetime(2025, 2, 28, 19, 30),
        "2025": None,
    },
    phones.standard_phone: {
        "(555) 010-0199": "+15550100199",
        "5550100199\n": "5550100199\n",
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_functions_match_examples(spark, function):
    assert apply_to_values(spark, function, EXAMPLES[function]) == EXAMPLES[function]


def _comma_cells(line):
    return delimited.split_cells(line, lit(","))


@pytest.mark.parametrize(
    ("function", "plain", "pieces"),
    [
        (text.scrubbed, by_hand.scrub, [" ", "\r\n", "NuLL", "n/a", "ni", "l", "\f"]),
        (
            text.to_ascii,
            by_hand.ascii_text,
            [*map(chr, range(0xB0, 0x190)), "\u0300", "—", "😀"],
        ),
        (numbers.read_amount, by_hand.amount, [*"0159.,-()$ ", "99999999", ".005"]),
        (numbers.read_whole_number, by_hand.whole_number, [*"019.,-()¥", "214748364"]),
        (
            dates.read_date,
            by_hand.day,
            [*"-/12", "2024", "02", "29", "13/", "2-", "30-", "Feb-"],
        ),
        (
            phones.standard_phone,
            by_hand.phone,
            [*"() -.", "555", "555", "0199", "0199"],
        ),
        (_comma_cells, lambda line: by_hand.cells(line, ","), [*'ab ,,""\\']),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_functions_match_python_reference_on_random_input(
    spark, function, plain, pieces
):
    rng = random.Random(1)
    values = {"".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(6000)}
    assert apply_to_values(spark, function, values) == {
        value: plain(value) for value in values
    }


def test_percentages_round_half_up_exactly(spark):
    ratios = [(1, 800), (1, 3), (0, 0), (10**12, 10**12), (9_949_999_999, 10**12)]
    input_df = create_literal_df(spark, "part bigint, total bigint", ratios)
    result_df = input_df.select(
        numbers.percentage(col("part"), col("total")).cast("string")
    )
    assert [row[0] for row in result_df.collect()] == [
        "0.13",
        "33.33",
        "0.00",
        "100.00",
        "0.99",
    ]


def test_only_strict_json_is_accepted(spark):
    # Synthetic test data: deliberately malformed JSON documents.
    invalid_docs = [
        "[1,]",
        "{'a': 1}",
        "[01]",
        "[] x",
        "\N{BOM}[]",
        "[Infinity]",
        '["\t"]',
        '["\\ud8"]',
    ]
    valid_docs = [
        '["\\ud83d\\ude00"]',
        '["\\ud800"]',
        " null ",
        "[" + "9" * 5000 + "]",
        '"NI]\\"["',
    ]
    for documents in (invalid_docs, valid_docs):
        documents += [
            f"{'[' * 20_000}{document}{']' * 20_000}" for document in documents
        ]
    parsed = apply_to_values(
        spark, strict_json.file_records, [*invalid_docs, "[" * 100_000, *valid_docs]
    )
    assert [
        document for document, records in parsed.items() if records is not None
    ] == valid_docs


@pytest.mark.parametrize("depth", [600, 1200, 30_000])
def test_file_and_page_parsers_handle_deep_nesting_and_lone_surrogates(spark, depth):
    nested_json = '[1.0,{"k":' * (depth // 2) + '"]"' + "},[]]" * (depth // 2)
    record = rf'{{"deep": {nested_json}, "half": "\ud83d|\\ud83d|😀|\ude00"}}'
    documents_by_parser = {
        strict_json.file_records: record,
        strict_json.page_records: f'{{"data":[{record}]}}',
    }
    for parser, document in documents_by_parser.items():
        (parsed_record,) = apply_to_values(spark, parser, [document])[document]
        assert parsed_record.cells == [
            nested_json,
            "?|\\ud83d|😀|?".replace("?", "\N{REPLACEMENT CHARACTER}"),
        ]
