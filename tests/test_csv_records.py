"""Tests for converting CSV records to typed sales and messages. The malformed records are synthetic test data."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from tests.support import HEADER, make_csv_record, evaluate, make_dataframe, values
from tillhouse.functions import csv_text
from tillhouse.model import CSV_RECORDS, FIELDS
from tillhouse.operators.csv_records import (
    validate_records,
    build_file_report,
    extract_headers,
    rejects,
    to_messages,
    with_parsed_cells,
)
from tillhouse.quality.audits import reconcile_batch_and_stream


def make_records_df(spark, files):
    """Build a DataFrame of CSV records. Record numbers are offset and non-contiguous, as only their order should matter."""
    rows = [
        {"file_name": name, "record_no": 5 + 7001 * i, "record_text": text}
        for name, texts in files.items()
        for i, text in enumerate(texts)
    ]
    return make_dataframe(spark, CSV_RECORDS, reversed(rows))


def collect_messages(spark, files):
    records_df = make_records_df(spark, files)
    return (
        to_messages(records_df, extract_headers(records_df))
        .orderBy("file_name", "record_no")
        .collect()
    )


def test_parser_distinguishes_null_from_empty_string(spark):
    cases = {
        "": [None],
        'a,,"", b ,': ["a", None, "", " b ", None],
        '"a,b","say ""hi""","""","two\r\nlines",back\\slash': [
            "a,b",
            'say "hi"',
            '"',
            "two\r\nlines",
            "back\\slash",
        ],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    assert evaluate(spark, csv_text.cells, cases) == cases
    assert all(evaluate(spark, csv_text.is_sound, cases).values())


def test_random_cells_round_trip(spark):
    rng = random.Random(5)

    def random_cell():
        text = "".join(
            rng.choices('a,""\\ \t\n\r#\0é🐈' + chr(0xFEFF), k=rng.randrange(5))
        )
        return text or rng.choice([None, ""])

    def format_cell(text):
        skip_quoting = text is None or (
            text and set(text).isdisjoint(',"\n\r') and rng.random() < 0.7
        )
        return (text or "") if skip_quoting else '"' + text.replace('"', '""') + '"'

    rows = [
        [random_cell() for _ in range(width)]
        for width in [1, 49, 51, 30_000] + [50] * 3000
    ]
    records_df = make_records_df(
        spark, {"a": [",".join(map(format_cell, row)) for row in rows]}
    )
    parsed_rows = (
        with_parsed_cells(records_df).filter("is_sound").orderBy("record_no").collect()
    )
    assert [row.cells for row in parsed_rows] == rows


def test_detects_malformed_quoting(spark):
    malformed_records = [
        'a"b',
        '"a',
        '"a"b',
        ' "a"',
        '"a" ,b',
        '"a"",b',
        "a\nb",
        "a\n",
        '"',
    ]
    assert not any(evaluate(spark, csv_text.is_sound, malformed_records).values())


def test_identifies_sales_files_by_name(spark):
    cases = {
        "MOCK_DATA.csv": True,
        "old mock_data (2).csv": True,
        "Mock_Data.csv": False,
        "MOCK_DATA.csv.bak": False,
    }
    assert evaluate(spark, csv_text.is_sales_file, cases) == cases


@pytest.mark.parametrize(
    ("name", "fitting", "unfit"),
    [
        (
            "customer_age",
            {" +007 ": 7, "-2147483648": -(2**31)},
            ["", "7.", "7.0", "2147483648", "1e2", "\t7", "7\n"],
        ),
        ("id", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "٣"]),
        (
            "product_price",
            {" 1.005": Decimal("1.01"), "-.125": Decimal("-0.13"), "5.": 5}
            | {"0" * 60 + "1." + "4" * 60: Decimal("1.44")},
            ["", ".", "1,5", "1.2.3", "1e2", "NaN", "99999999.995"],
        ),
        ("product_rating", {"99.94": Decimal("99.9")}, ["99.95"]),
        (
            "sale_date",
            {
                "2/29/2024": date(2024, 2, 29),
                "02/03/0999": date(999, 2, 3),
                "2021-01-31": date(2021, 1, 31),
            },
            [
                "",
                "2/29/2023",
                "13/1/2024",
                "1/1/24",
                "2021-1-31",
                " 1/1/2024",
                "2021-02-30",
                "1/1/0000",
                "2021",
            ],
        ),
        ("customer_postal_code", {"": "", "🐈" * 20: "🐈" * 20}, ["x" * 20 + " "]),
    ],
)
def test_cast_cell_returns_typed_value_or_null(spark, name, fitting, unfit):
    cases = fitting | dict.fromkeys(unfit)
    assert (
        evaluate(spark, lambda text: csv_text.cast_cell(text, FIELDS[name]), cases)
        == cases
    )


def test_invalid_records_are_reported_and_reject_only_their_file(spark):
    expected_errors = {
        make_csv_record() + ",": ("shape", None),
        "": ("shape", None),
        make_csv_record(product_size='12" wide'): ("shape", None),
        HEADER: ("value", "id"),
        make_csv_record(sale_quantity='""'): ("value", "sale_quantity"),
        make_csv_record(product_rating="high", customer_postal_code="9" * 21): (
            "value",
            "customer_postal_code",
        ),
    }
    files = {
        "bad mock_data.csv": [HEADER, make_csv_record(), *expected_errors],
        "good mock_data.csv": [
            make_csv_record(),
            make_csv_record(sale_total_price="1.005"),
            make_csv_record(sale_total_price=""),
        ],
        "bare mock_data.csv": ['"'],
        "notes.txt": ["x", "y"],
    }
    validated_df = validate_records(make_records_df(spark, files))
    rejected_rows = (
        rejects(validated_df, make_records_df(spark, files))
        .filter("file_name != 'notes.txt'")
        .collect()
    )
    assert {
        row.record_text: (row.reason, row.column_name) for row in rejected_rows
    } == expected_errors
    assert set(values(build_file_report(validated_df))) == {
        ("bad mock_data.csv", "rejected", 7, 6, 0, 0),
        ("good mock_data.csv", "loaded", 2, 0, 2, Decimal("1.01")),
        ("bare mock_data.csv", "loaded", 0, 0, 0, 0),
        ("notes.txt", "ignored", 1, None, 0, 0),
    }


def test_messages_use_per_file_headers(spark):
    files = {
        "a": [
            'id,"odd ""name""",sale_customer_id,product_price',
            '007,"{\\\n🐈}",12,n/a',
            "",
            ",",
            "1,a,b,2,surplus",
        ],
        "b": ["note,id,note", "first,5,second"],
        "c": ["id", "6"],
    }
    messages = collect_messages(spark, files)
    assert [
        (json.loads(row.payload), row.number_fields, row.empty_fields)
        for row in messages
    ] == [
        (
            {
                "id": 7,
                'odd "name"': "{\\\n🐈}",
                "sale_customer_id": "12",
                "product_price": "n/a",
            },
            1,
            0,
        ),
        (
            {
                "id": "",
                'odd "name"': "",
                "sale_customer_id": None,
                "product_price": None,
            },
            0,
            2,
        ),
        (
            {"id": 1, 'odd "name"': "a", "sale_customer_id": "b", "product_price": 2},
            2,
            0,
        ),
        ({"note": "second", "id": 5}, 1, 0),
        ({"id": 6}, 1, 0),
    ]


def test_numbers_are_published_without_precision_loss(spark):
    numeric_strings = [
        "0",
        "000",
        "-0",
        "+5",
        " -007.50 ",
        ".5",
        "-.5",
        "5.",
        "100",
        "0.001",
        "1" * 45 + "." + "3" * 45,
    ]
    messages = collect_messages(spark, {"a": ["id", *numeric_strings]})
    assert [
        json.loads(row.payload, parse_float=Decimal)["id"] for row in messages
    ] == list(map(Decimal, numeric_strings))


def test_reconciliation_counts_records_accepted_by_batch_and_stream(spark, scratch):
    valid_in_both = make_csv_record()
    batch_only = make_csv_record(sale_date="2024-03-04")
    stream_only = make_csv_record(customer_email="")
    files = {
        "valid mock_data.csv": [
            HEADER,
            valid_in_both,
            valid_in_both,
            batch_only,
            stream_only,
            make_csv_record(sale_date="", store_city=""),
        ],
        "invalid mock_data.csv": [
            HEADER,
            valid_in_both,
            make_csv_record(sale_date="2/31/2024"),
            make_csv_record(id='1"'),
            "1,2",
        ],
        "bare mock_data.csv": [HEADER],
        "other.csv": [HEADER, valid_in_both],
    }
    assert set(
        values(reconcile_batch_and_stream(make_records_df(spark, files), scratch))
    ) == {
        ("valid mock_data.csv", 5, 2, 1, 1, 1),
        ("invalid mock_data.csv", 4, 0, 0, 2, 2),
        ("bare mock_data.csv", 0, 0, 0, 0, 0),
    }
