"""Tests for parsing JSON messages. The malformed payloads are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import make_dataframe, payload, values
from tillhouse.model import MESSAGES
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.messages import (
    dead_letters,
    invalid_fields,
    parse_sales,
    parse_fields,
)
from tillhouse.quality.audits import audit_coercions, audit_stale_suppliers
from tillhouse.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark,
        MESSAGES,
        [{"seq": seq, "payload": text} for seq, text in enumerate(payloads)],
    )


def test_every_message_is_either_a_sale_or_a_dead_letter(spark):
    malformed = {
        None: "no payload",
        " ": "empty payload",
        '{"id": 1, "\\u0069d": 1}': "repeated key",
        **dict.fromkeys(["42", "null", '"{}"', '[{"id": 1}]'], "not a JSON object"),
        **dict.fromkeys(
            [
                "ping",
                '{"id": 1',
                "{'id': 1}",
                '{"id": 01}',
                '{"id": NaN}',
                '{"id": 1,}',
            ],
            "not valid JSON",
        ),
        **dict.fromkeys(
            ["{} x", "{}{}", "{},{}", "{}]", "{},0]", '{"a": "raw\nbreak"}'],
            "not valid JSON",
        ),
    }
    valid = ["{}", ' \n{"id": null}\t', '{"unknown": {"id": [1, {"id": 2}]}}']
    messages_df = make_messages_df(spark, [*valid, *malformed])
    assert (
        dict(
            dead_letters(parse_fields(messages_df, ()))
            .select("payload", "reason")
            .collect()
        )
        == malformed
    )
    assert values(parse_sales(messages_df, ["id"])) == {
        (0, None): 1,
        (1, None): 1,
        (2, None): 1,
    }


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("name", "readable", "unusable"),
    [
        (
            "sale_quantity",
            {
                "12.7": 12,
                "-12.7": -12,
                "-0.5": 0,
                "1.5e2": 150,
                '"+012"': 12,
                "2147483647.9": 2**31 - 1,
            },
            [
                '"12.7"',
                '" 12 "',
                '"12\\n"',
                '"1e2"',
                '""',
                "true",
                "null",
                "[1]",
                "2147483648",
                "1e999",
            ],
        ),
        (
            "id",
            {"9007199254740993": 2**53 + 1, "9007199254740993.5": 2**53 + 1},
            ["9223372036854775808"],
        ),
        (
            "sale_total_price",
            {
                "1.005": Decimal("1.01"),
                '" -0.125 "': Decimal("-0.13"),
                "0.124999999999999999999": Decimal("0.12"),
            }
            | {"12345678.90": Decimal("12345678.90"), "1e2": 100, "1e-999999999": 0},
            [
                '"1,5"',
                '"NaN"',
                '""',
                "false",
                "99999999.995",
                "1e999999999",
                '{"a": 1}',
            ],
        ),
        (
            "sale_date",
            {
                '"2/30/2021"': date(2021, 2, 28),
                '"02/31/2024"': date(2024, 2, 29),
                '"4/9/2024"': date(2024, 4, 9),
            },
            [
                '"1/32/2021"',
                '"1/0/2021"',
                '"13/1/2021"',
                '"0/1/2021"',
                '"1/1/21"',
                '"2021-01-01"',
                '""',
                "20210101",
            ],
        ),
        (
            "store_name",
            {
                '""': "",
                '" A\\u00e9\\n"': " Aé\n",
                "1.50": "1.50",
                "1E3": "1E3",
                "true": "true",
                '"[1]"': "[1]",
            }
            | {'"a\\": 5"': 'a": 5', '":5"': ":5", '"null"': "null"},
            ["null", "[1]", '{"a": 1}'],
        ),
    ],
)
def test_lenient_parsing_coerces_values_or_returns_null(
    spark, configure, ansi, name, readable, unusable
):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = readable | dict.fromkeys(unusable)
    messages_df = make_messages_df(
        spark, [f'{{"{name}" : {value}, "{name.upper()}": "9"}}' for value in cases]
    )
    actual = [
        row[name] for row in parse_sales(messages_df, [name]).orderBy("seq").collect()
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_strict_validation_lists_invalid_fields_in_order(spark):
    payloads = [
        payload(
            without=["id", "store_state"],
            store_name="",
            sale_quantity=1.5,
            customer_age="30",
        ),
        payload(
            without=["supplier_city"],
            customer_age=30.0,
            product_weight="",
            customer_email=None,
        ),
    ]
    rows = (
        parse_fields(make_messages_df(spark, payloads))
        .orderBy("seq")
        .select(invalid_fields())
        .collect()
    )
    assert [row[0] for row in rows] == [
        [],
        ["customer_age", "customer_email", "product_weight", "supplier_city"],
    ]


def test_each_message_counts_once_per_field_in_the_coercion_report(spark):
    raw_values = ["null", '""', "1.5", '"7"', "true", '" "', "[]"]
    messages_df = make_messages_df(
        spark, ["{}", "not json", *[f'{{"id": {value}}}' for value in raw_values]]
    )
    report = {name: counts for name, *counts in audit_coercions(messages_df).collect()}
    assert report["id"] == [2, 1, 2, 3]
    assert len(report) == 15 and {sum(counts) for counts in report.values()} == {8}


def test_supplier_is_stale_only_if_latest_differs_from_first(spark):
    history = {
        "back again": ["a", "b", "a"],
        "changed": ["a", "b", "a", "c"],
        "named late": [None, "a"],
    }
    messages_df = make_messages_df(
        spark,
        [
            payload(product_name=p, supplier_name=s)
            for p, names in history.items()
            for s in names
        ],
    )
    assert set(values(audit_stale_suppliers(messages_df).drop("product_brand"))) == {
        ("changed", "a", "c", 4, 2, 9),
        ("named late", None, "a", 2, 1, Decimal("4.5")),
    }


def test_kafka_records_get_unique_sequence_numbers_in_partition_order(spark):
    sent = to_kafka_records(
        create_small_dataframe(
            spark, [(7, '{"é": 1}')], "message_no long, payload string"
        )
    ).first()
    assert sent.key == "7"
    rows = [
        (partition, offset, datetime(2024, 1, 1), sent.value.encode())
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    records_df = create_small_dataframe(
        spark, rows, "partition int, offset long, timestamp timestamp, value binary"
    )
    received = from_kafka_records(records_df, "offset").collect()
    assert len({row.seq for row in received}) == 4 and received[0].seq < received[1].seq
    assert {row.payload for row in received} == {'{"é": 1}'}


def test_kafka_round_trip_preserves_publish_order_with_producer_retry(spark):
    published_df = create_small_dataframe(
        spark,
        [(2, "later"), (1, "earlier"), (2, "later")],
        "message_no long, payload string",
    )
    broker_exprs = (
        "*",
        "0 as partition",
        "monotonically_increasing_id() as offset",
        "current_timestamp() as timestamp",
    )
    received_df = from_kafka_records(
        to_kafka_records(published_df, after=10**18).selectExpr(*broker_exprs),
        "published",
    )
    assert values(received_df, "seq", "payload") == {
        (10**18 + 1, "earlier"): 1,
        (10**18 + 2, "later"): 2,
    }


def test_mixed_producer_topic_supports_offset_order_and_rejects_publish_order(spark):
    internal_df = to_kafka_records(
        create_small_dataframe(
            spark, [(1, "earlier")], "message_no long, payload string"
        ),
        after=10**18,
    )
    external_df = create_small_dataframe(
        spark, [("later", 1)], "value string, offset long"
    )
    records_df = internal_df.selectExpr("*", "0 AS offset").unionByName(
        external_df, allowMissingColumns=True
    )
    records_df = records_df.selectExpr(
        "*", "0 AS partition", "current_timestamp() AS timestamp"
    )
    assert [
        row.payload
        for row in sorted(from_kafka_records(records_df, "offset").collect())
    ] == ["earlier", "later"]
    with pytest.raises(PySparkException, match="offset 1 has no published position"):
        from_kafka_records(records_df, "published").collect()


def test_kafka_topic_defaults_to_earliest_offsets_and_acks_all(spark):
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        "sales",
        {"kafka.retries": "9", "minPartitions": "500"},
    )
    connection_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        **topic.options,
    }
    read_options = {
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert topic.reader_options() == connection_options | read_options
    assert topic.writer_options() == connection_options | {
        "topic": "sales",
        "kafka.acks": "all",
    }
