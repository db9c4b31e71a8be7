import hashlib
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tillhouse.functions.dates import utc_day
from tillhouse.functions.keys import hash_key
from tillhouse.functions.measures import correlation, mean, unit_price
from tillhouse.operators.frames import create_small_dataframe


def test_unit_price_rounds_half_away_from_zero_and_handles_zero_or_null_quantity(spark):
    cases = [
        ("10.00", 3, "3.33"),
        ("0.25", 2, "0.13"),
        ("-0.25", 2, "-0.13"),
        ("-0.25", -2, "0.13"),
    ]
    cases += [
        ("99999999.99", 1, "99999999.99"),
        ("10.00", 0, None),
        ("10.00", None, None),
        (None, 2, None),
    ]
    rows = [(total and Decimal(total), quantity) for total, quantity, _ in cases]
    prices_df = create_small_dataframe(
        spark, rows, "total decimal(10,2), quantity int"
    ).select(unit_price("total", "quantity"))
    assert [row[0] for row in prices_df.collect()] == [
        price and Decimal(price) for *_, price in cases
    ]


def test_mean_is_rounded_only_once(spark):
    # The mean is 0.00499975, which rounds to 0.005000 at six decimal places but 0.00 at two.
    amounts = [(Decimal("0.01"),)] * 10_000 + [(Decimal("0.00"),)] * 10_001 + [(None,)]
    means_df = create_small_dataframe(spark, amounts, "amount decimal(10,2)").agg(
        mean("amount", 2), mean("amount", 6)
    )
    assert tuple(means_df.first()) == (Decimal("0.00"), Decimal("0.005000"))


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], None),
        ([(1.0, 2.0)], None),
        ([(0.1, float(y)) for y in range(50)], None),
        ([(x / 10, 3 - x / 7) for x in range(50)], pytest.approx(-1)),
    ],
)
def test_correlation_is_null_when_undefined(spark, points, expected):
    actual = (
        create_small_dataframe(spark, points, "x double, y double")
        .agg(correlation("x", "y"))
        .first()[0]
    )
    assert actual == expected
    assert actual is None or -1 <= actual <= 1


def test_hash_key_uses_length_prefixed_encoding(spark):
    row = ("a|🐈", "", None, -7, Decimal("0.50"), date(2024, 1, 2))
    df = create_small_dataframe(
        spark, [row], "a string, b string, c string, d int, e decimal(10,2), f date"
    )
    serialized = "3:a|🐈|0:|-|2:-7|4:0.50|10:2024-01-02"
    assert (
        df.select(hash_key(df.columns)).first()[0]
        == hashlib.sha256(serialized.encode()).hexdigest()
    )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 5, 1, 23, 59, 59, 999_999),
        datetime(2024, 5, 2),
        datetime(1969, 12, 31, 23),
    ]
    df = create_small_dataframe(
        spark, [(ts.replace(tzinfo=timezone.utc),) for ts in timestamps], "at timestamp"
    )
    assert [row[0] for row in df.select(utc_day("at")).collect()] == [
        ts.date() for ts in timestamps
    ]
