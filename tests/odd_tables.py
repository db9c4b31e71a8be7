"""Small edge-case versions of all input tables: nulls, near-duplicate strings, ties, duplicates and extreme values.

All data here, including the malformed records and messages, is synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import HEADER, make_sale, write_table
from tillhouse.model import (
    AMOUNT,
    BIGINT,
    CSV_RECORDS,
    DATE,
    DIMENSIONS,
    INT,
    MESSAGES,
    RATING,
    SALE_FIELDS,
    SALES,
    STAGING,
    TEXT,
)

_IDS = [-(2**40), -1, 0, *range(1, 38), 2**32, 2**53 + 1, 2**61]
_VALUES_BY_TYPE = {
    TEXT: [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "Unknown",
        "null",
        "-",
        "🐈",
        '1,"2"\n\\',
    ],
    INT: [None, 0, 1, -1, 3, 8, 10, 2**31 - 1, -(2**31)],
    BIGINT: [None, *_IDS],
    AMOUNT: [
        None,
        *map(
            Decimal,
            ["0", "0.01", "-0.01", "0.05", "1", "-7.77", "99999999.99", "-99999999.99"],
        ),
    ],
    RATING: [None, *map(Decimal, ["0", "-0.1", "4.5", "9.9", "10", "-10", "99.9"])],
    DATE: [
        None,
        date(1969, 12, 31),
        date(2023, 1, 31),
        date(2023, 6, 30),
        date(2023, 7, 1),
        date(2024, 2, 29),
    ],
}
_DIRTY_VALUES = [
    "",
    " 5",
    "+5",
    "5.5",
    5.5,
    -0.5,
    7.0,
    True,
    "n/a",
    "2/30/2023",
    "2023-01-05",
    2**70,
    [1],
    {"a": 1},
]
_MALFORMED_PAYLOADS = [None, "", "[]", "7", "text", '{"id": 1', '{"id": 1, "id": 1}']
_FILE_NAMES = [
    "MOCK_DATA.csv",
    "_mock_data.csv",
    ".MOCK_DATA {a,b}*?.csv",
    "up/../mock_data=100% é: [1] .csv",
    "Mock_Data.csv",
    "MOCK_DATA.CSV",
    "",
]


def write_edge_case_tables(output_dir, seed):
    rng = random.Random(seed)

    def random_sale(edge_case_rate=0.08):
        return make_sale(
            **{
                field.name: random_value(field.dtype)
                for field in SALE_FIELDS
                if rng.random() < edge_case_rate
            }
        )

    def random_value(dtype):
        return rng.choice(_VALUES_BY_TYPE[dtype])

    staging_rows = [random_sale() for _ in range(120)]
    write_table(output_dir, STAGING, [*staging_rows, *staging_rows[:10], {}, {}])
    for dim in DIMENSIONS:
        rows = []
        for row_id in rng.sample(_IDS, 25):
            source = rng.choice([rng.choice(staging_rows), *[random_sale(0.9)] * 6]) | {
                "customer_id": random_value(BIGINT)
            }
            rows.append(
                {name: source[field] for name, field in dim.staged_names.items()}
                | {dim.id_column: row_id}
            )
        write_table(output_dir, dim, rows)
    facts = [
        {field.name: random_value(field.dataType) for field in SALES.schema}
        for _ in range(300)
    ]
    write_table(
        output_dir,
        SALES,
        [fact | {"sale_id": (i - 5) ** 5} for i, fact in enumerate([*facts, {}])],
    )

    def random_payload():
        fields = random_sale()
        for name in rng.sample(list(fields), rng.choice([0, 0, 3])):
            fields[name] = rng.choice(_DIRTY_VALUES)
        included_names = rng.choice([list(fields), rng.sample(list(fields), 48)])
        return json.dumps(
            {name: fields[name] for name in included_names}, default=_json_value
        )

    payloads = [random_payload() for _ in range(150)]
    payloads += [*payloads[:10], "{}", *_MALFORMED_PAYLOADS]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    messages = [
        {
            "seq": seq,
            "sent_at": epoch + timedelta(microseconds=rng.randint(-1, 1)),
            "payload": payload,
        }
        for seq, payload in zip(
            rng.sample(range(-(2**40), 2**40), len(payloads)), payloads
        )
    ]
    write_table(output_dir, MESSAGES, messages)

    files = {
        name: [HEADER, *[_csv_record(random_sale(0.03)) for _ in range(15)]]
        for name in _FILE_NAMES
    }
    dirty_records = [
        _csv_record(random_sale() | {field.name: rng.choice(_DIRTY_VALUES)})
        for field in SALE_FIELDS
    ]
    files["damaged mock_data.csv"] = [HEADER, *dirty_records, "", "1,2", HEADER]
    files["bare mock_data.csv"] = [HEADER]
    records = [
        {"file_name": name, "record_no": 10**10 * (i - 2), "record_text": text}
        for name, texts in files.items()
        for i, text in enumerate(texts)
    ]
    write_table(output_dir, CSV_RECORDS, rng.sample(records, len(records)))


def _json_value(value):
    return (
        f"{value.month}/{value.day}/{value.year}"
        if isinstance(value, date)
        else float(value)
    )


def _csv_record(fields):
    def format_cell(value):
        if isinstance(value, (str, list, dict)):
            return '"' + str(value).replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_cell, fields.values()))
