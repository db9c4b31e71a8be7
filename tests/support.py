"""Test data builders and assertion helpers."""

import io
import json
import math
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.definitions import load_sql_definition
from tillhouse.model import MESSAGES, SALE_COLUMNS, SALE_FIELDS
from tillhouse.operators.frames import create_small_dataframe

HEADER = ",".join(SALE_COLUMNS)


def make_sale(**overrides):
    """Build a fully populated sale with optional overrides. All people, addresses and figures are synthetic."""

    def default_value(field):
        if field.is_text:
            return (
                f"{field.name}@shop.example"
                if field.name.endswith("email")
                else field.name[-12:]
            )
        if field.is_date:
            return date(2024, 3, 4)
        return 2 if field.is_integer else Decimal("4.5")

    return {field.name: default_value(field) for field in SALE_FIELDS} | overrides


def _format_csv_value(value):
    return (
        f"{value.month}/{value.day}/{value.year}"
        if isinstance(value, date)
        else str(value)
    )


def make_csv_record(**overrides):
    """Build a sale as a CSV record. Overrides are inserted verbatim, so the caller must supply any quoting."""
    return ",".join(map(_format_csv_value, make_sale(**overrides).values()))


def payload(without=(), **overrides):
    fields = {
        name: value
        for name, value in make_sale(**overrides).items()
        if name not in without
    }
    return json.dumps(fields, default=_format_csv_value)


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    """Create a DataFrame with the table's schema from dicts. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_table(output_dir, table, rows):
    pq.write_table(
        _to_arrow_table(table, rows), Path(output_dir) / f"{table.name}.parquet"
    )


def send_messages(topic_dir, payloads):
    """Append one Parquet file of messages to a directory-backed topic. ``payloads`` is keyed by ``seq``."""
    topic_dir.mkdir(exist_ok=True)
    rows = [{"seq": seq, "payload": text} for seq, text in payloads.items()]
    pq.write_table(
        _to_arrow_table(MESSAGES, rows),
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet",
    )


def drop(drop_dir, file_name, records, line_end="\n"):
    drop_dir.mkdir(exist_ok=True, parents=True)
    (drop_dir / file_name).write_bytes(line_end.join(records).encode())


def evaluate(spark, column_fn, texts):
    """Apply a column function to each text and return a dict mapping inputs to results."""
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(df.text)).collect())


def values(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_rows_read(spark, action):
    """Run an action and return the number of rows its tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id():
        return jvm_context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_next_stage_id()),
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@cache
def _connect_with_views(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _normalize_type(dtype):
    """Normalize a Spark or DuckDB type name for comparison, ignoring integer width and decimal precision."""
    type_name = re.sub(
        r"^\w*int(eger)?$", "integer", str(dtype).lower().replace("varchar", "string")
    )
    return re.sub(r"\(\d+,", "(", type_name)


def run_sql(query, data_dir):
    result = _connect_with_views(str(data_dir)).sql(query)
    return (
        list(zip(result.columns, map(_normalize_type, result.types))),
        result.fetchall(),
    )


def assert_matches_sql(df, query, data_dir, exclude_columns=()):
    """Assert that the DataFrame's schema and rows match the DuckDB query, comparing doubles to about nine digits."""
    if exclude_columns:
        query = f"SELECT * EXCLUDE ({', '.join(exclude_columns)}) FROM ({query})"
    expected_schema, expected = run_sql(query, data_dir)
    assert [
        (name, _normalize_type(dtype)) for name, dtype in df.dtypes
    ] == expected_schema
    if "double" not in dict(df.dtypes).values():
        actual, expected = values(df), Counter(expected)
        assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
        return

    non_double_indices = [
        i for i, (_, dtype) in enumerate(df.dtypes) if dtype != "double"
    ]
    sorted_results = [
        sorted(rows, key=lambda row: repr([row[i] for i in non_double_indices]))
        for rows in (df.collect(), expected)
    ]
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        for a, b in zip(actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=1e-8)
            )
            assert a == b or is_close, (actual_row, expected_row)


def assert_matches_definition(df, name, data_dir, exclude_columns=()):
    assert_matches_sql(df, load_sql_definition(name), data_dir, exclude_columns)
